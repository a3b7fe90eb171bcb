"""Order change capture and merge.

The change feed has one row per change: ``INSERT`` and ``UPDATE`` carry the
order's full new state, ``DELETE`` its last state. A later ``change_seq`` is a
later change of the same order, and a row delivered twice repeats its
``change_seq`` exactly.

An order's current state is its change with the greatest ``change_seq`` (if
any), otherwise its snapshot row; a latest ``DELETE`` removes it. Taking the
maximum is order-independent, so changes may be applied in any grouping, any
number of times, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape import schemas
from shipshape.functions.timing import seconds_between
from shipshape.operators.scan import running

ORDER_COLUMNS = schemas.ORDERS.fieldNames()
SNAPSHOT_SEQ = -1


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once (redelivered rows share their change_seq)."""
    return changes.dropDuplicates(["change_seq"])


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as versions older than any change: one row per order."""
    return (snapshot.dropDuplicates(["order_id"])
            .select(F.lit(SNAPSHOT_SEQ).cast("long").alias("change_seq"),
                    F.lit("SNAPSHOT").alias("change_type"), *ORDER_COLUMNS))


def change_versions(changes: DataFrame) -> DataFrame:
    return changes.select("change_seq", "change_type", *ORDER_COLUMNS)


def latest_versions(versions: DataFrame, *more: str) -> DataFrame:
    """The newest version of every order (greatest change_seq), with its columns ``more``.

    A hash aggregation of ``max(struct(change_seq, ...))``: combined map-side,
    so an order with very many changes costs one row per task.
    """
    others = [*[c for c in ORDER_COLUMNS if c != "order_id"], *more]
    newest = versions.groupBy("order_id").agg(
        F.max(F.struct("change_seq", "change_type", *others)).alias("v"))
    return newest.select("order_id", "v.change_seq", "v.change_type", *[f"v.{c}" for c in others])


def live_orders(latest: DataFrame) -> DataFrame:
    """Orders whose newest version is not a deletion, with the order columns."""
    return latest.where(F.col("change_type") != "DELETE").select(*ORDER_COLUMNS)


def current_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the snapshot: upserts and deletions by order id."""
    versions = snapshot_versions(snapshot).unionByName(change_versions(distinct_changes(changes)))
    return live_orders(latest_versions(versions))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "order_id") -> DataFrame:
    """Change rows turning snapshot ``old`` into ``new`` (one row per key in
    each): INSERT, UPDATE or DELETE with the new row's columns (the old row's
    for DELETE). Nulls compare equal to each other."""
    cols = [c for c in old.columns if c != key]
    o = old.select(key, F.struct(*cols).alias("o"))
    n = new.select(key, F.struct(*cols).alias("n"))
    joined = o.join(n, key, "full_outer")
    kind = (F.when(F.col("o").isNull(), "INSERT")
            .when(F.col("n").isNull(), "DELETE")
            .when(~F.col("o").eqNullSafe(F.col("n")), "UPDATE"))
    row = F.when(F.col("n").isNull(), F.col("o")).otherwise(F.col("n"))
    return (joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
            .select(key, "change_type", *[row[c].alias(c) for c in cols]))


def with_previous_max(changes: DataFrame, carry: Column | None = None) -> DataFrame:
    """Add ``prev_max_changed_at``: the greatest changed_at among changes with
    a smaller change_seq (and ``carry``, the greatest of earlier batches).
    Computed as a blocked running maximum, never a single global sort."""
    scanned = running(changes, F.col("changed_at"), "change_seq", "max", "prev_max_changed_at",
                      inclusive=False)
    if carry is not None:
        scanned = scanned.withColumn("prev_max_changed_at", F.greatest(F.col("prev_max_changed_at"), carry))
    return scanned


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes committed earlier than a change received before them, with how late."""
    marked = with_previous_max(distinct_changes(changes))
    late = marked.where(F.col("changed_at") < F.col("prev_max_changed_at"))
    return late.select("change_seq", "order_id", "changed_at",
                       seconds_between("changed_at", "prev_max_changed_at").cast("long")
                       .alias("lateness_seconds"))


def status_funnel(current: DataFrame) -> DataFrame:
    """Current orders per purchase month and status as stored (null is a
    status), for following orders through approval, shipping and delivery."""
    return current.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month"),
                           "order_status").agg(F.count(F.lit(1)).alias("n_orders"))


def late_arrivals(late: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that were loaded late, each load_seq once. An order's redeliveries share its
    id, so a filter on orders still reaches the scan."""
    return late.dropDuplicates(["order_id", "load_seq"]).select(*columns)


def order_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each order: its columns, version_no from 1, and the change_seq
    that started it (null for the snapshot) and ended it (null if current).

    Both numbers come from blocked scans, so an order with very many changes is not
    sorted by one task.
    """
    steps = snapshot_versions(snapshot).unionByName(change_versions(distinct_changes(changes)))
    # Reading backwards, the next change is the greatest negated number so far.
    ended = running(steps.withColumn("_back", -F.col("change_seq")), F.col("_back"), "_back", "max", "_next",
                    by=["order_id"], inclusive=False)
    versions = ended.where(F.col("change_type") != "DELETE")
    numbered = running(versions, F.lit(1), "change_seq", "sum", "version_no", by=["order_id"])
    return numbered.select(
        "order_id", F.col("version_no").cast("int"),
        F.when(F.col("change_seq") != SNAPSHOT_SEQ, F.col("change_seq")).alias("from_seq"),
        (-F.col("_next")).alias("to_seq"), *ORDER_COLUMNS[1:])
