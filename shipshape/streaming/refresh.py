"""Incremental refresh of the order-line fact from the order change feed.

Two modes, both ``foreachBatch`` over the change stream with an
``availableNow`` trigger (a scheduled run consumes what is new and stops; a
run with nothing new does no batch):

``append``   every change row (whatever its type) is treated as an order row,
             joined to its lines and reviews and appended. This mirrors the
             classic scheduled ``INSERT INTO fact SELECT ... FROM stream``; it
             suits insert-only feeds.
``changes``  the fact always equals a full rebuild over the current orders:
             each batch rebuilds the rows of the orders it touches and
             supersedes their older rows; deleted orders lose their rows.

Plain Parquet has no MERGE, and a table cannot be rewritten while read, so the
fact is log-structured: every batch writes its rows to partition
``batch_id=n`` (the initial build is ``-1``) with dynamic partition overwrite,
and a replayed batch overwrites its own partition. In ``changes`` mode a
``touches`` log records the orders each batch rebuilt; an order's current rows
are those of the latest batch that touched it. All of these are also partitioned by a
hash bucket of the order id, so that a batch reads the buckets it touches only.
``compact`` rewrites the current rows when the log grows long, and ``repair`` puts
right what an append-only fact has got wrong; both write a new version of the whole
state beside the old one and switch to it last.

Lines and reviews are read inside each batch, so a batch sees the files that
exist when it runs, and only the touched orders' lines and reviews are joined
(semi-joined on the batch's order ids before the fact joins).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import changes as chg
from shipshape.operators import kpi, star
from shipshape.schemas import FACT_DATES_COLUMNS, FLAG_COLUMNS
from shipshape.sources import versions
from shipshape.sources.layout import ORDER_BUCKET, order_bucket, rows_of_orders
from shipshape.sources.warehouse import path_exists
from shipshape.streaming.feed import read_arrivals, read_changes, run_available
from shipshape.streaming.seen import first_deliveries

BATCH = "batch_id"
INITIAL_BATCH = -1
# Buckets of stored rows by order id; more suit facts of many terabytes.
STATE_BUCKETS = 16


class FactRefresh:
    """State of one incrementally maintained fact under ``root``:
    ``fact`` (rows by batch), ``touches`` and ``versions`` (changes mode),
    ``kpi_deltas`` (headline sums added per batch), ``log`` (one row per run
    batch) and ``checkpoint`` (the stream's consumed position). The
    checkpoint and the fact belong together: reset both or neither."""

    # What a scheduled run records beside the fact; of some only the greatest value counts.
    KEPT = {"absorbed_files": None, "absorbed_versions": "max_version"}

    def __init__(self, spark: SparkSession, root: str, mode: str = "changes",
                 order_buckets: int | None = None, state_buckets: int = STATE_BUCKETS):
        """``order_buckets``: the bucket count when lines and reviews are
        stored with ``sources.layout.write_by_order``; batches then read only
        the buckets of the orders they touch. ``state_buckets``: that of the fact
        and its logs, the same for as long as the state lives."""
        if mode not in ("append", "changes"):
            raise ValueError(mode)
        self.spark, self.root, self.mode = spark, root.rstrip("/"), mode
        self.order_buckets, self.state_buckets = order_buckets, state_buckets
        self.version = versions.current_version(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.version}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        versions.note_made(self.spark, self.path(name))
        if self.mode == "changes" and "order_id" in df.columns:
            # Rebalanced, so that a bucket has few files and a large one several writers. The
            # whole batch is replaced, buckets that a failed attempt has filled included.
            (df.withColumn(ORDER_BUCKET, order_bucket(self.state_buckets)).hint("rebalance", ORDER_BUCKET)
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(ORDER_BUCKET)
             .parquet(f"{self.path(name)}/{BATCH}={batch_id}"))
        else:
            (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
             .parquet(self.path(name)))

    def _read(self, name: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """A stored table: of batches before ``before`` and orders in ``buckets``, where given."""
        if not path_exists(self.spark, self.path(name)):
            return None
        df = self.spark.read.parquet(self.path(name))
        if buckets is not None and ORDER_BUCKET in df.columns:
            df = df.where(F.col(ORDER_BUCKET).isin(buckets))
        df = df.drop(ORDER_BUCKET)
        return df if before is None else df.where(F.col(BATCH) < before)

    def buckets_of(self, orders: DataFrame) -> list[int]:
        """The buckets of ``orders``, at most ``state_buckets`` numbers."""
        return [r[0] for r in orders.select(order_bucket(self.state_buckets)).distinct().collect()]

    # Initial build ---------------------------------------------------------

    def initialize(self, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> None:
        """Build the fact over the snapshot as batch -1 (idempotent)."""
        if self.mode == "changes":
            orders = orders.dropDuplicates(["order_id"])
            self._write(chg.snapshot_versions(orders), "versions", INITIAL_BATCH)
        self.build_initial(orders, items, reviews)

    def build_initial(self, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> None:
        """Write the full fact over the given inputs as batch -1, with its sums."""
        fact = star.fact_orders(orders, items, reviews, layout="dates", spread=True)
        self._write(fact, "fact", INITIAL_BATCH)
        self._write(_sums(self._read("fact").where(F.col(BATCH) == INITIAL_BATCH)), "kpi_deltas", INITIAL_BATCH)
        self._publish_headline(INITIAL_BATCH)

    # Reading -----------------------------------------------------------------

    def current_fact(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The fact's current rows (as of just before batch ``before``, in ``buckets``)."""
        fact = self._read("fact", before, buckets)
        if self.mode == "append":
            return fact.select(*FACT_DATES_COLUMNS)
        touches = self._read("touches", before, buckets)
        if touches is None:
            return fact.where(F.col(BATCH) == INITIAL_BATCH).select(*FACT_DATES_COLUMNS)
        latest = touches.groupBy("order_id").agg(F.max(BATCH).alias("_latest"))
        keep = (F.col("_latest").isNull() & (F.col(BATCH) == INITIAL_BATCH)) | (F.col(BATCH) == F.col("_latest"))
        return fact.join(latest, "order_id", "left").where(keep).select(*FACT_DATES_COLUMNS)

    def headline(self, through: int | None = None) -> DataFrame:
        """Headline percentages from the per-batch sums (one row per batch),
        over all batches or those up to ``through``."""
        deltas = self._read("kpi_deltas")
        if through is not None:
            deltas = deltas.where(F.col(BATCH) <= through)
        totals = deltas.agg(F.sum(kpi.ROWS).alias(kpi.ROWS), *[F.sum(f).alias(f) for f in FLAG_COLUMNS])
        return totals.select(*[kpi.pct(flag, kpi.ROWS).alias(name) for name, flag in kpi.HEADLINE.items()])

    def stored_rows(self) -> int:
        """Rows of the stored fact, superseded ones included."""
        return self._read("fact").count()

    def published_headlines(self) -> DataFrame:
        """The headline as published after each batch, newest first."""
        return self._read("headlines").orderBy(F.desc(BATCH))

    def _publish_headline(self, batch_id: int) -> None:
        self._write(self.headline(through=batch_id), "headlines", batch_id)

    # One batch ---------------------------------------------------------------

    @staticmethod
    def current_orders(versions: DataFrame, touched: DataFrame) -> DataFrame:
        """Current order rows of the ``touched`` orders from their versions."""
        return chg.live_orders(chg.latest_versions(versions.join(touched, "order_id", "left_semi")))

    def rebuild_orders(self, batch_id: int, touched: DataFrame, orders: DataFrame, items: DataFrame,
                       reviews: DataFrame) -> None:
        """Rebuild the fact rows of the ``touched`` order ids from ``orders``,
        ``items`` and ``reviews`` as batch ``batch_id``; they supersede the
        orders' older rows, and the headline sums move by the difference.

        Only the touched orders' rows of each input are joined (semi-joins on
        the touched ids first), and of the stored fact only their buckets are read,
        so a batch costs in proportion to what changed plus one scan of each input.
        """
        o = orders.join(touched, "order_id", "left_semi")
        lines = rows_of_orders(items, touched, self.order_buckets)
        revs = rows_of_orders(reviews, touched, self.order_buckets)
        before = self.current_fact(batch_id, self.buckets_of(touched)).join(touched, "order_id", "left_semi")
        self._write(star.fact_orders(o, lines, revs, layout="dates"), "fact", batch_id)
        self._write(touched, "touches", batch_id)
        added = self._read("fact").where(F.col(BATCH) == batch_id)
        self._write(_sums(added, minus=before), "kpi_deltas", batch_id)

    def last_batch(self) -> int | None:
        """The greatest batch id written to the fact so far."""
        fact = self._read("fact")
        return None if fact is None else fact.agg(F.max(BATCH)).first()[0]

    def apply_batch(self, batch: DataFrame, batch_id: int, items: DataFrame, reviews: DataFrame,
                    extra_touched: DataFrame | None = None) -> tuple[int, int]:
        """Apply one batch of changes (and, in changes mode, rebuild the
        ``extra_touched`` order ids too); returns (changes read, fact rows written)."""
        started = _now()
        changes_in = chg.distinct_changes(batch)
        touched = changes_in.select("order_id")
        if extra_touched is not None and self.mode == "changes":
            touched = touched.unionByName(extra_touched.select("order_id"))
        touched = touched.distinct()
        if self.mode == "append":
            lines = rows_of_orders(items, touched, self.order_buckets)
            revs = rows_of_orders(reviews, touched, self.order_buckets)
            rows = star.fact_orders(changes_in.select(*chg.ORDER_COLUMNS), lines, revs, layout="dates")
            self._write(rows, "fact", batch_id)
            added = self._read("fact").where(F.col(BATCH) == batch_id)
            self._write(_sums(added), "kpi_deltas", batch_id)
        else:
            self._write(chg.latest_versions(chg.change_versions(changes_in)), "versions", batch_id)
            known = self._read("versions", batch_id + 1, self.buckets_of(touched)).drop(BATCH)
            self.rebuild_orders(batch_id, touched, self.current_orders(known, touched), items, reviews)
        self._publish_headline(batch_id)
        written = self._read("fact").where(F.col(BATCH) == batch_id).count()
        log = self.spark.createDataFrame(
            [(self.mode, started, _now(), "SUCCEEDED")],
            "mode string, started_at timestamp_ntz, finished_at timestamp_ntz, state string")
        read = changes_in.count()
        self._write(log.withColumn("rows_read", F.lit(read).cast("long"))
                    .withColumn("rows_written", F.lit(written).cast("long")), "log", batch_id)
        return read, written

    def run(self, feed_path: str, items_reader, reviews_reader,
            max_files_per_trigger: int | None = None, touch_paths: list[str] | None = None) -> None:
        """Consume the feed's new changes (if any) and stop.

        In changes mode, ``touch_paths`` hold the order ids of lines and reviews
        that arrived after their order: the late rows themselves, or what their
        loader published (``publish_touches``). Those orders are rebuilt too, so a
        late line or review reaches the fact.
        """
        stream = read_changes(self.spark, feed_path, max_files_per_trigger)
        if self.mode == "append":
            stream = first_deliveries(stream, "change_seq")
        change_cols = stream.columns
        if touch_paths and self.mode == "changes":
            stream = stream.select("order_id", F.struct(*change_cols).alias("change"))
            change_type = stream.schema["change"].dataType
            for path in touch_paths:
                touches = (read_arrivals(self.spark, path, "order_id string")
                           .select("order_id", F.lit(None).cast(change_type).alias("change")))
                stream = stream.unionByName(touches)

        processed: list[tuple[int, int, int]] = []

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                if "change" in batch.columns:
                    changes_in = batch.where(F.col("change").isNotNull()).select("change.*")
                    read, written = self.apply_batch(changes_in, batch_id, items_reader(), reviews_reader(),
                                                     extra_touched=batch.select("order_id"))
                else:
                    read, written = self.apply_batch(batch, batch_id, items_reader(), reviews_reader())
            finally:
                batch.unpersist()
            processed.append((batch_id, read, written))

        started = _now()
        state = "FAILED"
        try:
            run_available(stream, self.path("checkpoint"), batch=per_batch)
            state = "SUCCEEDED" if processed else "SKIPPED"
        finally:
            self._log_run(started, state, processed)

    def _log_run(self, started: dt.datetime, state: str, batches: list[tuple[int, int, int]]) -> None:
        """Append one row per run: when, outcome, batches and rows."""
        ids = [b for b, _, _ in batches]
        row = [(self.mode, started, _now(), state, len(ids), min(ids) if ids else None,
                max(ids) if ids else None, sum(r for _, r, _ in batches), sum(w for _, _, w in batches))]
        (self.spark.createDataFrame(row, "mode string, started_at timestamp_ntz, finished_at timestamp_ntz, "
                                         "state string, batches int, first_batch long, last_batch long, "
                                         "rows_read long, rows_written long")
         .write.mode("append").parquet(self.path("runs")))

    def runs(self, n: int = 10) -> DataFrame:
        """The latest ``n`` runs (skipped ones included), newest first."""
        return self._read("runs").orderBy(F.desc("started_at")).limit(n)

    def repair(self, expected: DataFrame) -> DataFrame:
        """Give orders whose stored rows differ from those in ``expected`` the expected ones;
        all others keep theirs. Returns what differed (``star.order_differences``).

        The repaired fact replaces the stored one at once, at the end: a stop midway
        leaves it as it was, and a second repair finds nothing.
        """
        path = versions.new_version(self.root)
        star.order_differences(self.current_fact(), expected).write.parquet(path)
        found = self.spark.read.parquet(path)
        if not found.isEmpty():
            wrong = found.select("order_id")
            self.compact(fact=self.current_fact().join(wrong, "order_id", "left_anti")
                         .unionByName(expected.join(wrong, "order_id", "left_semi")))
        return found

    def compact(self, fact: DataFrame | None = None) -> None:
        """Keep only the current fact rows (or ``fact`` in their place), each order's newest
        version and the headline counts, as batch -1.

        They are written, with a copy of the stream's checkpoint, as a new version that
        replaces the old one at the end; refreshing continues from the same position.
        The old version's folders are removed if this process made them.
        """
        old = self.version
        new = FactRefresh(self.spark, self.root, self.mode, self.order_buckets, self.state_buckets)
        new.version = versions.new_version(self.root)
        new._write(self.current_fact() if fact is None else fact, "fact", INITIAL_BATCH)
        if (known := self._read("versions")) is not None:
            new._write(chg.latest_versions(known.drop(BATCH)), "versions", INITIAL_BATCH)
        new._write(_sums(new._read("fact")), "kpi_deltas", INITIAL_BATCH)
        new._publish_headline(INITIAL_BATCH)
        for name, newest in self.KEPT.items():
            if (rows := self._read(name)) is not None:
                rows = rows.drop(BATCH)
                new._write(rows.agg(F.max(newest).alias(newest)) if newest else rows.distinct(), name, INITIAL_BATCH)
        if (runs := self._read("runs")) is not None:
            runs.write.parquet(new.path("runs"))
        if path_exists(self.spark, self.path("checkpoint")):
            _copy_folder(self.spark, self.path("checkpoint"), new.path("checkpoint"))
        versions.publish_version(self.spark, self.root, new.version)
        for name in ("fact", "touches", "versions", "kpi_deltas", *self.KEPT):
            versions.drop_made(self.spark, f"{old}/{name}")
        self.version = new.version


def _copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder with the Hadoop file system API (works across stores)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, conf)


def publish_touches(rows: DataFrame, folder: str) -> None:
    """Append the distinct order ids of newly arrived lines or reviews to a
    touch folder read by the change-aware refresh."""
    rows.select("order_id").distinct().write.mode("append").parquet(folder)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _sums(added: DataFrame, minus: DataFrame | None = None) -> DataFrame:
    """Row count and flag sums of ``added`` minus those of ``minus``: one row."""
    def agg(df: DataFrame, sign: int) -> DataFrame:
        return df.agg((F.count(F.lit(1)) * sign).cast("long").alias(kpi.ROWS),
                      *[(F.coalesce(F.sum(f), F.lit(0)) * sign).cast("long").alias(f) for f in FLAG_COLUMNS])

    out = agg(added, 1)
    if minus is not None:
        out = out.unionByName(agg(minus, -1)).agg(
            F.sum(kpi.ROWS).alias(kpi.ROWS), *[F.sum(f).alias(f) for f in FLAG_COLUMNS])
    return out


class OrderState:
    """The current order table maintained from the change feed.

    ``versions`` holds the snapshot (batch -1) and, per batch, the newest
    change of every order it touched; the current table keeps each order's
    newest version unless that is a deletion. Replays overwrite their own
    partition and the newest-version rule does not depend on batch order, so
    re-applying changes changes nothing and a restart resumes from the
    checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = versions.current_version(spark, self.root)

    def _write(self, df: DataFrame, name: str = "versions") -> None:
        versions.note_made(self.spark, f"{self.version}/{name}")
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
         .parquet(f"{self.version}/{name}"))

    def initialize(self, snapshot: DataFrame) -> None:
        self._write(chg.snapshot_versions(snapshot).withColumn(BATCH, F.lit(INITIAL_BATCH).cast("long")))

    def initialized(self) -> bool:
        return path_exists(self.spark, f"{self.version}/versions")

    def stored(self) -> DataFrame:
        """Stored order rows, superseded ones included."""
        return self.spark.read.parquet(f"{self.version}/versions")

    def versions(self) -> DataFrame:
        """All versions with their batch id, deletions included."""
        if not path_exists(self.spark, f"{self.version}/deletions"):
            return self.stored()
        schema = self.stored().schema
        return self.stored().unionByName(self.spark.read.schema(schema).parquet(f"{self.version}/deletions"))

    def run(self, feed_path: str, max_files_per_trigger: int | None = None) -> None:
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            newest = chg.latest_versions(chg.change_versions(chg.distinct_changes(batch)))
            self._write(newest.withColumn(BATCH, F.lit(batch_id).cast("long")))

        stream = read_changes(self.spark, feed_path, max_files_per_trigger)
        run_available(stream, f"{self.version}/orders_checkpoint", batch=per_batch)

    def current(self) -> DataFrame:
        return chg.live_orders(chg.latest_versions(self.versions().drop(BATCH)))

    def compact(self) -> None:
        """Keep only current orders, each with the batch that brought it. Of deleted orders a
        list remains, so that an old change delivered again does not bring them back.

        The new version replaces the old one at the end, with a copy of the stream's
        checkpoint; the old one's folders are removed if this process made them.
        """
        old, newest = self.version, chg.latest_versions(self.versions(), BATCH)
        new = OrderState(self.spark, self.root)
        new.version = versions.new_version(self.root)
        gone = F.col("change_type") == "DELETE"
        new._write(newest.where(~gone))
        new._write(newest.where(gone), "deletions")
        if path_exists(self.spark, f"{old}/orders_checkpoint"):
            _copy_folder(self.spark, f"{old}/orders_checkpoint", f"{new.version}/orders_checkpoint")
        versions.publish_version(self.spark, self.root, new.version)
        for name in ("versions", "deletions"):
            versions.drop_made(self.spark, f"{old}/{name}")
        self.version = new.version

    def publish(self, path: str) -> DataFrame:
        """Write the merged orders table to ``path`` (replacing it) and return it."""
        self.current().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
