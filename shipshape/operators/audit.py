"""Load and model audits: counts, previews, profiles and integrity checks.

Each check is a single aggregation per table. Wherever a check would join on a
skewed key (a seller carrying a tenth of the lines), the rows are first counted
per key and only the per-key counts are joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANONICAL_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                      "processing", "created", "approved")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Mapping[str, DataFrame], label: str = "tbl") -> DataFrame:
    """One row per table: its label and row count (repeats and nulls included)."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()])


def preview(df: DataFrame, cols: list[str] | None = None, n: int = 20) -> DataFrame:
    """Any ``n`` rows (a limit is the feature here: eyeballing a load)."""
    return (df.select(*cols) if cols else df).limit(n)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols])
        counts = counts.select("row_count", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
        long_form = counts.unpivot(["row_count"], cols, "column_name", "null_count")
        parts.append(long_form.select(F.lit(name).alias("table_name"), "column_name",
                                      "row_count", F.col("null_count").cast("long")))
    return _union_all(parts)


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows and ids with conflicting rows, per table.

    The first column is the id. Rows are collapsed to distinct rows with their
    multiplicity, then to ids with their number of distinct rows, then to one
    row: two shuffles, each smaller than the last, and no join.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        id_col = cols[0]
        distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        per_id = distinct_rows.groupBy(id_col).agg(F.sum("n").alias("n"),
                                                  F.count(F.lit(1)).alias("variants"))
        stats = per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("variants"), F.lit(0)).alias("distinct_rows"),
            F.count(id_col).alias("distinct_ids"),
            F.count_if(F.col(id_col).isNotNull() & (F.col("variants") >= 2)).alias("conflicting_ids"))
        parts.append(stats.select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
            F.col("distinct_rows").cast("long"),
            (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
            F.col("distinct_ids").cast("long"), F.col("conflicting_ids").cast("long")))
    return _union_all(parts)


def _rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _rows_missing(df: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or absent from ``known``: counted
    per key first, so only distinct keys take part in the anti join."""
    ids = known.select(F.col(known_key).alias(key)).distinct()
    missing = _rows_per_key(df, key).join(ids, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"))


def integrity_report(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Broken references between the raw tables, one row per check."""
    order_ids = orders.select("order_id").distinct()
    without_items = (order_ids.join(items.select("order_id").distinct(), "order_id", "left_anti")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    checks = {
        "orphan_items": _rows_missing(items, "order_id", orders, "order_id"),
        "orders_without_items": without_items,
        "unknown_product": _rows_missing(items, "product_id", products, "product_id"),
        "unknown_seller": _rows_missing(items, "seller_id", sellers, "seller_id"),
        "unknown_customer": _rows_missing(orders, "customer_id", customers, "customer_id"),
        "orphan_reviews": _rows_missing(reviews, "order_id", orders, "order_id"),
    }
    return _union_all([df.select(F.lit(name).alias("check_name"), F.col("n_rows").cast("long"))
                       for name, df in checks.items()])


def dimension_id_conflicts(dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Ids with two or more rows in their dimension. ``dims`` maps a dimension
    label to (dimension, id column)."""
    return _union_all([
        dim.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") >= 2)
        .select(F.lit(label).alias("dimension"), "id", F.col("n_variants").cast("long"))
        for label, (dim, key) in dims.items()])


def status_profile(orders: DataFrame) -> DataFrame:
    """Order status values as stored, with row counts and whether each is one
    of the canonical lower-case statuses (null for a null status)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "order_status", "n_rows", F.col("order_status").isin(*CANONICAL_STATUSES).alias("canonical"))


def timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Distinct order rows whose milestones run backwards."""
    def before(later: str, earlier: str):
        return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))

    checks = {
        "approved_before_purchase": before("order_approved_at", "order_purchase_timestamp"),
        "carrier_before_approved": before("order_delivered_carrier_date", "order_approved_at"),
        "delivered_before_carrier": before("order_delivered_customer_date", "order_delivered_carrier_date"),
        "delivered_before_purchase": before("order_delivered_customer_date", "order_purchase_timestamp"),
    }
    chain = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date"]
    # Any later milestone strictly before any earlier one, skipping nulls.
    backwards = reduce(lambda a, b: a | b, [
        before(chain[j], chain[i]) for i in range(len(chain)) for j in range(i + 1, len(chain))])
    return (orders.distinct().where(backwards)
            .select("order_id", *[c.alias(name) for name, c in checks.items()]))


def score_domain_check(reviews: DataFrame) -> DataFrame:
    """Review counts per score value, flagging values outside 1..5 (and null)."""
    return reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "review_score", "n_rows",
        F.coalesce(F.col("review_score").between(1, 5), F.lit(False)).alias("in_domain"))


def order_fanout(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order id in both orders and lines: its order rows, lines, reviews
    and the fact rows they make (order rows x lines x max(1, reviews))."""
    o = _rows_per_key(orders, "order_id").withColumnRenamed("n", "order_rows")
    i = _rows_per_key(items, "order_id").withColumnRenamed("n", "item_rows")
    r = _rows_per_key(reviews, "order_id").withColumnRenamed("n", "review_rows")
    joined = o.join(i, "order_id", "inner").join(r, "order_id", "left").fillna(0, subset=["review_rows"])
    return joined.select(
        "order_id", F.col("order_rows").cast("long"), F.col("item_rows").cast("long"),
        F.col("review_rows").cast("long"),
        (F.col("order_rows") * F.col("item_rows") * F.greatest(F.lit(1), F.col("review_rows")))
        .cast("long").alias("fact_rows"))


def fanout_audit(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders whose fact rows exceed their lines (repeated order rows or
    several reviews)."""
    return order_fanout(orders, items, reviews).where(F.col("fact_rows") > F.col("item_rows"))


def flag_invariants(fact: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fact size against the size its inputs predict, and rows breaking the flag laws."""
    bad = reduce(lambda a, b: a | b, [
        F.col(f).isNull() | ~F.col(f).isin(0, 1)
        for f in ("on_time_flag", "satisfied_flag", "perfect_order_flag")])
    bad = bad | (F.col("perfect_order_flag") != F.col("on_time_flag") * F.col("satisfied_flag"))
    observed = fact.agg(F.count(F.lit(1)).cast("long").alias("fact_rows"),
                        F.count_if(F.coalesce(bad, F.lit(True))).cast("long").alias("violations"),
                        F.lit(None).cast("long").alias("expected_rows"))
    expected = order_fanout(orders, items, reviews).agg(
        F.lit(None).cast("long").alias("fact_rows"), F.lit(None).cast("long").alias("violations"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("expected_rows"))
    # Two one-row aggregates folded into one row (max skips the null halves).
    return observed.unionByName(expected).agg(
        F.max("fact_rows").alias("fact_rows"), F.max("expected_rows").alias("expected_rows"),
        F.max("violations").alias("violations"))


def order_value_summary(items: DataFrame) -> DataFrame:
    """Per order: lines, goods value, freight and total (sums skip nulls)."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("goods_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value"))
    return per_order.select("order_id", F.col("n_lines").cast("long"), "goods_value", "freight_value",
                            (F.col("goods_value") + F.col("freight_value")).alias("order_total"))
