"""Star schema: three dimensions, the calendar and the order-line fact.

Dimensions are ``DISTINCT`` projections over all their columns, so an id
listed with two cities survives twice (and multiplies report rows, which is
why reports pre-aggregate before joining a dimension). The fact pairs each
order row with each of its lines and each of its reviews (or none): an order
with two lines and two reviews gives four rows. Rows are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions import flags, text

DEFAULT_CALENDAR_START = "2016-01-01"
DEFAULT_CALENDAR_DAYS = 1200
# An order with this part of all lines or reviews, or more, is dealt over so many tasks.
BUSY_SHARE = 500
SPREAD_WAYS = 64
LINE_KEY = ("order_item_id", "product_id", "seller_id")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_city", "customer_state").distinct()


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state").distinct()


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_category_name").distinct()


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR_START,
             days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` consecutive days from ``start``: date_key, year,
    month, day and the three-letter weekday name."""
    key = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key")
    return (spark.range(days).select(key)
            .select("date_key",
                    F.year("date_key").alias("year"),
                    F.month("date_key").alias("month"),
                    F.dayofmonth("date_key").alias("day"),
                    F.dayname("date_key").alias("day_of_week")))


def busy_orders(rows: DataFrame) -> DataFrame:
    """order_id of orders with at least 1/BUSY_SHARE of all ``rows``, so at most BUSY_SHARE.

    One pass with a frequent-items sketch, whose counts are never too low; it may name an
    order with slightly fewer rows.
    """
    top = F.expr(f"approx_top_k(order_id, {BUSY_SHARE}, {16 * BUSY_SHARE})")
    found = rows.select("order_id").agg(top.alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.count") * BUSY_SHARE >= F.col("total")).select("top.item").toDF("order_id"))


def _spread_orders(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The join of ``flagged_order_lines`` with busy orders dealt over SPREAD_WAYS parts.

    Lines of an order that is busy in lines are dealt out by their hash, and its order and
    review rows go to every part; reviews of one that is busy in reviews only likewise. Both
    joins are on the order and its part, so each input is still shuffled once.
    """
    both = (busy_orders(items).withColumn("_busy", F.lit("lines"))
            .unionByName(busy_orders(reviews).withColumn("_busy", F.lit("reviews")))
            .groupBy("order_id").agg(F.min("_busy").alias("_busy")))

    def dealt(rows: DataFrame, kind: str, *key: str) -> DataFrame:
        every = F.sequence(F.lit(0), F.lit(SPREAD_WAYS - 1))
        own = F.array(F.pmod(F.xxhash64(*key), F.lit(SPREAD_WAYS)).cast("int")) if key else every
        parts = (F.when(F.col("_busy").isNull(), F.array(F.lit(0)))
                 .when(F.col("_busy") == kind, own).otherwise(every))
        # At most 2 * BUSY_SHARE ids.
        return rows.join(F.broadcast(both), "order_id", "left").withColumn("_part", F.explode(parts))

    on = ["order_id", "_part"]
    paired = (dealt(orders, "").join(dealt(items, "lines", *LINE_KEY).drop("_busy", "order_item_id"), on)
              .join(dealt(reviews, "reviews", "review_id").drop("_busy").withColumn("_reviewed", F.lit(True)), on, "left"))
    # An order busy in reviews has some; parts without one add nothing.
    idle = F.col("_reviewed").isNull() & F.coalesce(F.col("_busy") == "reviews", F.lit(False))
    return paired.where(~idle).drop("_busy", "_part", "_reviewed", "review_id")


def flagged_order_lines(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                        threshold: int = flags.SATISFIED_MIN_SCORE, spread: bool = False) -> DataFrame:
    """Orders inner-joined to lines, left-joined to reviews, with the three flags.

    Both joins are on ``order_id``; the second reuses the first's hash
    partitioning, so the whole fact costs one shuffle of each input. Only the
    columns the fact needs reach the Parquet scans. With ``spread``, an order with
    very many lines or reviews is dealt over many tasks, in any session, for one more
    pass over the order ids of both.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date")
    line, review = ["product_id", "seller_id", "price", "freight_value"], ["review_score"]
    if spread:
        joined = _spread_orders(o, items.select("order_id", "order_item_id", *line), reviews.select("order_id", "review_id", *review))
    else:
        joined = (o.join(items.select("order_id", *line), "order_id", "inner")
                  .join(reviews.select("order_id", *review), "order_id", "left"))
    return (joined.withColumn("on_time_flag", flags.on_time_flag())
            .withColumn("satisfied_flag", flags.satisfied_flag(threshold=threshold))
            .withColumn("perfect_order_flag", flags.perfect_order_flag(threshold=threshold)))


def fact_orders(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                layout: str = "status", threshold: int = flags.SATISFIED_MIN_SCORE,
                spread: bool = False) -> DataFrame:
    """The order-line fact; ``spread`` as in ``flagged_order_lines``, for facts that are stored.

    ``layout="status"`` keeps order_status and the purchase and delivery
    timestamps; ``layout="dates"`` replaces them with the calendar dates of
    purchase, delivery and estimate (flags still compare full timestamps).
    """
    lines = flagged_order_lines(orders, items, reviews, threshold, spread)
    ids = ["order_id", "customer_id", "product_id", "seller_id"]
    tail = ["price", "freight_value", "review_score", "on_time_flag", "satisfied_flag",
            "perfect_order_flag"]
    if layout == "status":
        middle = [F.col("order_status"), F.col("order_purchase_timestamp"),
                  F.col("order_delivered_customer_date")]
    elif layout == "dates":
        middle = [F.to_date("order_purchase_timestamp").alias("order_date"),
                  F.to_date("order_delivered_customer_date").alias("delivered_date"),
                  F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date")]
    else:
        raise ValueError(f"unknown fact layout {layout!r}")
    return lines.select(*ids, *middle, *tail)


def order_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Orders whose rows in two facts of one layout differ as bags, nulls equal.

    Per order: its rows in each fact, and the rows of each without a counterpart in
    the other (surplus_rows of ``stored``, missing_rows of ``expected``). Equal rows are
    counted before anything is compared, so a busy order is spread over many tasks.
    """
    columns = stored.columns
    both = (stored.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_e"))
            .unionAll(expected.select(*columns, F.lit(0), F.lit(1))))
    rows = both.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    return (rows.groupBy("order_id").agg(
        F.sum("_s").alias("stored_rows"), F.sum("_e").alias("expected_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_e"), F.lit(0))).alias("surplus_rows"),
        F.sum(F.greatest(F.col("_e") - F.col("_s"), F.lit(0))).alias("missing_rows"))
        .where("surplus_rows > 0 or missing_rows > 0"))


def clean_order_lines(orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame,
                      sellers: DataFrame, products: DataFrame) -> DataFrame:
    """One flat row for each distinct line of a known order, ready for reports.

    Neither repeated rows, nor further reviews, nor ids listed twice multiply a line: the best
    review score of the order counts, and of several states or categories the first in
    code point order. Statuses and categories are brought to one spelling; lines whose
    seller or product is unknown stay.
    """
    def one_value(table: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        return table.groupBy(key).agg(F.min(value).alias(name))

    status = F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", ""))
    order = orders.select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("order_date"),
        status.alias("order_status"), "order_delivered_customer_date", "order_estimated_delivery_date")
    lines = (items.distinct().join(order.dropDuplicates(["order_id"]), "order_id")
             .join(reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score")), "order_id", "left")
             .join(one_value(customers, "customer_id", F.col("customer_state"), "customer_state"), "customer_id", "left")
             .join(one_value(sellers, "seller_id", F.col("seller_state"), "seller_state"), "seller_id", "left")
             .join(one_value(products, "product_id", text.normal_category("product_category_name"),
                             "product_category_name"), "product_id", "left"))
    return lines.select(
        *items.columns, "customer_id", "order_date", "order_status", "review_score",
        flags.on_time_flag().alias("on_time_flag"), flags.satisfied_flag().alias("satisfied_flag"),
        flags.perfect_order_flag().alias("perfect_order_flag"), "customer_state", "seller_state", "product_category_name")
