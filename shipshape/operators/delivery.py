"""Delivery performance: delays against the estimate, delivery times,
overdue work, review timing and carrier hand-over against shipping limits.

All joins are on order or customer ids, whose rows are spread evenly; the
aggregations are partial (map-side) and collapse to a handful of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions import flags
from shipshape.functions.rates import pct
from shipshape.functions.timing import SECONDS_PER_DAY, SECONDS_PER_HOUR, days_between, \
    hours_between, mean_days, whole_units_floor

DELAY_BUCKETS = (
    ("very_early", None, -8),
    ("early", -7, -1),
    ("on_deadline_day", 0, 0),
    ("late", 1, 7),
    ("very_late", 8, None),
)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with status exactly ``delivered`` and both the
    delivery and the estimate known, with their whole-day delay (floor of
    delivered - estimated, so 0 is up to 24 hours after the estimate)."""
    return (orders.distinct()
            .where((F.col("order_status") == flags.DELIVERED)
                   & F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull())
            .withColumn("delay_days", whole_units_floor("order_estimated_delivery_date",
                                                        "order_delivered_customer_date",
                                                        SECONDS_PER_DAY).cast("int")))


def delay_histogram(orders: DataFrame) -> DataFrame:
    """Delivered orders per whole day early (negative) or late."""
    return delivered_orders(orders).groupBy("delay_days").agg(F.count(F.lit(1)).alias("n_orders"))


def delay_bucket(delay_days: str = "delay_days"):
    expr = None
    for name, low, high in DELAY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(delay_days) >= low)
        if high is not None:
            cond = cond & (F.col(delay_days) <= high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def satisfaction_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count, mean score and satisfaction per delay bucket."""
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    pairs = delivered_orders(orders).select("order_id", "delay_days").join(scored, "order_id", "inner")
    per_bucket = pairs.groupBy(delay_bucket().alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"),
        F.sum(flags.satisfied_flag()).alias("satisfied"))
    return per_bucket.select("delay_bucket", "n_reviews", "avg_score",
                             pct("satisfied", "n_reviews").alias("satisfaction_pct"))


def late_orders_worklist(orders: DataFrame) -> DataFrame:
    """Delivered orders that arrived after the estimate, latest first."""
    late = delivered_orders(orders).where(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    return (late.select("order_id", "customer_id", "order_estimated_delivery_date",
                        "order_delivered_customer_date",
                        whole_units_floor("order_estimated_delivery_date", "order_delivered_customer_date",
                                          SECONDS_PER_HOUR).alias("hours_late"))
            .orderBy(F.desc("hours_late"), "order_id"))


def overdue_open_orders(orders: DataFrame, as_of: str = "2018-09-01 00:00:00") -> DataFrame:
    """Undelivered, not cancelled or unavailable orders whose estimate is before ``as_of``."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    open_rows = orders.distinct().where(
        F.col("order_delivered_customer_date").isNull()
        & ~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
        & (F.col("order_estimated_delivery_date") < moment))
    return open_rows.select(
        "order_id", "order_status", "order_estimated_delivery_date",
        whole_units_floor("order_estimated_delivery_date", moment, SECONDS_PER_DAY).cast("int")
        .alias("days_overdue"))


def _delivered_with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct delivered order rows with purchase and delivery known, paired
    with every distinct (customer_id, customer_state) of their customer."""
    delivered = orders.distinct().where(
        (F.col("order_status") == flags.DELIVERED)
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull())
    states = customers.select("customer_id", "customer_state").distinct()
    return delivered.join(states, "customer_id", "inner")


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Average and longest delivery time in days and late share per customer state."""
    pairs = _delivered_with_state(orders, customers)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    per_state = pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        mean_days("order_purchase_timestamp", "order_delivered_customer_date").alias("avg_delivery_days"),
        F.max(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("max_delivery_days"),
        F.count_if(late).alias("late"))
    return per_state.select("customer_state", "n_orders", "avg_delivery_days", "max_delivery_days",
                            pct("late", "n_orders").alias("late_pct"))


def delivery_hours_quantiles(orders: DataFrame, customers: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per customer
    state, from mergeable quantile summaries (rank error about 1/accuracy)."""
    pairs = _delivered_with_state(orders, customers).withColumn(
        "delivery_hours", hours_between("order_purchase_timestamp", "order_delivered_customer_date"))
    per_state = pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("delivery_hours", [0.5, 0.9], accuracy).alias("q"))
    return per_state.select("customer_state", "n_orders", F.col("q")[0].alias("p50_hours"),
                            F.col("q")[1].alias("p90_hours"))


def review_response_days(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per whole days between the delivery date and the review date."""
    delivered = (orders.distinct().where(F.col("order_delivered_customer_date").isNotNull())
                 .select("order_id", F.to_date("order_delivered_customer_date").alias("delivered_on")))
    pairs = reviews.select("order_id", F.to_date("review_creation_date").alias("reviewed_on")).join(
        delivered, "order_id", "inner")
    return pairs.groupBy(F.datediff("reviewed_on", "delivered_on").cast("int").alias("response_days")).agg(
        F.count(F.lit(1)).alias("n_reviews"))


def shipping_limit_breaches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, lines handed to the carrier after their shipping limit."""
    lines = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "shipping_limit_date")
    pairs = lines.join(orders.select("order_id", "order_delivered_carrier_date"), "order_id", "inner")
    checked = pairs.where(F.col("order_delivered_carrier_date").isNotNull())
    per_seller = checked.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("checked_lines"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("breached_lines"))
    return per_seller.select("seller_id", "checked_lines", "breached_lines",
                             pct("breached_lines", "checked_lines").alias("breach_pct"))


def promise_accuracy(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How much slack the estimated delivery dates carry, per customer state:
    promised days (estimate - purchase), actual days (delivery - purchase),
    slack days (estimate - delivery) and the share delivered before the
    estimate, over distinct delivered orders with all three timestamps."""
    pairs = _delivered_with_state(orders, customers).where(F.col("order_estimated_delivery_date").isNotNull())
    early = F.col("order_delivered_customer_date") < F.col("order_estimated_delivery_date")
    per_state = pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        mean_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("avg_promised_days"),
        mean_days("order_purchase_timestamp", "order_delivered_customer_date").alias("avg_delivery_days"),
        mean_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("avg_slack_days"),
        F.count_if(early).alias("early"))
    return per_state.select("customer_state", "n_orders", "avg_promised_days", "avg_delivery_days",
                            "avg_slack_days", pct("early", "n_orders").alias("early_pct"))


def seller_route_lateness(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller and customer state: lines of delivered orders (status
    exactly delivered, delivery and estimate known) and the share delivered
    after the estimate, to find sellers whose lateness is route-specific.

    Lines are first counted per (order, seller), and orders carry their late
    flag and customer states, so the join sees one row per order and seller.
    """
    delivered = delivered_orders(orders).select(
        "order_id", "customer_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int").alias("late"))
    states = customers.select("customer_id", "customer_state").distinct()
    per_order = delivered.join(states, "customer_id", "inner").drop("customer_id")
    lines = (items.where(F.col("seller_id").isNotNull())
             .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = lines.join(per_order, "order_id", "inner")
    per_route = pairs.groupBy("seller_id", "customer_state").agg(
        F.sum("n").alias("n_lines"), F.sum(F.col("n") * F.col("late")).alias("late_lines"))
    return per_route.select("seller_id", "customer_state", F.col("n_lines").cast("long"),
                            F.col("late_lines").cast("long"), pct("late_lines", "n_lines").alias("late_pct"))
