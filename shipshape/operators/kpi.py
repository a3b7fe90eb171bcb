"""KPI reports over the order-line fact.

Every rate is ``100 * sum(flag) / rows`` over fact rows (order x line x
review), exact and rounded half away from zero (``functions.rates.pct``).

Reports that slice by a dimension attribute never join the fact itself to the
dimension. They first aggregate the fact per dimension key (a partial,
map-side aggregation, so a seller carrying a tenth of all lines costs one row
per task), then join those per-key totals to the dimension and re-aggregate.
The result is identical to joining row by row, because the dimension join
only repeats or drops whole keys; but the join input shrinks from fact rows
to distinct keys and no task receives a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import flags
from shipshape.functions.rates import pct
from shipshape.schemas import FLAG_COLUMNS

ROWS = "total_orders"

# Output column -> the flag it rates.
HEADLINE = {
    "on_time_delivery_pct": "on_time_flag",
    "satisfaction_pct": "satisfied_flag",
    "perfect_order_pct": "perfect_order_flag",
}
PERFECT = {"perfect_order_pct": "perfect_order_flag"}
ON_TIME = {"on_time_pct": "on_time_flag"}


def flag_totals(fact: DataFrame, keys: Iterable[str | Column],
                flag_cols: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Row count and flag sums per key."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS),
                                   *[F.sum(f).alias(f) for f in flag_cols])


def regroup(totals: DataFrame, keys: Iterable[str | Column],
            flag_cols: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Re-aggregate per-key totals to coarser keys."""
    return totals.groupBy(*keys).agg(F.sum(ROWS).alias(ROWS),
                                     *[F.sum(f).alias(f) for f in flag_cols])


def with_rates(totals: DataFrame, keys: Iterable[str], rates: Mapping[str, str]) -> DataFrame:
    """Keys, total_orders and one exact percentage per entry of ``rates``."""
    return totals.select(*keys, F.col(ROWS).cast("long").alias(ROWS),
                         *[pct(flag, ROWS).alias(name) for name, flag in rates.items()])


def rated_by_dimension(fact: DataFrame, fact_key: str, dim: DataFrame, by: list[str],
                       rates: Mapping[str, str]) -> DataFrame:
    """Rates per dimension attribute(s) ``by``, pairing fact rows with every
    dimension row of their key (unmatched rows drop out)."""
    flag_cols = sorted(set(rates.values()))
    per_key = flag_totals(fact, [fact_key], flag_cols)
    dim_cols = [fact_key, *[c for c in by if c != fact_key]]
    joined = per_key.join(dim.select(*dim_cols), fact_key, "inner")
    return with_rates(regroup(joined, by, flag_cols), by, rates)


def headline(fact: DataFrame) -> DataFrame:
    """The three company-wide percentages; one row, nulls when the fact is empty."""
    totals = fact.agg(F.count(F.lit(1)).alias(ROWS), *[F.sum(f).alias(f) for f in FLAG_COLUMNS])
    return totals.select(*[pct(flag, ROWS).alias(name) for name, flag in HEADLINE.items()])


def seller_groups(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """(seller_id, seller_state) groups with their paired row count and perfect rate."""
    return rated_by_dimension(fact, "seller_id", dim_seller, ["seller_id", "seller_state"], PERFECT)


def top_sellers(fact: DataFrame, dim_seller: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the most fact rows (a top-k, planned as
    TakeOrderedAndProject: no global sort)."""
    return (seller_groups(fact, dim_seller)
            .orderBy(F.desc(ROWS), F.asc("seller_id"), F.asc_nulls_first("seller_state"))
            .limit(k))


def worst_sellers(fact: DataFrame, dim_seller: DataFrame, k: int = 20, min_orders: int = 1) -> DataFrame:
    """The ``k`` sellers with the lowest perfect-order rate among those with at
    least ``min_orders`` rows."""
    return (seller_groups(fact, dim_seller)
            .where(F.col(ROWS) >= min_orders)
            .orderBy(F.asc("perfect_order_pct"), F.desc(ROWS), F.asc("seller_id"),
                     F.asc_nulls_first("seller_state"))
            .limit(k))


def seller_rank_in_state(fact: DataFrame, dim_seller: DataFrame, top: int = 3,
                         min_orders: int = 20) -> DataFrame:
    """The ``top`` sellers by perfect rate within each seller state.

    The window partitions by state over per-seller totals (one row per seller),
    never over fact rows.
    """
    w = Window.partitionBy("seller_state").orderBy(
        F.desc("perfect_order_pct"), F.desc(ROWS), F.asc("seller_id"))
    return (seller_groups(fact, dim_seller)
            .where(F.col(ROWS) >= min_orders)
            .withColumn("state_rank", F.row_number().over(w))
            .where(F.col("state_rank") <= top)
            .select("seller_state", "state_rank", "seller_id", ROWS, "perfect_order_pct"))


def by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """On-time rate per category as stored, busiest first."""
    return (rated_by_dimension(fact, "product_id", dim_product, ["product_category_name"], ON_TIME)
            .orderBy(F.desc(ROWS), F.asc_nulls_first("product_category_name")))


def by_seller_state(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Perfect rate per seller state, recomputed from the flags."""
    return rated_by_dimension(fact, "seller_id", dim_seller, ["seller_state"], PERFECT)


def by_customer_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """All three rates per customer state (the region slice)."""
    return rated_by_dimension(fact, "customer_id", dim_customer, ["customer_state"], HEADLINE)


def _per_purchase_day(fact: DataFrame, flag_cols: Iterable[str]) -> DataFrame:
    return flag_totals(fact, [F.to_date("order_purchase_timestamp").alias("date_key")], flag_cols)


def trend_monthly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Perfect rate per (year, month) of purchase, over days in the calendar.

    The calendar's size is fixed by its ``days`` parameter, so broadcasting it
    is safe at any data size.
    """
    days = _per_purchase_day(fact, ["perfect_order_flag"]).join(
        F.broadcast(calendar.select("date_key", "year", "month")), "date_key", "inner")
    return (with_rates(regroup(days, ["year", "month"], ["perfect_order_flag"]),
                       ["year", "month"], PERFECT)
            .orderBy("year", "month"))


def by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """All three rates per weekday of purchase, via the calendar."""
    days = _per_purchase_day(fact, FLAG_COLUMNS).join(
        F.broadcast(calendar.select("date_key", "day_of_week")), "date_key", "inner")
    return with_rates(regroup(days, ["day_of_week"]), ["day_of_week"], HEADLINE)


def trend_daily(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Perfect rate for every calendar day; days without sales have 0 rows and
    a null rate."""
    days = _per_purchase_day(fact, ["perfect_order_flag"])
    joined = calendar.select("date_key").join(days, "date_key", "left").fillna(
        0, subset=[ROWS, "perfect_order_flag"])
    return with_rates(joined, ["date_key"], PERFECT).orderBy("date_key")


def monthly_change(trend: DataFrame) -> DataFrame:
    """Month-over-month change of the perfect rate.

    ``trend`` has one row per month of the calendar (a few dozen rows), so the
    unpartitioned window orders a bounded input.
    """
    w = Window.orderBy("year", "month")
    prev = F.lag("perfect_order_pct").over(w)
    return (trend.withColumn("prev_perfect_order_pct", prev)
            .withColumn("change_pct_points",
                        F.round(F.col("perfect_order_pct") - F.col("prev_perfect_order_pct"), 2))
            .orderBy("year", "month"))


def rollup_state_category(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Perfect rate by (seller state, category) with state subtotals (level 1)
    and a grand total (level 0) in one aggregation.

    Per (seller, product) totals meet the product dimension first and collapse
    to (seller, category), so the seller join sees at most one row per
    category for even the busiest seller.
    """
    flag_cols = ["perfect_order_flag"]
    per_pair = flag_totals(fact, ["seller_id", "product_id"], flag_cols)
    per_cat = regroup(per_pair.join(dim_product, "product_id", "inner"),
                      ["seller_id", "product_category_name"], flag_cols)
    paired = per_cat.join(dim_seller.select("seller_id", "seller_state"), "seller_id", "inner")
    rolled = paired.rollup("seller_state", "product_category_name").agg(
        F.sum(ROWS).alias(ROWS), F.sum("perfect_order_flag").alias("perfect_order_flag"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return with_rates(rolled.withColumn("level", level.cast("int")),
                      ["level", "seller_state", "product_category_name"], PERFECT)


def route_state_matrix(fact: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """On-time rate for every seller-state -> customer-state route.

    Totals per (seller, customer) meet the customer dimension and collapse to
    (seller, customer state) before the seller join, bounding every seller's
    rows by the number of states.
    """
    flag_cols = ["on_time_flag"]
    per_pair = flag_totals(fact, ["seller_id", "customer_id"], flag_cols)
    per_state = regroup(per_pair.join(dim_customer.select("customer_id", "customer_state"),
                                      "customer_id", "inner"),
                        ["seller_id", "customer_state"], flag_cols)
    paired = per_state.join(dim_seller.select("seller_id", "seller_state"), "seller_id", "inner")
    return with_rates(regroup(paired, ["seller_state", "customer_state"], flag_cols),
                      ["seller_state", "customer_state"], {"on_time_delivery_pct": "on_time_flag"})


def order_grain(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                threshold: int = 4) -> DataFrame:
    """The headline rates counted per order instead of per fact row.

    An order (an id in both orders and lines) is on time when all its order
    rows are, satisfied when any review scores ``threshold`` or more.
    """
    per_order = orders.groupBy("order_id").agg(
        F.min(flags.on_time_flag()).alias("on_time"))
    with_lines = per_order.join(items.select("order_id").distinct(), "order_id", "left_semi")
    sat = reviews.groupBy("order_id").agg(
        F.max(flags.satisfied_flag(threshold=threshold)).alias("satisfied"))
    o = with_lines.join(sat, "order_id", "left").fillna(0, subset=["satisfied"])
    totals = o.agg(F.count(F.lit(1)).alias("n_orders"),
                   F.sum("on_time").alias("on_time_flag"),
                   F.sum("satisfied").alias("satisfied_flag"),
                   F.sum(F.col("on_time") * F.col("satisfied")).alias("perfect_order_flag"))
    return totals.select(F.col("n_orders").cast("long"),
                         *[pct(flag, "n_orders").alias(name) for name, flag in HEADLINE.items()])


def top_products(items: DataFrame, fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most order lines and their perfect rate.

    The fact is semi-joined to the ``k`` winners (a broadcast of at most ``k``
    ids) before it is aggregated.
    """
    top = (items.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
           .orderBy(F.desc("n_lines"), F.asc("product_id")).limit(k))
    ids = F.broadcast(top.select("product_id"))
    rated = flag_totals(fact.join(ids, "product_id", "left_semi"), ["product_id"], ["perfect_order_flag"])
    return (top.join(rated, "product_id", "left")
            .select("product_id", "n_lines", pct("perfect_order_flag", ROWS).alias("perfect_order_pct"))
            .orderBy(F.desc("n_lines"), F.asc("product_id")))


def seller_scorecard(items: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per seller of the order lines: orders, lines, revenue, freight
    and the three rates over its fact rows (null without fact rows).

    Lines are first combined per (seller, order), which also yields the
    distinct order count without a separate distinct aggregation.
    """
    per_order = (items.where(F.col("seller_id").isNotNull())
                 .groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("revenue"),
                      F.sum("freight_value").alias("freight")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"))
    rated = flag_totals(fact.where(F.col("seller_id").isNotNull()), ["seller_id"])
    return (per_seller.join(rated, "seller_id", "left")
            .select("seller_id", F.col("n_orders").cast("long"), F.col("n_lines").cast("long"),
                    "revenue", "freight",
                    *[pct(flag, ROWS).alias(name) for name, flag in HEADLINE.items()]))


def seller_rolling_on_time(fact: DataFrame, days: int = 30) -> DataFrame:
    """Each seller's on-time rate over the trailing ``days`` days, for every
    purchase day on which it sold.

    Fact rows are collapsed to (seller, day) before the window, so a window
    partition holds one row per active day of a seller, whatever its volume.
    """
    daily = flag_totals(fact.where(F.col("seller_id").isNotNull()),
                        ["seller_id", F.to_date("order_purchase_timestamp").alias("purchase_date")],
                        ["on_time_flag"])
    w = (Window.partitionBy("seller_id").orderBy(F.unix_date("purchase_date"))
         .rangeBetween(-(days - 1), 0))
    rolled = daily.select("seller_id", "purchase_date",
                          F.sum(ROWS).over(w).alias("rows_30d"),
                          F.sum("on_time_flag").over(w).alias("on_time_30d"))
    return rolled.select("seller_id", "purchase_date", F.col("rows_30d").cast("long"),
                         pct("on_time_30d", "rows_30d").alias("on_time_pct_30d"))


def category_revenue(items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, freight and freight share per category, from the order lines
    (pre-aggregated per product before the dimension join)."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"))
    per_cat = per_product.join(dim_product, "product_id", "inner").groupBy("product_category_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"))
    total = F.col("revenue") + F.col("freight")
    return per_cat.select("product_category_name", F.col("n_lines").cast("long"), "revenue", "freight",
                          F.when(total != 0, F.col("freight") / total).alias("freight_share"))


def trend_weekly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Perfect rate per purchase week (weeks start on Monday), over days in
    the calendar; weeks without rows are absent."""
    days = _per_purchase_day(fact, ["perfect_order_flag"]).join(
        F.broadcast(calendar.select("date_key")), "date_key", "inner")
    weeks = days.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("date_key"))))
    return (with_rates(regroup(weeks, ["week_start"], ["perfect_order_flag"]), ["week_start"], PERFECT)
            .orderBy("week_start"))


def perfect_breakdown(lines: DataFrame) -> DataFrame:
    """Why rows are not perfect: their number and share per delivery and review outcome.

    ``lines`` are flagged order lines with both delivery timestamps.
    """
    unknown = F.col("order_delivered_customer_date").isNull() | F.col("order_estimated_delivery_date").isNull()
    delivered = F.coalesce(F.col("order_status") == flags.DELIVERED, F.lit(False))
    delivery = (F.when(F.col("on_time_flag") == 1, "on_time").when(~delivered, "not_delivered")
                .when(unknown, "undated").otherwise("late"))
    review = (F.when(F.col("satisfied_flag") == 1, "satisfied")
              .when(F.col("review_score").isNull(), "unreviewed").otherwise("unsatisfied"))
    counts = lines.groupBy(delivery.alias("delivery_outcome"), review.alias("review_outcome")).agg(
        F.count("*").alias("fact_rows"))
    # At most twelve rows are left, one for each pair of outcomes.
    return counts.withColumn("pct_of_rows", pct("fact_rows", F.sum("fact_rows").over(Window.partitionBy())))


def monthly_restatement(published: DataFrame, restated: DataFrame) -> DataFrame:
    """How far each month's perfect rate moved between two monthly trends."""
    def renamed(trend: DataFrame, prefix: str) -> DataFrame:
        return trend.select("year", "month", *[F.col(c).alias(f"{prefix}_{c}") for c in (ROWS, "perfect_order_pct")])

    both = renamed(published, "published").join(renamed(restated, "restated"), ["year", "month"], "full_outer")
    change = F.round(F.col("restated_perfect_order_pct") - F.col("published_perfect_order_pct"), 2)
    return both.select(
        "year", "month", F.coalesce(f"published_{ROWS}", F.lit(0)).alias(f"published_{ROWS}"),
        F.coalesce(f"restated_{ROWS}", F.lit(0)).alias(f"restated_{ROWS}"),
        "published_perfect_order_pct", "restated_perfect_order_pct", change.alias("change_pct_points"))


def seller_vs_expected(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each seller's perfect rows beside those that all sellers together would reach with the
    same customer states and purchase months; a ratio below 1 is worse than expected.

    Fact rows are totalled per seller, customer and month before they meet the customer
    dimension, and per seller, state and month before they meet the rates.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    perfect, group = ["perfect_order_flag"], ["customer_state", "month"]
    per_customer = flag_totals(fact.where(F.col("seller_id").isNotNull()), ["seller_id", "customer_id", month], perfect)
    sold = regroup(per_customer.join(dim_customer.select("customer_id", "customer_state"), "customer_id"),
                   ["seller_id", *group], perfect)
    rates = regroup(sold, group, perfect).select(
        F.col("customer_state").alias("_state"), F.col("month").alias("_month"),
        (F.col("perfect_order_flag") / F.col(ROWS)).alias("rate"))
    rated = sold.join(rates, F.col("customer_state").eqNullSafe(F.col("_state")) & (F.col("month") == F.col("_month")))
    totals = rated.groupBy("seller_id").agg(
        F.sum(ROWS).alias(ROWS), F.sum("perfect_order_flag").alias("perfect_orders"),
        F.sum(F.col(ROWS) * F.col("rate")).alias("expected_perfect_orders"))
    expected = F.col("expected_perfect_orders")
    return totals.withColumn("ratio", F.when(expected > 0, F.col("perfect_orders") / expected))


def dashboard(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame, calendar: DataFrame) -> DataFrame:
    """The figures of all dashboard visuals in one table: the three cards, the two bar charts,
    the trend line and the worst sellers."""
    def visual(name: str, rows: DataFrame, item: Column, rate: str, state: Column | None = None) -> DataFrame:
        none = F.lit(None).cast("string")
        return rows.select(F.lit(name).alias("visual"), item.alias("item"),
                           (none if state is None else state).alias("item_state"), ROWS, F.col(rate).alias("pct"))

    cards = headline(fact).unpivot([], list(HEADLINE), "item", "pct").withColumn(
        ROWS, fact.select(F.count("*")).scalar())
    month = F.format_string("%04d-%02d", "year", "month")
    parts = [visual("card", cards, F.col("item"), "pct"),
             visual("seller_state", by_seller_state(fact, dim_seller), F.col("seller_state"), "perfect_order_pct"),
             visual("category", by_category(fact, dim_product), F.col("product_category_name"), "on_time_pct"),
             visual("month", trend_monthly(fact, calendar), month, "perfect_order_pct"),
             visual("worst_seller", worst_sellers(fact, dim_seller), F.col("seller_id"), "perfect_order_pct",
                    F.col("seller_state"))]
    return reduce(DataFrame.unionByName, parts)
