"""KPI reports: the dashboard cards, the seller/category/region/time slices
and the seller scorecards, each a job of ``(spark, root)`` over the raw tables.

Rates are ``100 * sum(flag) / rows`` over fact rows, exact and rounded half
away from zero. Ties in rankings are broken by id so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import kpi, star
from shipshape.plans.star_jobs import CALENDAR_CTE_SQL, FACT_CTE_SQL, pct_sql
from shipshape.sources.raw import raw_tables


def fact_of(spark: SparkSession, root: str, layout: str = "status") -> DataFrame:
    """The order-line fact over the raw tables under ``root`` (lazy)."""
    raw = raw_tables(spark, root)
    return star.fact_orders(raw.orders, raw.order_items, raw.order_reviews, layout=layout)


DIM_SELLER_CTE_SQL = "dim_seller AS (SELECT DISTINCT seller_id, seller_city, seller_state FROM shop_sellers)"
DIM_PRODUCT_CTE_SQL = "dim_product AS (SELECT DISTINCT product_id, product_category_name FROM shop_products)"
DIM_CUSTOMER_CTE_SQL = ("dim_customer AS (SELECT DISTINCT customer_id, customer_city, customer_state "
                        "FROM shop_customers)")

KPI_HEADLINE_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT {pct_sql('sum(on_time_flag)', 'count(*)')} AS on_time_delivery_pct,
       {pct_sql('sum(satisfied_flag)', 'count(*)')} AS satisfaction_pct,
       {pct_sql('sum(perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact"""


def kpi_headline(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide on-time, satisfaction and perfect-order percentages."""
    return kpi.headline(fact_of(spark, root))


SELLER_GROUPS_CTE_SQL = f"""
seller_groups AS (
  SELECT f.seller_id, d.seller_state, count(*) AS total_orders,
         {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
  FROM fact f JOIN dim_seller d ON f.seller_id = d.seller_id
  GROUP BY f.seller_id, d.seller_state
)"""

KPI_TOP_SELLERS_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {SELLER_GROUPS_CTE_SQL}
SELECT * FROM seller_groups
ORDER BY total_orders DESC, seller_id ASC, seller_state ASC NULLS FIRST
LIMIT 20"""


def kpi_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 sellers with the most fact rows, with state and perfect rate."""
    raw = raw_tables(spark, root)
    return kpi.top_sellers(fact_of(spark, root), star.dim_seller(raw.sellers))


KPI_WORST_SELLERS_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {SELLER_GROUPS_CTE_SQL}
SELECT * FROM seller_groups WHERE total_orders >= 1
ORDER BY perfect_order_pct ASC, total_orders DESC, seller_id ASC, seller_state ASC NULLS FIRST
LIMIT 20"""


def kpi_worst_sellers(spark: SparkSession, root: str, min_orders: int = 1) -> DataFrame:
    """The 20 sellers with the lowest perfect-order rate."""
    raw = raw_tables(spark, root)
    return kpi.worst_sellers(fact_of(spark, root), star.dim_seller(raw.sellers), min_orders=min_orders)


SELLER_RANK_IN_STATE_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {SELLER_GROUPS_CTE_SQL},
ranked AS (
  SELECT seller_state, CAST(row_number() OVER (PARTITION BY seller_state
             ORDER BY perfect_order_pct DESC, total_orders DESC, seller_id ASC) AS INTEGER) AS state_rank,
         seller_id, total_orders, perfect_order_pct
  FROM seller_groups WHERE total_orders >= 20
)
SELECT * FROM ranked WHERE state_rank <= 3"""


def seller_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    """The three best sellers by perfect rate in each seller state (20+ rows)."""
    raw = raw_tables(spark, root)
    return kpi.seller_rank_in_state(fact_of(spark, root), star.dim_seller(raw.sellers))


KPI_BY_CATEGORY_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_PRODUCT_CTE_SQL}
SELECT d.product_category_name, count(*) AS total_orders,
       {pct_sql('sum(f.on_time_flag)', 'count(*)')} AS on_time_pct
FROM fact f JOIN dim_product d ON f.product_id = d.product_id
GROUP BY d.product_category_name
ORDER BY total_orders DESC, d.product_category_name ASC NULLS FIRST"""


def kpi_by_category(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per product category, busiest first."""
    raw = raw_tables(spark, root)
    return kpi.by_category(fact_of(spark, root), star.dim_product(raw.products))


KPI_BY_SELLER_STATE_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}
SELECT d.seller_state, count(*) AS total_orders,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f JOIN dim_seller d ON f.seller_id = d.seller_id
GROUP BY d.seller_state"""


def kpi_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Perfect rate per seller state."""
    raw = raw_tables(spark, root)
    return kpi.by_seller_state(fact_of(spark, root), star.dim_seller(raw.sellers))


KPI_BY_CUSTOMER_STATE_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL}
SELECT d.customer_state, count(*) AS total_orders,
       {pct_sql('sum(f.on_time_flag)', 'count(*)')} AS on_time_delivery_pct,
       {pct_sql('sum(f.satisfied_flag)', 'count(*)')} AS satisfaction_pct,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id
GROUP BY d.customer_state"""


def kpi_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """All three rates per customer state."""
    raw = raw_tables(spark, root)
    return kpi.by_customer_state(fact_of(spark, root), star.dim_customer(raw.customers))


KPI_TREND_MONTHLY_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL}
SELECT c.year, c.month, count(*) AS total_orders,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f JOIN calendar c ON CAST(f.order_purchase_timestamp AS DATE) = c.date_key
GROUP BY c.year, c.month
ORDER BY c.year, c.month"""


def kpi_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Perfect rate per purchase month over the default calendar."""
    return kpi.trend_monthly(fact_of(spark, root), star.dim_date(spark))


MONTHLY_KPI_CHANGE_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL},
trend AS (
  SELECT c.year, c.month, count(*) AS total_orders,
         {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
  FROM fact f JOIN calendar c ON CAST(f.order_purchase_timestamp AS DATE) = c.date_key
  GROUP BY c.year, c.month
)
SELECT year, month, total_orders, perfect_order_pct,
       lag(perfect_order_pct) OVER (ORDER BY year, month) AS prev_perfect_order_pct,
       round(perfect_order_pct - lag(perfect_order_pct) OVER (ORDER BY year, month), 2) AS change_pct_points
FROM trend
ORDER BY year, month"""


def monthly_kpi_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of the perfect rate."""
    return kpi.monthly_change(kpi.trend_monthly(fact_of(spark, root), star.dim_date(spark)))


KPI_BY_WEEKDAY_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL}
SELECT c.day_of_week, count(*) AS total_orders,
       {pct_sql('sum(f.on_time_flag)', 'count(*)')} AS on_time_delivery_pct,
       {pct_sql('sum(f.satisfied_flag)', 'count(*)')} AS satisfaction_pct,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f JOIN calendar c ON CAST(f.order_purchase_timestamp AS DATE) = c.date_key
GROUP BY c.day_of_week"""


def kpi_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """All three rates per weekday of purchase."""
    return kpi.by_weekday(fact_of(spark, root), star.dim_date(spark))


KPI_TREND_DAILY_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL},
per_day AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS date_key, count(*) AS n,
         sum(perfect_order_flag) AS p
  FROM fact GROUP BY 1
)
SELECT c.date_key, CAST(coalesce(d.n, 0) AS BIGINT) AS total_orders,
       {pct_sql('coalesce(d.p, 0)', 'coalesce(d.n, 0)')} AS perfect_order_pct
FROM calendar c LEFT JOIN per_day d ON c.date_key = d.date_key
ORDER BY c.date_key"""


def kpi_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Perfect rate for every day of the default calendar, gaps included."""
    return kpi.trend_daily(fact_of(spark, root), star.dim_date(spark))


KPI_ORDER_GRAIN_SQL = f"""
WITH per_order AS (
  SELECT o.order_id, min(CASE WHEN o.order_status = 'delivered' AND
           o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1 ELSE 0 END) AS on_time
  FROM shop_orders o
  WHERE o.order_id IN (SELECT order_id FROM order_items)
  GROUP BY o.order_id
),
sat AS (
  SELECT order_id, max(CASE WHEN review_score >= 4 THEN 1 ELSE 0 END) AS satisfied
  FROM order_reviews GROUP BY order_id
),
o AS (
  SELECT p.order_id, p.on_time, coalesce(s.satisfied, 0) AS satisfied
  FROM per_order p LEFT JOIN sat s ON p.order_id = s.order_id
)
SELECT count(*) AS n_orders,
       {pct_sql('sum(on_time)', 'count(*)')} AS on_time_delivery_pct,
       {pct_sql('sum(satisfied)', 'count(*)')} AS satisfaction_pct,
       {pct_sql('sum(on_time * satisfied)', 'count(*)')} AS perfect_order_pct
FROM o"""


def kpi_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """The headline rates counted once per order."""
    raw = raw_tables(spark, root)
    return kpi.order_grain(raw.orders, raw.order_items, raw.order_reviews)


KPI_ROLLUP_STATE_CATEGORY_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {DIM_PRODUCT_CTE_SQL}
SELECT CAST(CASE grouping(s.seller_state, p.product_category_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       s.seller_state, p.product_category_name, count(*) AS total_orders,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f
JOIN dim_seller s ON f.seller_id = s.seller_id
JOIN dim_product p ON f.product_id = p.product_id
GROUP BY ROLLUP (s.seller_state, p.product_category_name)"""


def kpi_rollup_state_category(spark: SparkSession, root: str) -> DataFrame:
    """Perfect rate by seller state and category with subtotals and a total."""
    raw = raw_tables(spark, root)
    return kpi.rollup_state_category(fact_of(spark, root), star.dim_seller(raw.sellers),
                                     star.dim_product(raw.products))


ROUTE_STATE_MATRIX_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL}
SELECT s.seller_state, c.customer_state, count(*) AS total_orders,
       {pct_sql('sum(f.on_time_flag)', 'count(*)')} AS on_time_delivery_pct
FROM fact f
JOIN dim_seller s ON f.seller_id = s.seller_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY s.seller_state, c.customer_state"""


def route_state_matrix(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate for every seller-state to customer-state route."""
    raw = raw_tables(spark, root)
    return kpi.route_state_matrix(fact_of(spark, root), star.dim_seller(raw.sellers),
                                  star.dim_customer(raw.customers))


TOP_PRODUCTS_SQL = f"""
WITH {FACT_CTE_SQL},
top AS (
  SELECT product_id, count(*) AS n_lines FROM order_items WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY n_lines DESC, product_id ASC LIMIT 20
),
rated AS (
  SELECT product_id, count(*) AS n, sum(perfect_order_flag) AS p FROM fact GROUP BY product_id
)
SELECT t.product_id, t.n_lines, {pct_sql('r.p', 'r.n')} AS perfect_order_pct
FROM top t LEFT JOIN rated r ON t.product_id = r.product_id
ORDER BY t.n_lines DESC, t.product_id"""


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most sold products with their perfect rate."""
    raw = raw_tables(spark, root)
    return kpi.top_products(raw.order_items, fact_of(spark, root))


SELLER_SCORECARD_SQL = f"""
WITH {FACT_CTE_SQL},
lines AS (
  SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
         coalesce(sum(price), 0.0) AS revenue, coalesce(sum(freight_value), 0.0) AS freight
  FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
),
rated AS (
  SELECT seller_id, count(*) AS n, sum(on_time_flag) AS ot, sum(satisfied_flag) AS sa,
         sum(perfect_order_flag) AS pe
  FROM fact WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT l.seller_id, l.n_orders, l.n_lines, l.revenue, l.freight,
       {pct_sql('r.ot', 'r.n')} AS on_time_delivery_pct,
       {pct_sql('r.sa', 'r.n')} AS satisfaction_pct,
       {pct_sql('r.pe', 'r.n')} AS perfect_order_pct
FROM lines l LEFT JOIN rated r ON l.seller_id = r.seller_id"""


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per seller: orders, lines, revenue, freight, rates."""
    raw = raw_tables(spark, root)
    return kpi.seller_scorecard(raw.order_items, fact_of(spark, root))


SELLER_ROLLING_ON_TIME_SQL = f"""
WITH {FACT_CTE_SQL},
daily AS (
  SELECT seller_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS n,
         sum(on_time_flag) AS ot
  FROM fact WHERE seller_id IS NOT NULL GROUP BY 1, 2
),
rolled AS (
  SELECT seller_id, purchase_date,
         sum(n) OVER w AS rows_30d, sum(ot) OVER w AS ot_30d
  FROM daily
  WINDOW w AS (PARTITION BY seller_id ORDER BY purchase_date
               RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
)
SELECT seller_id, purchase_date, CAST(rows_30d AS BIGINT) AS rows_30d,
       {pct_sql('ot_30d', 'rows_30d')} AS on_time_pct_30d
FROM rolled"""


def seller_rolling_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's on-time rate over the trailing 30 days, per selling day."""
    return kpi.seller_rolling_on_time(fact_of(spark, root))


CATEGORY_REVENUE_SQL = f"""
WITH {DIM_PRODUCT_CTE_SQL}
SELECT d.product_category_name, count(*) AS n_lines,
       coalesce(sum(i.price), 0.0) AS revenue, coalesce(sum(i.freight_value), 0.0) AS freight,
       CASE WHEN coalesce(sum(i.price), 0.0) + coalesce(sum(i.freight_value), 0.0) <> 0
            THEN coalesce(sum(i.freight_value), 0.0)
                 / (coalesce(sum(i.price), 0.0) + coalesce(sum(i.freight_value), 0.0)) END AS freight_share
FROM order_items i JOIN dim_product d ON i.product_id = d.product_id
GROUP BY d.product_category_name"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, freight and freight share per product category."""
    raw = raw_tables(spark, root)
    return kpi.category_revenue(raw.order_items, star.dim_product(raw.products))


KPI_TREND_WEEKLY_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL}
SELECT CAST(date_trunc('week', c.date_key) AS DATE) AS week_start, count(*) AS total_orders,
       {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact f JOIN calendar c ON CAST(f.order_purchase_timestamp AS DATE) = c.date_key
GROUP BY 1 ORDER BY 1"""


def kpi_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Perfect rate per purchase week over the default calendar."""
    return kpi.trend_weekly(fact_of(spark, root), star.dim_date(spark))


PERFECT_ORDER_BREAKDOWN_SQL = f"""
WITH {FACT_CTE_SQL},
judged AS (
  SELECT CASE WHEN on_time_flag = 1 THEN 'on_time'
              WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
              WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'undated'
              ELSE 'late' END AS delivery_outcome,
         CASE WHEN satisfied_flag = 1 THEN 'satisfied' WHEN review_score IS NULL THEN 'unreviewed'
              ELSE 'unsatisfied' END AS review_outcome
  FROM fact)
SELECT delivery_outcome, review_outcome, count(*) AS fact_rows,
       {pct_sql('count(*)', '(SELECT count(*) FROM judged)')} AS pct_of_rows
FROM judged GROUP BY 1, 2"""


def perfect_order_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """What keeps orders from being perfect: late, undated or no delivery, a low score or none."""
    raw = raw_tables(spark, root)
    return kpi.perfect_breakdown(star.flagged_order_lines(raw.orders, raw.order_items, raw.order_reviews))


SELLER_PERFECT_VS_EXPECTED_SQL = f"""
WITH {FACT_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL},
paired AS (
  SELECT f.seller_id, f.perfect_order_flag AS perfect,
         avg(f.perfect_order_flag) OVER (
           PARTITION BY d.customer_state, date_trunc('month', f.order_purchase_timestamp)) AS rate
  FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id WHERE f.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS total_orders, CAST(sum(perfect) AS BIGINT) AS perfect_orders,
       sum(rate) AS expected_perfect_orders,
       CASE WHEN sum(rate) > 0 THEN sum(perfect) / sum(rate) END AS ratio
FROM paired GROUP BY seller_id"""


def seller_perfect_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Perfect orders of each seller beside what all sellers reach for the same customer
    states and months, so that hard destinations and seasons are not held against a seller."""
    return kpi.seller_vs_expected(fact_of(spark, root), star.dim_customer(raw_tables(spark, root).customers))
