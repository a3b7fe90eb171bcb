"""Jobs that build and store the analytics layer from the raw tables.

Each job is a function of ``(spark, root)``: ``root`` is the folder holding the
raw tables. Jobs that store tables write under a fresh folder below the
cluster's shared checkpoint root (``spark.checkpoint.dir``) and return the
stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import audit, star
from shipshape.session import work_dir
from shipshape.sources.raw import raw_tables
from shipshape.sources.warehouse import ANALYTICS, Warehouse


def pct_sql(part: str, whole: str) -> str:
    """SQL twin of ``functions.rates.pct`` for DuckDB: exact, halves away from zero."""
    return (f"CASE WHEN CAST({whole} AS BIGINT) > 0 THEN CAST((20000 * CAST({part} AS BIGINT) "
            f"+ CAST({whole} AS BIGINT)) // (2 * CAST({whole} AS BIGINT)) AS DOUBLE) / 100 END")


ON_TIME_SQL = ("o.order_status = 'delivered' AND "
               "o.order_delivered_customer_date <= o.order_estimated_delivery_date")

STAR_TABLES = ("dim_customer", "dim_seller", "dim_product", "dim_date", "fact_orders")

# The order-line fact (status layout) over the raw tables, as a CTE.
FACT_CTE_SQL = f"""
fact AS (
  SELECT o.order_id, o.customer_id, i.product_id, i.seller_id, o.order_status,
         o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, i.price, i.freight_value, r.review_score,
         CASE WHEN {ON_TIME_SQL} THEN 1 ELSE 0 END AS on_time_flag,
         CASE WHEN r.review_score >= 4 THEN 1 ELSE 0 END AS satisfied_flag,
         CASE WHEN {ON_TIME_SQL} AND r.review_score >= 4 THEN 1 ELSE 0 END AS perfect_order_flag
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
)"""

# The default calendar: 1,200 days from 2016-01-01.
CALENDAR_CTE_SQL = """
calendar AS (
  SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%a') AS day_of_week
  FROM (SELECT CAST(DATE '2016-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(0, 1200) t(i))
)"""

BUILD_DIM_CUSTOMER_SQL = "SELECT DISTINCT customer_id, customer_city, customer_state FROM shop_customers"
BUILD_DIM_SELLER_SQL = "SELECT DISTINCT seller_id, seller_city, seller_state FROM shop_sellers"
BUILD_DIM_PRODUCT_SQL = "SELECT DISTINCT product_id, product_category_name FROM shop_products"

DIM_DATE_COVERAGE_SQL = """
SELECT DATE '2016-01-01' AS min_date, DATE '2016-01-01' + 1199 AS max_date, CAST(1200 AS BIGINT) AS row_count,
       (SELECT count(DISTINCT order_id) FROM shop_orders
        WHERE CAST(order_purchase_timestamp AS DATE) NOT BETWEEN DATE '2016-01-01' AND DATE '2016-01-01' + 1199)
       AS orders_outside
"""

BUILD_FACT_ORDERS_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT order_id, customer_id, product_id, seller_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, price, freight_value, review_score, on_time_flag,
       satisfied_flag, perfect_order_flag
FROM fact"""

BUILD_FACT_ORDERS_DATED_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT order_id, customer_id, product_id, seller_id,
       CAST(order_purchase_timestamp AS DATE) AS order_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
       price, freight_value, review_score, on_time_flag, satisfied_flag, perfect_order_flag
FROM fact"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {FACT_CTE_SQL}, {CALENDAR_CTE_SQL}
SELECT 'dim_customer' AS tbl, count(*) AS row_count FROM ({BUILD_DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_seller', count(*) FROM ({BUILD_DIM_SELLER_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({BUILD_DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'fact_orders', count(*) FROM fact"""


def _store_dimension(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    raw = raw_tables(spark, root)
    warehouse = Warehouse(spark, work_dir(spark, f"build_{name}"))
    return warehouse.save(build(raw), ANALYTICS, name, mode="errorifexists")


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Store the customer dimension (distinct id, city, state); fails if it exists."""
    return _store_dimension(spark, root, "dim_customer", lambda raw: star.dim_customer(raw.customers))


def build_dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Store the seller dimension (distinct id, city, state); fails if it exists."""
    return _store_dimension(spark, root, "dim_seller", lambda raw: star.dim_seller(raw.sellers))


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Store the product dimension (distinct id, category); fails if it exists."""
    return _store_dimension(spark, root, "dim_product", lambda raw: star.dim_product(raw.products))


def dim_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The calendar's first day, last day and size, and how many orders were bought on a
    day outside it: trends leave those out."""
    days = star.dim_date(spark)
    # The calendar has as many rows as its ``days`` parameter says.
    outside = (raw_tables(spark, root).orders
               .select("order_id", F.to_date("order_purchase_timestamp").alias("date_key"))
               .join(F.broadcast(days.select("date_key")), "date_key", "left_anti"))
    return days.agg(F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"),
                    F.count("*").alias("row_count")).withColumn(
        "orders_outside", outside.agg(F.count_distinct("order_id")).scalar())


def _store_fact(spark: SparkSession, root: str, layout: str, job: str) -> DataFrame:
    raw = raw_tables(spark, root)
    warehouse = Warehouse(spark, work_dir(spark, job))
    fact = star.fact_orders(raw.orders, raw.order_items, raw.order_reviews, layout=layout, spread=True)
    return warehouse.save(fact, ANALYTICS, "fact_orders", mode="overwrite")


def build_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store the order-line fact (status layout), replacing any previous one."""
    return _store_fact(spark, root, "status", "build_fact_orders")


def build_fact_orders_dated(spark: SparkSession, root: str) -> DataFrame:
    """Store the order-line fact in the date layout used by the refresh."""
    return _store_fact(spark, root, "dates", "build_fact_orders_dated")


def materialize_star(spark: SparkSession, root: str, warehouse: Warehouse,
                     calendar_start: str = star.DEFAULT_CALENDAR_START,
                     calendar_days: int = star.DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """Build the analytics layer into ``warehouse`` and audit it with row counts.

    Every run replaces all five tables, so ids that are new in the raw tables reach
    the reports. Raw tables stay in their own namespace (``root``).
    """
    raw = raw_tables(spark, root)
    dims = {
        "dim_customer": star.dim_customer(raw.customers),
        "dim_seller": star.dim_seller(raw.sellers),
        "dim_product": star.dim_product(raw.products),
        "dim_date": star.dim_date(spark, calendar_start, calendar_days),
    }
    stored = {name: warehouse.save(df, ANALYTICS, name, mode="overwrite") for name, df in dims.items()}
    stored["fact_orders"] = warehouse.save(
        star.fact_orders(raw.orders, raw.order_items, raw.order_reviews, spread=True), ANALYTICS,
        "fact_orders", mode="overwrite")
    return audit.row_counts(stored)


def rerun_star(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Build the analytics layer again over grown raw tables; per stored table, its rows
    before (first_row_count) and after (row_count)."""
    before = [F.lit(value) for name in STAR_TABLES
              for value in (name, warehouse.table(ANALYTICS, name).count())]
    return materialize_star(spark, root, warehouse).select(
        "tbl", F.create_map(*before)[F.col("tbl")].cast("long").alias("first_row_count"), "row_count")


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the whole analytics layer, then count its tables."""
    warehouse = Warehouse(spark, work_dir(spark, "build_star_schema"))
    return materialize_star(spark, root, warehouse)


BUILD_CLEAN_ORDER_LINES_SQL = r"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
         lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS order_status,
         order_delivered_customer_date <= order_estimated_delivery_date AS in_time
  FROM shop_orders),
p AS (
  SELECT product_id, min(regexp_replace(lower(regexp_replace(product_category_name, '^\s+|\s+$', '', 'g')),
                                        '[\s_]+', '_', 'g')) AS product_category_name
  FROM shop_products GROUP BY 1),
flagged AS (
  SELECT i.*, o.customer_id, o.order_date, o.order_status,
         (SELECT max(review_score) FROM order_reviews r WHERE r.order_id = o.order_id) AS review_score,
         CASE WHEN o.order_status = 'delivered' AND o.in_time THEN 1 ELSE 0 END AS on_time_flag
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id))
SELECT f.*, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS satisfied_flag,
       CASE WHEN review_score >= 4 THEN on_time_flag ELSE 0 END AS perfect_order_flag,
       (SELECT min(customer_state) FROM shop_customers c WHERE c.customer_id = f.customer_id) AS customer_state,
       (SELECT min(seller_state) FROM shop_sellers s WHERE s.seller_id = f.seller_id) AS seller_state,
       p.product_category_name
FROM flagged f LEFT JOIN p USING (product_id)"""


def build_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store the flat report table with one row per order line, replacing any previous one."""
    raw = raw_tables(spark, root)
    lines = star.clean_order_lines(raw.orders, raw.order_items, raw.order_reviews, raw.customers, raw.sellers,
                                   raw.products)
    warehouse = Warehouse(spark, work_dir(spark, "build_clean_order_lines"))
    return warehouse.save(lines, ANALYTICS, "clean_order_lines", mode="overwrite")
