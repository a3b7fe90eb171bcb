"""Audit jobs over the raw layer and the fact: counts, previews, profiles,
integrity and flag-law checks, each a job of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import audit, star
from shipshape.plans.kpi_jobs import fact_of
from shipshape.plans.star_jobs import FACT_CTE_SQL
from shipshape.schemas import RAW_SCHEMAS
from shipshape.sources.raw import raw_tables

# Raw table label -> given table name, in audit order.
RAW_LABELS = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "order_reviews": "order_reviews",
}


def _raw_by_label(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = raw_tables(spark, root)
    return {label: getattr(raw, label) for label in RAW_LABELS}


def _raw_by_given_name(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {RAW_LABELS[label]: df for label, df in _raw_by_label(spark, root).items()}


RAW_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{label}' AS tbl, count(*) AS row_count FROM {name}" for label, name in RAW_LABELS.items())


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row count per raw table, in a single result."""
    return audit.row_counts(_raw_by_label(spark, root))


def raw_orders_preview(spark: SparkSession, root: str) -> DataFrame:
    """Any 20 raw order rows, all columns."""
    return audit.preview(raw_tables(spark, root).orders)


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """Any 20 fact rows: id, delivery timestamp, status, score, price, freight."""
    return audit.preview(fact_of(spark, root), ["order_id", "order_delivered_customer_date", "order_status",
                                                "review_score", "price", "freight_value"])


def _null_profile_sql() -> str:
    parts = []
    for label, name in RAW_LABELS.items():
        for col in RAW_SCHEMAS[label].fieldNames():
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({col}) AS null_count FROM {name}")
    return "\nUNION ALL ".join(parts)


RAW_NULL_PROFILE_SQL = _null_profile_sql()


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of the six raw tables."""
    return audit.null_profile(_raw_by_given_name(spark, root))


def _duplicate_profile_sql() -> str:
    parts = []
    for label, name in RAW_LABELS.items():
        key = RAW_SCHEMAS[label].fieldNames()[0]
        parts.append(f"""
SELECT '{name}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(DISTINCT {key}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name})
                              WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2)) AS conflicting_ids
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL)""")
    return "\nUNION ALL ".join(parts)


RAW_DUPLICATE_PROFILE_SQL = _duplicate_profile_sql()


def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and conflicting ids per raw table."""
    return audit.duplicate_profile(_raw_by_given_name(spark, root))


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'orphan_items' AS check_name, count(*) AS n_rows FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'orders_without_items', count(DISTINCT o.order_id) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'unknown_product', count(*) FROM order_items i
  WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'unknown_seller', count(*) FROM order_items i
  WHERE i.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'unknown_customer', count(*) FROM shop_orders o
  WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'orphan_reviews', count(*) FROM order_reviews r
  WHERE r.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)"""


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of broken references between the raw tables."""
    raw = raw_tables(spark, root)
    return audit.integrity_report(raw.orders, raw.order_items, raw.order_reviews, raw.customers,
                                  raw.sellers, raw.products)


DIMENSION_ID_CONFLICTS_SQL = """
SELECT 'customer' AS dimension, customer_id AS id, count(*) AS n_variants
FROM (SELECT DISTINCT customer_id, customer_city, customer_state FROM shop_customers)
GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'seller', seller_id, count(*)
FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM shop_sellers)
GROUP BY seller_id HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_id, count(*)
FROM (SELECT DISTINCT product_id, product_category_name FROM shop_products)
GROUP BY product_id HAVING count(*) >= 2"""


def dimension_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids with more than one attribute combination."""
    raw = raw_tables(spark, root)
    return audit.dimension_id_conflicts({
        "customer": (star.dim_customer(raw.customers), "customer_id"),
        "seller": (star.dim_seller(raw.sellers), "seller_id"),
        "product": (star.dim_product(raw.products), "product_id"),
    })


ORDER_STATUS_PROFILE_SQL = """
SELECT order_status, count(*) AS n_rows,
       order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                        'created', 'approved') AS canonical
FROM shop_orders GROUP BY order_status"""


def order_status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw status values with counts and whether each is canonical."""
    return audit.status_profile(raw_tables(spark, root).orders)


ORDER_TIMELINE_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
f AS (
  SELECT order_id,
    coalesce(order_approved_at < order_purchase_timestamp, false) AS approved_before_purchase,
    coalesce(order_delivered_carrier_date < order_approved_at, false) AS carrier_before_approved,
    coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivered_before_carrier,
    coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS delivered_before_purchase,
    coalesce(order_delivered_carrier_date < order_purchase_timestamp, false) AS carrier_before_purchase,
    coalesce(order_delivered_customer_date < order_approved_at, false) AS delivered_before_approved
  FROM d
)
SELECT order_id, approved_before_purchase, carrier_before_approved, delivered_before_carrier,
       delivered_before_purchase
FROM f
WHERE approved_before_purchase OR carrier_before_approved OR delivered_before_carrier
   OR delivered_before_purchase OR carrier_before_purchase OR delivered_before_approved"""


def order_timeline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order rows whose milestone timestamps run backwards."""
    return audit.timeline_anomalies(raw_tables(spark, root).orders)


REVIEW_SCORE_DOMAIN_CHECK_SQL = """
SELECT review_score, count(*) AS n_rows, coalesce(review_score BETWEEN 1 AND 5, false) AS in_domain
FROM order_reviews GROUP BY review_score"""


def review_score_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Review counts per score value, flagging values outside 1..5."""
    return audit.score_domain_check(raw_tables(spark, root).order_reviews)


FANOUT_CTE_SQL = """
fanout AS (
  SELECT o.order_id, o.n AS order_rows, i.n AS item_rows, coalesce(r.n, 0) AS review_rows,
         o.n * i.n * greatest(1, coalesce(r.n, 0)) AS fact_rows
  FROM (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id) o
  JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) i ON o.order_id = i.order_id
  LEFT JOIN (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY order_id) r ON o.order_id = r.order_id
)"""

FACT_FANOUT_AUDIT_SQL = f"""
WITH {FANOUT_CTE_SQL}
SELECT order_id, order_rows, item_rows, review_rows, fact_rows FROM fanout WHERE fact_rows > item_rows"""


def fact_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose fact rows exceed their lines, with the counts that explain it."""
    raw = raw_tables(spark, root)
    return audit.fanout_audit(raw.orders, raw.order_items, raw.order_reviews)


FACT_FLAG_INVARIANTS_SQL = f"""
WITH {FACT_CTE_SQL}, {FANOUT_CTE_SQL}
SELECT (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT CAST(coalesce(sum(fact_rows), 0) AS BIGINT) FROM fanout) AS expected_rows,
       (SELECT count(*) FROM fact WHERE on_time_flag IS NULL OR satisfied_flag IS NULL
          OR perfect_order_flag IS NULL OR on_time_flag NOT IN (0, 1) OR satisfied_flag NOT IN (0, 1)
          OR perfect_order_flag NOT IN (0, 1)
          OR perfect_order_flag <> on_time_flag * satisfied_flag) AS violations"""


def fact_flag_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Fact size against its inputs and rows breaking the flag laws."""
    raw = raw_tables(spark, root)
    return audit.flag_invariants(fact_of(spark, root), raw.orders, raw.order_items, raw.order_reviews)


ORDER_VALUE_SUMMARY_SQL = """
SELECT order_id, count(*) AS n_lines, coalesce(sum(price), 0.0) AS goods_value,
       coalesce(sum(freight_value), 0.0) AS freight_value,
       coalesce(sum(price), 0.0) + coalesce(sum(freight_value), 0.0) AS order_total
FROM order_items GROUP BY order_id"""


def order_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order: lines, goods value, freight and total."""
    return audit.order_value_summary(raw_tables(spark, root).order_items)
