"""Delivery, buyer, review-text and approximate reports, each a job of
``(spark, root)`` over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import customers as buyers
from shipshape.operators import delivery, reviews, sketches
from shipshape.plans.star_jobs import pct_sql
from shipshape.sources.raw import raw_tables


def secs_sql(start: str, end: str) -> str:
    """``end - start`` in whole seconds, for DuckDB."""
    return f"((epoch_ms({end}) - epoch_ms({start})) // 1000)"


DELIVERED_CTE_SQL = f"""
delivered AS (
  SELECT *, CAST(floor({secs_sql('order_estimated_delivery_date', 'order_delivered_customer_date')}
                       / 86400.0) AS INTEGER) AS delay_days
  FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
)"""

DELIVERY_DELAY_HISTOGRAM_SQL = f"""
WITH {DELIVERED_CTE_SQL}
SELECT delay_days, count(*) AS n_orders FROM delivered GROUP BY delay_days"""


def delivery_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per whole day early or late against the estimate."""
    return delivery.delay_histogram(raw_tables(spark, root).orders)


SATISFACTION_BY_DELAY_SQL = f"""
WITH {DELIVERED_CTE_SQL},
pairs AS (
  SELECT CASE WHEN d.delay_days <= -8 THEN 'very_early' WHEN d.delay_days <= -1 THEN 'early'
              WHEN d.delay_days = 0 THEN 'on_deadline_day' WHEN d.delay_days <= 7 THEN 'late'
              ELSE 'very_late' END AS delay_bucket, r.review_score
  FROM delivered d JOIN order_reviews r ON d.order_id = r.order_id
  WHERE r.review_score IS NOT NULL
)
SELECT delay_bucket, count(*) AS n_reviews, avg(review_score) AS avg_score,
       {pct_sql('sum(CASE WHEN review_score >= 4 THEN 1 ELSE 0 END)', 'count(*)')} AS satisfaction_pct
FROM pairs GROUP BY delay_bucket"""


def satisfaction_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Review scores and satisfaction by how early or late the order arrived."""
    raw = raw_tables(spark, root)
    return delivery.satisfaction_by_delay(raw.orders, raw.order_reviews)


LATE_ORDERS_WORKLIST_SQL = f"""
WITH {DELIVERED_CTE_SQL}
SELECT order_id, customer_id, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(floor({secs_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} / 3600.0)
            AS BIGINT) AS hours_late
FROM delivered WHERE order_delivered_customer_date > order_estimated_delivery_date
ORDER BY hours_late DESC, order_id"""


def late_orders_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders that arrived after their estimate, with hours late."""
    return delivery.late_orders_worklist(raw_tables(spark, root).orders)


OVERDUE_OPEN_ORDERS_SQL = f"""
SELECT order_id, order_status, order_estimated_delivery_date,
       CAST(floor({secs_sql('order_estimated_delivery_date', "TIMESTAMP '2018-09-01 00:00:00'")} / 86400.0)
            AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_delivered_customer_date IS NULL
  AND NOT coalesce(order_status IN ('canceled', 'unavailable'), false)
  AND order_estimated_delivery_date < TIMESTAMP '2018-09-01 00:00:00'"""


def overdue_open_orders(spark: SparkSession, root: str, as_of: str = "2018-09-01 00:00:00") -> DataFrame:
    """Open orders whose estimated date has passed at ``as_of``."""
    return delivery.overdue_open_orders(raw_tables(spark, root).orders, as_of)


DELIVERED_STATE_CTE_SQL = f"""
pairs AS (
  SELECT o.*, c.customer_state,
         {secs_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS secs
  FROM (SELECT DISTINCT * FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL
)"""

DELIVERY_TIME_BY_CUSTOMER_STATE_SQL = f"""
WITH {DELIVERED_STATE_CTE_SQL}
SELECT customer_state, count(*) AS n_orders, sum(secs) / count(secs) / 86400.0 AS avg_delivery_days,
       max(secs / 86400.0) AS max_delivery_days,
       {pct_sql('count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)',
                'count(*)')} AS late_pct
FROM pairs GROUP BY customer_state"""


def delivery_time_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Average and longest delivery time and late share per customer state."""
    raw = raw_tables(spark, root)
    return delivery.delivery_time_by_state(raw.orders, raw.customers)


def approx_delivery_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per customer state."""
    raw = raw_tables(spark, root)
    return delivery.delivery_hours_quantiles(raw.orders, raw.customers)


REVIEW_RESPONSE_DAYS_SQL = """
SELECT CAST(date_diff('day', CAST(o.order_delivered_customer_date AS DATE),
                      CAST(r.review_creation_date AS DATE)) AS INTEGER) AS response_days,
       count(*) AS n_reviews
FROM order_reviews r
JOIN (SELECT DISTINCT * FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL) o
  ON r.order_id = o.order_id
GROUP BY 1"""


def review_response_days(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per number of days between delivery and review."""
    raw = raw_tables(spark, root)
    return delivery.review_response_days(raw.orders, raw.order_reviews)


SELLER_SHIPPING_LIMIT_BREACHES_SQL = f"""
SELECT i.seller_id, count(*) AS checked_lines,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS breached_lines,
       {pct_sql('count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)', 'count(*)')}
         AS breach_pct
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY i.seller_id"""


def seller_shipping_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, lines handed to the carrier after their shipping limit."""
    raw = raw_tables(spark, root)
    return delivery.shipping_limit_breaches(raw.orders, raw.order_items)


BUYER_ORDERS_CTE_SQL = """
bo AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, c.customer_state, o.order_id, o.order_purchase_timestamp
  FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shop_customers) c
    ON o.customer_id = c.customer_id
)"""

CUSTOMER_REPEAT_RATE_SQL = f"""
WITH {BUYER_ORDERS_CTE_SQL},
per_buyer AS (SELECT buyer, count(DISTINCT order_id) AS n FROM bo GROUP BY buyer),
states AS (SELECT DISTINCT buyer, customer_state FROM bo)
SELECT s.customer_state, count(*) AS buyers, count(*) FILTER (WHERE p.n >= 2) AS repeat_buyers,
       {pct_sql('count(*) FILTER (WHERE p.n >= 2)', 'count(*)')} AS repeat_pct
FROM states s JOIN per_buyer p ON s.buyer = p.buyer
GROUP BY s.customer_state"""


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers with more than one order, per customer state."""
    raw = raw_tables(spark, root)
    return buyers.repeat_rate(raw.orders, raw.customers)


BUYER_COHORT_RETENTION_SQL = f"""
WITH {BUYER_ORDERS_CTE_SQL},
first AS (SELECT buyer, min(order_purchase_timestamp) AS f FROM bo GROUP BY buyer)
SELECT CAST(date_trunc('month', f.f) AS DATE) AS cohort_month,
       CAST((year(b.order_purchase_timestamp) * 12 + month(b.order_purchase_timestamp))
            - (year(f.f) * 12 + month(f.f)) AS INTEGER) AS months_since,
       count(DISTINCT b.buyer) AS active_buyers
FROM bo b JOIN first f ON b.buyer = f.buyer
GROUP BY 1, 2"""


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers by first-purchase month and how many buy again in later months."""
    raw = raw_tables(spark, root)
    return buyers.cohort_retention(raw.orders, raw.customers)


REVIEW_MESSAGES_CLEAN_SQL = """
WITH c AS (
  SELECT review_id, order_id,
         trim(regexp_replace(nfc_normalize(review_comment_message), '\\s+', ' ', 'g')) AS m
  FROM order_reviews
)
SELECT review_id, order_id, CASE WHEN m <> '' AND upper(m) <> 'NULL' THEN m END AS clean_message FROM c"""


def review_messages_clean(spark: SparkSession, root: str) -> DataFrame:
    """Review messages normalised for search and text analysis."""
    return reviews.clean_messages(raw_tables(spark, root).order_reviews)


REVIEW_TERM_FREQUENCIES_SQL = """
WITH t AS (
  SELECT row_number() OVER () AS rid, review_score >= 4 AS satisfied,
         unnest(regexp_split_to_array(lower(nfc_normalize(review_comment_message)),
                                      '[^\\p{L}\\p{M}\\p{N}]+')) AS term
  FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
)
SELECT satisfied, term, count(*) AS n_occurrences, count(DISTINCT rid) AS n_reviews
FROM t WHERE term <> '' GROUP BY satisfied, term"""


def review_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Word counts in review messages per satisfaction class."""
    return reviews.term_frequencies(raw_tables(spark, root).order_reviews)


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH per_raw AS (
  SELECT product_category_name AS raw_name, count(DISTINCT product_id) AS n_products,
         regexp_replace(lower(regexp_replace(product_category_name, '^\\s+|\\s+$', '', 'g')),
                        '[\\s_]+', '_', 'g') AS normal_name
  FROM shop_products WHERE product_category_name IS NOT NULL GROUP BY product_category_name
)
SELECT normal_name, raw_name, n_products FROM per_raw
WHERE normal_name IN (SELECT normal_name FROM per_raw GROUP BY normal_name HAVING count(*) >= 2)"""


def category_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category spellings that normalise to the same name."""
    return reviews.category_spelling_variants(raw_tables(spark, root).products)


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customer and seller city spellings equal up to case, blanks and accents."""
    raw = raw_tables(spark, root)
    return reviews.city_spelling_variants(raw.customers, raw.sellers)


def approx_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per customer state from HyperLogLog sketches."""
    return sketches.approx_buyers_by_state(raw_tables(spark, root).customers)


def approx_heavy_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers carrying at least 1% of all order lines, with their share."""
    return sketches.heavy_sellers(raw_tables(spark, root).order_items)


DELIVERY_PROMISE_ACCURACY_SQL = f"""
WITH {DELIVERED_STATE_CTE_SQL}
SELECT customer_state, count(*) AS n_orders,
       sum({secs_sql('order_purchase_timestamp', 'order_estimated_delivery_date')}) / count(*) / 86400.0
         AS avg_promised_days,
       sum(secs) / count(secs) / 86400.0 AS avg_delivery_days,
       sum({secs_sql('order_delivered_customer_date', 'order_estimated_delivery_date')}) / count(*) / 86400.0
         AS avg_slack_days,
       {pct_sql('count(*) FILTER (WHERE order_delivered_customer_date < order_estimated_delivery_date)',
                'count(*)')} AS early_pct
FROM pairs WHERE order_estimated_delivery_date IS NOT NULL
GROUP BY customer_state"""


def delivery_promise_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Slack of the estimated delivery dates per customer state."""
    raw = raw_tables(spark, root)
    return delivery.promise_accuracy(raw.orders, raw.customers)


SELLER_ROUTE_LATENESS_SQL = f"""
WITH {DELIVERED_CTE_SQL},
states AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers)
SELECT i.seller_id, s.customer_state, count(*) AS n_lines,
       count(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) AS late_lines,
       {pct_sql('count(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date)',
                'count(*)')} AS late_pct
FROM order_items i
JOIN delivered d ON i.order_id = d.order_id
JOIN states s ON d.customer_id = s.customer_id
WHERE i.seller_id IS NOT NULL
GROUP BY i.seller_id, s.customer_state"""


def seller_route_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery share per seller and customer state."""
    raw = raw_tables(spark, root)
    return delivery.seller_route_lateness(raw.orders, raw.order_items, raw.customers)


RETURN_AFTER_FIRST_ORDER_SQL = f"""
WITH {BUYER_ORDERS_CTE_SQL},
bought AS (SELECT DISTINCT buyer, order_id, order_purchase_timestamp AS bought_at FROM bo),
first AS (SELECT * FROM bought QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY bought_at, order_id) = 1),
outcome AS (
  SELECT f.buyer,
         NOT EXISTS (FROM shop_orders o WHERE o.order_id = f.order_id AND coalesce(
           o.order_status <> 'delivered' OR o.order_delivered_customer_date > o.order_estimated_delivery_date,
           true)) AS first_on_time,
         EXISTS (FROM order_reviews r WHERE r.order_id = f.order_id AND r.review_score >= 4) AS first_satisfied,
         EXISTS (FROM bought b WHERE b.buyer = f.buyer AND b.order_id <> f.order_id
                 AND b.bought_at <= f.bought_at + INTERVAL 4320 HOURS) AS returned
  FROM first f
  WHERE f.bought_at + INTERVAL 4320 HOURS <= (SELECT max(order_purchase_timestamp) FROM shop_orders))
SELECT first_on_time, first_satisfied, count(*) AS buyers, count(*) FILTER (WHERE returned) AS returned_buyers,
       {pct_sql('count(*) FILTER (WHERE returned)', 'count(*)')} AS return_pct
FROM outcome GROUP BY 1, 2"""


def return_after_first_order(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Share of buyers who come back within ``days`` days, by how their first order went."""
    raw = raw_tables(spark, root)
    return buyers.return_after_first_order(raw.orders, raw.order_reviews, raw.customers, days)
