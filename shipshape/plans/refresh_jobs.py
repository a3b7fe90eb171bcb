"""Change-feed jobs: merge, capture, incremental fact refresh, live headline,
redelivery removal, late-arrival report and per-day streaming counts, each a
job of ``(spark, root)``. Streaming jobs keep their checkpoints and outputs in
a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import changes as chg
from shipshape.operators import kpi, star
from shipshape.plans.kpi_jobs import (DIM_PRODUCT_CTE_SQL, DIM_SELLER_CTE_SQL, KPI_TREND_MONTHLY_SQL,
                                      SELLER_GROUPS_CTE_SQL, kpi_trend_monthly)
from shipshape.plans.star_jobs import CALENDAR_CTE_SQL, pct_sql
from shipshape.session import work_dir
from shipshape.schemas import ORDER_ITEMS, ORDER_REVIEWS
from shipshape.sources import versions
from shipshape.sources.raw import raw_tables, table_path
from shipshape.streaming import feed
from shipshape.streaming.refresh import FactRefresh, OrderState

ORDER_COLS_SQL = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
                  "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date")

CURRENT_ORDERS_CTE_SQL = f"""
ch AS (SELECT DISTINCT * FROM order_changes),
latest AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1),
snap AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
current_orders AS (
  SELECT {ORDER_COLS_SQL} FROM latest WHERE change_type <> 'DELETE'
  UNION ALL
  SELECT {ORDER_COLS_SQL} FROM snap s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = s.order_id)
)"""

ORDERS_CURRENT_STATE_SQL = f"WITH {CURRENT_ORDERS_CTE_SQL}\nSELECT * FROM current_orders"


def orders_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order change feed into the snapshot (streamed, checkpointed)
    and write the merged orders table."""
    raw = raw_tables(spark, root)
    work = work_dir(spark, "orders_current_state")
    state = OrderState(spark, work)
    state.initialize(raw.orders)
    state.run(table_path(root, "order_changes"))
    return state.publish(f"{work}/orders")


ORDERS_SNAPSHOT_DIFF_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
old AS (SELECT * FROM snap),
new AS (SELECT * FROM current_orders)
SELECT coalesce(n.order_id, o.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'INSERT' WHEN n.order_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS change_type,
       {", ".join(f"CASE WHEN n.order_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}"
                  for c in chg.ORDER_COLUMNS[1:])}
FROM old o FULL OUTER JOIN new n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL OR
      {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in chg.ORDER_COLUMNS[1:])}"""


def orders_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Insert/update/delete rows between the order snapshot and the merged
    orders, appended to a change folder a stream can consume."""
    raw = raw_tables(spark, root)
    old = raw.orders.dropDuplicates(["order_id"])
    new = chg.current_state(raw.orders, raw.order_changes)
    folder = f"{work_dir(spark, 'orders_snapshot_diff')}/changes"
    chg.snapshot_diff(old, new).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _fact_dated_sql(orders_source: str, items: str = "order_items", reviews: str = "order_reviews") -> str:
    on_time = ("o.order_status = 'delivered' AND "
               "o.order_delivered_customer_date <= o.order_estimated_delivery_date")
    return f"""
  SELECT o.order_id, o.customer_id, i.product_id, i.seller_id,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
         CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
         i.price, i.freight_value, r.review_score,
         CASE WHEN {on_time} THEN 1 ELSE 0 END AS on_time_flag,
         CASE WHEN r.review_score >= 4 THEN 1 ELSE 0 END AS satisfied_flag,
         CASE WHEN {on_time} AND r.review_score >= 4 THEN 1 ELSE 0 END AS perfect_order_flag
  FROM {orders_source} o
  JOIN {items} i ON o.order_id = i.order_id
  LEFT JOIN {reviews} r ON o.order_id = r.order_id"""


REFRESH_FACT_APPEND_SQL = f"""
WITH ch AS (SELECT DISTINCT * FROM order_changes)
{_fact_dated_sql('shop_orders')}
UNION ALL
{_fact_dated_sql('ch')}"""


def _refresh(spark: SparkSession, root: str, mode: str, job: str) -> FactRefresh:
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, work_dir(spark, job), mode)
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(table_path(root, "order_changes"),
                lambda: raw_tables(spark, root).order_items,
                lambda: raw_tables(spark, root).order_reviews)
    return refresh


def refresh_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """Incremental refresh that appends every streamed change as order rows."""
    return _refresh(spark, root, "append", "refresh_fact_append").current_fact()


REFRESH_FACT_CHANGES_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}
{_fact_dated_sql('current_orders')}"""


def refresh_fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change-aware streaming refresh: the fact equals a rebuild over the
    current orders after every batch."""
    return _refresh(spark, root, "changes", "refresh_fact_changes").current_fact()


LIVE_KPI_HEADLINE_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}, fact AS ({_fact_dated_sql('current_orders')})
SELECT {pct_sql('sum(on_time_flag)', 'count(*)')} AS on_time_delivery_pct,
       {pct_sql('sum(satisfied_flag)', 'count(*)')} AS satisfaction_pct,
       {pct_sql('sum(perfect_order_flag)', 'count(*)')} AS perfect_order_pct
FROM fact"""


def live_kpi_headline(spark: SparkSession, root: str) -> DataFrame:
    """Headline percentages kept current per batch while changes stream in."""
    return _refresh(spark, root, "changes", "live_kpi_headline").headline()


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """The latest ten refresh runs, newest first: a run that consumed the feed
    and a second, scheduled run that found nothing new and skipped."""
    refresh = _refresh(spark, root, "append", "refresh_history")
    refresh.run(table_path(root, "order_changes"),
                lambda: raw_tables(spark, root).order_items,
                lambda: raw_tables(spark, root).order_reviews)
    return refresh.runs(10)


CHANGE_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM order_changes"


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The change feed read as a stream with redelivered rows dropped."""
    work = work_dir(spark, "change_feed_dedup")
    return feed.dedup_changes(spark, table_path(root, "order_changes"), f"{work}/changes",
                              f"{work}/checkpoint")


PREV_MAX_CTE_SQL = """
ch AS (SELECT DISTINCT * FROM order_changes),
marked AS (
  SELECT *, max(changed_at) OVER (ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prev_max
  FROM ch
)"""

LATE_CHANGE_REPORT_SQL = f"""
WITH {PREV_MAX_CTE_SQL}
SELECT change_seq, order_id, changed_at,
       CAST((epoch_ms(prev_max) - epoch_ms(changed_at)) // 1000 AS BIGINT) AS lateness_seconds
FROM marked WHERE changed_at < prev_max"""


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Change rows committed earlier than a change received before them."""
    return chg.late_changes(raw_tables(spark, root).order_changes)


CHANGE_COUNTS_DAILY_STREAM_SQL = f"""
WITH {PREV_MAX_CTE_SQL}
SELECT CAST(changed_at AS DATE) AS change_day, change_type, count(*) AS n_changes
FROM marked WHERE prev_max IS NULL OR changed_at >= prev_max - INTERVAL 72 HOURS
GROUP BY 1, 2"""


def change_counts_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming change counts per commit day and type, rows up to 72 hours late accepted."""
    work = work_dir(spark, "change_counts_daily_stream")
    return feed.daily_change_counts(spark, table_path(root, "order_changes"), work)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The merged orders as a batch computation (no state kept)."""
    raw = raw_tables(spark, root)
    return chg.current_state(raw.orders, raw.order_changes).select(*chg.ORDER_COLUMNS)


ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, order_status,
       count(*) AS n_orders
FROM current_orders GROUP BY 1, 2"""


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Current orders (snapshot merged with the change feed) per purchase
    month and status."""
    return chg.status_funnel(current_orders(spark, root))


BUILD_ORDER_HISTORY_SQL = f"""
WITH ch AS (SELECT DISTINCT * FROM order_changes),
steps AS (
  SELECT NULL AS from_seq, 'SNAPSHOT' AS change_type, s.* FROM (SELECT DISTINCT {ORDER_COLS_SQL} FROM shop_orders) s
  UNION ALL SELECT change_seq, change_type, {ORDER_COLS_SQL} FROM ch),
ended AS (
  SELECT *, lead(from_seq) OVER (PARTITION BY order_id ORDER BY from_seq NULLS FIRST) AS to_seq FROM steps)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY from_seq NULLS FIRST) AS INTEGER) AS version_no,
       from_seq, to_seq, {ORDER_COLS_SQL.removeprefix("order_id, ")}
FROM ended WHERE change_type <> 'DELETE'"""


def build_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each order, so that orders can be read as of any change."""
    raw = raw_tables(spark, root)
    folder = f"{work_dir(spark, 'build_order_history')}/order_history"
    chg.order_history(raw.orders, raw.order_changes).write.parquet(folder)
    return spark.read.parquet(folder)


def _all_items(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return raw.order_items.unionByName(chg.late_arrivals(raw.late_order_items, ORDER_ITEMS.fieldNames()))


def _all_reviews(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return raw.order_reviews.unionByName(chg.late_arrivals(raw.late_order_reviews, ORDER_REVIEWS.fieldNames()))


ALL_LINES_CTE_SQL = f"""
all_items AS (
  SELECT * FROM order_items
  UNION ALL SELECT {", ".join(ORDER_ITEMS.fieldNames())} FROM (SELECT DISTINCT * FROM late_order_items)),
all_reviews AS (
  SELECT * FROM order_reviews
  UNION ALL SELECT {", ".join(ORDER_REVIEWS.fieldNames())} FROM (SELECT DISTINCT * FROM late_order_reviews))"""

REFRESH_FACT_LATE_LINES_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}, {ALL_LINES_CTE_SQL}
{_fact_dated_sql('current_orders', 'all_items', 'all_reviews')}"""


def refresh_fact_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Change-aware refresh that also rebuilds orders whose lines or reviews load after
    them: the late rows are streamed beside the change feed, and touch their order."""
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, work_dir(spark, "refresh_fact_late_lines"))
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(table_path(root, "order_changes"), lambda: _all_items(spark, root), lambda: _all_reviews(spark, root),
                touch_paths=[table_path(root, "late_order_items"), table_path(root, "late_order_reviews")])
    return refresh.current_fact()


def complete_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact over current orders with all lines and reviews, late ones too (no state kept)."""
    return star.fact_orders(current_orders(spark, root), _all_items(spark, root), _all_reviews(spark, root),
                            layout="dates")


REPAIR_APPENDED_FACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}, {ALL_LINES_CTE_SQL},
stored AS ({_fact_dated_sql('shop_orders')} UNION ALL {_fact_dated_sql('ch')}),
expected AS ({_fact_dated_sql('current_orders', 'all_items', 'all_reviews')}),
surplus AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM expected) GROUP BY 1),
missing AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM stored) GROUP BY 1)
SELECT order_id, (SELECT count(*) FROM stored s WHERE s.order_id = d.order_id) AS stored_rows,
       (SELECT count(*) FROM expected e WHERE e.order_id = d.order_id) AS expected_rows,
       coalesce(surplus.n, 0) AS surplus_rows, coalesce(missing.n, 0) AS missing_rows
FROM (SELECT order_id FROM surplus UNION SELECT order_id FROM missing) d
LEFT JOIN surplus USING (order_id) LEFT JOIN missing USING (order_id)"""


def repair_appended_fact(spark: SparkSession, root: str) -> DataFrame:
    """Find and repair the orders whose rows in the append-only fact are outdated, doubled
    or missing; one row per repaired order."""
    appended = _refresh(spark, root, "append", "repair_appended_fact")
    return appended.repair(complete_fact(spark, root))


KPI_MONTHLY_RESTATEMENT_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}, {ALL_LINES_CTE_SQL}, {CALENDAR_CTE_SQL},
final AS ({_fact_dated_sql('current_orders', 'all_items', 'all_reviews')}),
restated AS (
  SELECT c.year, c.month, count(*) AS total_orders,
         {pct_sql('sum(f.perfect_order_flag)', 'count(*)')} AS perfect_order_pct
  FROM final f JOIN calendar c ON f.order_date = c.date_key GROUP BY 1, 2),
published AS ({KPI_TREND_MONTHLY_SQL})
SELECT year, month, coalesce(p.total_orders, 0) AS published_total_orders,
       coalesce(r.total_orders, 0) AS restated_total_orders,
       p.perfect_order_pct AS published_perfect_order_pct, r.perfect_order_pct AS restated_perfect_order_pct,
       round(r.perfect_order_pct - p.perfect_order_pct, 2) AS change_pct_points
FROM published p FULL JOIN restated r USING (year, month)"""


def kpi_monthly_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's published perfect-order percentage moves once later order
    changes, lines and reviews are in."""
    restated = complete_fact(spark, root).withColumnRenamed("order_date", "order_purchase_timestamp")
    return kpi.monthly_restatement(kpi_trend_monthly(spark, root),
                                   kpi.trend_monthly(restated, star.dim_date(spark)))


PUBLISH_DASHBOARD_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}, {ALL_LINES_CTE_SQL}, {CALENDAR_CTE_SQL}, {DIM_SELLER_CTE_SQL}, {DIM_PRODUCT_CTE_SQL},
fact AS ({_fact_dated_sql('current_orders', 'all_items', 'all_reviews')}), {SELLER_GROUPS_CTE_SQL}
SELECT 'card' AS visual, item, NULL AS item_state, total_orders, pct FROM (
  SELECT count(*) AS total_orders, {pct_sql('sum(on_time_flag)', 'count(*)')} AS on_time_delivery_pct,
         {pct_sql('sum(satisfied_flag)', 'count(*)')} AS satisfaction_pct,
         {pct_sql('sum(perfect_order_flag)', 'count(*)')} AS perfect_order_pct FROM fact)
UNPIVOT INCLUDE NULLS (pct FOR item IN (on_time_delivery_pct, satisfaction_pct, perfect_order_pct))
UNION ALL SELECT 'seller_state', seller_state, NULL, count(*), {pct_sql('sum(perfect_order_flag)', 'count(*)')}
FROM fact JOIN dim_seller USING (seller_id) GROUP BY seller_state
UNION ALL SELECT 'category', product_category_name, NULL, count(*), {pct_sql('sum(on_time_flag)', 'count(*)')}
FROM fact JOIN dim_product USING (product_id) GROUP BY product_category_name
UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), NULL, count(*), {pct_sql('sum(perfect_order_flag)', 'count(*)')}
FROM fact JOIN calendar ON order_date = date_key GROUP BY 2
UNION ALL SELECT 'worst_seller', * FROM (
  SELECT * FROM seller_groups
  ORDER BY perfect_order_pct, total_orders DESC, seller_id, seller_state NULLS FIRST LIMIT 20)"""


def publish_figures(spark: SparkSession, figures: DataFrame, folder: str) -> DataFrame:
    """Replace the figures in ``folder``: readers see all old or all new ones, also after a
    stop midway."""
    old, new = versions.current_version(spark, folder), versions.new_version(folder)
    figures.write.parquet(new)
    versions.publish_version(spark, folder, new)
    versions.drop_made(spark, old)
    return spark.read.parquet(new)


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish the figures of all dashboard visuals together, from one current fact."""
    raw, folder = raw_tables(spark, root), work_dir(spark, "publish_dashboard")
    # Stored once: every visual reads it.
    complete_fact(spark, root).withColumnRenamed("order_date", "order_purchase_timestamp").write.parquet(f"{folder}/fact")
    figures = kpi.dashboard(spark.read.parquet(f"{folder}/fact"), star.dim_seller(raw.sellers),
                            star.dim_product(raw.products), star.dim_date(spark))
    return publish_figures(spark, figures, f"{folder}/dashboard")
