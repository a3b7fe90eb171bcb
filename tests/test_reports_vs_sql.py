"""Every report with an equivalent SQL statement returns the same bag of rows as DuckDB,
on the regular tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from data_folder import data_dir
from oracle import assert_same_bag
from shipshape.plans import analytics_jobs as n
from shipshape.plans import audit_jobs as a
from shipshape.plans import kpi_jobs as k
from shipshape.plans import star_jobs as s

CASES = {
    "dim_customer": (s.build_dim_customer, s.BUILD_DIM_CUSTOMER_SQL),
    "dim_seller": (s.build_dim_seller, s.BUILD_DIM_SELLER_SQL),
    "dim_product": (s.build_dim_product, s.BUILD_DIM_PRODUCT_SQL),
    "fact_orders": (s.build_fact_orders, s.BUILD_FACT_ORDERS_SQL),
    "fact_orders_dated": (s.build_fact_orders_dated, s.BUILD_FACT_ORDERS_DATED_SQL),
    "star_schema": (s.build_star_schema, s.BUILD_STAR_SCHEMA_SQL),
    "headline": (k.kpi_headline, k.KPI_HEADLINE_SQL),
    "top_sellers": (k.kpi_top_sellers, k.KPI_TOP_SELLERS_SQL),
    "worst_sellers": (k.kpi_worst_sellers, k.KPI_WORST_SELLERS_SQL),
    "rank_in_state": (k.seller_rank_in_state, k.SELLER_RANK_IN_STATE_SQL),
    "by_category": (k.kpi_by_category, k.KPI_BY_CATEGORY_SQL),
    "by_seller_state": (k.kpi_by_seller_state, k.KPI_BY_SELLER_STATE_SQL),
    "by_customer_state": (k.kpi_by_customer_state, k.KPI_BY_CUSTOMER_STATE_SQL),
    "trend_monthly": (k.kpi_trend_monthly, k.KPI_TREND_MONTHLY_SQL),
    "monthly_change": (k.monthly_kpi_change, k.MONTHLY_KPI_CHANGE_SQL),
    "by_weekday": (k.kpi_by_weekday, k.KPI_BY_WEEKDAY_SQL),
    "trend_daily": (k.kpi_trend_daily, k.KPI_TREND_DAILY_SQL),
    "order_grain": (k.kpi_order_grain, k.KPI_ORDER_GRAIN_SQL),
    "rollup": (k.kpi_rollup_state_category, k.KPI_ROLLUP_STATE_CATEGORY_SQL),
    "routes": (k.route_state_matrix, k.ROUTE_STATE_MATRIX_SQL),
    "top_products": (k.top_products, k.TOP_PRODUCTS_SQL),
    "scorecard": (k.seller_scorecard, k.SELLER_SCORECARD_SQL),
    "rolling": (k.seller_rolling_on_time, k.SELLER_ROLLING_ON_TIME_SQL),
    "category_revenue": (k.category_revenue, k.CATEGORY_REVENUE_SQL),
    "raw_row_counts": (a.raw_row_counts, a.RAW_ROW_COUNTS_SQL),
    "null_profile": (a.raw_null_profile, a.RAW_NULL_PROFILE_SQL),
    "duplicate_profile": (a.raw_duplicate_profile, a.RAW_DUPLICATE_PROFILE_SQL),
    "integrity": (a.referential_integrity_report, a.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "dimension_conflicts": (a.dimension_id_conflicts, a.DIMENSION_ID_CONFLICTS_SQL),
    "status_profile": (a.order_status_profile, a.ORDER_STATUS_PROFILE_SQL),
    "timeline": (a.order_timeline_anomalies, a.ORDER_TIMELINE_ANOMALIES_SQL),
    "score_domain": (a.review_score_domain_check, a.REVIEW_SCORE_DOMAIN_CHECK_SQL),
    "fanout": (a.fact_fanout_audit, a.FACT_FANOUT_AUDIT_SQL),
    "flag_invariants": (a.fact_flag_invariants, a.FACT_FLAG_INVARIANTS_SQL),
    "order_value": (a.order_value_summary, a.ORDER_VALUE_SUMMARY_SQL),
    "delay_histogram": (n.delivery_delay_histogram, n.DELIVERY_DELAY_HISTOGRAM_SQL),
    "satisfaction_by_delay": (n.satisfaction_by_delay, n.SATISFACTION_BY_DELAY_SQL),
    "late_worklist": (n.late_orders_worklist, n.LATE_ORDERS_WORKLIST_SQL),
    "overdue": (n.overdue_open_orders, n.OVERDUE_OPEN_ORDERS_SQL),
    "delivery_time": (n.delivery_time_by_customer_state, n.DELIVERY_TIME_BY_CUSTOMER_STATE_SQL),
    "response_days": (n.review_response_days, n.REVIEW_RESPONSE_DAYS_SQL),
    "shipping_breaches": (n.seller_shipping_limit_breaches, n.SELLER_SHIPPING_LIMIT_BREACHES_SQL),
    "repeat_rate": (n.customer_repeat_rate, n.CUSTOMER_REPEAT_RATE_SQL),
    "cohorts": (n.buyer_cohort_retention, n.BUYER_COHORT_RETENTION_SQL),
    "clean_messages": (n.review_messages_clean, n.REVIEW_MESSAGES_CLEAN_SQL),
    "term_frequencies": (n.review_term_frequencies, n.REVIEW_TERM_FREQUENCIES_SQL),
    "category_variants": (n.category_spelling_variants, n.CATEGORY_SPELLING_VARIANTS_SQL),
    "perfect_breakdown": (k.perfect_order_breakdown, k.PERFECT_ORDER_BREAKDOWN_SQL),
    "trend_weekly": (k.kpi_trend_weekly, k.KPI_TREND_WEEKLY_SQL),
    "promise_accuracy": (n.delivery_promise_accuracy, n.DELIVERY_PROMISE_ACCURACY_SQL),
    "return_after_first": (n.return_after_first_order, n.RETURN_AFTER_FIRST_ORDER_SQL),
    "vs_expected": (k.seller_perfect_vs_expected, k.SELLER_PERFECT_VS_EXPECTED_SQL),
    "clean_lines": (s.build_clean_order_lines, s.BUILD_CLEAN_ORDER_LINES_SQL),
    "route_lateness": (n.seller_route_lateness, n.SELLER_ROUTE_LATENESS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = os.path.join(data_dir(), scale)
    assert_same_bag(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_previews_are_sub_bags(spark, scale):
    from collections import Counter

    from shipshape.plans.kpi_jobs import fact_of
    from shipshape.sources.raw import raw_tables

    root = os.path.join(data_dir(), scale)
    orders = raw_tables(spark, root).orders
    fact = fact_of(spark, root).select("order_id", "order_delivered_customer_date", "order_status",
                                       "review_score", "price", "freight_value")
    for preview, whole in ((a.raw_orders_preview(spark, root), orders), (a.fact_preview(spark, root), fact)):
        got = Counter(map(tuple, preview.collect()))
        assert sum(got.values()) == min(20, whole.count())
        pool = Counter(map(tuple, whole.collect()))
        assert all(pool[row] >= n for row, n in got.items())
