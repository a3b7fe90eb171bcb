"""Plan shape of every report job: no Cartesian product, no nested-loop join,
no row-at-a-time Python UDF, and column pruning at the scans."""

from __future__ import annotations

import os
import re

import pytest

from data_folder import data_dir
from shipshape.plans import analytics_jobs, audit_jobs, ingest_jobs, kpi_jobs, refresh_jobs

ROOT = os.path.join(data_dir(), "sf0.001")

REPORTS = {
    **{name: getattr(kpi_jobs, name) for name in (
        "kpi_headline", "kpi_top_sellers", "kpi_worst_sellers", "seller_rank_in_state", "kpi_by_category",
        "kpi_by_seller_state", "kpi_by_customer_state", "kpi_trend_monthly", "monthly_kpi_change",
        "kpi_by_weekday", "kpi_trend_daily", "kpi_trend_weekly", "kpi_order_grain",
        "kpi_rollup_state_category", "route_state_matrix", "top_products", "seller_scorecard",
        "seller_rolling_on_time", "category_revenue")},
    **{name: getattr(audit_jobs, name) for name in (
        "raw_row_counts", "raw_null_profile", "raw_duplicate_profile", "referential_integrity_report",
        "dimension_id_conflicts", "order_status_profile", "order_timeline_anomalies",
        "review_score_domain_check", "fact_fanout_audit", "fact_flag_invariants", "order_value_summary")},
    **{name: getattr(analytics_jobs, name) for name in (
        "delivery_delay_histogram", "satisfaction_by_delay", "late_orders_worklist", "overdue_open_orders",
        "delivery_time_by_customer_state", "approx_delivery_hours_quantiles", "review_response_days",
        "seller_shipping_limit_breaches", "customer_repeat_rate", "buyer_cohort_retention",
        "review_term_frequencies", "category_spelling_variants", "approx_buyers_by_state",
        "delivery_promise_accuracy", "seller_route_lateness")},
    **{name: getattr(ingest_jobs, name) for name in (
        "stage_file_manifest", "landing_orders_parsed", "landing_items_parsed", "landing_reviews_parsed",
        "landing_rejects")},
    "late_change_report": refresh_jobs.late_change_report,
    "order_status_funnel": refresh_jobs.order_status_funnel,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_shape(spark, name):
    plan = REPORTS[name](spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    if REPORTS[name].__module__ == kpi_jobs.__name__:
        # Fact-based reports never read the line number or shipping limit of the order lines.
        for schema in re.findall(r"ReadSchema: struct<([^>\n]*)>", plan):
            assert "order_item_id" not in schema and "shipping_limit_date" not in schema, schema
