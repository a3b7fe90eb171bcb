"""Change-feed jobs against SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from data_folder import data_dir
from oracle import assert_same_bag
from shipshape.plans import refresh_jobs as r

CASES = {
    "current_state": (r.orders_current_state, r.ORDERS_CURRENT_STATE_SQL),
    "current_orders_batch": (r.current_orders, r.ORDERS_CURRENT_STATE_SQL),
    "snapshot_diff": (r.orders_snapshot_diff, r.ORDERS_SNAPSHOT_DIFF_SQL),
    "refresh_append": (r.refresh_fact_append, r.REFRESH_FACT_APPEND_SQL),
    "refresh_changes": (r.refresh_fact_changes, r.REFRESH_FACT_CHANGES_SQL),
    "live_headline": (r.live_kpi_headline, r.LIVE_KPI_HEADLINE_SQL),
    "dedup": (r.change_feed_dedup, r.CHANGE_FEED_DEDUP_SQL),
    "late": (r.late_change_report, r.LATE_CHANGE_REPORT_SQL),
    "daily_counts": (r.change_counts_daily_stream, r.CHANGE_COUNTS_DAILY_STREAM_SQL),
    "order_history": (r.build_order_history, r.BUILD_ORDER_HISTORY_SQL),
    "late_lines": (r.refresh_fact_late_lines, r.REFRESH_FACT_LATE_LINES_SQL),
    "complete_fact": (r.complete_fact, r.REFRESH_FACT_LATE_LINES_SQL),
    "repair_appended": (r.repair_appended_fact, r.REPAIR_APPENDED_FACT_SQL),
    "restatement": (r.kpi_monthly_restatement, r.KPI_MONTHLY_RESTATEMENT_SQL),
    "dashboard": (r.publish_dashboard, r.PUBLISH_DASHBOARD_SQL),
    "status_funnel": (r.order_status_funnel, r.ORDER_STATUS_FUNNEL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = os.path.join(data_dir(), scale)
    assert_same_bag(job(spark, root), root, sql)
