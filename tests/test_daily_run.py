"""The daily run equals the fact rebuilt from its parts, whatever arrives on
which day, and a rerun changes nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from data_folder import data_dir
from shipshape.operators import changes, kpi, star
from shipshape.plans.daily_run import DailyRun
from shipshape.sources import landing
from shipshape.sources.raw import raw_tables

ROOT = os.path.join(data_dir(), "odd")


def _expected(spark, lines, feed):
    raw = raw_tables(spark, ROOT)
    orders = changes.current_state(raw.orders, feed).unionByName(
        landing.parsed(lines, "orders").drop("file_path", "line_no"))
    items = raw.order_items.unionByName(landing.parsed(lines, "order_items").drop("file_path", "line_no"))
    reviews = raw.order_reviews.unionByName(landing.parsed(lines, "order_reviews").drop("file_path", "line_no"))
    return star.fact_orders(orders, items, reviews, layout="dates")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_run_and_rerun(spark):
    raw = raw_tables(spark, ROOT)
    fact = _expected(spark, raw.landing_files, raw.order_changes)
    daily = DailyRun(spark, tempfile.mkdtemp(prefix="daily-"))
    first = daily.run(ROOT).collect()
    second = daily.run(ROOT).collect()
    assert first == second == kpi.headline(fact).collect()
    assert _bag(daily.current_fact()) == _bag(fact)
    assert [r.state for r in daily.runs().collect()] == ["SKIPPED", "SUCCEEDED"]


def test_two_days_equal_one(spark):
    raw = raw_tables(spark, ROOT)
    lines, feed = raw.landing_files, raw.order_changes
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    day1_lines = lines.where(F.col("file_path").isin(files[:1]))
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    folder = tempfile.mkdtemp(prefix="feed-")
    feed.where(F.col("change_seq") <= cut).write.mode("append").parquet(folder)
    daily = DailyRun(spark, tempfile.mkdtemp(prefix="daily-"))
    daily.run_with(raw.orders, raw.order_items, raw.order_reviews, day1_lines, folder)
    time.sleep(1.1)
    feed.where(F.col("change_seq") > cut).write.mode("append").parquet(folder)
    headline = daily.run_with(raw.orders, raw.order_items, raw.order_reviews, lines, folder).collect()
    fact = _expected(spark, lines, feed)
    assert _bag(daily.current_fact()) == _bag(fact)
    assert headline == kpi.headline(fact).collect()


def test_run_stopped_before_the_refresh_is_caught_up(spark, monkeypatch):
    raw = raw_tables(spark, ROOT)
    lines, feed = raw.landing_files, raw.order_changes
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    folder = tempfile.mkdtemp(prefix="feed-")
    feed.where(F.col("change_seq") <= cut).write.mode("append").parquet(folder)
    daily = DailyRun(spark, tempfile.mkdtemp(prefix="daily-"))
    daily.run_with(raw.orders, raw.order_items, raw.order_reviews, lines.where(F.col("file_path").isin(files[:1])),
                   folder)
    time.sleep(1.1)
    feed.where(F.col("change_seq") > cut).write.mode("append").parquet(folder)

    def stop(*args, **kwargs):
        raise RuntimeError("simulated stop before the fact refresh")

    monkeypatch.setattr(daily.fact, "rebuild_orders", stop)
    with pytest.raises(RuntimeError):
        daily.run_with(raw.orders, raw.order_items, raw.order_reviews, lines, folder)
    monkeypatch.undo()
    headline = daily.run_with(raw.orders, raw.order_items, raw.order_reviews, lines, folder).collect()
    fact = _expected(spark, lines, feed)
    assert _bag(daily.current_fact()) == _bag(fact)
    assert headline == kpi.headline(fact).collect()
