"""Streaming jobs give the same result whatever the batching, and a rerun on
the same checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from data_folder import data_dir
from oracle import assert_same_bag
from shipshape.plans import refresh_jobs as r
from shipshape.sources.raw import raw_tables
from shipshape.streaming import feed
from shipshape.streaming.refresh import FactRefresh, OrderState

SCALE = "odd"


def _split_feed(spark, root: str, parts: int) -> str:
    """Publish the feed as ``parts`` files in change_seq order (one per append),
    with every redelivered row also published again in the last part."""
    changes = raw_tables(spark, root).order_changes
    bounds = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    folder = tempfile.mkdtemp(prefix="feed-")
    for i in range(parts):
        part = changes.where((F.col("change_seq") >= lo + i * step) & (F.col("change_seq") < lo + (i + 1) * step))
        if i == parts - 1:
            part = part.unionByName(changes.where(F.col("change_seq") < lo + step))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


@pytest.fixture(scope="module")
def feed_folder(spark):
    return _split_feed(spark, os.path.join(data_dir(), SCALE), 3)


@pytest.mark.parametrize("mode,sql", [("append", r.REFRESH_FACT_APPEND_SQL), ("changes", r.REFRESH_FACT_CHANGES_SQL)])
def test_refresh_in_batches(spark, feed_folder, mode, sql):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, tempfile.mkdtemp(prefix="refresh-"), mode)
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews, max_files_per_trigger=1)
    assert_same_bag(refresh.current_fact(), root, sql)
    refresh.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews, max_files_per_trigger=1)
    assert_same_bag(refresh.current_fact(), root, sql)
    runs = refresh.runs().collect()
    assert [x.state for x in runs] == ["SKIPPED", "SUCCEEDED"]
    assert runs[1].batches == 3
    if mode == "changes":
        assert_same_bag(refresh.headline(), root, r.LIVE_KPI_HEADLINE_SQL)
        published = refresh.published_headlines().collect()
        assert [p.batch_id for p in published] == [2, 1, 0, -1]
        assert tuple(published[0])[:3] == tuple(refresh.headline().first())


def test_replayed_batch_changes_nothing(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, tempfile.mkdtemp(prefix="refresh-"), "changes")
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews, max_files_per_trigger=1)
    batch = spark.read.parquet(feed_folder)
    refresh.apply_batch(batch, 2, raw.order_items, raw.order_reviews)
    assert_same_bag(refresh.current_fact(), root, r.REFRESH_FACT_CHANGES_SQL)
    assert_same_bag(refresh.headline(), root, r.LIVE_KPI_HEADLINE_SQL)


def test_order_state_in_batches(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    state = OrderState(spark, tempfile.mkdtemp(prefix="orders-"))
    state.initialize(raw_tables(spark, root).orders)
    state.run(feed_folder, max_files_per_trigger=1)
    state.run(feed_folder, max_files_per_trigger=1)
    assert_same_bag(state.current(), root, r.ORDERS_CURRENT_STATE_SQL)


def test_daily_counts_in_batches(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    work = tempfile.mkdtemp(prefix="counts-")
    got = feed.daily_change_counts(spark, feed_folder, work)
    assert_same_bag(got, root, r.CHANGE_COUNTS_DAILY_STREAM_SQL)
    final = spark.read.parquet(f"{work}/final")
    # A published day is never published twice and holds its final count.
    assert final.groupBy("change_day", "change_type").count().where("count > 1").count() == 0
    joined = final.join(got, ["change_day", "change_type"]).where(final.n_changes != got.n_changes)
    assert joined.count() == 0


def test_dedup_in_batches(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    work = tempfile.mkdtemp(prefix="dedup-")
    for _ in range(2):
        out = feed.dedup_changes(spark, feed_folder, f"{work}/out", f"{work}/cp")
    assert_same_bag(out.select(*raw_tables(spark, root).order_changes.columns), root, r.CHANGE_FEED_DEDUP_SQL)


@pytest.mark.parametrize("mode,sql", [("append", r.REFRESH_FACT_APPEND_SQL), ("changes", r.REFRESH_FACT_CHANGES_SQL)])
def test_compacted_refresh_continues(spark, mode, sql):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    changes = raw.order_changes
    cut = changes.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    folder = tempfile.mkdtemp(prefix="feed-")
    changes.where(F.col("change_seq") <= cut).write.mode("append").parquet(folder)
    first = FactRefresh(spark, tempfile.mkdtemp(prefix="refresh-"), mode)
    first.initialize(raw.orders, raw.order_items, raw.order_reviews)
    first.run(folder, lambda: raw.order_items, lambda: raw.order_reviews)
    before = first.headline().collect()
    first.compact()
    # Readers and later runs find the new version by the same folder.
    compacted = FactRefresh(spark, first.root, mode)
    assert compacted.version != compacted.root and compacted.headline().collect() == before
    assert spark.read.parquet(compacted.path("fact")).count() == compacted.current_fact().count()
    time.sleep(1.1)
    changes.where(F.col("change_seq") > cut).write.mode("append").parquet(folder)
    compacted.run(folder, lambda: raw.order_items, lambda: raw.order_reviews)
    assert_same_bag(compacted.current_fact(), root, sql)
    if mode == "changes":
        assert_same_bag(compacted.headline(), root, r.LIVE_KPI_HEADLINE_SQL)


class _CrashOnce(FactRefresh):
    """A refresh that fails in the middle of its second batch, once: after
    writing some fact rows for the batch but before its touches and sums."""

    crashed = False

    def rebuild_orders(self, batch_id, touched, orders, items, reviews):
        if batch_id == 1 and not _CrashOnce.crashed:
            _CrashOnce.crashed = True
            partial = self._read("fact").where(F.col("batch_id") == -1).drop("batch_id").limit(5)
            self._write(partial, "fact", batch_id)
            raise RuntimeError("simulated failure in the middle of a batch")
        super().rebuild_orders(batch_id, touched, orders, items, reviews)


def test_resume_after_a_failed_batch(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    state = tempfile.mkdtemp(prefix="refresh-")
    crashing = _CrashOnce(spark, state, "changes")
    crashing.initialize(raw.orders, raw.order_items, raw.order_reviews)
    with pytest.raises(Exception):
        crashing.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews, max_files_per_trigger=1)
    assert crashing.runs().first().state == "FAILED"
    resumed = FactRefresh(spark, state, "changes")
    resumed.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews, max_files_per_trigger=1)
    assert_same_bag(resumed.current_fact(), root, r.REFRESH_FACT_CHANGES_SQL)
    assert_same_bag(resumed.headline(), root, r.LIVE_KPI_HEADLINE_SQL)
    assert [x.state for x in resumed.runs().collect()] == ["SUCCEEDED", "FAILED"]


def test_a_batch_reads_only_the_buckets_it_touches(spark, feed_folder):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, tempfile.mkdtemp(prefix="refresh-"), state_buckets=8)
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews)
    touched = raw.orders.select("order_id").limit(1)
    buckets = refresh.buckets_of(touched)
    part = refresh.current_fact(buckets=buckets)
    plan = part._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert len(buckets) == 1 and len(filters) == 2
    assert all("order_bucket" in line.partition("PartitionFilters")[2].partition("]")[0] for line in filters)
    assert 0 < part.count() < refresh.current_fact().count() / 3


def test_repair_reaches_the_stored_fact(spark, feed_folder, monkeypatch):
    root = os.path.join(data_dir(), SCALE)
    raw = raw_tables(spark, root)
    refresh = FactRefresh(spark, tempfile.mkdtemp(prefix="refresh-"), "append")
    refresh.initialize(raw.orders, raw.order_items, raw.order_reviews)
    refresh.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews)
    expected = r.complete_fact(spark, root)

    def stop(*args):
        raise RuntimeError("simulated stop before the repaired fact is published")

    with monkeypatch.context() as patch:
        patch.setattr("shipshape.sources.versions.publish_version", stop)
        with pytest.raises(RuntimeError):
            refresh.repair(expected)
    again = FactRefresh(spark, refresh.root, "append")
    assert_same_bag(again.current_fact(), root, r.REFRESH_FACT_APPEND_SQL)
    assert_same_bag(again.repair(expected), root, r.REPAIR_APPENDED_FACT_SQL)
    repaired = FactRefresh(spark, refresh.root, "append")
    assert repaired.repair(expected).count() == 0
    assert repaired.current_fact().exceptAll(expected).count() == expected.exceptAll(repaired.current_fact()).count() == 0
    repaired.run(feed_folder, lambda: raw.order_items, lambda: raw.order_reviews)
    assert repaired.runs().first().state == "SKIPPED"
