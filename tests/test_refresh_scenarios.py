"""Refresh scenarios on the hand-sized orders, in both modes, worked out by hand.

Append mode treats every change row as an order row (suited to insert-only
feeds); change-aware mode keeps the fact equal to a rebuild over current
orders, lines and reviews, including lines and reviews that arrive late.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from order_fixture import EARLY, EST, build
from shipshape import schemas
from shipshape.sources.layout import ORDER_BUCKET, order_bucket, rows_of_orders, write_by_order
from shipshape.streaming.refresh import FactRefresh, publish_touches

BUY = dt.datetime(2018, 1, 5, 9)


class Harness:
    def __init__(self, spark, mode: str, buckets: int | None = None):
        self.spark, self.mode, self.buckets = spark, mode, buckets
        orders, items, reviews, _, _ = build(spark)
        root = tempfile.mkdtemp(prefix="scenario-")
        self.items_dir, self.reviews_dir = f"{root}/items", f"{root}/reviews"
        self.feed_dir, self.touch_dir = f"{root}/feed", f"{root}/touches"
        self._store(items, self.items_dir, "errorifexists")
        self._store(reviews, self.reviews_dir, "errorifexists")
        os.makedirs(self.feed_dir)
        os.makedirs(self.touch_dir)
        self.refresh = FactRefresh(spark, f"{root}/state", mode, order_buckets=buckets)
        self.refresh.initialize(orders, items, reviews)
        self.seq = 0

    def _store(self, df, path, mode):
        if self.buckets:
            write_by_order(df, path, self.buckets, mode=mode)
        else:
            df.write.mode(mode).parquet(path)

    def run(self):
        self.refresh.run(self.feed_dir, lambda: self.spark.read.parquet(self.items_dir),
                         lambda: self.spark.read.parquet(self.reviews_dir), touch_paths=[self.touch_dir])

    def change(self, kind, order, status="delivered", delivered=EARLY):
        self.seq += 1
        row = (self.seq, kind, BUY, order, f"c{order}", status, BUY, None, None, delivered, EST)
        self.spark.createDataFrame([row], schemas.ORDER_CHANGES).write.mode("append").parquet(self.feed_dir)

    def line(self, order, seller="s1", product="p1"):
        df = self.spark.createDataFrame([(order, 1, product, seller, EST, 10.0, 1.0)], schemas.ORDER_ITEMS)
        self._store(df, self.items_dir, "append")
        publish_touches(df, self.touch_dir)

    def review(self, order, score):
        df = self.spark.createDataFrame([(f"late-{order}", order, score, None, None, EST)], schemas.ORDER_REVIEWS)
        self._store(df, self.reviews_dir, "append")
        publish_touches(df, self.touch_dir)

    def fact(self):
        return self.refresh.current_fact().collect()

    def flags(self, order):
        return sorted((r.on_time_flag, r.satisfied_flag, r.perfect_order_flag)
                      for r in self.fact() if r.order_id == order)


@pytest.mark.parametrize("mode", ["append", "changes"])
def test_nothing_new(spark, mode):
    h = Harness(spark, mode)
    h.run()
    assert len(h.fact()) == 12
    assert h.refresh.runs().first().state == "SKIPPED"


@pytest.mark.parametrize("mode", ["append", "changes"])
def test_new_order_with_line_and_review_then_rerun(spark, mode):
    h = Harness(spark, mode)
    h.line("o10")
    h.review("o10", 5)
    h.change("INSERT", "o10")
    h.run()
    assert len(h.fact()) == 13 and h.flags("o10") == [(1, 1, 1)]
    h.run()
    assert len(h.fact()) == 13


@pytest.mark.parametrize("mode,rows", [("append", 12), ("changes", 13)])
def test_order_first_line_later(spark, mode, rows):
    h = Harness(spark, mode)
    h.change("INSERT", "o11")
    h.run()
    assert len(h.fact()) == 12
    h.line("o11")
    h.run()
    assert len(h.fact()) == rows


@pytest.mark.parametrize("mode,flags", [("append", [(1, 0, 0)]), ("changes", [(1, 1, 1)])])
def test_late_review(spark, mode, flags):
    h = Harness(spark, mode)
    h.review("o6", 5)
    h.run()
    assert h.flags("o6") == flags


@pytest.mark.parametrize("mode,rows,o4", [("append", 13, [(0, 0, 0), (1, 0, 0)]), ("changes", 12, [(1, 0, 0)])])
def test_update_of_delivery(spark, mode, rows, o4):
    h = Harness(spark, mode)
    h.change("UPDATE", "o4")
    h.run()
    assert len(h.fact()) == rows and h.flags("o4") == o4


@pytest.mark.parametrize("mode,rows", [("append", 13), ("changes", 11)])
def test_delete(spark, mode, rows):
    h = Harness(spark, mode)
    h.change("DELETE", "o2")
    h.run()
    assert len(h.fact()) == rows


@pytest.mark.parametrize("mode", ["append", "changes"])
def test_order_keyed_layout_gives_the_same_fact(spark, mode):
    plain, keyed = Harness(spark, mode), Harness(spark, mode, buckets=8)
    for h in (plain, keyed):
        h.change("UPDATE", "o4")
        h.review("o6", 5)
        h.line("o10")
        h.change("INSERT", "o10")
        h.run()
    assert sorted(map(tuple, plain.fact()), key=repr) == sorted(map(tuple, keyed.fact()), key=repr)


def test_touched_buckets_prune_the_scan(spark):
    h = Harness(spark, "changes", buckets=8)
    items = spark.read.parquet(h.items_dir)
    touched = spark.createDataFrame([("o4",)], "order_id string")
    picked = rows_of_orders(items, touched, 8)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_bucket" in plan and ORDER_BUCKET in plan
    assert [r.order_id for r in picked.collect()] == ["o4"]
    wanted = touched.select(order_bucket(8)).first()[0]
    assert items.select(ORDER_BUCKET).distinct().count() > 1 and wanted is not None
