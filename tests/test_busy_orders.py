"""A fact in which single orders hold a large part of all lines or reviews."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipshape.operators import star
from shipshape.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS

DAY = dt.datetime(2018, 1, 1)


@pytest.fixture
def plain_joins(spark):
    """Shuffled joins as a session without any help for skew has them."""
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.shuffle.partitions": "32"}
    before = {key: spark.conf.get(key) for key in off}
    for key, value in off.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_busy_orders_are_dealt_over_many_tasks(spark, plain_joins):
    ids = [f"o{i}" for i in range(3000)]
    orders = spark.createDataFrame([(i, "c", "delivered", DAY, None, None, DAY, DAY) for i in ids + ["lines", "reviews", "both"]], ORDERS)
    lines = [(i, 1, "p", "s", DAY, 1.0, 1.0) for i in ids + ["reviews", "reviews"]]
    lines += [("lines", n, "p", "s", DAY, 1.0, 1.0) for n in range(2000)] + [("both", n, "p", "s", DAY, 1.0, 1.0) for n in range(40)]
    reviews = [(f"r{i}", i, 5, None, None, DAY) for i in ids[:2000]] + [("x", "lines", None, None, None, DAY)]
    reviews += [(f"s{n}", "reviews", n % 5 + 1, None, None, DAY) for n in range(1000)]
    reviews += [(f"t{n}", "both", 4, None, None, DAY) for n in range(40)]
    tables = orders, spark.createDataFrame(lines, ORDER_ITEMS), spark.createDataFrame(reviews, ORDER_REVIEWS)
    assert {r.order_id for r in star.busy_orders(tables[1]).collect()} == {"lines", "both"}

    fact = star.fact_orders(*tables, spread=True)
    plain = star.fact_orders(*tables)
    assert fact.columns == plain.columns
    assert fact.exceptAll(plain).count() == plain.exceptAll(fact).count() == 0

    def largest(df) -> float:
        parts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        return max(parts) / sum(parts)
    assert largest(plain) > 0.2
    assert largest(fact) < 0.1


def test_no_busy_orders_without_rows(spark):
    assert star.busy_orders(spark.createDataFrame([], ORDER_ITEMS)).count() == 0
