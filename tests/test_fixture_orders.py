"""A hand-sized set of orders covering every flag rule, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from order_fixture import build
from shipshape import schemas
from shipshape.functions.rates import pct
from shipshape.operators import kpi, star


@pytest.fixture(scope="module")
def tables(spark):
    return build(spark)


def test_fact_rows_and_flags(tables):
    orders, items, reviews, _, _ = tables
    fact = star.fact_orders(orders, items, reviews)
    assert fact.count() == 12
    flags = {}
    for r in fact.collect():
        flags.setdefault(r.order_id, []).append((r.on_time_flag, r.satisfied_flag, r.perfect_order_flag))
    assert sorted(flags["o1"]) == [(1, 1, 1)] * 2
    assert flags["o2"] == [(1, 1, 1)]
    assert flags["o3"] == [(0, 1, 0)]
    assert flags["o4"] == [(0, 0, 0)]
    assert flags["o5"] == [(0, 1, 0)]
    assert flags["o6"] == [(1, 0, 0)]
    assert sorted(flags["o7"]) == [(1, 0, 0)] * 2 + [(1, 1, 1)] * 2
    assert "o8" not in flags and "o99" not in flags
    assert flags["o9"] == [(0, 0, 0)]


def test_reports(tables):
    orders, items, reviews, sellers, products = tables
    fact = star.fact_orders(orders, items, reviews)
    assert tuple(kpi.headline(fact).first()) == (66.67, 58.33, 41.67)
    top = [tuple(r) for r in kpi.top_sellers(fact, star.dim_seller(sellers)).collect()]
    assert top == [("s1", "SP", 6, 50.0), ("s2", "RJ", 5, 40.0)]
    cats = [tuple(r) for r in kpi.by_category(fact, star.dim_product(products)).collect()]
    assert cats == [("toys", 9, 77.78), (None, 2, 50.0)]


def test_empty_fact_gives_one_row_of_nulls(tables):
    orders, items, reviews, _, _ = tables
    empty = star.fact_orders(orders.limit(0), items, reviews)
    assert [tuple(r) for r in kpi.headline(empty).collect()] == [(None, None, None)]


def test_rounding_is_exact_half_up(spark):
    got = spark.createDataFrame([(201, 20000), (1, 32), (1, 8), (0, 0)], "p long, w long").select(
        pct("p", "w").alias("x")).collect()
    assert [r.x for r in got] == [1.01, 3.13, 12.5, None]


def test_dates_layout_compares_timestamps(tables):
    orders, items, reviews, _, _ = tables
    fact = star.fact_orders(orders, items, reviews, layout="dates")
    assert fact.columns == list(schemas.FACT_DATES_COLUMNS)
    o3 = fact.where("order_id = 'o3'").first()
    assert o3.delivered_date == o3.estimated_delivery_date and o3.on_time_flag == 0


def test_calendar(spark):
    cal = star.dim_date(spark)
    assert cal.count() == 1200
    first, last = cal.orderBy("date_key").first(), cal.orderBy(cal.date_key.desc()).first()
    assert (first.date_key, first.day_of_week) == (dt.date(2016, 1, 1), "Fri")
    assert (last.date_key, last.day_of_week) == (dt.date(2019, 4, 14), "Sun")
    assert cal.where("date_key = date'2016-02-29'").first().day_of_week == "Mon"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(tables):
    orders, items, reviews, sellers, products = tables
    fact = star.fact_orders(orders, items, reviews)
    for df in (kpi.headline(fact), kpi.by_category(fact, star.dim_product(products)),
               kpi.rollup_state_category(fact, star.dim_seller(sellers), star.dim_product(products))):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "TakeOrderedAndProject" in _plan(kpi.top_sellers(fact, star.dim_seller(sellers)))
