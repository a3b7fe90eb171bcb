"""Property tests on small generated inputs: the parallel scan equals a plain
window, rates round exactly, and the fact obeys its size and flag laws."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipshape import schemas
from shipshape.functions.rates import pct
from shipshape.operators import changes, star
from shipshape.operators.scan import running

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(-5, 5) | st.none()), min_size=1, max_size=40),
       st.integers(1, 7))
def test_running_scan_equals_window(spark, values, block):
    rows = [(g, i, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    for kind, agg in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = running(df, F.col("v"), "k", kind, "out", by=["g"], inclusive=inclusive, block=block)
            w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding,
                                                                 0 if inclusive else -1)
            want = df.withColumn("out", agg("v").over(w))
            if kind == "sum":
                want = want.withColumn("out", F.coalesce("out", F.lit(0)))
            assert sorted(map(tuple, got.select("g", "k", "out").collect())) == \
                sorted(map(tuple, want.select("g", "k", "out").collect()))


def _half_up(p: int, w: int) -> float:
    q = Fraction(100 * p, w)
    hundredths = (q * 100 * 2 + 1) // 2
    return float(Fraction(hundredths, 100))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_pct_rounds_exactly(spark, pairs):
    pairs = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r.x for r in df.select(pct("p", "w").alias("x")).collect()]
    assert got == [_half_up(p, w) for p, w in pairs]


EST = dt.datetime(2018, 1, 10)

order_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3"]),
                                st.sampled_from(["delivered", "Delivered", "canceled", None]),
                                st.sampled_from([None, dt.datetime(2018, 1, 9), EST, dt.datetime(2018, 1, 10, 1)])),
                      max_size=6)
line_rows = st.lists(st.sampled_from(["o1", "o2", "o3", "o4"]), max_size=8)
review_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o4"]), st.sampled_from([None, 1, 3, 4, 5])),
                       max_size=6)


@SETTINGS
@given(order_rows, line_rows, review_rows)
def test_fact_size_and_flag_laws(spark, o_rows, l_rows, r_rows):
    orders = spark.createDataFrame([(o, "c", s, EST, None, None, d, EST) for o, s, d in o_rows], schemas.ORDERS)
    items = spark.createDataFrame([(o, 1, "p", "s", EST, 1.0, 1.0) for o in l_rows], schemas.ORDER_ITEMS)
    reviews = spark.createDataFrame([(f"r{i}", o, sc, None, None, EST) for i, (o, sc) in enumerate(r_rows)],
                                    schemas.ORDER_REVIEWS)
    fact = star.fact_orders(orders, items, reviews)
    expected = sum(
        sum(1 for o, _, _ in o_rows if o == oid) * l_rows.count(oid)
        * max(1, sum(1 for ro, _ in r_rows if ro == oid))
        for oid in {o for o, _, _ in o_rows})
    rows = fact.collect()
    assert len(rows) == expected
    for r in rows:
        assert r.on_time_flag in (0, 1) and r.satisfied_flag in (0, 1)
        assert r.perfect_order_flag == r.on_time_flag * r.satisfied_flag


change_rows = st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3"]),
                                 st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
                                 st.sampled_from(["created", "delivered"])), max_size=8)


@SETTINGS
@given(change_rows, st.integers(1, 4))
def test_merge_is_independent_of_batching(spark, rows, parts):
    snapshot = spark.createDataFrame([("o1", "c", "shipped", EST, None, None, None, EST)], schemas.ORDERS)
    feed = [(seq, kind, EST, o, "c", status, EST, None, None, None, EST)
            for seq, (o, kind, status) in enumerate(rows)]
    whole = changes.current_state(snapshot, spark.createDataFrame(feed, schemas.ORDER_CHANGES))
    # Apply the same changes in ``parts`` groups, newest group first: the result must not change.
    versions = changes.snapshot_versions(snapshot)
    for i in reversed(range(parts)):
        part = [r for r in feed if r[0] % parts == i]
        if part:
            batch = spark.createDataFrame(part, schemas.ORDER_CHANGES)
            versions = versions.unionByName(changes.latest_versions(changes.change_versions(batch)))
    merged = changes.live_orders(changes.latest_versions(versions))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
