"""Redelivered rows are dropped from a stream however late they come, with small state."""

from __future__ import annotations

import tempfile
import time

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipshape.streaming.feed import read_arrivals, run_available
from shipshape.streaming.seen import first_deliveries, is_seen, with_numbers

LAYOUT = "n long, due timestamp_ntz, score int"


@given(st.lists(st.sets(st.integers(-5, 40), min_size=1), max_size=6))
def test_ranges_hold_exactly_what_was_added(batches):
    ranges, known = np.zeros((0, 2), np.int64), set()
    for batch in batches:
        numbers = np.array(sorted(batch, key=lambda n: -n), np.int64)
        seen = is_seen(numbers, ranges)
        assert seen.tolist() == [n in known for n in numbers.tolist()]
        if not seen.all():
            ranges = with_numbers(ranges, numbers[~seen])
        known |= batch
    assert [n for first, last in ranges.tolist() for n in range(first, last + 1)] == sorted(known)
    assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()


def _run(spark, feed, rows, out, checkpoint):
    rows.coalesce(1).write.mode("append").parquet(feed)
    time.sleep(1.1)
    run_available(first_deliveries(read_arrivals(spark, feed, LAYOUT), "n", lanes=4), checkpoint, sink_path=out)


def test_late_copies_are_dropped_and_state_follows_the_gaps(spark):
    feed, out, checkpoint = (tempfile.mkdtemp(prefix="seen-") for _ in range(3))

    def numbered(first, last):
        # A far date and a null survive the way through Python.
        return spark.range(first, last).select(
            F.col("id").alias("n"), F.lit("9999-12-31 00:00:00.000001").cast("timestamp_ntz").alias("due"),
            F.when(F.col("id") % 2 == 0, F.col("id")).cast("int").alias("score"))

    first = numbered(0, 2000)
    _run(spark, feed, first.unionByName(first), out, checkpoint)
    _run(spark, feed, numbered(2000, 4000), out, checkpoint)
    _run(spark, feed, numbered(0, 100).unionByName(numbered(4001, 4010)), out, checkpoint)
    got = spark.read.schema(LAYOUT).parquet(out)
    want = numbered(0, 4000).unionByName(numbered(4001, 4010))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # Number 4000 never came: the lane it belongs to holds two ranges, each other lane one.
    state = spark.read.format("statestore").load(checkpoint)
    sizes = [len(row[0]) // 16 for row in state.select("value.groupState.ranges").collect()]
    assert sorted(sizes) == [1, 1, 1, 2]
