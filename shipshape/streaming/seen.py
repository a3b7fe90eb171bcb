"""Removal of redelivered rows from a numbered stream, with state that stays small.

Streams number their rows without many gaps, so the numbers seen so far are a few ranges.
Rows are dealt over ``lanes`` by their number modulo ``lanes``; within a lane consecutive
numbers are one range again. The state thus grows with the gaps in the numbering and not
with the stream, and may be kept for ever: a copy is dropped however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LANES = 256


def is_seen(numbers: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which ``numbers`` lie in ``ranges``: ascending rows of first and last number."""
    if not len(ranges):
        return np.zeros(len(numbers), bool)
    at = np.searchsorted(ranges[:, 0], numbers, "right") - 1
    return (at >= 0) & (numbers <= ranges[at, 1])


def with_numbers(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``ranges`` with ``numbers``, none of which they hold yet; neighbours become one range."""
    both = np.concatenate([ranges, np.stack([numbers, numbers], 1)])
    both = both[np.argsort(both[:, 0])]
    apart = np.flatnonzero(both[1:, 0] > both[:-1, 1] + 1)
    return np.stack([both[np.r_[0, apart + 1], 0], both[np.r_[apart, len(both) - 1], 1]], 1)


def first_deliveries(stream: DataFrame, number: str, lanes: int = LANES) -> DataFrame:
    """The rows of a stream whose ``number`` has not come before, each number once.

    ``number`` is an integer and never null; rows with the same number are copies.
    """
    columns = stream.columns
    # As text, values reach Python and come back unchanged, whatever their type.
    sent = [F.col(number).cast("long").alias("_number"),
            *[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(columns)]]
    layout = ", ".join(f"_{i} string" for i in range(len(columns)))

    def fresh(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
        for rows in batches:
            rows = rows.drop_duplicates("_number")
            places = rows["_number"].to_numpy(np.int64) // lanes
            new = ~is_seen(places, ranges)
            if new.any():
                ranges = with_numbers(ranges, places[new])
                yield rows.loc[new, [f"_{i}" for i in range(len(columns))]]
        state.update((ranges.tobytes(),))

    kept = (stream.select(*sent).withColumn("_lane", F.pmod("_number", F.lit(lanes))).groupBy("_lane")
            .applyInPandasWithState(fresh, layout, "ranges binary", "append", GroupStateTimeout.NoTimeout))
    return kept.select(*[F.col(f"_{i}").cast(stream.schema[c].dataType).alias(c) for i, c in enumerate(columns)])
