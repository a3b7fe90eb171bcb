"""Elapsed-time expressions on zone-less timestamps.

Differences are taken in whole seconds (``timestamp_diff``), never through a
cast to a zoned timestamp, so daylight-saving rules cannot shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days, as a fraction."""
    return seconds_between(start, end) / F.lit(float(SECONDS_PER_DAY))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a fraction."""
    return seconds_between(start, end) / F.lit(float(SECONDS_PER_HOUR))


def whole_units_floor(start: Column | str, end: Column | str, unit_seconds: int) -> Column:
    """``floor((end - start) / unit)`` in whole units, rounding towards minus infinity."""
    secs = seconds_between(start, end)
    return F.floor(secs / F.lit(float(unit_seconds))).cast("long")


def mean_days(start: Column | str, end: Column | str) -> Column:
    """Aggregate: the mean of ``end - start`` in days, as the exact sum of
    whole seconds divided once (the same value whatever the row order)."""
    secs = seconds_between(start, end)
    return F.sum(secs) / F.count(secs) / F.lit(float(SECONDS_PER_DAY))
