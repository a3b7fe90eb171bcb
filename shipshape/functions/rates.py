"""Exact percentages.

``100 * part / whole`` rounded to two decimals with halves away from zero,
computed in integers so that no binary fraction can tip a half: for
non-negative counts, ``round(10000 * p / w) = (20000 * p + w) div (2 * w)``.
The result is null when ``whole`` is 0, so an empty input gives nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: Column | str, whole: Column | str) -> Column:
    """Exact ``round(100 * part / whole, 2)`` of two non-negative counts, as a double."""
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = F.call_function("div", F.lit(20000) * p + w, F.lit(2) * w)
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))


def round2(x: Column | str) -> Column:
    """Round a double to two decimals, halves away from zero."""
    return F.round(_col(x), 2)
