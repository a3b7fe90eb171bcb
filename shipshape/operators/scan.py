"""Running totals and running maxima along an ordered key, computed in parallel.

A plain window ``PARTITION BY g ORDER BY k ROWS UNBOUNDED PRECEDING`` sorts a
whole group in one task. For a big group (a multi-gigabyte staged file, the
entire change feed) that is a single-task bottleneck. Here the ordered key is
cut into fixed-size blocks: each block is scanned on its own (blocks run in
parallel), the per-block totals are scanned (a few rows per block), and every
row adds the carry of all earlier blocks. The result equals the single-window
scan exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16

_AGG = {"sum": F.sum, "max": F.max}


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    return F.greatest(carry, inner)


def running(df: DataFrame, value: Column, order: str, kind: str, out: str,
            by: list[str] | None = None, inclusive: bool = True,
            block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add column ``out``: the running ``kind`` ("sum" or "max") of ``value``
    over rows of the same ``by`` group with a smaller ``order`` (and the row
    itself when ``inclusive``). ``order`` must be an integral, unique-per-group
    key. Exclusive sums start at 0; exclusive maxima are null on a first row.
    """
    by = list(by or [])
    agg = _AGG[kind]
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    rows = df.withColumn("_blk", blk).withColumn("_v", value)

    per_block = rows.groupBy(*by, "_blk").agg(agg("_v").alias("_bt"))
    earlier_blocks = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_block.select(*by, "_blk", agg("_bt").over(earlier_blocks).alias("_carry"))

    end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    scanned = rows.withColumn("_in", agg("_v").over(in_block))
    joined = scanned.join(carries, [*by, "_blk"], "left")
    return joined.withColumn(out, _combine(kind, F.col("_carry"), F.col("_in"))).drop(
        "_blk", "_v", "_in", "_carry")
