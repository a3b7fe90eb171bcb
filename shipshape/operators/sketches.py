"""Approximate aggregates for very large inputs.

Distinct counts use HyperLogLog sketches (mergeable, fixed size per group);
heavy sellers are found from one partial aggregation whose per-task state is
one counter per seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.session import ensure_checkpoint_dir


def approx_buyers_by_state(customers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per customer state (relative error about
    1.04 / sqrt(2^lg_k), under 1% at the default)."""
    per_state = customers.groupBy("customer_state").agg(
        F.hll_sketch_agg("customer_unique_id", lg_k).alias("sketch"))
    return per_state.select("customer_state",
                            F.hll_sketch_estimate("sketch").cast("double").alias("est_buyers"))


def heavy_sellers(items: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Sellers carrying at least ``min_share_pct`` percent of all order lines.

    Lines are counted per seller with map-side combining, so even a seller
    holding a third of the lines costs one counter per task. The small
    per-seller aggregate is checkpointed to the shared checkpoint folder, so
    the lines are read once; the grand total is the sum of its counts.
    """
    ensure_checkpoint_dir(items.sparkSession)
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per_seller.select(F.sum("n")).scalar()
    share = F.lit(100.0) * F.col("n") / total
    return (per_seller.where(F.col("seller_id").isNotNull())
            .select("seller_id", share.alias("est_share_pct"))
            .where(F.col("est_share_pct") >= min_share_pct))
