"""Connected components over links, computed by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a, b: long, not null).

    Returns node and component. Alternates two steps until nothing changes: every
    node links its larger neighbours, then its smaller ones, to the smallest node
    it knows. Long chains shrink by a constant factor each time, and a node with
    very many links is only ever met by a minimum and a join that Spark can split.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("known"))
        # Larger neighbours of a node go to the smallest of the node and its neighbours.
        large = (both.where("low > high").join(least, "high")
                 .select(F.col("low").alias("high"), F.least("high", "known").alias("low")).distinct())
        # The node itself and its smaller neighbours go to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("known"))
        small = (large.join(least, "high").where("low <> known")
                 .select(F.col("low").alias("high"), F.col("known").alias("low"))
                 .union(least.select("high", F.col("known").alias("low"))).distinct())
        after = stored(small)
        same = ["count(*)", "sum(cast(xxhash64(high, low) as decimal(38, 0)))"]
        if after.selectExpr(*same).first() == edges.selectExpr(*same).first():
            break
        edges = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.distinct())
