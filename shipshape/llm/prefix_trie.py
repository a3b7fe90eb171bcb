"""Shared prefixes of conversations as a trie, with totals of every subtree.

A node stands for a different sequence of first turns. Its key is the running sum of
hashes of its turns and their places, so that a very long conversation is summed in
parallel blocks. Subtree totals come from parallel tree contraction: rounds of joins rake
the leaves into their parents and splice out every other node or so of unary chains, until
the root is left. Spliced nodes are then put back, last round first, which gives their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.frames import written
from shipshape.operators.scan import running

HALF_KEY = 1 << 45


def _key(value: int | None) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text, in order of turn, null first; ties by role,
    then text. Null roles and texts are empty. Rows are sorted in ranges, so that one long
    conversation spreads over many tasks."""
    text = {name: F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")}
    order = ["conv_id", "turn", "role", "text"]
    rows = written(turns.select("conv_id", "turn", *text.values()).repartitionByRange(*order)
                  .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    sizes = rows.groupBy("conv_id", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).select(
        F.col("conv_id").alias("of"), "part", "first", "before")
    return rows.join(sizes, rows["conv_id"].eqNullSafe(sizes["of"]) & (part == sizes["part"])).select(
        "conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "role", "text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each key, comma-joined, from rows in order of key and id."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.decimal128(38, 0)), pa.array([digest.hexdigest()])],
                                          names=["id", "ends_sha256"])
    for batch in batches:
        for new, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if new != key:
                if digest:
                    yield row()
                key, digest = new, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if digest:
        yield row()


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node's subtree, its top included. ``nodes`` has id, parent
    (null for a root) and the values; returns id and the totals."""
    active = written(nodes.select("id", "parent", *values))
    whole = active.limit(0).select("id", *values)
    spliced: list[DataFrame] = []
    added = [(F.col(v) + F.coalesce(F.col(f"more_{v}"), F.lit(0))).alias(v) for v in values]
    turn = 0
    while not active.isEmpty():
        turn += 1
        # Rake: leaves are finished and go into their parents.
        children = active.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("children"))
        counted = written(active.join(children, F.col("id") == F.col("of"), "left").drop("of"))
        leaves = counted.where("children IS NULL")
        whole = whole.union(leaves.select("id", *values))
        raked = leaves.groupBy(F.col("parent").alias("of")).agg(
            F.count("*").alias("gone"), *[F.sum(v).alias(f"more_{v}") for v in values])
        active = written(counted.where("children IS NOT NULL").join(raked, F.col("id") == F.col("of"), "left").select(
            "id", "parent", (F.col("children") - F.coalesce("gone", F.lit(0))).alias("children"), *added))
        # Compress: of two unary nodes in a row the lower goes if their coins say so, which
        # never takes two neighbours.
        unary = active.where("children = 1")
        coin = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2))
        above = unary.where(coin == 0).select(F.col("id").alias("top"))
        cut = written(unary.where(coin == 1).join(above, F.col("parent") == F.col("top")).select(
            F.col("id").alias("cut"), "top", *[F.col(v).alias(f"more_{v}") for v in values]))
        if cut.isEmpty():
            active = active.drop("children")
            continue
        below = active.join(cut, F.col("parent") == F.col("cut"))
        spliced.append(written(below.select(F.col("cut").alias("id"), F.col("id").alias("below"),
                                           *[F.col(f"more_{v}").alias(v) for v in values])))
        moved = active.join(cut.select("cut"), F.col("id") == F.col("cut"), "left_anti").join(
            cut.select("cut", F.col("top").alias("new_parent")), F.col("parent") == F.col("cut"), "left")
        active = written(moved.select("id", F.coalesce("new_parent", "parent").alias("parent"), *values)
                        .join(cut.drop("cut"), F.col("id") == F.col("top"), "left").select("id", "parent", *added))
    for nodes_out in reversed(spliced):
        known = whole.select(F.col("id").alias("below"), *[F.col(v).alias(f"more_{v}") for v in values])
        whole = written(whole.union(nodes_out.join(known, "below").select("id", *added)))
    return whole


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of first turns (role, text) of the conversations.

    ``turns`` has conv_id, turn, role and text, ordered as by ``ordered_turns``; ``members``
    (conv_id) names conversations without turns too, which only the root holds. Rows without
    a conv_id belong to no conversation. Returns conv_id, the smallest that starts so; depth,
    the number of turns; parent_conv_id; n_convs, n_children, n_leaves; saved_tokens, the text
    bytes that the subtree's conversations share, counted once for every conversation but the
    first; and ends_sha256, of the ids, in order and comma-joined, of those that end here.
    Without conversations there is no root.
    """
    named = turns.where("conv_id IS NOT NULL")
    hashes = [F.shiftrightunsigned(F.xxhash64(F.lit(i), "place", "role", "text"), 19).cast("decimal(15,0)") for i in (1, 2)]
    own = hashes[0] * F.lit(HALF_KEY).cast("decimal(15,0)") + hashes[1]
    steps = ordered_turns(named).select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"),
                                        own.cast("decimal(38,0)").alias("own"))
    steps = written(running(steps, F.col("own"), "place", "sum", "id", ["conv_id"]).select(
        "conv_id", "place", "bytes", F.col("id").cast("decimal(38,0)").alias("id"),
        (F.col("id") - F.col("own")).cast("decimal(38,0)").alias("parent")))
    ids = named.select("conv_id") if members is None else named.select("conv_id").union(
        members.select("conv_id").where("conv_id IS NOT NULL"))
    last = steps.groupBy("conv_id").agg(F.max(F.struct("place", "id")).alias("last"))
    ends = ids.distinct().join(last, "conv_id", "left").select(F.coalesce("last.id", _key(0)).alias("id"), "conv_id")
    ends = written(ends)
    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    top = ends.agg(*counts).where("n_convs > 0").select(
        _key(0).alias("id"), _key(None).alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    nodes = written(top.union(steps.groupBy("id", "parent", F.col("place").alias("depth"), "bytes").agg(*counts)
                             .select("id", "parent", "depth", "bytes", "conv_id", "n_convs")))
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").fillna(0, "n_children")
    totals = subtree_totals(nodes.select(
        "id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    digests = ends.repartition("id").sortWithinPartitions("id", "conv_id").mapInArrow(
        _digests, "id decimal(38,0), ends_sha256 string")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "id").join(digests, "id", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
