"""SimHash near-duplicates found by covering locality-sensitive hashing.

A fingerprint bit is the majority of that bit over the hashes of a text's shingles.
The tables come from a covering code: every bit position gets a nonzero vector of
``radius + 1`` bits, and the mask of table ``v`` keeps the positions whose vector has
an odd overlap with ``v``. Up to ``radius`` differing positions span too small a space
to meet every mask, so each pair within the radius agrees on some mask: no link is
missed, and no probability is involved.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.components import connected_components
from shipshape.llm.frames import stored

BITS = 64
SEED = 42
# Shingle hashes held at once, and fingerprints compared at once.
CHUNK = 65_536
BUCKET = 512
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a whole text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    count = max(len(words) - shingle + 1, min(len(words), 1))
    if not count:
        return 0
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, CHUNK):
        part = words[at:at + CHUNK + shingle - 1]
        rows = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle)).astype("int64")
    return run(F.coalesce(text, F.lit("")))


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Masks of which every pair of fingerprints within ``radius`` shares one.
    Each ``turn`` deals the positions anew, which gives another family of masks."""
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    random.Random(turn).shuffle(vectors)
    masks = [sum(1 << i for i, own in enumerate(vectors) if (own & table).bit_count() % 2)
             for table in range(1, size)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _forest(radius: int):
    """Links that connect whatever is within the radius inside each bucket; at most
    one less than it has members."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for members in batch["members"]:
                own = np.asarray(members, np.int64)
                near = np.bitwise_count((own[:, None] ^ own[None, :]).view(np.uint64)) <= radius
                todo = np.ones(len(own), bool)
                while todo.any():
                    queue = [int(np.argmax(todo))]
                    todo[queue[0]] = False
                    while queue:
                        at = queue.pop()
                        reached = np.nonzero(near[at] & todo)[0]
                        todo[reached] = False
                        queue.extend(reached.tolist())
                        found.extend((int(own[at]), int(own[x])) for x in reached)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (column
    fingerprint) exactly as all pairs within ``radius`` bits would.

    Small buckets are compared inside; the members of a larger one are dealt again
    by a second and third family of masks, whose buckets agree on ever more bits.
    """
    found = None
    groups = prints.select("fingerprint", F.lit(0).cast("long").alias("key"))
    for turn in range(3):
        masks = [F.lit(m).cast("long") for m in covering_masks(radius, turn)]
        tables = F.array(*[F.xxhash64("key", F.lit(i), F.col("fingerprint").bitwiseAND(mask))
                           for i, mask in enumerate(masks)])
        dealt = groups.select("fingerprint", F.explode(tables).alias("key"))
        sizes = stored(dealt.groupBy("key").count().where("count > 1"))
        last = turn == 2
        fits = F.lit(True) if last else F.col("count") <= BUCKET
        links = (dealt.join(sizes.where(fits), "key").groupBy("key")
                 .agg(F.collect_set("fingerprint").alias("members"))
                 .select("members").mapInPandas(_forest(radius), "a long, b long"))
        found = links if found is None else found.union(links)
        if last or sizes.where(~fits).isEmpty():
            return found
        groups = stored(dealt.join(sizes.where(~fits), "key").select("fingerprint", "key"))


def _grouped(distinct: DataFrame, radius: int) -> DataFrame:
    """fingerprint, first and component of ``distinct`` (distinct fingerprint, first)."""
    linked = connected_components(near_links(distinct, radius))
    return distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id reachable over links. Texts without words
    (null ones too) have fingerprint zero and link like any other. Repeated rows
    stay; a null doc_id keeps its row and gives its id to nobody.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    members = _grouped(distinct, radius)
    roots = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(roots, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def surplus_rows(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Which rows of ``docs`` must go so that every near-duplicate group keeps one: the first
    by doc_id (null last), then by a hash of the text.

    Returns surplus_id and surplus_key (the hash) of rows that go; where ``keeps_one`` is
    true, the row was repeated as it is and one of the repetitions stays.
    """
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                              fingerprints(F.col("text"), shingle).alias("fingerprint"))
                  .groupBy("doc_id", "text_key")
                  .agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("copies")))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("first")))
    firsts = _grouped(distinct, radius).groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    judged = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id"))
                       & (F.col("text_key") == F.col("first_key")), "left")
    return judged.select(F.col("doc_id").alias("surplus_id"), F.col("text_key").alias("surplus_key"),
                         F.isnotnull("first_key").alias("keeps_one"), "copies"
                         ).where("not keeps_one or copies > 1").drop("copies")
