"""Near-duplicates and repeated passages, against brute force."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from corpus_rows import documents
from shipshape.llm import simhash, substrings
from shipshape.llm.components import connected_components


def test_masks_cover_every_pair_within_the_radius():
    draw = random.Random(1)
    for turn in range(3):
        masks = simhash.covering_masks(3, turn)
        for _ in range(2000):
            difference = sum(1 << i for i in draw.sample(range(64), 3))
            assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("bucket", [1, 512])
def test_links_connect_like_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    draw = random.Random(2)
    prints = {0}
    for _ in range(12):
        value = draw.getrandbits(63)
        for _ in range(12):
            prints.add(value)
            for bit in draw.sample(range(63), draw.randrange(1, 5)):
                value ^= 1 << bit
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(frame)).collect()}
    group = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            group[p] = min(group[q] for q in prints if (p ^ q).bit_count() <= 3)
    assert {p: got.get(p, p) for p in prints} == group


def test_near_duplicates_with_odd_rows(spark):
    text = "One two three four five six seven"
    docs = documents(spark, [(5, text), (3, text.upper()), (9, None), (8, " \n"), (7, "other words here"), (7, "other words here")])
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("flush", [50, 2_000_000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, flush):
    monkeypatch.setattr(substrings, "FLUSH", flush)
    draw, window = random.Random(3), 5
    passage = " ".join(str(draw.random()) for _ in range(9))
    rows = [(i, " ".join(draw.choice("abc") for _ in range(draw.randrange(30)))) for i in range(30)]
    rows += [(40, f"x {passage} y"), (41, f"{passage}\tz {passage}"), (42, None), (43, ""), (44, "same " * 40), (45, "ü 😀 " * 3)]
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(
        documents(spark, rows).repartition(4), window).collect()}
    counts = collections.Counter(tuple(own[i:i + window]) for _, t in rows for own in [(t or "").split()]
                                 for i in range(len(own) - window + 1))
    for doc_id, text in rows:
        own = (text or "").split()
        gone = {j for i in range(len(own) - window + 1) if counts[tuple(own[i:i + window])] > 1
                for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        row = got[doc_id]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept), doc_id


def test_gaps_round_trip():
    import numpy as np
    places = np.array([0, 1, 65534, 65535 * 2, 65535 * 4, 65535 * 4 + 65535, 10 ** 7])
    assert substrings._places(substrings._gaps(places)).tolist() == places.tolist()


def test_lists_of_documents_spread_over_the_blocks(spark):
    docs = spark.range(64).select(F.col("id").alias("doc_id"), F.lit(0).alias("text_key"), F.lit("a b c d").alias("text"))
    sent = docs.repartition(8).mapInArrow(substrings._send(2, 8), substrings.PACKED)
    assert sent.where("kind = 0").select("place").distinct().count() == 8
