"""Exact top-k search and URL rules, against plain computation."""

from __future__ import annotations

import math
import random

import pytest

from shipshape.llm import topk, urls


@pytest.mark.parametrize("blocks", [(4096, 16384), (3, 20)])
def test_top_products_match_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "VECTOR_BLOCK", blocks[1])
    draw = random.Random(9)
    rows = [(i, [draw.gauss(0, 0.1) for _ in range(6)]) for i in range(90)] + [(i, [0.5] * 6) for i in range(90, 120)]
    rows += [(120, None), (121, [None] * 6), (122, [math.nan] * 6), (123, [math.inf] * 6), (None, [1.0] * 6), (124, [2.0, 1.0])]
    vectors = topk.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, topk.top_products(vectors.where("vec_id % 20 = 0"), vectors, 7).collect()))
    held = {r.vec_id: r.vector for r in vectors.collect()}
    assert sorted(held) == [*range(120), 124]
    want = []
    for q in range(0, 120, 20):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(held[q], held[v])), v) for v in held if v != q)
        want += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:7], 1)]
    assert got == sorted(want)
    assert topk.top_products(vectors.limit(0), vectors).count() == 0


def test_all_blocks_meet_in_separate_partitions_and_scores_are_exact(spark, monkeypatch):
    """Small tables otherwise end in one partition, where every block meets every other."""
    monkeypatch.setattr(topk, "QUERY_BLOCK", 2)
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 20)
    draw = random.Random(4)
    # Half of the components are so large that their products need more than a float's mantissa.
    rows = [(i, [float(draw.randrange(-10 ** 7, 10 ** 7)) for _ in range(3)] + [draw.gauss(0, 0.1) for _ in range(3)])
            for i in range(100)]
    vectors = topk.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = sorted(map(tuple, topk.top_products(vectors.where("vec_id % 20 = 0"), vectors, 7).collect()))
    finally:
        spark.conf.set(name, before)
    held = {i: [math.floor(64 * x) for x in vector] for i, vector in rows}
    want = []
    for q in range(0, 100, 20):
        scores = sorted((-sum(a * b for a, b in zip(held[q], held[v])), v) for v in held if v != q)
        want += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:7], 1)]
    assert got == want


URLS = {
    "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
    "https://example.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
    "http://m.example.org/en/12#t": ("m.example.org", "/en/12", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "http://x.com?a=://y/de/": ("x.com", "", None, "allow"),
    "x.com/de/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_are_judged_by_the_longest_rule(spark):
    pages = spark.createDataFrame([(u, "old", 1) for u in URLS] * 2, "url string, verdict string, fit int")
    rules = urls.rule_table(spark, urls.EXAMPLE_RULES)
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(URLS)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == URLS
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
