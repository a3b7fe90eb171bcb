"""Benchmark passages in documents, against a search of every window."""

from __future__ import annotations

import random

from corpus_rows import documents
from shipshape.llm import decontaminate




def _words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        c = c.lower() if c.isascii() else c
        if c.isascii() and not (c.isdigit() or "a" <= c <= "z"):
            out += [word] if word else []
            word = ""
        else:
            word += c
    return out


def test_matches_a_search_of_every_window(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice(["a", "b", "The", "É", "x1", "zeta"]) for _ in range(n))
    items = [(1, prose(14)), (2, prose(10)), (3, "the zeta"), (3, "the zeta"), (10, None), (11, " ,. "), (None, prose(12))]
    docs = [(i, prose(draw.randrange(60))) for i in range(40)]
    docs += [(50, items[0][1] + "! " + items[0][1]), (51, None), (52, ""), (53, "so, " + items[1][1].upper().replace("É", "É"))]
    got = {r.doc_id: r for r in decontaminate.contamination(
        documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        own, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            for at in range(max(1, len(item) - 9) if item else 0):
                window = item[at:at + 10]
                for i in range(len(own) - len(window) + 1):
                    if own[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found |= {str(item_id)} if item_id is not None else set()
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row["items"], row.contaminated) == (
            len(own), len(hit), len(found), sorted(found), bool(hit)), doc_id


def test_empty_tables_and_proximity(spark):
    docs = documents(spark, {1: "a b c d e f", 2: "f x x x x x x a", 3: "a a a"})
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, none).where("contaminated").count() == 0
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
    pairs = spark.createDataFrame([("a", "f"), ("a", "a")], "first string, second string")
    assert [r.doc_id for r in decontaminate.proximity_matches(docs, pairs, 5).collect()] == [1]
