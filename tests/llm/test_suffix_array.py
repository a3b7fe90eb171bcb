"""Repeated byte strings by a sparse suffix array, against brute force."""

from __future__ import annotations

import collections
import random

import pytest

from corpus_rows import documents
from shipshape.llm import suffix_array


def _expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    own = [(t or "").encode() for t in texts]
    counts = collections.Counter(t[i:i + length] for t in own for i in range(len(t) - length + 1))
    out = []
    for text in own:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def _check(spark, texts: list[str | None], length: int) -> None:
    rows = suffix_array.drop_repeated_bytes(documents(spark, list(enumerate(texts))).repartition(4), length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    for i, want in enumerate(_expected(texts, length)):
        assert got[i] == want, (i, texts[i])


@pytest.mark.parametrize("crowd,flush,piece", [(20_000, 1 << 25, 1 << 22), (2, 100, 64)])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, crowd, flush, piece):
    monkeypatch.setattr(suffix_array, "CROWD", crowd)
    monkeypatch.setattr(suffix_array, "FLUSH", flush)
    monkeypatch.setattr(suffix_array, "PIECE", piece)
    draw = random.Random(5)
    texts: list[str | None] = ["".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(60)]
    passage = "".join(draw.choice("abcdefgh é") for _ in range(70))
    texts += [f"{draw.random()}{passage[draw.randrange(30):40 + draw.randrange(30)]}{draw.random()}" for _ in range(40)]
    texts += [None, "", "short", "same " * 50, "ü😀" * 9, passage, passage, passage + "x", "a" * 300]
    _check(spark, texts, 13)


def test_edits_and_copies_at_the_usual_length(spark):
    draw = random.Random(6)
    page = [draw.choice(["river", "stone", "lamp", "é", "quiet", "north"]) + str(draw.randrange(50)) for _ in range(900)]
    texts: list[str | None] = []
    for _ in range(12):
        own = list(page)
        for at in draw.sample(range(len(own)), 6):
            own[at] = "changed"
        texts.append(" ".join(own[draw.randrange(200):]))
    texts += [texts[0], " ".join(page[100:150]), " ".join(page[300:420]), "z" * 5000]
    _check(spark, texts, 400)


def test_empty_table(spark):
    assert suffix_array.drop_repeated_bytes(documents(spark, {1: "x"}).limit(0)).count() == 0


def test_reaches_match_all_pairs():
    draw = random.Random(7)
    length = 12
    contexts = list({("".join(draw.choice("ab") for _ in range(draw.randrange(7))).encode(),
                      b"aabbab" + "".join(draw.choice("ab") for _ in range(draw.randrange(7))).encode()) for _ in range(80)})
    got = suffix_array.shared_reaches([(a, b, False) for a, b in contexts], length)
    for i, (left, right) in enumerate(contexts):
        pairs = [(suffix_array.common_prefix(left[::-1], a[::-1]), suffix_array.common_prefix(right, b))
                 for j, (a, b) in enumerate(contexts) if i != j]
        valid = [p for p in pairs if sum(p) >= length]
        assert got[i] == (max((p[0] for p in valid), default=0), max((p[1] for p in valid), default=0))
