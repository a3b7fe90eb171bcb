"""Removal of passages that repeat anywhere in a corpus.

Texts are parsed against an index of the whole corpus in the manner of relative
Lempel-Ziv factoring. The index holds every phrase of ``window`` words and is cut into
reference blocks by phrase hash; each document is looked up in every block. A factor
grows word by word for as long as its next phrase also starts elsewhere, phrases
across the end of one factor and the start of the next are looked up like all others,
and factors of at least ``window`` words are duplicate spans.

Phrases travel as packed arrays, a few bytes each. A task first settles phrases that
repeat among its own documents and sends one of each, so a passage that fills the
corpus reaches its block once from every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that a task gathers before it sends them.
FLUSH = 2_000_000
KEPT_WORDS = 300_000
# Odd factor of the rolling phrase hash, and of the step that spreads its bits.
BASE = 0x9E3779B97F4A7C15
SPREAD = 0xD6E8FEB86659FD93

PACKED = "place long, part long, kind int, first binary, second binary"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS and len(word) <= 64:
            self[word] = value
        return value


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def phrase_hashes(words: list[bytes], window: int, known: dict[bytes, int]) -> np.ndarray:
    """A 64-bit hash of every run of ``window`` words, in time linear in the text."""
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = 1 << max(16, len(words).bit_length())
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, size)[:len(words)], out=total[1:])
    rolled = (total[window:] - total[:-window]) * _powers(pow(BASE, -1, 1 << 64), size)[:count]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(SPREAD)
    return rolled ^ rolled >> np.uint64(29)


def _gaps(places: np.ndarray) -> bytes:
    """Ascending numbers as differences, mostly in 16 bits: 65535 says that the
    difference is at least that, and the rest follows."""
    steps = np.diff(places, prepend=0)
    jumps = steps // 65535
    out = np.full(len(steps) + int(jumps.sum()), 65535, np.uint16)
    out[np.arange(len(steps)) + np.cumsum(jumps)] = steps % 65535
    return out.tobytes()


def _places(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint16).astype(np.int64)
    return np.cumsum(steps)[steps != 65535]


def _send(window: int, blocks: int):
    """Phrases of a task's documents: one row for every reference block, one with
    what the task settled itself, and one that says whose phrases they are."""
    schema = pa.schema([("place", pa.int64()), ("part", pa.int64()), ("kind", pa.int32()),
                        ("first", pa.binary()), ("second", pa.binary())])

    def flush(part: int, ids: list[tuple[int, int, int]], hashes: list[np.ndarray]) -> pa.RecordBatch:
        # Task and flush both count, so that tasks do not all choose the same few places.
        home = ((part >> 32) + (part & 0xFFFFFFFF)) % blocks
        everything = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(everything, kind="stable")
        ranked = everything[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        group = np.cumsum(new) - 1
        again = np.bincount(group, minlength=1)[group] > 1 if len(group) else new
        rows = [(home, part, 0, np.array(ids, np.int64).tobytes(), b""),
                (home, part, 1, _gaps(np.sort(order[again])), b"")]
        sent = np.sort(order[new])
        values = everything[sent]
        block = (values >> np.uint64(33)) % np.uint64(blocks)
        by_block = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[by_block], np.arange(blocks + 1))
        for i in np.nonzero(np.diff(edges))[0]:
            own = by_block[edges[i]:edges[i + 1]]
            rows.append((int(i), part, 2, values[own].tobytes(), _gaps(sent[own])))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*rows), schema)], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        part = TaskContext.get().partitionId() << 32
        ids: list[tuple[int, int, int]] = []
        hashes: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text_key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = phrase_hashes((text or "").encode().split(), window, known)
                if len(found):
                    ids.append((doc_id, text_key, len(found)))
                    hashes.append(found)
                    held += len(found)
                if held >= FLUSH:
                    yield flush(part, ids, hashes)
                    part, ids, hashes, held = part + 1, [], [], 0
        if held:
            yield flush(part, ids, hashes)
    return send


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer, within a reference block, which phrases start more than once."""
    asked: list[tuple[int, bytes, bytes]] = []
    for batch in batches:
        kinds = batch.column("kind").to_numpy()
        yield batch.filter(pa.array(kinds != 2))
        rows = batch.filter(pa.array(kinds == 2))
        asked.extend(zip(rows.column("part").to_pylist(), rows.column("first").to_pylist(),
                         rows.column("second").to_pylist()))
    if not asked:
        return
    values = np.concatenate([np.frombuffer(first, np.uint64) for _, first, _ in asked])
    ranked = np.sort(values)
    repeated = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    del values, ranked
    if not len(repeated):
        return
    for part, first, second in asked:
        own = np.frombuffer(first, np.uint64)
        at = np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)
        if (hit := repeated[at] == own).any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([0]), pa.array([part]), pa.array([1], pa.int32()),
                 pa.array([_gaps(_places(second)[hit])], pa.binary()), pa.array([b""], pa.binary())],
                names=["place", "part", "kind", "first", "second"])


def _factor(window: int):
    """Join the repeated phrases of each document to factors."""
    def factor(rows: pd.DataFrame) -> pd.DataFrame:
        owners = np.frombuffer(rows.loc[rows["kind"] == 0, "first"].iloc[0], np.int64).reshape(-1, 3)
        ends = np.cumsum(owners[:, 2])
        hits = np.zeros(int(ends[-1]), bool)
        for packed in rows.loc[rows["kind"] == 1, "first"]:
            hits[_places(packed)] = True
        found = []
        for (doc_id, text, size), end in zip(owners.tolist(), ends.tolist()):
            own = hits[end - size:end]
            if own.any():
                covered = np.zeros(size + window, np.int32)
                covered[:size] = own
                covered[window:] -= own
                edge = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
                found.append((doc_id, text, edge.tolist()))
        return pd.DataFrame(found, columns=["id", "text_key", "edges"])
    return factor


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Spans of words that belong to a phrase of ``window`` words which also starts
    elsewhere, in the same document or another.

    Returns id (a hash of doc_id), text_key and edges: start, end, start, end ... in
    words, ends exclusive. Documents without such a phrase have no row.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(_send(window, blocks), PACKED)
            .repartition(blocks, "place").mapInArrow(_look_up, PACKED)
            .groupBy("part").applyInPandas(_factor(window), "id long, text_key long, edges array<int>")
            .dropDuplicates(["id", "text_key"]))


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, words, removed = [], [], []
        for text, edges in zip(batch["text"], batch["edges"]):
            own = (text or "").encode().split()
            words.append(len(own))
            if edges is not None and len(edges):
                cuts = [0, *map(int, edges), len(own)]
                own = [w for i in range(0, len(cuts), 2) for w in own[cuts[i]:cuts[i + 1]]]
            removed.append(words[-1] - len(own))
            kept.append(b" ".join(own).decode())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_removed": removed,
                            "kept_text": kept})


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of ``docs``.

    Every copy of a repeated passage goes, the first one too, and what is left is
    joined by single spaces. Passages are judged on the texts as given. Null texts
    have no words; of repeated rows each one repeats the other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (keyed.join(repeated_spans(docs, window), ["id", "text_key"], "left")
            .select("doc_id", "text", "edges")
            .mapInPandas(_keep, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))
