"""Removal of byte strings that repeat anywhere in a corpus, by a sparse suffix array.

A repeated string of ``length`` bytes holds, in all its copies, the same *block* of half
that length at the same place: one that starts or ends at the smallest hashed k-gram of
the string. So it is enough to sort the suffixes that start at such blocks, and only of
blocks that occur more than once.

Suffixes of one block meet in one task. It sorts them deep-shallow: multikey quicksort up
to ``SHALLOW`` bytes, then a blind trie for each group that still agrees. The trie tells
how far any two suffixes agree to the right; the bytes before the block, sorted at every
branch, tell how far they agree to the left. Where both together reach ``length`` bytes,
the text between them is repeated. Bytes are compared, never hashes alone.

A task sends each context once with the places that have it, so a passage that fills the
corpus reaches its block once from every task. Blocks with more than ``CROWD`` different
surroundings are not gathered: their strings are grouped one by one.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.frames import written

SHALLOW = 16
CROWD = 20_000
# Suffixes that a sorting task gets on average.
TASK_SUFFIXES = 20_000
# Bytes hashed at a time, and bytes of contexts that a task gathers before it sends them.
PIECE = 1 << 22
FLUSH = 1 << 25
# Digests of texts that a task remembers, to send copies once.
KNOWN_TEXTS = 100_000
# Bytes of a text key, and values that a broadcast may hold.
KEY = 16
BROADCAST_VALUES = 2_000_000

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@functools.lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def block_starts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the blocks of ``text`` start, their hashes and those of their surroundings.

    Every string of ``length`` bytes holds a block at a place that depends on the string alone.
    """
    gram, half = max(1, min(16, length // 4)), length // 2
    starts, blocks, contexts = [], [], []
    for first in range(0, len(text) - length + 1, PIECE):
        # A piece covers the strings that start in it; its blocks' surroundings reach further.
        low = max(0, first - length)
        data = np.frombuffer(text, np.uint8, min(len(text), first + PIECE + 2 * length) - low, low)
        size = 1 << max(16, len(data).bit_length())
        back = _powers(pow(BASE, -1, 1 << 64), size)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * _powers(BASE, size)[:len(data)], out=total[1:])
        begin, end = first - low, min(len(data), first - low + PIECE + length - 1)
        count = end - begin - gram + 1
        grams = _mixed((total[begin + gram:end + 1] - total[begin:begin + count]) * back[begin:begin + count])
        places = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(begin, begin + count, dtype=np.uint64)
        least = _smallest(places, length - gram + 1)
        anchors = (least[np.flatnonzero(np.diff(least, prepend=least[0] ^ np.uint64(1)))]
                   & np.uint64(0xFFFFFFFF)).astype(np.int64)
        own = np.unique(np.concatenate([anchors, anchors - half]))
        own = own[(own >= 0) & (own + half <= len(data))]
        left, right = np.maximum(own - (length - half), 0), np.minimum(own + length, len(data))
        starts.append(own + low)
        blocks.append(_mixed((total[own + half] - total[own]) * back[own]))
        contexts.append(_mixed((total[right] - total[left]) * back[left] + (own - left).astype(np.uint64)))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    found, at = np.unique(np.concatenate(starts), return_index=True)
    return found, np.concatenate(blocks)[at], np.concatenate(contexts)[at]


def _new_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of text, key and further columns whose text this task has not had before."""
    known: set[bytes] = set()
    for batch in batches:
        columns = [batch.column(0).cast(pa.binary()), *batch.columns[1:]]
        for row in zip(*(column.to_pylist() for column in columns)):
            if row[1] not in known:
                if len(known) < KNOWN_TEXTS:
                    known.add(row[1])
                yield row


def _list_blocks(length: int) -> Callable:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(_new_texts(batches), 1000):
            keys, found = [], []
            for text, key in rows:
                found.append(block_starts(text, length))
                keys.extend([key] * len(found[-1][0]))
            starts, blocks, contexts = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(starts), pa.array(blocks.view(np.int64)),
                 pa.array(contexts.view(np.int64))], names=["text_key", "start", "block", "context"])
    return listed


def _cut_contexts(length: int) -> Callable:
    """Contexts of blocks, each with its places: text keys and starts, packed."""
    half = length // 2
    names = ["place", "left", "right", "owners"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list[bytes]] = defaultdict(list)
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            for some in itertools.batched(held.items(), 5000):
                columns = [(xxhash.xxh3_64_intdigest(right[:half]) >> 1, left, right, b"".join(owners))
                           for (left, right), owners in some]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*columns)], names=names)

        for text, key, starts in _new_texts(batches):
            for start in starts:
                context = text[max(0, start - length + half):start], text[start:start + length]
                if context not in held:
                    size += 2 * length
                held[context].append(key + start.to_bytes(8, "little"))
                size += KEY + 8
                if size > FLUSH:
                    yield from sent()
                    held.clear()
                    size = 0
        yield from sent()
    return cut


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    a, b = a[:size], b[:size]
    if a == b:
        return size
    return size - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def multikey_quicksort(suffixes: list[bytes], depth: int) -> Iterator[list[bytes]]:
    """Sort by the first ``depth`` bytes, a multiple of four; yields groups that agree on them."""
    waiting = [(suffixes, 0)]
    while waiting:
        own, at = waiting.pop()
        if len(own) < 2 or at >= depth:
            if own:
                yield own
            continue
        pivot = own[len(own) // 2][at:at + 4]
        waiting.append(([s for s in own if s[at:at + 4] > pivot], at))
        waiting.append(([s for s in own if s[at:at + 4] == pivot], at + 4))
        waiting.append(([s for s in own if s[at:at + 4] < pivot], at))


class Branch:
    """Where suffixes that agree on ``depth`` bytes part; children by their next byte."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict[int, Branch | bytes]):
        self.depth, self.children = depth, children


def _byte(suffix: bytes, at: int) -> int:
    return suffix[at] if at < len(suffix) else -1


def blind_trie(suffixes: list[bytes]) -> Branch | bytes:
    """A trie of different suffixes that keeps only the places where they part. A new one
    goes down by single bytes, unchecked, and is then compared once with the leaf it finds."""
    root: Branch | bytes = suffixes[0]
    for new in suffixes[1:]:
        leaf = root
        while isinstance(leaf, Branch):
            leaf = leaf.children.get(_byte(new, leaf.depth)) or next(iter(leaf.children.values()))
        agree = common_prefix(new, leaf)
        above, node = None, root
        while isinstance(node, Branch) and node.depth < agree:
            above, node = node, node.children[_byte(new, node.depth)]
        if isinstance(node, Branch) and node.depth == agree:
            node.children[_byte(new, agree)] = new
            continue
        fork = Branch(agree, {_byte(leaf, agree): node, _byte(new, agree): new})
        if above is None:
            root = fork
        else:
            above.children[_byte(new, above.depth)] = fork
    return root


def shared_reaches(contexts: list[tuple[bytes, bytes, bool]], length: int) -> list[tuple[int, int]]:
    """For each context (bytes before a block, bytes from its start on, whether it occurs
    twice), how far strings of ``length`` bytes over the block that also occur elsewhere
    reach to the left and right of the block's start; (0, 0) without such a string."""
    half = length // 2
    reach = [(0, 0)] * len(contexts)
    before: dict[bytes, list[tuple[bytes, int]]] = defaultdict(list)
    for i, (left, right, twice) in enumerate(contexts):
        if twice and len(left) + len(right) >= length:
            reach[i] = len(left), len(right)
        before[right].append((left[::-1], i))

    def compare(members: list[tuple[bytes, int]], right: int) -> list[tuple[bytes, int]]:
        # The best partner to the left is a neighbour in this order.
        members.sort()
        for (a, i), (b, j) in itertools.pairwise(members):
            left = common_prefix(a, b)
            if left + right >= length:
                for k in (i, j):
                    reach[k] = max(reach[k][0], left), max(reach[k][1], right)
        return members

    for group in multikey_quicksort(list(before), min(SHALLOW, half // 4 * 4)):
        order = [blind_trie(group)]
        for node in order:
            if isinstance(node, Branch):
                order.extend(node.children.values())
        done: dict[int, list[tuple[bytes, int]]] = {}
        for node in reversed(order):
            if isinstance(node, bytes):
                done[id(node)] = compare(before[node], len(node))
            elif node.depth >= half:
                done[id(node)] = compare([m for child in node.children.values() for m in done.pop(id(child))],
                                         node.depth)
    return reach


def _sort_suffixes(length: int) -> Callable:
    """Contexts of whole blocks to the parts of texts that repeat."""
    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners: dict[tuple[bytes, bytes], list[bytes]] = defaultdict(list)
        for batch in batches:
            for left, right, places in zip(*(batch.column(name).to_pylist() for name in ("left", "right", "owners"))):
                owners[left, right].append(places)
        joined = [b"".join(places) for places in owners.values()]
        contexts = [(left, right, places != places[:KEY + 8] * (len(places) // (KEY + 8)))
                    for (left, right), places in zip(owners, joined)]
        keys, parts = [], []
        for places, (left, right) in zip(joined, shared_reaches(contexts, length)):
            if right:
                for at in range(0, len(places), KEY + 8):
                    start = int.from_bytes(places[at + KEY:at + KEY + 8], "little")
                    keys.append(places[at:at + KEY])
                    parts.append((start - left) * 2 * length + left + right)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(parts, pa.int64())],
                                         names=["text_key", "part"])
    return covered


def _list_strings(length: int) -> Callable:
    """Digests of all strings of ``length`` bytes over the given blocks."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, key, starts in _new_texts(batches):
            own = sorted({at for start in starts
                          for at in range(max(0, start - length + length // 2), min(start, len(text) - length) + 1)})
            for some in itertools.batched(own, 10_000):
                digests = [hashlib.blake2b(text[at:at + length], digest_size=KEY).digest() for at in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(some), pa.binary()), pa.array(digests, pa.binary()), pa.array(some, pa.int64())],
                    names=["text_key", "digest", "at"])
    return listed


def text_key(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * KEY))


def _edges(length: int) -> Callable:
    """Parts of a text, each start * 2 * length + size, to sorted starts and ends of spans."""
    @F.pandas_udf("array<long>")
    def edges(parts: pd.Series) -> pd.Series:
        out = []
        for own in parts:
            own = np.sort(own)
            first = own // (2 * length)
            last = np.maximum.accumulate(first + own % (2 * length))
            new = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
            out.append(np.column_stack([first[new], last[np.append(new[1:] - 1, len(own) - 1)]]).ravel())
        return pd.Series(out)
    return edges


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of bytes of different texts that belong to a string of ``length`` bytes which
    also starts elsewhere. ``texts`` has text and text_key; returns text_key and edges:
    start, end, start, end ..., ends exclusive. Texts without such a string have no row."""
    blocks = written(texts.mapInArrow(_list_blocks(length), "text_key binary, start long, block long, context long"))
    place = F.xxhash64("text_key", "start")
    # Written, so that Spark can split the join where one block or text has very many rows.
    twice = written(blocks.groupBy("block").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                    .where("low <> high").select("block"))
    repeated = written(blocks.join(twice, "block"))
    crowded = written(repeated.select("block", "context").distinct().groupBy("block").count()
                     .where(F.col("count") > CROWD).select("block"))

    def with_starts(rows: DataFrame) -> DataFrame:
        starts = written(rows.groupBy("text_key").agg(F.collect_set("start").alias("starts")))
        return texts.join(starts, "text_key").select("text", "text_key", "starts")

    tasks = repeated.count() // TASK_SUFFIXES + 1
    parts = (with_starts(repeated.join(crowded, "block", "left_anti"))
             .mapInArrow(_cut_contexts(length), "place long, left binary, right binary, owners binary")
             .repartition(tasks, "place").mapInArrow(_sort_suffixes(length), "text_key binary, part long"))
    if not crowded.isEmpty():
        strings = with_starts(repeated.join(crowded, "block", "left_semi")).mapInArrow(
            _list_strings(length), "text_key binary, digest binary, at long")
        place = F.xxhash64("text_key", "at")
        twice = written(strings.groupBy("digest").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                        .where("low <> high").select("digest"))
        parts = parts.union(strings.join(twice, "digest").select(
            "text_key", F.col("at") * 2 * length + length))
    return parts.groupBy("text_key").agg(F.collect_set("part").alias("parts")).select(
        "text_key", _edges(length)("parts").alias("edges"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, spans = [], [], []
        for text, edges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("edges").to_pylist()):
            text, edges = text or b"", edges or []
            cuts = [0, *edges, len(text)]
            sizes.append(len(text))
            spans.append(len(edges) // 2)
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])) if edges else text)
        removed = [size - len(left) for size, left in zip(sizes, kept)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (UTF-8 bytes) of every row of ``docs``.

    Every copy of a repeated string of ``length`` bytes goes, the first one too; strings are
    judged on the texts as given and may end within a character. Null texts are empty. Of
    repeated rows each one repeats the other.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    whole = (keyed.where(F.octet_length("text") >= length)
             .groupBy("text_key", F.octet_length("text").cast("long").alias("size")).count().where("count > 1"))
    spans = repeated_spans(keyed.where(F.octet_length("text") >= length).select("text", "text_key"), length)
    everything = whole.select("text_key", F.array(F.lit(0).cast("long"), "size").alias("edges"))
    spans = written(everything.union(spans.join(whole, "text_key", "left_anti")))
    texts, values = spans.agg(F.count("*"), F.sum(F.size("edges"))).first()
    if 4 * texts + (values or 0) <= BROADCAST_VALUES:
        spans = F.broadcast(spans)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "text_key", "left").select("doc_id", "text", "edges").mapInArrow(
        _keep, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
