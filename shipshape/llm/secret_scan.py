"""Secret scanning: known credential patterns and a token-efficiency test.

A tokenizer's vocabulary covers ordinary words, names and code with few tokens, while a
random string falls into very short ones. Strings with few characters per token are
therefore reported as random, after digests and identifiers of known shapes are excluded.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kinds that patterns find, in the order in which equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings long enough for the token-efficiency test. Short ones are only told from rare words
# when they also hold a digit or an upper-case letter after a lower-case one.
LEAST_CHARS = 12
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
LONG_CHARS = 20
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Characters per token below which long and short strings count as random.
CHARS_PER_TOKEN = 2.0
SHORT_CHARS_PER_TOKEN = 1.8
# Separators are tokens of their own and would make paths and constants look random.
SEPARATORS = re.compile(r"[+/_=-]+")
# Hex digests of common lengths, UUIDs, plain numbers, dates and times are no secrets.
DIGEST_CHARS = (32, 40, 56, 64, 96, 128)
KNOWN = re.compile(
    r"(?:" + "|".join(f"[0-9a-f]{{{size}}}" for size in DIGEST_CHARS) +
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+(?:T[0-9+-]+Z?)?)", re.IGNORECASE | re.ASCII)

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPANS = "array<struct<kind: string, start: int, end: int>>"


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast[bytes]:
    """A tiktoken rank file (about 1 MB), by default the one in TOKENIZER_DIR, sent to
    all executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Few characters per token between separators, and not of a known shape."""
    long = len(string) >= LONG_CHARS
    if KNOWN.fullmatch(string) or not (long or MIXED.search(string)):
        return False
    parts = SEPARATORS.split(string)
    tokens = sum(len(encoding.encode_ordinary(part)) for part in parts)
    return sum(map(len, parts)) < (CHARS_PER_TOKEN if long else SHORT_CHARS_PER_TOKEN) * tokens


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all spans, in order of start and kind. Where a pattern has
    matched inside a long string, the pieces around the match are tested for randomness."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end in spans)
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        pieces = []
        start = max(m.start(), reach)
        while at < len(taken) and taken[at][0] < m.end():
            pieces.append((start, taken[at][0]))
            reach = max(reach, taken[at][1])
            start = max(start, reach)
            at += 1
        pieces.append((start, m.end()))
        if not KNOWN.fullmatch(m[0]):
            spans += [(start, 3, end) for start, end in pieces
                      if end - start >= LEAST_CHARS and is_random(text[start:end], encoding)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def secret_spans(text: Column, ranks: Broadcast[bytes]) -> Column:
    """Spans (kind, start, end; code points, end exclusive) of whole texts, sorted by
    start, then kind. A null or empty text has none; spans of unlike kinds may overlap."""
    @F.pandas_udf(SPANS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            yield batch.map(lambda text: [dict(zip(("kind", "start", "end"), span))
                                          for span in find_secrets(text, encoding)])
    return run(F.coalesce(text, F.lit("")))


def without_digests(spans: Column) -> Column:
    """``spans`` without hex strings as long as common digests, which are no secrets."""
    return F.filter(spans, lambda s: (s["kind"] != "hex") | ~(s["end"] - s["start"]).isin(*DIGEST_CHARS))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping spans (in order of start) replaced by ``mark``."""
    @F.pandas_udf("string")
    def run(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, first, last in zip(texts, starts, ends):
            pieces, done = [], 0
            for start, end in zip(first, last):
                if start >= done:
                    pieces += [text[done:start], mark]
                done = max(done, end)
            out.append("".join([*pieces, text[done:]]))
        return pd.Series(out)
    return F.when(F.size(spans) > 0, run(F.coalesce(text, F.lit("")), spans["start"], spans["end"])).otherwise(text)
