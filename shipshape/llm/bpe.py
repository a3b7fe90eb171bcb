"""Byte-pair encoding with a tokenization automaton.

The merges of a tokenizer are compiled, one after another, into an automaton whose arcs
are tokens and whose accepted paths are exactly the token sequences that the merges
produce. Each merge ``a b -> c`` is a small gadget: it cuts the arc ``b`` after ``a``, adds
the arc ``c`` wherever ``a`` leaves, and gives ``c`` the state that ``b`` leads to. States
that a gadget copies keep a pointer to their origin and its age instead of a table of
50,000 arcs.

Words are read byte by byte with a second table, whose states are the beginnings of tokens.
One transition for each byte leads to the tokens that may end there. Every prefix of a word
has one accepted path, so just one of them follows the token before it, and the encoder
never goes back. The tokens are then read off from the end. Decoding emits the labels of arcs.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same split with the classes written out, ten times as fast, for texts whose
# characters all lie below U+0250.
BEYOND_LATIN = re.compile("[^\\x00-ɏ]")
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
LATIN_WORDS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
# Words kept with their tokens by each Python worker, and their length.
KEPT_WORDS = 80_000
KEPT_LENGTH = 64
# Pairs of tokens of which each Python worker remembers whether one follows the other.
KEPT_PAIRS = 120_000

# Stands for the token before the first one of a word.
START = -1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_words(text: str) -> list[str]:
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


class TokenAutomaton:
    """The automaton of one tokenizer file (byte-level BPE in JSON)."""

    def __init__(self, spec: bytes) -> None:
        file = json.loads(spec)
        letters = byte_letters()
        vocab = file["model"]["vocab"]
        self.labels: dict[int, bytes] = {i: bytes(map(letters.__getitem__, token))
                                         for token, i in vocab.items()
                                         if all(c in letters for c in token)}
        self.cut: dict[tuple[int, int], int] = {}
        self.origin: dict[int, tuple[int, int]] = {}
        self.age = dict.fromkeys(self.labels, 0)
        for step, merge in enumerate(file["model"]["merges"], 1):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._merge(vocab[a], vocab[b], vocab[a + b], step)
        self._read_by_bytes({label: i for i, label in self.labels.items() if self.age[i] or len(label) == 1})
        self.added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.labels |= {i: content.encode() for content, i in self.added.items()}
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")"
        ) if self.added else None
        self.words = _WordTable(self)

    def _merge(self, a: int, b: int, merged: int, step: int) -> None:
        pair = a, b
        self.cut[pair] = step
        self.origin[merged] = pair
        self.age[merged] = step

    def follows(self, state: int, token: int) -> bool:
        """Is there an arc ``token`` out of the state that ``state`` leads to?

        Go back through the gadgets that made the arc; none may have cut it. A new arc
        copies one that still exists after its merge's cut; a new state copies the arcs
        as they were before the cut.
        """
        cut, age = self.cut, self.age
        before = len(self.cut) + 1
        while True:
            if cut.get((state, token), before) < before:
                return False
            if age[token] >= age[state]:
                if not age[token]:
                    return True
                before = age[token] + 1
                token = self.origin[token][0]
            else:
                before = age[state]
                state = self.origin[state][1]

    def _judge(self, pair: int) -> bool:
        """Work out and keep whether the second token of a packed pair follows the first."""
        if len(self.known) > KEPT_PAIRS:
            self.known.clear()
        self.known[pair] = answer = self.follows(pair >> 32, pair & 0xFFFFFFFF)
        return answer

    def _read_by_bytes(self, ids: dict[bytes, int]) -> None:
        """Build the byte table. Its states are the beginnings of tokens, by length."""
        begun = sorted({label[:end] for label in ids for end in range(1, len(label) + 1)}, key=len)
        states = {b"": 0} | {begin: state for state, begin in enumerate(begun, 1)}
        self.arcs: dict[int, int] = {}
        self.known: dict[int, bool] = {}
        # For each state, the longest other one that it ends in and the longest token that it ends in.
        self.shorter, self.ending = array("i", [0]), array("i", [START])
        # For each token, its length and the longest other token that it ends in.
        self.size = array("i", [0]) * (max(ids.values()) + 1)
        self.inner = array("i", [START]) * len(self.size)
        for begin, state in states.items():
            if not state:
                continue
            self.arcs[states[begin[:-1]] << 8 | begin[-1]] = state
            shorter = next(states[begin[at:]] for at in range(1, len(begin) + 1) if begin[at:] in states)
            self.shorter.append(shorter)
            token = ids.get(begin, START)
            if token != START:
                self.size[token], self.inner[token] = len(begin), self.ending[shorter]
            self.ending.append(self.ending[shorter] if token == START else token)

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one pre-split word: one transition for each byte finds the token that
        ends there, and the last token leads to the ones before it."""
        arcs, shorter, ending = self.arcs, self.shorter, self.ending
        size, inner, known = self.size, self.inner, self.known
        state, last = 0, [START]
        for at, byte in enumerate(word, 1):
            while (reached := arcs.get(state << 8 | byte)) is None:
                state = shorter[state]
            state = reached
            token = ending[state]
            while size[token] < at:
                pair = last[at - size[token]] << 32 | token
                if known[pair] if pair in known else self._judge(pair):
                    break
                token = inner[token]
            last.append(token)
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at])
            at -= size[last[at]]
        return tokens[::-1]

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, packed as little-endian unsigned 32-bit."""
        if not text:
            return b""
        words = self.words
        if self.split_added is None or not self.split_added.search(text):
            return b"".join(map(words.__getitem__, split_words(text)))
        packed = []
        for i, part in enumerate(self.split_added.split(text)):
            if i % 2:
                packed.append(self.added[part].to_bytes(4, "little"))
            else:
                packed.extend(map(words.__getitem__, split_words(part)))
        return b"".join(packed)

    def decode(self, packed: bytes | None) -> str:
        """The text whose tokens are packed in ``packed``."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class _WordTable(dict):
    """Packed tokens by word, filled when a word is first asked for. Words not asked for
    again while half of the table is filled anew are forgotten."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.pop(word, None)
        if packed is None:
            packed = np.array(self.automaton.encode_word(word.encode()), "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed


@functools.lru_cache(maxsize=2)
def automaton(spec: bytes) -> TokenAutomaton:
    """One automaton for each tokenizer and Python worker."""
    return TokenAutomaton(spec)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level tokenizer in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[bytes]:
    """A tokenizer file (a few MB) read once and sent to all executors."""
    with open(tokenizer_file(path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _udf(tokenizer: Broadcast[bytes], kind: str,
         step: Callable[[TokenAutomaton], Callable]) -> Callable[[Column], Column]:
    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = step(automaton(tokenizer.value))
        for batch in batches:
            yield batch.map(one)
    return run


def encode_text(text: Column, tokenizer: Broadcast[bytes]) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit numbers,
    the format training readers map into memory. A null text has no tokens."""
    return _udf(tokenizer, "binary", lambda a: a.encode)(F.coalesce(text, F.lit("")))


def decode_tokens(tokens: Column, tokenizer: Broadcast[bytes]) -> Column:
    """The text of a column that :func:`encode_text` made; null is empty."""
    return _udf(tokenizer, "string", lambda a: a.decode)(F.coalesce(tokens, F.lit(b"")))


def encode_and_decode(text: Column, tokenizer: Broadcast[bytes]) -> Column:
    """tokens as by :func:`encode_text` and decoded, the text read back from them, both
    from one Python worker a task: two functions in a row would keep two in memory."""
    @F.pandas_udf("tokens binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = automaton(tokenizer.value)
        for batch in batches:
            tokens = batch.map(own.encode)
            yield pd.DataFrame({"tokens": tokens, "decoded": tokens.map(own.decode)})
    return run(F.coalesce(text, F.lit("")))
