"""Toxicity scores from a learned lexicon, tolerant of misspelling and of quotation.

Training finds the terms that occur in toxic texts in many contexts and hardly anywhere
else. They form a trie; intersected with the Levenshtein automaton of a word it yields the
terms that the word misspells. The words around a hit tell whether it is quoted or
reported, which counts apart from abuse, and a small logistic regression turns the totals
of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.frames import stored

WORD = re.compile(r"[^\W_]+")
BETWEEN = r"[^\p{L}\p{N}]+"
# Bounds of the model: labels that it learns from (about; a random part of more), lexicon
# terms, innocent look-alikes, and texts of each class for the regression.
LABELS = 400_000
TERMS = 5_000
LOOKALIKES = 100_000
SAMPLE = 2_000
# Toxic texts that must hold a term: a quarter of them, within these bounds.
TERM_TEXTS = 2, 5
# The relative error of counted contexts.
SKETCH_ERROR = 0.2
# Terms shorter than this must be spelled exactly; longer ones may have one slip.
FUZZY_CHARS = 5
EDITS = 1
# Characters around a hit that decide about quotation, and what reports speech there.
CONTEXT = 60
REPORTING = frozenset(
    "said says say wrote writes called calls quote quoted quotes reported reports "
    "sagte sagt schrieb nannte zitat dit écrit appelé cite citation dijo dice escribió llamó cita".split())
QUOTES = re.compile("[\"“”„«»]")
KEPT_WORDS = 200_000


def build_trie(terms: Iterable[str]) -> dict:
    """Nodes by letter; ``""`` marks a node at which a term ends."""
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = {}
    return root


def misspelled(word: str, trie: dict, edits: int = EDITS) -> bool:
    """Is some term within ``edits`` insertions, deletions and replacements of ``word``?

    The Levenshtein automaton of the word walks the trie; a state is the number of letters
    read and of slips made so far.
    """
    todo = [(trie, 0, 0)]
    while todo:
        node, read, slips = todo.pop()
        if read == len(word):
            if "" in node:
                return True
        elif (then := node.get(word[read])) is not None:
            todo.append((then, read + 1, slips))
        if slips < edits:
            if read < len(word):
                todo.append((node, read + 1, slips + 1))
            for letter, then in node.items():
                if letter:
                    todo.append((then, read, slips + 1))
                    if read < len(word) and letter != word[read]:
                        todo.append((then, read + 1, slips + 1))
    return False


@dataclass
class ToxicityModel:
    terms: frozenset[str] = frozenset()
    innocent: frozenset[str] = frozenset()
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        fuzzy = [term for term in self.terms if len(term) >= FUZZY_CHARS]
        self.trie = build_trie(fuzzy)
        self.heads, self.tails = {t[:2] for t in fuzzy}, {t[-2:] for t in fuzzy}

    def looks_like_a_term(self, word: str) -> bool:
        """One slip leaves the first or the last two letters as they are, which rules out
        most words before their automaton is needed."""
        return (len(word) >= FUZZY_CHARS - EDITS and (word[:2] in self.heads or word[-2:] in self.tails)
                and misspelled(word, self.trie))


class _Severity(dict):
    """Weight by word: 1 for a term, a half for a word that misspells one."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        value = 1.0 if word in self.model.terms else 0.0
        if not value and word not in self.model.innocent and self.model.looks_like_a_term(word):
            value = 0.5
        if len(word) <= 64:
            self[word] = value
        return value


def is_quoted(text: str, start: int, end: int) -> bool:
    """Does the context window put the hit inside quotation marks or reported speech?"""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    if len(QUOTES.findall(before)) % 2 and QUOTES.search(after):
        return True
    return not REPORTING.isdisjoint(WORD.findall(before)[-4:])


def features(text: str, severity: _Severity) -> list[float]:
    """Whether there is abuse, how much, and the same for quoted terms."""
    text = text.lower()
    if len(severity) > KEPT_WORDS:
        severity.clear()
    abuse = quoted = 0.0
    if any(map(severity.__getitem__, WORD.findall(text))):
        for match in WORD.finditer(text):
            if weight := severity[match[0]]:
                if is_quoted(text, *match.span()):
                    quoted += weight
                else:
                    abuse += weight
    return [min(abuse, 1.0), math.log1p(abuse), min(quoted, 1.0), math.log1p(quoted)]


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton's method; both classes weigh the same."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    penalty = np.diag([ridge] * (rows.shape[1] - 1) + [1e-6])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (p - labels)) + penalty @ weights
        curve = rows.T @ (rows * (share * p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(curve, slope)
    return weights


def _lookalikes(model: Broadcast[ToxicityModel]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[model.value.looks_like_a_term(term) for term in batch["term"]]]
    return run


def train(docs: DataFrame, labels: DataFrame) -> Broadcast[ToxicityModel]:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Uses all labels up to LABELS, and a random part of about that size beyond. Null labels,
    texts and ids are left out. Without labels of both classes, or without terms that tell
    them apart, every text scores 0.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna()
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return spark.sparkContext.broadcast(ToxicityModel())
    total = sum(sizes.values())
    part = min(1.0, LABELS / total)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < LABELS).withColumn(
        "fits", F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.when(
            F.col("toxic"), math.ceil(part * sizes[True])).otherwise(math.ceil(part * sizes[False]))) < SAMPLE)
    marked = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(F.broadcast(chosen), "doc_id").select(F.lower("text").alias("text"), "toxic", "fits"))
    own = F.split("text", BETWEEN)
    # A term's contexts are told apart by the word before it: copies of one text bring no new
    # context, however many there are. Sketches count them in a few bytes a term. One long
    # text can hold a word of its own in many contexts, so several texts must have the term.
    pairs = F.arrays_zip(own.alias("term"), F.concat(F.array(F.lit("")), own).alias("before"))
    text_class = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("text"), F.lit(64)).cast("int"))
    placed = marked.select("toxic", text_class.alias("text_class"), F.explode(pairs).alias("w"))
    contexts = placed.where("length(w.term) > 2").groupBy(F.col("w.term").alias("term")).agg(
        F.approx_count_distinct(F.when(F.col("toxic"), F.col("w.before")), SKETCH_ERROR).alias("bad"),
        F.approx_count_distinct(F.when(~F.col("toxic"), F.col("w.before")), SKETCH_ERROR).alias("good"),
        F.bit_count(F.coalesce(F.bit_or(F.when(F.col("toxic"), F.col("text_class"))), F.lit(0))).alias("texts"))
    contexts = stored(contexts.where("bad + good > 1"))
    totals = contexts.agg(F.count("*").alias("terms"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not totals.bad or not totals.good:
        return spark.sparkContext.broadcast(ToxicityModel())

    # How surprising is a term's share of toxic contexts, given the share of all terms?
    base = totals.bad / (totals.bad + totals.good)
    least, most = TERM_TEXTS
    texts = min(most, max(least, math.ceil(sizes[True] / 4)))
    share = (F.col("bad") - 0.01) / (F.col("bad") + F.col("good"))
    surprise = (F.col("bad") + F.col("good")) * (
        share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    lexicon = (contexts.where((F.col("bad") > 9 * F.col("good")) & (F.col("texts") >= texts))
               .where(surprise > math.log(10 * totals.terms)).orderBy(F.desc(surprise), "term")
               .limit(TERMS).select("term").toPandas()["term"])
    terms = frozenset(lexicon)
    draft = spark.sparkContext.broadcast(ToxicityModel(terms))
    innocent = (contexts.where((F.col("good") > 1) & (F.length("term") >= FUZZY_CHARS - EDITS))
                .select("term", "good").mapInPandas(_lookalikes(draft), "term string, good int")
                .orderBy(F.desc("good"), "term").limit(LOOKALIKES).toPandas()["term"])
    model = ToxicityModel(terms, frozenset(innocent) - terms)

    sample = marked.where("fits")
    measured = sample.select("toxic", _features(
        F.col("text"), spark.sparkContext.broadcast(model)).alias("f")).toPandas()
    # Without a hit in any text nothing tells the classes apart, and no text is toxic.
    if measured["toxic"].nunique() == 2 and (found := np.stack(measured["f"])).any():
        model.weights = _logistic(found, measured["toxic"].to_numpy(float))
    return spark.sparkContext.broadcast(model)


def _features(text: Column, model: Broadcast[ToxicityModel]) -> Column:
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        severity = _Severity(model.value)
        for batch in batches:
            yield batch.map(lambda text: features(text, severity))
    return run(text)


def toxicity_score(text: Column, model: Broadcast[ToxicityModel]) -> Column:
    """Score from 0 to 1 of whole texts; null texts count as empty."""
    weights = model.value.weights
    if weights is None:
        return F.lit(0.0)
    total = F.lit(float(weights[-1]))
    found = _features(F.coalesce(text, F.lit("")), model)
    return F.aggregate(F.zip_with(found, F.lit([float(w) for w in weights[:-1]]), lambda x, w: x * w),
                       total, lambda a, b: a + b, lambda z: 1 / (1 + F.exp(-z)))
