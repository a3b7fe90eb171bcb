"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (all lengths up to
``ORDER``) that occur in both: a blended-spectrum presence kernel. A few texts of each
language serve as Nyström landmarks, and one ridge regression for each language, against
the rest, is fitted on the kernel with the landmarks. As the kernel is a product of
presence vectors, landmarks and regressions fold into one matrix at the end, and texts
are scored in batches by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
# n-grams are counted by hash in so many places.
PLACES = 1 << 16
BATCH = 64
# Bounds of the sample that the model is fitted on: different texts of each language (about;
# a random part of more), however long, and landmarks in all.
ROWS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text with ones at the places of its n-grams, scaled to length 1."""
    rows = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(rows, texts):
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        hashes = np.zeros(len(chars), np.uint32)
        for size in range(ORDER):
            if len(chars) <= size:
                break
            hashes = hashes[:len(chars) - size] * np.uint32(0x01000193) + chars[size:]
            row[(hashes * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _unpacked(texts: list[bytes]) -> np.ndarray:
    """``presence`` of texts whose places came as bits."""
    rows = np.unpackbits(np.frombuffer(b"".join(texts), np.uint8)).reshape(len(texts), PLACES).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Fit on the places of texts' n-grams, packed to bits, and their languages."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    labels = np.array(languages)
    each = max(1, LANDMARKS // len(names))
    chosen = [i for name in names for i in np.flatnonzero(labels == name)[:each]]
    marks = _unpacked([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    kernel = np.concatenate([_unpacked(texts[i:i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)])
    features = np.column_stack([kernel @ whiten, np.ones(len(texts))])
    targets = np.where(labels[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Every language weighs the same, however many rows the sample has of it.
    share = np.array([1 / (labels == label).sum() for label in labels])[:, None]
    inner = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(inner, features.T @ (targets * share))
    # The constant goes last; predict() adds it to every row.
    return LanguageModel(names, np.vstack([marks.T @ (whiten @ solved[:-1]), solved[-1:]]).astype(np.float32))


def _packed(text: Column) -> Column:
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([text])[0] > 0).tobytes() for text in texts])
    return run(text)


def train(docs: DataFrame) -> Broadcast[LanguageModel]:
    """Fit on about ROWS_PER_LANGUAGE different texts of each language of ``docs`` (text, lang).

    Texts are chosen by their hash, so copies count once and a language that fills the corpus
    needs no task of its own. Each comes to the driver as the places of its n-grams, which
    take the same room however long it is. Rows without text, letters or language are left
    out. Without any row the model knows no language.
    """
    known = (docs.select("text", F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("key"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    chosen = known.join(sizes, "lang").where(F.pmod("key", "texts") < ROWS_PER_LANGUAGE)
    sample = (chosen.groupBy("lang", "key").agg(F.min("text").alias("text"))
              .select("key", "lang", _packed(F.col("text")).alias("places")).toPandas().sort_values(["lang", "key"]))
    return docs.sparkSession.sparkContext.broadcast(fit(sample["places"].tolist(), sample["lang"].tolist()))


def predict(text: Column, model: Broadcast[LanguageModel]) -> Column:
    """lang_pred and score (0 to 1) of whole texts; ``und`` and 0 for a null text, one
    without letters, or a model without languages."""
    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, weights = model.value.languages, model.value.weights
        for batch in batches:
            found = [(UNKNOWN, 0.0)] * len(batch)
            known = np.flatnonzero(batch.notna()) if names else []
            for i in range(0, len(known), BATCH):
                rows = known[i:i + BATCH]
                scores = presence(batch.iloc[rows].tolist()) @ weights[:-1] + weights[-1]
                for row, best, value in zip(rows, scores.argmax(axis=1), scores.max(axis=1)):
                    found[row] = names[best], float(np.clip((value + 1) / 2, 0, 1))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])
    return run(F.when(text.rlike(r"\p{L}"), text))
