"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores, one for each slice of the dimensions.
Phase one gathers the best entries of every slice's local list; the k-th best of
their whole scores is a cutoff that the true top k reach. An entry that reaches it
has at least ``cutoff / slices`` in some slice, so phase two sends every query its
cutoff and collects only such entries, and phase three resolves their remaining
partial scores exactly. Queries meet all vectors in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.frames import stored

SLICES = 2
QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384
# Rows of a block scored at once: 4096 queries x 1024 vectors x 8 bytes = 32 MB.
STRIP = 1024
EXACT = 2 ** 53
LONG_MAX = 2 ** 63 - 1

ENTRY = "query_id long, vec_id long, score long"


def scaled_vectors(rows: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and the integer vector ``floor(scale * x)`` of every usable row.

    Rows whose id or vector is null, or whose vector holds a null, NaN or infinity,
    take no part.
    """
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _whole(matrix: np.ndarray, bound: float) -> np.ndarray:
    """The matrix in a type that holds sums up to ``bound`` exactly: floats while they fit
    their mantissa, else longs, else Python integers."""
    if bound < EXACT:
        return matrix
    return matrix.astype("int64") if bound < LONG_MAX / 2 else np.vectorize(int, otypes=[object])(matrix)


def _strips(queries: pd.DataFrame, vectors: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For every strip of vectors: their ids and the exact partial scores by slice, all of
    one type, so that their sums are exact too."""
    if queries.empty or vectors.empty:
        return
    width = max(queries["vector"].map(len).max(), vectors["vector"].map(len).max(), 1)
    wanted = _matrix(queries["vector"], width)
    slices = np.array_split(np.arange(width), SLICES)
    for at in range(0, len(vectors), STRIP):
        part = vectors.iloc[at:at + STRIP]
        held = _matrix(part["vector"], width)
        bound = np.abs(wanted).max() * np.abs(held).max() * width
        asked, held = _whole(wanted, bound), _whole(held, bound)
        yield part["vec_id"].to_numpy(), [asked[:, s] @ held[:, s].T for s in slices]


def _best(query_ids: np.ndarray, rows: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray,
          k: int) -> pd.DataFrame:
    """The k best entries of every query, each vector once a row it fills."""
    scores = np.clip(scores, -LONG_MAX - 1, LONG_MAX) if scores.dtype == object else scores
    found = pd.DataFrame({"query_id": query_ids[rows], "vec_id": vec_ids,
                          "score": scores.astype("int64")})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _gather(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Phase one: whole scores of the entries that lead some slice's local list."""
    def gather(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        ids, found = queries["query_id"].to_numpy(), []
        for vec_ids, partial in _strips(queries, vectors):
            total = sum(partial)
            own = ids[:, None] == vec_ids[None, :]
            lead = np.zeros(own.shape, bool)
            for scores in partial:
                ranked = np.where(own, -np.inf, scores.astype(float))
                top = np.argpartition(-ranked, min(k, len(vec_ids)) - 1, axis=1)[:, :k]
                np.put_along_axis(lead, top, True, axis=1)
            rows, cols = np.nonzero(lead & ~own)
            found.append(_best(ids, rows, vec_ids[cols], total[rows, cols], k))
        both = pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])
        both = both.sort_values(["query_id", "score"], ascending=[True, False])
        return both.groupby("query_id").head(k).astype("int64")
    return gather


def _resolve(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Phases two and three: entries above the uniform threshold, then exactly."""
    def resolve(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        ids, found = queries["query_id"].to_numpy(), []
        cutoff = queries["cutoff"].astype(float).fillna(-np.inf).to_numpy()[:, None]
        # A score held at the lower end of a long's range says nothing.
        cutoff = np.where(cutoff > -LONG_MAX, cutoff, -np.inf)
        # A float cannot hold every long; one step down keeps the threshold safe.
        share = np.nextafter(cutoff / SLICES, -np.inf)
        for vec_ids, partial in _strips(queries, vectors):
            enough = np.zeros(partial[0].shape, bool)
            for scores in partial:
                enough |= scores.astype(float) >= share
            enough &= ids[:, None] != vec_ids[None, :]
            rows, cols = np.nonzero(enough)
            total = sum(scores[rows, cols] for scores in partial)
            keep = total.astype(float) >= np.nextafter(cutoff[rows, 0], -np.inf)
            found.append(_best(ids, rows[keep], vec_ids[cols[keep]], total[keep], k))
        both = pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])
        both = both.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return both.groupby("query_id").head(k).astype("int64")
    return resolve


def _blocks(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Both frames hold vec_id and vector (see :func:`scaled_vectors`). Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id. A query gets fewer rows when fewer candidates exist, and none when it
    is alone. Vectors of unlike lengths compare as if filled up with zeros.
    Scores beyond a long's range are held at its ends.
    """
    queries, vectors = stored(queries), stored(vectors)
    query_blocks = _blocks(queries.count(), QUERY_BLOCK)
    vector_blocks = _blocks(vectors.count(), VECTOR_BLOCK)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side. Block numbers are
        integers on both sides: a long is dealt to another partition than an equal integer."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    held = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)

    def meet(asked: DataFrame, step: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
        asked = dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks)
        asked = asked.withColumnRenamed("vec_id", "query_id")
        cell = ["query_block", "vector_block"]
        # toDF() tells its columns apart from those of the vectors it may come from.
        return (asked.toDF(*asked.columns).groupBy(*cell)
                .cogroup(held.groupBy(*cell)).applyInPandas(step, ENTRY))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (meet(queries, _gather(k))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
               .groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("cutoff"))
               .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "cutoff"))
    return (meet(queries.join(cutoffs, "vec_id", "left"), _resolve(k))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
