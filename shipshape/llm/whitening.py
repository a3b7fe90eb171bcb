"""Whitening of embeddings along their leading principal components.

The components come from Chebyshev-filtered subspace iteration: the covariance is never
formed. A block of vectors Q is multiplied by it in passes over the data, each task
returning the centred X'XQ of its rows. A polynomial of those products damps the part of
the spectrum below the block; QR and a Rayleigh-Ritz step then give the components, until
their residuals certify them. A block that does not separate from the rest is widened, at
the latest to the whole space.

Vectors are whole numbers (scale and round them first), so that counts and sums are exact.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.frames import written

DEGREE = 8
# Residuals, as a share of the largest eigenvalue, below which a component is certified,
# and above which one that no longer improves is not.
CERTIFIED, ROUNDING = 1e-14, 1e-12
# Rounds that a block gets before it is widened.
PATIENCE = 6


@dataclasses.dataclass(frozen=True)
class Whitening:
    """n and sums of the fitted vectors; values and vectors (a column each) of the leading
    components, largest first; the covariance's trace; how far the fitted vectors, once
    whitened, are from an identity covariance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(data: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all rows, flat: one small array from each task."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)).ravel() for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])
    rows = data.mapInArrow(parts, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(rows.collect(), key=lambda r: r.cell)])


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, bound: float, top: float) -> np.ndarray:
    """``block`` after a Chebyshev polynomial that stays small on eigenvalues 0 to ``bound``
    and is scaled to 1 at ``top``."""
    middle = bound / 2
    first = scale = middle / (top - middle)
    last, now = block, (multiply(block) - middle * block) * (scale / middle)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        last, now = now, (multiply(now) - middle * now) * (2 * after / middle) - scale * after * last
        scale = after
    return now


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on the different vectors of the first column (array<long>), each counted once.

    Null vectors, and those not as long as most, take no part. There are fewer components
    where the vectors do not vary in as many directions, and none without vectors.
    """
    name = vectors.columns[0]
    data = written(vectors.select(name).where(F.col(name).isNotNull()).distinct())
    sizes = data.groupBy(F.size(name).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not sizes or not sizes[0]["size"]:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    width, n = sizes[0]
    data = data.where(F.size(name) == width)
    sums = [int(s) for s in _summed(data, lambda x: x.sum(axis=0), "long")]
    mean = np.array([s / n for s in sums])
    trace = float(_summed(data, lambda x: np.square(x - mean).sum(axis=0)).sum()) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return _summed(data, part).reshape(block.shape) / n

    draw = np.random.default_rng(11)
    block = np.linalg.qr(draw.standard_normal((width, min(width, 3 * components + 4))))[0]
    wanted, best, waited = min(components, width), np.inf, 0
    while True:
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = float(np.linalg.norm(product - block * values, axis=0)[:wanted].max())
        whole = block.shape[1] == width
        floor = max(values[0], 0)
        if residual <= CERTIFIED * floor or whole or (residual <= ROUNDING * floor and residual > best / 2):
            break
        best, waited = min(best, residual), waited + 1
        if waited > PATIENCE:
            more = draw.standard_normal((width, min(block.shape[1], width - block.shape[1])))
            block, best, waited = np.linalg.qr(np.column_stack([block, more]))[0], np.inf, 0
            continue
        bound = max(values[-1], 1e-9 * floor)
        block = np.linalg.qr(_filtered(multiply, block, bound, max(values[0], 2 * bound)))[0]
    kept = int((values[:wanted] > 1e-12 * trace).sum()) if trace else 0
    values, block = values[:kept], block[:, :kept]
    # Either sign is right; the largest entry is positive, so that runs agree.
    block = block * np.sign(block[np.abs(block).argmax(axis=0), np.arange(kept)]) if kept else block

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ block / np.sqrt(values)
        return white.T @ white
    error = float(np.abs(_summed(data, covariance).reshape(kept, kept) / n - np.eye(kept)).max()) if kept else 0.0
    return Whitening(n, sums, values, block, trace, error)


def whitened(vector: Column, model: Whitening) -> Column:
    """``vector`` centred, projected on the components and scaled to variance 1 along each;
    null for a vector that is null or of another length than the fitted ones."""
    mean = np.array([s / model.n for s in model.sums])
    turn = model.vectors / np.sqrt(model.values)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series([None if v is None or len(v) != len(mean) else (v - mean) @ turn for v in vectors], dtype=object)
    return project(vector)
