"""Leading components and whitened vectors, against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipshape.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [int(c) for c in r]) for i, r in enumerate(rows)],
                                 "n int, vector array<long>")


@pytest.mark.parametrize("width,spread", [(40, 1.0), (40, 0.02), (3, 1.0)])
def test_components_match_a_full_decomposition(spark, width, spread):
    draw = np.random.default_rng(3)
    rows = np.floor(draw.standard_normal((400, width)) * (100 + 300 * spread * np.linspace(0, 1, width) ** 4) + 1000)
    rows = list(rows) + [rows[0]] * 50 + [None, [1, 2]]
    frame = _frame(spark, rows)
    model = whitening.fit(frame.select("vector"))
    data = np.unique(np.array(rows[:400]), axis=0)
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    count = min(4, width)
    assert (model.n, model.sums) == (len(data), data.sum(axis=0).astype(int).tolist())
    assert np.allclose(model.values, values[::-1][:count], rtol=1e-12)
    assert np.isclose(model.trace, values.sum()) and model.identity_error < 1e-9
    assert np.allclose(np.abs(np.sum(model.vectors * vectors[:, ::-1][:, :count], axis=0)), 1, atol=1e-12)
    got = {r.n: r.white for r in frame.select("n", whitening.whitened(F.col("vector"), model).alias("white")).collect()}
    want = (np.array(rows[:450]) - data.mean(axis=0)) @ (model.vectors / np.sqrt(model.values))
    assert np.allclose([got[i] for i in range(450)], want)
    assert got[450] is None and got[451] is None


def test_few_directions_and_none(spark):
    line = _frame(spark, [[i, 2 * i, 0, 5, 5, 5] for i in range(9)])
    model = whitening.fit(line.select("vector"))
    assert len(model.values) == 1 and np.isclose(model.values[0], model.trace)
    for rows in ([[1, 2, 3]] * 4, [None], [[]]):
        frame = _frame(spark, rows)
        model = whitening.fit(frame.select("vector"))
        assert len(model.values) == 0 and model.identity_error == 0
        assert frame.select(whitening.whitened(F.col("vector"), model)).count() == len(rows)
    assert whitening.fit(line.select("vector").limit(0)).n == 0
