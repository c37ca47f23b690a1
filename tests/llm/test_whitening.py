"""Whitened vectors against numpy on the whole set, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswork.llm.whitening import quantise, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((60, 5)) * [1, 2, 3, 4, 0]).round(2).tolist()
    return [*rows, *[rows[0]] * 40, rows[1]]


def _whiten(spark, rows, **settings):
    df = spark.createDataFrame([(i, v, 0, "own") for i, v in enumerate(rows)], SCHEMA).repartition(3)
    return whiten(df.select("vec_id", "component", quantise(F.col("embedding")).alias("x")), **settings).toPandas()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, vectors, by_count):
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    got = _whiten(spark, vectors + odd, components=3, by_count=by_count)
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    fit = x if by_count else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ directions[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.columns) == [1, 2, 3] and list(table.index) == list(range(len(vectors)))
    signs = np.sign((table.to_numpy() * want).sum(axis=0))
    assert np.allclose(table.to_numpy() * signs, want, atol=1e-9)
    assert got.n.unique().tolist() == [n] and got.identity_error.max() < 1e-9
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), variances[:-4:-1] / variances.sum())


def test_directions_without_variance_have_no_component(spark, vectors):
    assert sorted(_whiten(spark, vectors).component.unique()) == [1, 2, 3, 4]
    for rows in ([], [None, []], [[1.0, 2.0]] * 3):
        got = _whiten(spark, rows)
        assert len(got) == 0 and list(got.columns)[:4] == ["vec_id", "component", "n", "deviation"]
