"""Whitening against NumPy's double-precision solver."""

import numpy as np
import pytest

from voxframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def matrix_with(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    np.arange(40) + 1.0,
    10.0 ** -np.arange(0, 10, 0.25),
    np.r_[5, 5 + 1e-9, 5 + 2e-9, 3, 3, 1, np.linspace(0.1, 0.2, 20)],
    np.r_[5, 5 + 1e-6, 5 + 1e-7, 3, 1, np.linspace(0.1, 0.1001, 20)],
    np.ones(4), np.zeros(3), np.array([4.0]), np.r_[1e9, 1e3, 1, 1e-3],
])
def test_eigenvectors_in_double_precision(values):
    matrix = matrix_with(values)
    found, vectors = whitening.refined_eigenvectors(matrix)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size


def test_agrees_with_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(1, 0.1, 12) + draw.normal(size=12)).astype(np.float32)
    vectors[300:] = vectors[0]  # repeats count once in the fit
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [1.0, None] * 6, None), (902, [float("nan")] * 12, None), (903, [float("inf")] * 12, None), (904, [], None)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    steps = np.floor(vectors.astype(float) * 256).astype(int)
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (steps - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert table.index.tolist() == list(range(400)) and table.columns.tolist() == [1, 2, 3, 4]
    ratio = table.to_numpy() / expected
    assert np.allclose(np.abs(ratio), 1, atol=1e-8) and (np.ptp(np.sign(ratio), axis=0) == 0).all()
    first = found[found["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    assert np.allclose(found.groupby("component")["explained"].first(), values[:-5:-1] / values.sum())


def test_vectors_of_other_lengths_are_fitted_apart(spark):
    rows = [(1, [0.0, 1.0], ""), (2, [1.0, 0.0], ""), (3, [5.0], ""), (4, [7.0], ""), (5, [6.0], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 1, 3)]


def test_huge_entries_and_tables_without_variance(spark):
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 1.0], ""), (2, [-3e38, 1.0], ""), (3, [1.0, 1.0], "")], SCHEMA)).collect()
    assert len(huge) == 3 and all(row.deviation is None for row in huge if row.vec_id < 3)
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whitening.whiten(same).collect() == [] and whitening.whiten(same.limit(0)).collect() == []
