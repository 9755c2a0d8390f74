"""Whitened components equal those of a plain eigendecomposition; odd rows have defined results."""

import numpy as np
import pytest

from reelpulse.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def made_up_vectors(n, width, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(1, 3, width) + np.outer(rng.normal(size=n), np.ones(width))).astype(np.float32)


def expected(vectors):
    """n, sums, variances (falling) and directions of the different vectors on the grid."""
    x = np.unique(np.floor(vectors.astype(float) * 256), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return len(x), x.sum(axis=0), values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("n, width", [(40, 3), (300, 20), (500, 150)])
def test_equals_a_plain_eigendecomposition(spark, n, width):
    vectors = made_up_vectors(n, width)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(n + i, vectors[0].tolist(), 1, "x") for i in range(50)]
    odd = [(900, None, 1, "x"), (901, [None] * width, 1, "x"), (902, [float("nan")] * width, 1, "x"), (903, [float("-inf")] * width, 1, "x"), (904, [], 1, "x"), (905, [1.0], 1, "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7)).collect()
    number, sums, values, directions = expected(vectors)
    assert sorted(r.vec_id for r in found) == list(range(n + 50)) and {r.n for r in found} == {number}
    kept = min(4, width)
    x = np.floor(np.array([rows[r.vec_id][1] for r in found]) * 256)
    plain = (x - sums / number) @ directions[:, :kept] / np.sqrt(values[:kept])
    assert np.abs(np.abs(np.array([r.whitened for r in found])) - np.abs(plain)).max() < 1e-7
    assert [r.deviation for r in found] == [int(v) for v in ((number * x - sums) ** 2).sum(axis=1)]
    assert np.allclose(found[0].explained, values[:kept] / values.sum(), rtol=1e-9) and found[0].identity_error < 1e-9


def test_tables_without_variance(spark):
    empty = whiten(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and "identity_error" in empty.columns
    single = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (None, [1.0, 2.0], 1, "x")], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in single] == [(1, 0, [])] * 2
    line = whiten(spark.createDataFrame([(i, [float(i), 5.0, -float(i)], 1, "x") for i in range(9)], SCHEMA)).collect()
    assert all(len(r.whitened) == 1 and r.explained == pytest.approx([1.0]) for r in line)


def test_large_numbers_stay_exact(spark):
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame([(1, [2.0**20, 0.0], 1, "x"), (2, [0.0, 1.0], 1, "x"), (3, [2.0**40, 1.0], 1, "x")], SCHEMA)).collect()}
    x = {1: (2**28, 0), 2: (0, 256), 3: (2**48, 256)}
    sums = [sum(v[k] for v in x.values()) for k in range(2)]
    exact = {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in x.items()}
    assert found == {i: v if v < 2**63 else None for i, v in exact.items()}


def test_joined_spectra_equal_one_of_all_vectors():
    x = np.floor(made_up_vectors(60, 12).astype(float) * 256)
    x[30:35] = x[0]
    first, second = Spectrum(1, x[0]), Spectrum(1, x[20])
    for v in x[1:20]:
        first.add(v)
    for v in x[21:]:
        second.add(v)
    first.join(second)
    scatter = np.cov(x.T, bias=True) * len(x)
    assert np.abs(first.vectors * first.values @ first.vectors.T - scatter).max() < 1e-9 * np.abs(scatter).max()
    assert np.abs(first.vectors.T @ first.vectors - np.eye(12)).max() < 1e-12 and np.allclose(first.mean, x.mean(axis=0))
