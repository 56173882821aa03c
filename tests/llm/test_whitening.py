"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from telemetra.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def full(vectors):
    """Whole numbers, squared distances from the mean, eigenvalues and -vectors."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return np.square(len(x) * x - x.sum(axis=0)).sum(axis=1), centred, values[::-1], axes[:, ::-1]


def test_table_equals_a_full_decomposition(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    kept = [r for r in table.collect() if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    deviation, centred, values, axes = full([r.embedding for r in kept])
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(found) == 8 * len(kept)
    for k in range(8):
        got = np.array([found[r.vec_id, k + 1].whitened for r in kept])
        want = centred @ axes[:, k] / np.sqrt(values[k])
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-9
    first = [found[r.vec_id, 1] for r in kept]
    assert [r.deviation for r in first] == deviation.tolist() and {r.n for r in first} == {len(kept)}
    assert first[0].explained == pytest.approx(values[0] / values.sum(), rel=1e-12)
    assert max(r.identity_error for r in found.values()) < 1e-10


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (2, [-1.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 2.0, 3.0])]
    found = whitening.whiten(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    # One axis varies; the repeated row counts twice.
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(1, 1, 3), (2, 1, 3), (2, 1, 3)]
    assert sorted(round(abs(r.whitened), 9) for r in found) == [round(0.5**0.5, 9)] * 2 + [round(2**0.5, 9)]
    for few in ([], rows[:1], rows[1:3], rows[3:5]):
        assert whitening.whiten(spark.createDataFrame([(*r, "") for r in few], SCHEMA)).count() == 0


@pytest.mark.parametrize("spread", [np.linspace(3, 1, 200), np.repeat([5.0, 1.0], [12, 188]), np.repeat([1.0, 0.0], [3, 197])])
def test_eigenpairs_reach_double_precision(spread):
    data = np.random.default_rng(1).standard_normal((900, 200)) * spread
    matrix = data.T @ data / 900
    values, axes = whitening.largest_eigenpairs(lambda t: matrix @ t, 200, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12, atol=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-12 * values[0]
    assert np.abs(axes.T @ axes - np.eye(8)).max() < 1e-12
