"""Whitened vectors against a direct eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, vector string"


def _table(spark, rows):
    return spark.createDataFrame([(k, v, 7, "clash") for k, v in rows], SCHEMA)


def _vectors(count=300, width=12, flat=False):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(count, width)) @ draw.normal(size=(width, width)) * np.logspace(0, -1, width)
    if flat:
        rows[:, 4], rows[:, 5] = 0.25, rows[:, 3]
    return rows.astype(np.float32)


def _direct(vectors):
    x = np.floor(vectors.astype(float) * whitening.STEPS) + whitening.ZERO
    near = x - x.mean(0)
    values, directions = np.linalg.eigh(near.T @ near / len(x))
    return near, values[::-1], directions[:, ::-1], x.astype(object)


@pytest.mark.parametrize("flat", [False, True])
def test_equals_an_eigendecomposition(spark, flat):
    vectors = _vectors(flat=flat)
    odd = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [float("nan")] * 12), (904, [1e30] * 12),
           (905, [0.5] * 3)]
    table = _table(spark, [*((k, v.tolist()) for k, v in enumerate(vectors)), *odd]).repartition(5)
    got = {r.vec_id: r for r in whitening.whiten(table).collect()}
    assert sorted(got) == list(range(len(vectors)))
    near, values, directions, x = _direct(vectors)
    kept = 10 if flat else 12
    assert {len(r.whitened) for r in got.values()} == {kept}
    sums = x.sum(0)
    for k, row in got.items():
        assert row.n == len(vectors) and row.identity_error < 1e-9
        assert row.deviation == int(((len(vectors) * x[k] - sums) ** 2).sum())
        want = near[k] @ directions[:, :kept] / np.sqrt(values[:kept])
        assert np.allclose(np.abs(row.whitened), np.abs(want), atol=1e-8)
        assert np.allclose(row.explained, values[:kept] / values.sum(), rtol=1e-9)
    signs = np.sign([got[k].whitened for k in got] * (near @ directions[:, :kept])[list(got)])
    assert (np.abs(signs.sum(0)) == np.count_nonzero(signs, 0)).all()  # one sign for all rows


def test_repeated_rows_and_few_components(spark):
    vectors = _vectors(40, 5)
    table = _table(spark, [(1, v.tolist()) for v in vectors for _ in range(2)])
    rows = whitening.whiten(table, components=2).collect()
    assert len(rows) == 80 and {len(r.whitened) for r in rows} == {2} and {r.n for r in rows} == {80}


def test_distances_beyond_64_bits_are_null(spark):
    rows = whitening.whiten(_table(spark, [(1, [1e10, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 1.0])])).collect()
    assert {r.vec_id: r.deviation is None for r in rows} == {1: True, 2: True, 3: True}


def test_nothing_to_whiten(spark):
    assert whitening.whiten(_table(spark, [])).isEmpty()
    assert whitening.whiten(_table(spark, [(1, None)])).isEmpty()
    assert whitening.whiten(_table(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).isEmpty()
