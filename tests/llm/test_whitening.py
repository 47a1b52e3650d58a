"""Whitening against the eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from logsmith.llm import whitening

ODD = [None, [], [None, *[1.0] * 29], [float("nan")] * 30, [float("inf")] * 30, [1.0] * 7]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, row string, deviation double")


@pytest.mark.parametrize("block", [8, 16])
def test_components_equal_those_of_the_covariance(spark, block):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 30)) * np.linspace(3, 1, 30) @ np.linalg.qr(rng.normal(size=(30, 30)))[0] + 5
    x[300:] = x[:100]  # repeated rows count each time
    vectors = table(spark, x.tolist() + ODD)
    model = whitening.fit(vectors, block=block)
    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.n == 400 and model.total_variance == pytest.approx(values.sum())
    assert model.variances == pytest.approx(values[::-1][:8], rel=1e-10)
    assert np.abs(np.sum(model.components * directions.T[::-1][:8], 1)) == pytest.approx(np.ones(8), abs=1e-9)
    got = {r.row.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(got) == list(range(400)) and got[0].row.row == "clash"
    assert all(got[i].deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(whole[i], whole.sum(0), strict=True)) for i in range(0, 400, 37))
    y = np.array([got[i].whitened for i in range(400)])
    assert np.cov(y.T, bias=True) == pytest.approx(np.eye(8), abs=1e-9) and whitening.identity_error(vectors, model) < 1e-9


def test_vectors_without_spread(spark):
    rng = np.random.default_rng(6)
    flat = table(spark, (rng.normal(size=(60, 2)) @ rng.normal(size=(2, 12)) * 1000).tolist())  # two directions, and the rounding
    model = whitening.fit(flat)
    assert model.variances[:2].sum() / model.total_variance == pytest.approx(1, abs=1e-6)
    assert model.components @ model.components.T == pytest.approx(np.eye(8), abs=1e-9)
    same = table(spark, [[1.0, 2.0]] * 3)
    rows = whitening.whiten(same, whitening.fit(same)).collect()
    assert [(r.deviation, r.whitened) for r in rows] == [(0, [None, None])] * 3


def test_no_usable_vectors(spark):
    for vectors in (table(spark, ODD[:5]), table(spark, ODD).limit(0)):
        assert whitening.fit(vectors) is None and whitening.whiten(vectors, None).count() == 0
