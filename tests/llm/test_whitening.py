"""Whitened embeddings against numpy on vectors made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from quaystone.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, x int"


def vectors(spark, values):
    return spark.createDataFrame([(i, v, "r", 0) for i, v in enumerate(values)], SCHEMA)


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(4)
    shape = rng.normal(size=(6, 6)) * np.array([3, 2, 1, 0.7, 0.5, 0.3])[:, None]
    return (rng.normal(size=(2_500, 6)) @ shape).astype(np.float32).astype(float).tolist()


def test_equals_numpy(spark, values):
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], []]
    given = values + odd + [values[3]] * 400
    rows = whitening.whiten(vectors(spark, given), components=4).collect()
    assert Counter(r.vec_id for r in rows) == {i: 4 for i, v in enumerate(given) if i < 2_500 or i >= 2_505}

    x = np.floor(64 * np.array(values)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    strength, directions = np.linalg.eigh(covariance)
    sums = [int(s) for s in fit.sum(axis=0)]
    signs = {}
    for r in rows:
        own = x[r.vec_id if r.vec_id < 2_500 else 3]
        k = -r.component
        want = (own - mean) @ directions[:, k] / math.sqrt(strength[k])
        if abs(want) > 0.01:
            signs.setdefault(k, set()).add(np.sign(want * r.whitened))
        assert abs(abs(want) - abs(r.whitened)) < 1e-7
        assert r.n == n and r.deviation == sum((n * int(a) - s) ** 2 for a, s in zip(own, sums))
        assert math.isclose(r.explained, strength[k] / np.trace(covariance), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_flat_directions_and_few_rows(spark):
    rows = whitening.whiten(vectors(spark, [[0.0, 1.0], [1.0, 1.0], [1.0, 1.0]])).collect()
    assert {(r.vec_id, r.component, r.whitened and round(abs(r.whitened), 9), r.explained) for r in rows} == {
        (i, c, w, e) for i in range(3) for c, w, e in ((1, 1.0, 1.0), (2, None, 0.0))}
    (only,) = whitening.whiten(vectors(spark, [[2.5]])).collect()
    assert (only.n, only.deviation, only.whitened, only.identity_error) == (1, 0, None, None)
    assert whitening.whiten(vectors(spark, [None, []])).collect() == []


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError):
        whitening.whiten(vectors(spark, [[0.0, 1.0], [1.0]]))
