"""Whitening against exact fractions and plain numpy."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
from pyspark.sql import functions as F

from fleetspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitening int, _steps string"


def vectors(count: int, dims: int) -> list[list[float]]:
    r = np.random.default_rng(3)
    return (r.normal(size=(count, dims)) @ r.normal(size=(dims, dims)) + r.normal(size=dims)).astype("f4").tolist()


def run(spark, rows, **settings):
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)], SCHEMA).withColumnRenamed("whitening", "other")
    return whitening.whiten(frame, **settings).collect()


def test_whitened_values_match_numpy(spark):
    kept = vectors(400, 7)
    rows = [*kept, *[kept[0]] * 200, None, [1.0] * 6 + [None], [nan] + [0.0] * 6, [inf] + [0.0] * 6, [1.0], []]
    x = np.array([[floor(64 * c) + 1_000_000 for c in v] for v in rows[:600]])
    different = np.unique(x, axis=0)
    n, total = len(different), different.sum(0)
    variance = np.cov(different.T - total[:, None] / n, bias=True)
    values, columns = np.linalg.eigh(variance)
    got = run(spark, rows, most=5)
    assert sorted(g.vec_id for g in got) == list(range(600))
    want = (x - total / n) @ columns[:, ::-1] / np.sqrt(values[::-1])
    signs = np.sign([g.whitening["values"] for g in got if g.vec_id == 1][0] * want[1, :5])
    for g in got:
        w = g.whitening
        assert w.n == n and w.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[g.vec_id], total))
        np.testing.assert_allclose(w["values"], want[g.vec_id, :5] * signs, atol=1e-9)
        np.testing.assert_allclose(w.explained, values[::-1][:5] / values.sum(), rtol=1e-9)
        assert w.identity_error < 1e-9


def test_sums_stay_exact_for_far_values(spark):
    """A far entry would swamp the others in sums of floating-point numbers."""
    far = [[8e6, 0.0], [-8e6, 1.0], [3e38, 0.5], [0.0, 0.25]]
    frame = whitening.on_grid(spark.createDataFrame([(v,) for v in far], "embedding array<float>"))
    x = [r["_steps"] for r in frame.collect()]
    model = whitening.fit(frame)
    assert [int(c * 4 + r) for c, r in zip(model.centre, model.rest)] == [sum(c) for c in zip(*x)]
    mean = [sum(c) / 4 for c in zip(*x)]
    variance = sum((a - mean[0]) ** 2 + (b - mean[1]) ** 2 for a, b in x) / 4
    assert np.isclose(model.variances[0] / model.explained[0], variance, rtol=1e-12)


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(1 << 20, np.array([0]), np.array([0]), np.eye(1), np.ones(1), np.ones(1))
    assert model.deviations(np.array([[1], [1 << 20]])) == [1 << 40, None]


def test_equal_vectors_and_no_vectors(spark):
    assert [(g.whitening.n, g.whitening["values"], g.whitening.deviation) for g in run(spark, [[1.0, 2.0]] * 3)] == [(1, [], 0)] * 3
    assert run(spark, []) == run(spark, [None, []]) == []


def test_constant_dimensions_have_no_component(spark):
    got = run(spark, [[v[0], 3.0, v[1]] for v in vectors(50, 2)])
    assert {len(g.whitening["values"]) for g in got} == {2} and got[0].whitening.identity_error < 1e-9
