"""Whitened vectors against a full eigendecomposition."""

import math

import numpy as np
import pytest

from tradeflow.llm.whitening import fit_list, main_components, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, n int, x string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "a") for i, v in enumerate(vectors)], SCHEMA)


def _check(found, vectors, components=4):
    """Compare all rows with numpy's eigenvectors of the exact covariance."""
    whole = {i: [math.floor(256 * c) for c in v] for i, v in enumerate(vectors)}
    distinct = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert len(found) == len(vectors) * components
    signs = {}
    for r in found:
        x, k = np.array(whole[r["vec_id"]]), r["component"] - 1
        wanted = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        if abs(wanted) > 1e-3:
            sign = signs.setdefault(k, np.sign(wanted * r["whitened"]))
            assert r["whitened"] * sign == pytest.approx(wanted, abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, sum((n * int(c) - int(s))**2 for c, s in zip(x, sums)))
        assert r["explained"] == pytest.approx(values[k] / np.trace(covariance), rel=1e-10)
        assert r["identity_error"] < 1e-10


def test_matches_a_full_decomposition(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 40)) * np.linspace(3, 0.2, 40) + 5).tolist()
    vectors += vectors[:50] + [vectors[0]] * 100
    _check(whitened_embeddings(_table(spark, vectors)).collect(), vectors)


def test_odd_vectors(spark):
    random = np.random.default_rng(2)
    good = random.normal(size=(30, 5)).tolist() + [[0.0] * 5, [-0.0] * 5]
    odd = [None, [None] + [1.0] * 4, [float("nan")] * 5, [float("inf")] * 5]
    found = whitened_embeddings(_table(spark, good + odd)).collect()
    _check(found, good)
    shorter = whitened_embeddings(_table(spark, [*good[:-2], [], [0.5]])).collect()
    _check(shorter, [*good[:-2], [0.0] * 5, [0.5] + [0.0] * 4])


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitened_embeddings(_table(spark, vectors)).count() == 0


def test_equal_eigenvalues_and_few_dimensions(spark):
    corners = [[a, b, c, d, e] for a in (0., 1.) for b in (0., 1.) for c in (0., 1.) for d in (0., 1.) for e in (0., 1.)]
    found = whitened_embeddings(_table(spark, corners)).collect()
    assert len(found) == 32 * 4 and all(r["identity_error"] < 1e-12 for r in found)
    assert all(r["explained"] == pytest.approx(0.2) for r in found)
    flat = whitened_embeddings(_table(spark, [[float(i), 2.0 * i, 1.0] for i in range(9)])).collect()
    assert {r["component"] for r in flat} == {1} and flat[0]["explained"] == pytest.approx(1)


def test_stops_before_all_directions_are_used(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 120)) * 0.7**np.arange(120) * 100
    fit = fit_list(spark.createDataFrame([([int(c) for c in v],) for v in vectors * 256], "x array<long>"))
    steps, total = [], fit.total
    fit.total = lambda values: steps.append(1) or total(values)
    axes, spreads, _ = main_components(fit, 4)
    assert len(steps) < 120 / 8
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-13) and (np.diff(spreads) < 0).all()
