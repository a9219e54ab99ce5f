"""Vector groups and whitening against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.llm import clusters
from contrail.llm.clusters import vector_groups
from contrail.llm.forest import Forest
from contrail.llm.singular import right_singular_vectors
from contrail.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, key string, place int"
ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], SCHEMA)


def some_vectors() -> list:
    """Unrelated vectors, a chain in which only neighbours are linked, and a large group of copies."""
    random = np.random.default_rng(5)
    loose = random.normal(size=(120, 12))
    angles = np.arange(30) * 0.3
    chain = np.zeros((30, 12))
    chain[:, 0], chain[:, 1] = np.cos(angles), np.sin(angles)
    copies = np.repeat(random.normal(size=(1, 12)), 50, axis=0)
    near = copies + random.normal(size=(50, 12)) * 0.05
    return np.concatenate([loose, chain[::-1], copies, near, 3 * near[:5]]).astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("interval, piece", [(8192, 1024), (16, 4)])
def test_groups_equal_brute_force(spark, monkeypatch, interval, piece):
    monkeypatch.setattr(clusters, "INTERVAL", interval)
    monkeypatch.setattr(clusters, "PIECE", piece)
    vectors = some_vectors()
    matrix = np.array(vectors)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    groups = np.arange(len(matrix))
    while True:
        lowest = np.where(linked, groups[None], len(groups)).min(1)
        if (lowest == groups).all():
            break
        groups = lowest
    want = {i: (int(linked[i].sum()) - 1, int(groups[i])) for i in range(len(matrix))}
    want |= {len(matrix) + i: (0, len(matrix) + i) for i in range(len(ODD))}
    got = vector_groups(table(spark, vectors + ODD)).collect()
    assert len(got) == len(want)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_groups_without_usable_vectors(spark):
    assert vector_groups(table(spark, [])).count() == 0
    assert vector_groups(table(spark, ODD)).where("kept AND n_links = 0").count() == len(ODD)


def test_forest_joins_all_links():
    random = np.random.default_rng(1)
    forest, links = Forest(200), random.integers(0, 200, (150, 2))
    for part in np.array_split(links, 5):
        forest.link(part[:, 0], part[:, 1])
    assert forest.same(links[:, 0], links[:, 1]).all()
    again = Forest(200)
    a, b = forest.edges()
    again.link(a, b)
    assert len(a) < 200 and again.same(links[:, 0], links[:, 1]).all()


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(2).normal(size=(40, 40)), np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((5, 5)), np.zeros((3, 3)),
    np.diag([5.0, 5 - 1e-12, 5 - 1e-6, 1]), np.array([[2.0]])])
def test_singular_vectors(matrix):
    values, vectors = right_singular_vectors(matrix, 4)
    want = np.linalg.svd(matrix, compute_uv=False)[:4] ** 2
    want = want[want > 1e-12]
    assert np.allclose(values, want, rtol=1e-12, atol=0)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-12 * want.max(initial=1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_direct_computation(spark):
    vectors = some_vectors()
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    _, lengths, axes = np.linalg.svd(fit - sums / n, full_matrices=False)
    want = (x - sums / n) @ axes[:4].T / (lengths[:4] / np.sqrt(n))
    odd = [v for v in ODD if v != [] and v != [0.0, 0.0, 0.0]]
    got = whitened_vectors(table(spark, vectors + odd)).toPandas().sort_values(["vec_id", "component"])
    white = got["whitened"].to_numpy().reshape(len(vectors), 4)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    assert (got["deviation"].to_numpy()[::4] == ((n * x - sums) ** 2).sum(1)).all() and (got["n"] == n).all()
    assert np.allclose(got["explained"][:4], lengths[:4] ** 2 / (lengths ** 2).sum()) and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    for vectors in ([], ODD[:1], [[]], [[1.0, 2.0]] * 3):
        assert whitened_vectors(table(spark, vectors)).count() == 0
    two = whitened_vectors(table(spark, [[1.0, 2.0], [1.0, 4.0]])).collect()
    assert [(r.component, round(abs(r.whitened), 9)) for r in two] == [(1, 1.0), (1, 1.0)]
