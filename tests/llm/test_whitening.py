"""Whitened embeddings against NumPy's eigenvectors and the laws of whitening."""

from __future__ import annotations

import numpy as np

from loomframe.llm.storage import stored
from loomframe.llm.whitening import characteristic_polynomial, largest_roots, principal_components, whiten, whitened_embeddings
from loomframe.sources.tables import read_table


def check(found, vectors: dict, components: int) -> None:
    """Compare result rows with NumPy over ``vectors`` {vec_id: entries}."""
    whole = {i: np.floor(64 * np.array(v, float)) for i, v in vectors.items()}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert len(found) == len(vectors) * components
    rows = {(r.vec_id, r.component): r for r in found}
    got = np.array([[rows[i, k + 1].whitened for k in range(components)] for i in whole])
    want = (np.array(list(whole.values())) - mean) @ axes / np.sqrt(values)
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got, want * signs, atol=1e-6)
    for i, x in whole.items():
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(0), strict=True))
        assert rows[i, 1].deviation == exact and rows[i, 1].n == n
    assert np.allclose([rows[next(iter(whole)), k + 1].explained for k in range(components)], values / np.trace(np.cov(fit.T, bias=True)))
    assert all(r.identity_error < 1e-9 for r in found)


def test_embeddings_are_whitened(spark, sf_small):
    vectors = {r.vec_id: r.embedding for r in read_table(spark, sf_small, "embeddings").collect()}
    check(whitened_embeddings(spark, sf_small).collect(), vectors, 16)


def test_odd_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = {i: (rng.normal(size=3) * [9, 1, 0.5] + 1e6).tolist() for i in range(60)}
    vectors |= {100 + i: vectors[0] for i in range(40)}
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [1.0, 1e300, 2.0], [1.0, 2.0], [1.0] * 4]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int"))
    check(whiten(table).collect(), vectors, 3)
    assert whiten(table.where("vec_id < 0")).count() == 0
    assert whiten(table.where("vec_id = 0 or vec_id >= 100 and vec_id < 1000")).count() == 0  # equal vectors don't vary
    assert whiten(table.where("vec_id < 2")).count() == 2  # two vectors vary along one line


def test_roots_and_components_of_hard_matrices():
    rng = np.random.default_rng(4)
    base = rng.integers(-9, 9, (7, 3)).astype(object)
    singular = base @ base.T * 10 ** 12
    polynomial = characteristic_polynomial(singular)
    assert polynomial[:4] == [0] * 4 and polynomial[-1] == 1 and polynomial[-2] == -singular.trace()
    values, vectors = principal_components(singular, 16)
    assert len(values) == 3 and np.allclose(singular.astype(float) @ vectors, vectors * values)
    assert [low >> shift for low, shift in largest_roots([-6, 11, -6, 1], 2)] in ([3, 2], [2, 2], [3, 1], [2, 1])
    close = np.diag([10 ** 30 + 1, 10 ** 30, 10 ** 30, 7]).astype(object)  # closer than doubles can tell
    values, vectors = principal_components(close, 4)
    assert np.allclose(vectors.T @ vectors, np.eye(4)) and abs(vectors[0, 0]) > 1 - 1e-12 and abs(vectors[3, 3]) > 1 - 1e-12
