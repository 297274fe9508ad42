"""Whitening against plain linear algebra in floating point, with odd rows."""

import numpy as np

from tripline.llm import whitening


def embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def whitened(frame, components):
    rows = sorted(whitening.whiten(frame, components).collect(), key=lambda r: (r.vec_id, r.component))
    return rows, np.array([r.whitened for r in rows]).reshape(-1, components)


def test_equals_plain_linear_algebra(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.2, 1, 12) + 40_000).astype(np.float32)
    vectors[100:250] = vectors[0]  # copies count once in the fit and come back each
    odd = [None, [], [1.0, None] + [0.0] * 10, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [3e38] * 12, [1.0, 2.0]]
    rows, found = whitened(embeddings(spark, [v.tolist() for v in vectors] + odd), 5)
    x = np.floor(64 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = (x - fit.mean(0)) @ axes / np.sqrt(values)
    assert [r.vec_id for r in rows[::5]] == list(range(300))
    np.testing.assert_allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-8)
    n, total = len(fit), fit.astype(int).sum(0)
    assert [r.deviation for r in rows[::5]] == ((n * x.astype(int) - total) ** 2).sum(1).tolist()
    np.testing.assert_allclose([r.explained for r in rows[:5]], values / (centred ** 2).sum() * len(fit), rtol=1e-9)
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_polynomial_and_repeated_roots(spark):
    matrix = np.diag([7, 7, 7, 2, 0]).astype(object)
    assert [whitening.value_at(whitening.characteristic_polynomial(spark, matrix), x) for x in (0, 2, 7, 8)] == [0, 0, 0, 48]
    values, axes = whitening.principal_components(spark, matrix, 5)
    assert values.tolist() == [7, 7, 7, 2]
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(matrix.astype(float) @ axes, axes * values, atol=1e-12)


def test_large_entries_are_summed_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = [[int(v) for v in row] for row in rng.integers(-2 ** 55, 2 ** 55, (50, 3))]
    n, total, scatter = whitening.exact_moments(spark.createDataFrame([(v,) for v in vectors], "x array<long>"))
    x = np.array(vectors, object)
    assert n == 50 and (total == x.sum(0)).all()
    assert (scatter == 50 * x.T.dot(x) - np.outer(x.sum(0), x.sum(0))).all()


def test_nothing_to_whiten(spark):
    assert whitening.whiten(embeddings(spark, [None, []])).count() == 0
    assert whitening.whiten(embeddings(spark, [[1.0, 2.0]] * 3)).count() == 0
