"""Whitening against a plain eigendecomposition.  All vectors here are made up for the tests."""

import numpy as np
import pytest

from eventide.llm.whitening import fit_whitening


def plain_whitening(rows, count):
    distinct = np.unique(np.array(rows), axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-values)[:count]
    return len(distinct), values[order], directions[:, order], values[order] / values.sum(), distinct.mean(axis=0)


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors)], "id long, vector array<double>, whitened string")


@pytest.mark.parametrize("origin", [0.0, 1e6])
def test_components_equal_those_of_the_covariance(spark, origin):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(400, 9)) * 4.0 ** -np.arange(9) @ np.linalg.qr(rng.normal(size=(9, 9)))[0] + origin).tolist()
    odd = [None, [], [1.0] * 8, [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8]
    docs = frame(spark, rows + rows[:150] + [rows[0]] * 200 + odd)
    fit = fit_whitening(docs, components=5)
    n, values, directions, explained, mean = plain_whitening(rows, 5)
    assert fit.n == n and fit.identity_error < 1e-6
    assert np.allclose(fit.variances, values, rtol=1e-6) and np.allclose(fit.explained, explained, rtol=1e-6)
    assert np.allclose(np.abs(np.sum(fit.components * directions, axis=0)), 1, atol=1e-9)
    got = {r.id: r.whitened for r in fit.apply(docs).collect()}
    signs = np.sign(np.sum(fit.components * directions, axis=0))
    want = (np.array(rows) - mean) @ directions / np.sqrt(values) * signs
    assert np.allclose([got[i] for i in range(400)], want, atol=1e-4)
    assert len(got) == 756 and all(got[i] is None for i in range(750, 756))


def test_vectors_that_vary_in_few_directions(spark):
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(60, 2)) * 50) @ np.array([[1, 2, 0, 1], [0, 1, 0, 3.0]])
    fit = fit_whitening(frame(spark, rows.tolist()))
    assert fit.components.shape == (4, 2) and fit.identity_error < 1e-9
    assert np.allclose(fit.variances, plain_whitening(rows, 2)[1])


def test_equal_vectors_and_no_vectors(spark):
    fit = fit_whitening(frame(spark, [[1.0, 2.0]] * 5))
    assert fit.n == 1 and fit.apply(frame(spark, [[1.0, 2.0]])).first().whitened == []
    assert fit_whitening(frame(spark, [None, []])) is None
