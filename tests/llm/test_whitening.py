"""Whitening against exact fractions and NumPy's own decomposition."""

import math
from fractions import Fraction

import numpy as np
import pytest

from carespark.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def made_up_vectors(count=300, width=7, seed=5):
    """Correlated random vectors far from zero."""
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) + 50 * rng.normal(size=width)).astype(np.float32)


def test_components_match_numpy():
    covariance = np.cov(made_up_vectors().T, bias=True)
    units, variances = whitening.principal_components(covariance)
    expected = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(variances, expected, rtol=1e-10)
    assert np.allclose(units.T @ units, np.eye(7), atol=1e-12)
    assert np.allclose(units * variances @ units.T, covariance, atol=1e-12 * variances[0])
    flat = np.outer([1.0, 2, 3], [1.0, 2, 3])
    assert np.allclose(whitening.principal_components(flat)[1], [14])
    assert whitening.principal_components(np.zeros((3, 3)))[0].shape == (3, 0)


def test_whitening_of_odd_rows(spark):
    """Copies count once, unusable vectors are left out, and deviations are exact."""
    vectors = made_up_vectors()
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    rows += [(1000 + n, vectors[0].tolist(), None) for n in range(200)] + [(0, vectors[0].tolist(), "x")]
    rows += [(2000, None, None), (2001, [], None), (2002, [1.0, None] + [0.0] * 5, None), (2003, [math.nan] * 7, None),
             (2004, [math.inf] * 7, None), (2005, [1.0, 2.0], None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit_whitening(df, components=4)
    fit = sorted({tuple(int(x) for x in np.floor(256.0 * v.astype(float))) for v in vectors})
    sums = [sum(column) for column in zip(*fit)]
    assert (model.count, list(model.sums)) == (len(fit), sums)
    expected = np.linalg.eigh(np.cov(np.array(fit, float).T, bias=True))
    assert np.allclose(model.variances, expected[0][::-1][:4], rtol=1e-10)
    assert model.identity_error < 1e-10
    got = whitening.whiten(df, model).collect()
    assert len(got) == len(vectors) + 201
    for row in got:
        x = [int(v) for v in np.floor(256.0 * vectors[row.vec_id if row.vec_id < 1000 else 0].astype(float))]
        assert row.deviation == sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums))
        centred = np.array([float(Fraction(len(fit) * a - s, len(fit))) for a, s in zip(x, sums)])
        wanted = np.abs(centred @ expected[1][:, ::-1][:, :4]) / np.sqrt(expected[0][::-1][:4])
        assert np.allclose(np.abs(row.whitened), wanted, atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(df)
    assert model is None and whitening.whiten(df, model).collect() == []


def test_huge_entries_do_not_overflow(spark):
    """Made-up entries near the limits of a float count with the largest whole number that a long holds."""
    rows = [(n, [sign * 3e38, float(n)]) for n, sign in enumerate([1, -1, 1, -1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(df)
    got = whitening.whiten(df, model).collect()
    assert len(got) == 5 and all(r.deviation is None and math.isfinite(r.whitened[0]) for r in got)


def test_whitened_table(spark, sf001):
    rows = queries.whitened_embeddings(spark, sf001).collect()
    assert {r.component for r in rows} == {1, 2, 3, 4} and len({(r.vec_id, r.component) for r in rows}) == len(rows)
    explained = {r.component: r.explained for r in rows}
    assert 1 > explained[1] >= explained[2] >= explained[3] >= explained[4] > 0
    assert len({(r.n, r.identity_error) for r in rows}) == 1 and rows[0].identity_error < 1e-8
