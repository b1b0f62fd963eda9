"""Whitened components against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm.whitening import leading_directions, whiten_vectors, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component string"


def expected(vectors: dict[int, np.ndarray], components: int = 4):
    """For each id: exact deviation and whitened components up to their signs; and the explained shares."""
    x = {i: np.floor(v.astype(float) * 256).astype(int) for i, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    whitened = {i: (v - sums / n) @ directions / np.sqrt(values) for i, v in x.items()}
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in x.items()}
    return n, deviation, whitened, values / np.trace(np.cov(fit.T, bias=True))


def check(rows, vectors, components=4):
    n, deviation, whitened, explained = expected(vectors, components)
    assert len(rows) == components * len(vectors)
    signs = np.ones(components)
    for row in rows:  # one sign for each component
        if abs(whitened[row.vec_id][row.component - 1]) > 1:
            signs[row.component - 1] = np.sign(row.whitened * whitened[row.vec_id][row.component - 1])
    for row in rows:
        k = row.component - 1
        assert (row.n, int(row.deviation)) == (n, deviation[row.vec_id])
        assert row.whitened == pytest.approx(signs[k] * whitened[row.vec_id][k], abs=1e-9)
        assert row.explained == pytest.approx(explained[k], rel=1e-9)
        assert row.identity_error < 1e-9


def test_whole_table(spark, sf001):
    vectors = {r.vec_id: np.array(r.embedding, np.float32) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, sf001).collect(), vectors)


def test_odd_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = {i: v for i, v in enumerate((rng.standard_normal((60, 5)) * [9, 5, 3, 2, 1]).astype(np.float32))}
    vectors |= {100 + i: vectors[i] for i in range(20)}  # repeated vectors are fitted once
    rows = [(i, v.tolist(), 1, "x", "c") for i, v in vectors.items()]
    rows += [(900, None, 1, "x", "c"), (901, [None, 1.0, 1.0, 1.0, 1.0], 1, "", ""), (902, [float("nan")] * 5, None, None, None),
             (903, [float("inf")] * 5, 1, "", ""), (904, [1.5, 2.5], 1, "", "")]
    vectors[904] = np.array([1.5, 2.5, 0, 0, 0], np.float32)  # ended by zeros
    check(whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), vectors)


def test_tables_without_variance(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(i, [1.0, 2.0], 0, "", "") for i in range(5)], SCHEMA)).count() == 0
    line = [(i, [float(i), 2.0], 0, "", "") for i in range(5)]
    assert {r.component for r in whiten_vectors(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


@pytest.mark.parametrize("variances", [np.r_[1e6, 1e3, 1, 0.1, 0.01, np.full(95, 1e-5)], np.r_[5, 5, 5, 5, np.ones(96)],
                                       1 / np.arange(1, 101.0), np.linspace(1.03, 1, 100)])
def test_directions_of_steep_flat_and_tied_spectra(variances):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((100, 100)))[0]
    covariance = (basis * variances) @ basis.T
    values, directions = leading_directions(lambda q: covariance @ q, 100, 4)
    assert values == pytest.approx(np.sort(variances)[::-1][:4], rel=1e-8)
    assert np.abs(directions.T @ directions - np.eye(4)).max() < 1e-12
    assert np.linalg.norm(covariance @ directions - directions * values, axis=0).max() < 1e-12 * variances.max()
