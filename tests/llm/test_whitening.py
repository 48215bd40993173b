"""Whitening against numpy's eigenvalues, on plain, clustered and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import whitening


def matrices():
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.normal(size=(40, 40)))[0]
    yield "plain", np.cov(random.normal(size=(500, 40)).T)
    yield "equal eigenvalues", turn @ np.diag([5.0] * 10 + [1.0] * 30) @ turn.T
    yield "close eigenvalues", turn @ np.diag(3 + 1e-9 * np.arange(40)) @ turn.T
    yield "diagonal", np.diag(np.arange(40.0))
    yield "one direction", np.ones((40, 40))
    yield "no variance", np.zeros((40, 40))
    yield "two dimensions", np.array([[2.0, 1.0], [1.0, 2.0]])
    yield "one dimension", np.array([[4.0]])


@pytest.mark.parametrize(("name", "values"), list(matrices()))
def test_leading_components_of_a_matrix(name, values):
    count = min(16, len(values))
    found, vectors = whitening.leading_components(values, count)
    exact = np.linalg.eigvalsh(values)[::-1][:count]
    scale = max(np.abs(exact).max(), 1e-300)
    assert np.allclose(found, exact, atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-11)
    assert np.allclose(values @ vectors, vectors * found, atol=1e-12 * scale)


@pytest.mark.parametrize("offset", [0, 10_000_000])
def test_whitened_vectors_have_unit_covariance(spark, offset):
    random = np.random.default_rng(4)
    values = np.floor(random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) * 30).astype(int) + offset
    rows = [(i, row, "w") for i, row in enumerate(values.tolist())]
    rows += [(1000 + i, values[0].tolist(), "copy") for i in range(400)]  # a very common vector counts once
    rows += [(2000, None, None), (2001, [1, 2], "short"), (2002, [], "empty")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string")
    model, error = whitening.fit_whitening(table, components=5)
    assert (model.count, model.sums.tolist()) == (700, values.sum(axis=0).tolist())
    assert error < 1e-9
    exact, axes = np.linalg.eigh(np.cov(values.T, bias=True))
    assert np.allclose(model.eigenvalues, exact[::-1][:5], rtol=1e-10)
    found = {row["vec_id"]: row["whitened"] for row in whitening.whiten(table, model).collect()}
    own = (values - values.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(exact[::-1][:5])
    signs = np.sign(np.array(found[0]) * own[0])
    assert np.allclose([found[i] for i in range(700)], own * signs, atol=1e-7)
    assert found[1005] == found[0] and found[2000] is found[2001] is found[2002] is None
    assert len(found) == len(rows)


def test_tables_without_variance_or_rows(spark):
    table = spark.createDataFrame([(i, [1.5, 2.5]) for i in range(9)], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        model, error = whitening.fit_whitening(rows)
        assert not len(model.eigenvalues) and error == 0
        assert [row["whitened"] for row in whitening.whiten(rows, model).collect()] == [[]] * rows.count()
    floats = table.withColumn("embedding", F.array(F.col("vec_id").cast("float"), F.lit(2.5).cast("float")))
    model, error = whitening.fit_whitening(floats)
    assert np.allclose(model.eigenvalues, [np.var(np.arange(9))]) and error < 1e-12
