"""Whitened embeddings against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries, whitening


def test_eigenpairs_of_a_large_matrix_in_few_products():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.concatenate(([50.0, 50.0, 30.0], np.linspace(20, 0, 297)))
    matrix = (turn * values) @ turn.T
    calls = []

    def product(vectors):
        calls.append(vectors.shape[1])
        return matrix @ vectors

    found, vectors = whitening.leading_eigenpairs(product, 300, 10)
    assert np.allclose(found, values[:10], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * 50 and np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-13)
    assert len(calls) < 150


def test_embeddings_match_a_direct_decomposition(spark, tables):
    got = queries.whitened_embeddings(spark, tables).toPandas()
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    x = np.floor(64 * np.stack(rows.embedding).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = ((x - sums / n) @ vectors / np.sqrt(values))[np.argsort(rows.vec_id)]
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table * np.sign((table * want).sum(axis=0)) - want).max() < 1e-9
    assert got.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == dict(zip(rows.vec_id, ((n * x - sums) ** 2).sum(axis=1)))
    assert np.allclose(got.groupby("component").explained.first(), values / ((x - sums / n) ** 2).mean(axis=0).sum(), rtol=1e-10)
    assert (got.n == n).all() and got.identity_error.between(0, 1e-10).all()


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 3)))] + [(7, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0]), (None, [0.0, 0.0, 0.0])]
    bad = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [1.0, float("nan"), 2.0]), (94, [float("-inf"), 0.0, 0.0]), (95, [1.0])]
    frame = spark.createDataFrame(good + bad, "vec_id bigint, embedding array<float>").withColumns({"n": F.lit("x"), "id": F.lit(0), "x": F.lit(1)})
    got = whitening.whiten(frame).toPandas()
    assert len(got) == 3 * len(good) and (got.n == len(good)).all() and got.component.max() == 3
    assert got.explained.groupby(got.component).first().sum() == pytest.approx(1)
    assert whitening.whiten(frame.filter("vec_id = 7 and embedding[0] = 1")).count() == 0  # no variance
    assert whitening.whiten(frame.limit(0)).count() == 0


def test_deviation_beyond_64_bits(spark):
    frame = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 1.0])], "vec_id bigint, embedding array<double>")
    got = whitening.whiten(frame, components=1)
    assert {int(r.deviation) for r in got.collect()} == {(2 * 64 * 10**12) ** 2 + 64**2}
