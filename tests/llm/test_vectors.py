"""Vector search and whitening against dense versions in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_root
from zonalake.llm import vector_search, whitening
from zonalake.llm.spectral import eigenvectors

SCHEMA = "vec_id bigint, vector array<bigint>, rank string, score string, query string"


def _rows(vectors):
    return [(i, v, "clash", "clash", "clash") for i, v in vectors]


def _nearest(queries, candidates, k):
    """Every query against every candidate, sorted by score and key."""
    found = set()
    for q, v in {(q, tuple(v)) for q, v in queries if q is not None and v is not None and None not in v}:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in candidates if i is not None and w is not None and None not in w and i != q)
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("top", [3, 1 << 13, 1 << 27])
def test_largest_products(spark, top):
    random = np.random.default_rng(top)
    vectors = [(i, random.integers(-top, top, 4).tolist()) for i in range(60)]
    # A large group of equal vectors, a shorter and an empty one, nulls, and a repeated row.
    vectors += [(i, vectors[7][1]) for i in range(100, 130)] + [(60, [5, 1]), (61, []), (62, None), (63, [1, None, 2, 3]), (None, [1, 2, 3, 4]), vectors[3]]
    table = spark.createDataFrame(_rows(vectors), SCHEMA)
    asked = [v for v in vectors if v[0] is not None and v[0] % 5 == 0]
    got = vector_search.largest_products(table.where("vec_id % 5 = 0"), table, 4)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert set(map(tuple, got.collect())) == _nearest(asked, vectors, 4)


def test_search_with_few_or_no_rows(spark):
    two = spark.createDataFrame(_rows([(1, [1, 2]), (2, [3, 4])]), SCHEMA)
    assert sorted(map(tuple, vector_search.largest_products(two, two, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert vector_search.largest_products(two, two.where("false"), 5).count() == 0
    assert vector_search.largest_products(two.where("false"), two, 5).count() == 0


def test_search_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 8 * 3 * 10)
    vectors = [(i, [i % 7, i % 5 - 2, -i % 11]) for i in range(90)]
    table = spark.createDataFrame(_rows(vectors), SCHEMA)
    assert set(map(tuple, vector_search.largest_products(table, table, 3).collect())) == _nearest(vectors, vectors, 3)


def test_eigenvectors():
    random = np.random.default_rng(0)
    turned = np.linalg.qr(random.standard_normal((20, 20)))[0]
    wide, narrow = random.standard_normal((12, 40)), random.standard_normal((12, 3))
    for a in (wide @ wide.T, narrow @ narrow.T, turned @ np.diag(10.0 ** -np.arange(20)) @ turned.T, np.diag([1.0, 2, 3]),
              np.diag([2.0, 2, 2, 1, 1]), np.eye(3), np.zeros((2, 2)), np.array([[4.0]]), np.zeros((0, 0))):
        values, vectors = eigenvectors(a)
        size = max(np.abs(a).max(initial=0), 1)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1] if len(a) else [], atol=1e-13 * size)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-13 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)


def test_whitening(spark):
    random = np.random.default_rng(5)
    values = (random.standard_normal((300, 4)) * [0.5, 0.2, 0.1, 0.05]).round(3)
    odd = [(900, None), (901, [0.1, None, 0.2, 0.3]), (902, [0.1, float("nan"), 0.2, 0.3]), (903, [0.1, float("inf"), 0.2, 0.3])]
    rows = spark.createDataFrame([*enumerate(values.tolist()), *odd], "vec_id bigint, embedding array<double>").withColumn("component", F.lit("clash"))
    got = whitening.whitened_embeddings(spark, make_root(spark, {"embeddings": rows}), components=3).toPandas().sort_values(["vec_id", "component"])
    assert got["vec_id"].tolist() == np.repeat(np.arange(300), 3).tolist() and got["component"].tolist() == [1, 2, 3] * 300
    steps = np.floor(1024 * values).astype(int) + 100_000
    apart = 300 * steps - steps.sum(axis=0)
    assert got["deviation"].tolist() == np.repeat((apart ** 2).sum(axis=1), 3).tolist() and set(got["n"]) == {300}
    variances, axes = np.linalg.eigh((apart / 300).T @ (apart / 300) / 300)
    wanted = (apart / 300) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    found = got["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-10)
    assert np.allclose(got["explained"][:3], variances[::-1][:3] / variances.sum()) and got["identity_error"].max() < 1e-10


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    got = whitening.whitened_embeddings(spark, make_root(spark, {"embeddings": rows})).collect()
    assert len(got) == 4 and {(r["whitened"], r["deviation"]) for r in got} == {(None, 0)}
    assert whitening.whitened_embeddings(spark, make_root(spark, {"embeddings": rows.where("false")})).count() == 0
