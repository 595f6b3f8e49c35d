"""Whitened components against plain integer sums and a plain covariance."""

import math

import numpy as np

from herdbook.llm.whitening import cross_products, fit_whitening, plane_overlaps, whiten, whiten_embeddings_job

SCHEMA = "vec_id long, embedding array<float>, whitened string"
ODD = [(9_000, None, None), (9_001, [], None), (9_002, [math.nan] * 6, None), (9_003, [1.0, None] * 3, None),
       (9_004, [math.inf] * 6, None), (9_005, [1e30] * 6, None)]


def made_up_rows(seed=5, n=3_000, size=6):
    rng = np.random.default_rng(seed)
    data = (rng.normal(size=(n, size)) @ rng.normal(size=(size, size))).astype(np.float32)
    data[:, 2] = 0.25  # a dimension without variance
    data[n // 3:n // 2] = data[7]  # copies
    return data


def test_planes_give_exact_sums_of_products():
    rng = np.random.default_rng(1)
    numbers = np.column_stack([rng.integers(0, 1 << w, 1_000) for w in (1, 9, 40)] + [np.zeros(1_000, np.int64)])
    widths = np.array([1, 9, 40, 0])
    plain = numbers.astype(object)
    assert (cross_products(plane_overlaps(numbers, widths), widths) == plain.T @ plain).all()


def test_components_match_a_plain_covariance(spark):
    data = made_up_rows()
    table = spark.createDataFrame([(k, row.tolist(), "x") for k, row in enumerate(data)] + ODD, SCHEMA).repartition(5)
    fitted = fit_whitening(table, components=5)
    found = {r.vec_id: r for r in whiten(table, fitted).collect()}
    assert sorted(found) == list(range(len(data)))

    x = np.floor(64 * data.astype(np.float64)).astype(np.int64) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    assert fitted[6].count == n
    assert all(int(found[k].deviation) == int(((n * row - sums) ** 2).sum()) for k, row in enumerate(x))

    values, vectors = np.linalg.eigh(np.cov(once.T, bias=True))
    plain = (x - sums / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    white = np.array([found[k].whitened for k in range(len(x))])
    sign = np.sign((white * plain).sum(axis=0))
    assert np.allclose(white, plain * sign, atol=1e-8)
    assert np.allclose(fitted[6].explained, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert fitted[6].identity_error < 1e-9


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [3.0, 2.0], None), (None, [5.0], None)] + ODD, SCHEMA)
    fitted = fit_whitening(table)
    rows = whiten(table.where("size(embedding) < 3"), fitted).collect()
    # Two distinct vectors vary along one direction only; a single vector along none.
    assert sorted((r.vec_id or 0, r["size"], [x and round(abs(x), 9) for x in r.whitened]) for r in rows) == [
        (0, 1, [None]), (1, 2, [1.0, None]), (1, 2, [1.0, None]), (2, 2, [1.0, None])]
    assert fitted[1].identity_error is None
    empty = table.where("vec_id > 10000")
    assert fit_whitening(empty) == {} and whiten(empty, {}).count() == 0


def test_one_row_per_vector_and_component(spark, sf_small):
    found = whiten_embeddings_job(spark, sf_small)
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet").count()
    assert found.count() == 16 * vectors
    assert found.where("identity_error > 1e-4 or whitened is null or deviation is null").count() == 0
