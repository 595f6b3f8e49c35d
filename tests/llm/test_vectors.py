"""Vector searches against brute force over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdbook.llm.ball_tree import top_inner_products
from herdbook.llm.permutation_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    data = (centres[rng.integers(0, 12, 1_500)] + 0.4 * rng.normal(size=(1_500, 16))).astype(np.float32)
    data[700:720] = data[0]  # ties
    return [(k, row.tolist(), "x") for k, row in enumerate(data)]


ODD = [(2_000, None, None), (2_020, [], None), (2_040, [math.nan] * 16, None), (2_060, [1.0, None] * 8, None),
       (2_080, [math.inf] * 16, None), (None, [1.0] * 16, None)]


def brute_force(data, queries, k):
    found = {}
    for q in queries:
        scores = data @ data[q]
        order = [x for x in np.lexsort((np.arange(len(data)), -scores)).tolist() if x != q][:k]
        found[q] = [(x, scores[x]) for x in order]
    return found


def test_top_products_are_exact(spark, rows):
    table = spark.createDataFrame(rows + ODD + rows[:30], SCHEMA)
    found = {}
    for r in top_inner_products(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64)
    assert found == brute_force(data, range(0, 1_500, 20), 10)


def test_neighbours_reach_the_wanted_recall(spark, rows):
    """Only 100 of each shard's 750 rows are ranked by true product, so a poor order of candidates fails."""
    table = spark.createDataFrame(rows + ODD + [(2_100, [0.0] * 16, None)], SCHEMA)
    hits = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20, shard_rows=800).collect()
    data = np.array([r[1] for r in rows])
    true = brute_force(data, range(0, 1_500, 20), 20)
    assert len(hits) == 75 * 20
    assert all(math.isclose(r.score, data[r.query_id] @ data[r.vec_id], rel_tol=1e-12) for r in hits)
    shared = sum(r.vec_id in {v for v, _ in true[r.query_id]} for r in hits)
    assert shared / len(hits) >= 0.9


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_few_or_no_rows(spark, search):
    table = spark.createDataFrame([(0, [1.0, 2.0], None), (5, [0.5, 0.5], None), (20, [1.0, 2.0], None), (40, [3.0], None)], SCHEMA)
    found = search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 20), (0, 2, 5), (20, 1, 0), (20, 2, 5)]
    assert search(table.where("vec_id > 100"), F.col("vec_id") % 20 == 0).count() == 0
