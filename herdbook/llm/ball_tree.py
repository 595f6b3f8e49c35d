"""Exact top-k inner-product search with a ball tree per shard.

A ball's centre and radius bound the inner product of a query with anything
inside it.  The search goes down the more promising half first and leaves out a
ball when its bound cannot reach the query's current k-th score.  One shard is
searched before the others and its k-th scores are handed to them, so that they
can leave out balls from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import read_corpus
from herdbook.llm.vectors import (SHARD_ROWS, SPAN_ROWS, best, hits_table, in_shards, matrix, parts_of, search_shards,
                                  usable_vectors)
from herdbook.runtime import checkpointed

LEAF_ROWS = 256
SCALE = 1024
#: Sums of integers below this are exact in double precision.
EXACT = float(1 << 53)


class BallTree:
    """Nested balls over the rows of an integer matrix."""

    def __init__(self, data: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS):
        self.rows = np.arange(len(data)) if rows is None else rows
        own = data[self.rows]
        self.centre = own.mean(axis=0)
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius = float(away.max())
        self.halves: list[BallTree] = []
        if len(own) > leaf_rows and self.radius > 0:
            # Split halfway along the line through two far-apart rows.
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            self.halves = [BallTree(data, self.rows[part], leaf_rows) for part in np.array_split(order, 2)]

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No row of this ball has a larger inner product with each query; rounding is allowed for."""
        bound = queries @ self.centre + norms * self.radius
        return bound + 1e-9 * (np.abs(bound) + norms * (self.radius + np.linalg.norm(self.centre))) + 1


class BlockSearch:
    """The k best rows of a shard for a block of queries, from known k-th scores upwards."""

    def __init__(self, tree: BallTree, data: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 floor: np.ndarray, k: int):
        self.tree = tree
        largest = float(np.abs(data).max(initial=0)) * float(np.abs(queries).max(initial=0)) * data.shape[1]
        self.exact = np.float64 if largest < EXACT else np.int64  # the fast product while it is exact
        self.data, self.ids, self.own, self.k = data.astype(self.exact), ids, own, k
        self.queries = queries.astype(self.exact)
        self.norms = np.linalg.norm(queries.astype(float), axis=1)
        self.top = np.repeat(floor.astype(float)[:, None], k, axis=1)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def visit(self, ball: BallTree, active: np.ndarray) -> None:
        reach = ball.bounds(self.queries[active], self.norms[active]) >= self.top[active, 0]
        active = active[reach]
        if not len(active):
            return
        if ball.halves:
            ahead = [half.bounds(self.queries[active], self.norms[active]).mean() for half in ball.halves]
            for half in np.argsort(ahead)[::-1]:
                self.visit(ball.halves[half], active)
            return
        scores = self.queries[active] @ self.data[ball.rows].T
        other = self.ids[ball.rows][None, :] != self.own[active][:, None]
        query, row = np.nonzero((scores >= self.top[active, :1]) & other)
        self.found.append((active[query], ball.rows[row], scores[query, row].astype(np.int64)))
        merged = np.concatenate([self.top[active], np.where(other, scores, -np.inf)], axis=1)
        self.top[active] = np.sort(np.partition(merged, -self.k, axis=1)[:, -self.k:], axis=1)

    def run(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(query row, ids, scores) with at most k of each query's best rows, ties to the smaller id."""
        self.visit(self.tree, np.arange(len(self.queries)))
        if not self.found:
            return []
        query, row, score = (np.concatenate(x) for x in zip(*self.found))
        kept = score >= self.top[query, 0]
        query, row, score = query[kept], row[kept], score[kept]
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        return [(int(query[a]), self.ids[row[a:min(b, a + self.k)]], score[a:min(b, a + self.k)])
                for a, b in zip(starts, [*starts[1:], len(query)])]


def top_inner_products(table: DataFrame, is_query, k: int = 10, scale: int = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row where ``is_query`` holds.

    Components are first turned into floor(scale * x).  Returns query_id, rank,
    vec_id and score, exactly; ties go to the smaller vec_id.  Vectors that
    ``usable_vectors`` leaves out take no part; a query never finds rows of its
    own id.  An id with several different vectors is searched with each.
    """
    vectors = checkpointed(usable_vectors(table, lambda x: F.floor(F.lit(float(scale)) * x).cast("long")))
    queries = vectors.where(is_query)
    n_shards, n_spans = parts_of(vectors.count(), shard_rows), parts_of(queries.count(), SPAN_ROWS)

    def index(shard: pa.Table):
        ids, data = shard["vec_id"].to_numpy(), matrix(shard)
        tree = BallTree(data.astype(float))

        def search(block: pa.Table) -> pa.Table:
            floor = block["floor"].to_numpy(zero_copy_only=False).astype(float)
            hits = BlockSearch(tree, data, ids, matrix(block), block["vec_id"].to_numpy(),
                               np.where(np.isnan(floor), -np.inf, floor), k).run()
            return hits_table(block, hits, pa.int64())

        return search

    shards = in_shards(vectors, n_shards)
    first = checkpointed(search_shards(shards.where("shard = 0"), queries.withColumn("floor", F.lit(None).cast("double")),
                                       1, n_spans, index, "long"))
    if n_shards == 1:
        return best(first, k).select("query_id", "rank", "vec_id", "score")
    # A k-th score found in one shard is a lower bound for all of them.
    floors = (first.groupBy("query_key").agg(F.count("*").alias("n"), F.min("score").alias("least"))
              .select(F.col("query_key").alias("row_key"), F.when(F.col("n") >= k, F.col("least")).cast("double").alias("floor")))
    rest = search_shards(shards.where("shard > 0"), queries.join(floors, "row_key", "left"), n_shards, n_spans, index, "long")
    return best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth vector."""
    return top_inner_products(read_corpus(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
