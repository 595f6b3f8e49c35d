"""Approximate nearest neighbours by the order in which vectors see shared pivots.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order and posted in those pivots' inverted files, with the position
the pivot has in its order.  Vectors that see the pivots in a similar order are
near each other: candidates are ranked by the footrule distance of the orders,
and the best of them are ranked again by their true inner product.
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

PIVOTS = 256
ORDER_LENGTH = 96
#: The share of a shard that is ranked again by true inner product; at least so many rows for each wanted one.
RERANKED, LEAST_RERANKED = 0.05, 5


class PermutationIndex:
    """Inverted files of one shard: per pivot, who sees it among the nearest and at which position."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, order_length: int = ORDER_LENGTH):
        self.pivots = pivots
        self.length = min(order_length, len(pivots))
        self.size = len(vectors)
        orders = self.orders(vectors)
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        stops = np.cumsum(np.bincount(flat, minlength=len(pivots)))
        rows, positions = np.divmod(by_pivot, self.length)
        self.postings = list(zip(np.split(rows, stops[:-1]), np.split(positions, stops[:-1])))

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.length]

    def nearest(self, order: np.ndarray, count: int) -> np.ndarray:
        """Rows with the smallest footrule distance to ``order``.

        A pivot missing from an order stands at the position after its last.
        The distance is then a constant less twice the sum, over shared pivots,
        of how far the later of the two positions is from the end.
        """
        closeness = np.zeros(self.size, np.int32)
        for position, pivot in enumerate(order):
            rows, positions = self.postings[pivot]
            closeness[rows] += self.length - np.maximum(positions, position)
        if count >= self.size:
            return np.arange(self.size)
        return np.argpartition(-closeness, count)[:count]


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, pivots: int = PIVOTS,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``table`` where ``is_query`` holds.

    Nearness is the inner product.  Returns query_id, rank, vec_id and score.
    Zero vectors take no part, nor do those that ``usable_vectors`` leaves out;
    a query never finds rows of its own id.  An id with several different
    vectors is searched with each of them.  Every vector is indexed; only the
    pivots are a sample, of ``pivots`` vectors.
    """
    vectors = checkpointed(usable_vectors(table).where(F.exists("vector", lambda x: x != 0)))
    queries = vectors.where(is_query)
    n_shards, n_spans = parts_of(vectors.count(), shard_rows), parts_of(queries.count(), SPAN_ROWS)
    sample = {}  # at most `pivots` rows; vectors of another length have pivots of their own
    for row in vectors.orderBy("row_key").limit(pivots).collect():
        sample.setdefault(row.dim, []).append(row.vector)
    sample = {dim: np.array(rows) for dim, rows in sample.items()}

    def index(shard: pa.Table):
        ids, data = shard["vec_id"].to_numpy(), matrix(shard)
        postings = PermutationIndex(data, sample.get(data.shape[1], data[:pivots]))
        count = max(LEAST_RERANKED * k, int(RERANKED * len(ids)))

        def search(block: pa.Table) -> pa.Table:
            hits, wanted = [], matrix(block)
            for row, (own, order) in enumerate(zip(block["vec_id"].to_numpy(), postings.orders(wanted))):
                found = postings.nearest(order, count)
                found = found[ids[found] != own]
                # Summed row by row: equal vectors get equal scores wherever they stand.
                scores = (data[found] * wanted[row]).sum(axis=1)
                if len(found) > k:
                    kept = scores >= np.partition(scores, -k)[-k]
                    found, scores = found[kept], scores[kept]
                first = np.lexsort((ids[found], -scores))[:k]
                hits.append((row, ids[found[first]], scores[first]))
            return hits_table(block, hits, pa.float64())

        return search

    found = search_shards(in_shards(vectors, n_shards), queries, n_shards, n_spans, index, "double")
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_neighbours(read_corpus(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
