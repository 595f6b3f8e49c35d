"""Searching a table of vectors with many queries, shard by shard.

The candidates are dealt over shards and the queries over spans, both of bounded
size.  A task indexes one shard once and then reads one span of the queries in
small blocks, so no side is ever broadcast and no task holds more than one shard
and one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
SPAN_ROWS = 262_144

HITS = "query_id long, query_key long, vec_id long, score {}"


def usable_vectors(table: DataFrame, component: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """Rows that can take part in a search: vec_id, vector, dim and row_key.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out, as are rows without an id.  Repeated equal rows count once.
    ``component`` turns each component, read as double, into the searched one.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (table.where(F.col("vec_id").isNotNull() & (F.size(values) > 0) & finite)
            .select(F.col("vec_id").cast("long"), F.transform(values, component).alias("vector")).distinct())
    return rows.select("vec_id", "vector", F.size("vector").alias("dim"), F.xxhash64("vec_id", "vector").alias("row_key"))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of an Arrow table as rows of a matrix."""
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hits_table(queries: pa.Table, hits: list[tuple[int, np.ndarray, np.ndarray]], score: pa.DataType) -> pa.Table:
    """HITS rows from (query row, candidate ids, scores)."""
    which = np.repeat([h[0] for h in hits], [len(h[1]) for h in hits]).astype(np.int64)
    join = lambda k, kind: np.concatenate([h[k] for h in hits]) if hits else np.zeros(0, kind)
    return pa.table({"query_id": queries["vec_id"].to_numpy()[which], "query_key": queries["row_key"].to_numpy()[which],
                     "vec_id": pa.array(join(1, np.int64), pa.int64()), "score": pa.array(join(2, np.float64), score)})


def search_shards(candidates: DataFrame, queries: DataFrame, n_shards: int, n_spans: int,
                  index: Callable[[pa.Table], Callable[[pa.Table], pa.Table]], score: str) -> DataFrame:
    """Search every shard of ``candidates`` with all ``queries``, which come past its index in blocks.

    ``index(shard)`` gives the function that searches it with one block.  A task
    has one shard and one of ``n_spans`` parts of the queries.  Vectors of
    different length never meet.
    """
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Both sides come from one table: renaming tells their columns apart.
    asked = (queries.toDF(*queries.columns).withColumn("span", F.pmod(F.hash("row_key"), F.lit(n_spans)))
             .withColumn("shard", everywhere(n_shards)).withColumn("asks", F.lit(True)))
    rows = (candidates.withColumn("span", everywhere(n_spans)).withColumn("asks", F.lit(False))
            .unionByName(asked, allowMissingColumns=True)
            .repartitionById(n_shards * n_spans, F.col("shard") * n_spans + F.col("span"))
            .sortWithinPartitions("dim", "asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dim, search = [], None, None
        for batch in batches:
            dims, asks = batch["dim"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(2 * dims + asks, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(dims)]):
                part = pa.Table.from_batches([batch.slice(start, stop - start)])
                if not asks[start]:
                    if dims[start] != dim:
                        held, dim, search = [], dims[start], None
                    held.append(part)
                elif dims[start] == dim:
                    if search is None:
                        search, held = index(pa.concat_tables(held)), []
                    yield from search(part).to_batches()

    return rows.mapInArrow(run, HITS.format(score))


def in_shards(vectors: DataFrame, n_shards: int) -> DataFrame:
    """Deal distinct vectors evenly over shards."""
    return vectors.withColumn("shard", F.pmod(F.hash("row_key"), F.lit(n_shards)))


def parts_of(rows: int, size: int) -> int:
    """How many parts of about ``size`` rows are needed."""
    return max(1, -(-rows // size))


def best(hits: DataFrame, k: int) -> DataFrame:
    """The k best hits of each query: query_id, query_key, rank, vec_id, score; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "query_key", "rank", "vec_id", "score"))
