"""Distributed row numbering.

A ``row_number()`` over a window with no partition moves every row to one task.
Here the frame is range-partitioned and sorted by Spark, each row gets its
rank inside its partition from ``monotonically_increasing_id`` (partition index
in the upper bits, row index in the lower bits), and a table with one row per
partition supplies the offsets.  The sorted frame is checkpointed first, so the
two passes see the same partitioning even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdbook.functions.joins import KEY_ROWS, broadcast_if_small
from herdbook.runtime import checkpointed

_PART_SHIFT = 33


def first_of_each(df: DataFrame, *key: str) -> DataFrame:
    """One row of those equal in ``key``.

    It works by a sort, so a frame already dealt by some of these columns is
    neither shuffled again nor held in memory.
    """
    in_order = Window.partitionBy(*key).orderBy(key[0])
    return df.withColumn("_nth", F.row_number().over(in_order)).where("_nth = 1").drop("_nth")


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                start: int = 1, distinct: bool = True) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the order given.

    ``order`` must be a total order (end it with a unique key); the result keeps
    that order across its partitions.  Without ``distinct``, rows may repeat:
    of those equal in ``order``, which are then column names, one is kept.
    They share a range, so this takes no shuffle of its own.
    """
    ordered = df.orderBy(*order) if distinct else (
        first_of_each(df.repartitionByRange(*order), *order).sortWithinPartitions(*order))
    ordered = ordered.withColumn("_rid", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    part = F.shiftright(F.col("_rid"), _PART_SHIFT)
    per_part = (ordered.groupBy(part.alias("_part"))
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    # One row per partition: a window without partition is fine here.
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_first", "_offset")
    # One row per partition of the sorted frame: bounded by the partition count.
    numbered = (ordered.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_rid") - F.col("_first"))
                            .cast("bigint")))
    return numbered.drop("_rid", "_part", "_first", "_offset")


def assign_keys(df: DataFrame, order: list[Column | str], key: str, after: Column | int) -> DataFrame:
    """Give each row a new consecutive key greater than ``after``, in ``order``.

    ``after`` is usually the largest key already in use; like a database
    sequence, keys never collide with stored ones.
    """
    after = F.lit(after) if isinstance(after, int) else after
    return number_rows(df, order, name="_k", start=1).withColumn(key, F.col("_k") + after).drop("_k")


def assign_pair_keys(events: DataFrame, members: DataFrame, member: str, key: str, after: Column | int,
                     there: Column | None = None) -> DataFrame:
    """Each of the few ``events`` (seq, ...) with every row of ``members``, keyed after ``after`` in order of seq and ``member``.

    ``there`` may tell which members an event has.  The pairs outnumber both
    tables by far, so they are neither sorted, shuffled nor stored: the members
    are sorted once, each task numbers the pairs of its part of them, and a table
    with a row per event and part says where these numbers start.
    """
    after = F.lit(after) if isinstance(after, int) else after
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = checkpointed(members.repartitionByRange(parts, member).sortWithinPartitions(member).withColumn("_part", F.spark_partition_id()))
    # One row per event: windows without partition are fine here.
    events = checkpointed(events.withColumn("_event", F.row_number().over(Window.orderBy("seq"))))
    pairs = (in_order.join(F.broadcast(events.select("seq", "_event")), F.lit(True) if there is None else there)
             .select("_event", "_part", member))
    counts = checkpointed(pairs.groupBy("_event", "_part").agg(F.count(F.lit(1)).alias("_n")))
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    of_event = counts.groupBy("_event").agg(F.sum("_n").alias("_n")).select("_event", earlier(Window.orderBy("_event")).alias("_before"))
    starts = (counts.withColumn("_start", earlier(Window.partitionBy("_event").orderBy("_part"))).join(of_event, "_event").join(events, "_event")
              .withColumn("_start", F.col("_start") + F.col("_before")).drop("_n", "_before"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, int] = {}
        for batch in batches:
            of = batch["_event"].to_numpy()
            order = np.argsort(of, kind="stable")
            found, first, n = np.unique(of[order], return_index=True, return_counts=True)
            before = np.array([met.get(event, 0) for event in found.tolist()], np.int64)
            met.update(zip(found.tolist(), (before + n).tolist()))
            nth = np.empty(len(of), np.int64)
            nth[order] = np.arange(1, len(of) + 1) + np.repeat(before - first, n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], [*batch.schema.names, "_nth"])

    numbered = pairs.mapInArrow(number, f"_event int, _part int, {member} long, _nth long")
    return (numbered.join(broadcast_if_small(checkpointed(starts), KEY_ROWS), ["_event", "_part"])
            .withColumn(key, (F.col("_start") + F.col("_nth") + after).cast("bigint")).drop("_event", "_start", "_nth", "_part"))
