"""Stream sources, state folders and idempotent partition writes.

Every streaming job keeps its checkpoint and its result tables under the output
root, in a folder derived from the job name and the source location, so that
stopping and restarting a job, also in a new application, resumes where it
stopped.  Sinks are ``foreachBatch`` functions that stay
correct when Spark replays a micro-batch after a failure: new rows are
anti-joined with what is already stored, and only the partitions a batch
touches are recomputed and overwritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdbook.runtime import output_root
from herdbook.schema import SCHEMAS


def table_stream(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``, or those in the folder ``<root>/<name>``.

    The first are ``<root>/<name>.parquet`` and later arrivals beside it, whose
    names continue with a dot or a dash (``<name>-2024-06-01.parquet``), each a
    file or a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(f"{root.rstrip('/')}/{name}[.-]*parquet")
    return reader.format("parquet" if fmt == "parquet_dir" else fmt).load(f"{root.rstrip('/')}/{name}")


# Bumped whenever a job's state or result layout changes, so that a new layout
# never resumes from an old checkpoint.
STATE_LAYOUT = "v2"


def stream_home(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """(checkpoint folder, table folder) of ``job`` reading from ``root``.

    Both lie under the output root, which stays the same from one application
    to the next; the session's own checkpoint folder does not.
    """
    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    home = f"{output_root(spark)}/streams/{job}/{STATE_LAYOUT}/source={key}"
    return f"{home}/progress", f"{home}/tables"


def ensure_table(spark: SparkSession, path: str, schema: StructType, partitions: list[str]) -> None:
    """Create an empty partitioned table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def touched_filter(batch: DataFrame, cols: list[str]) -> Column:
    """A predicate matching the partition values present in ``batch``.

    The distinct partition values of one micro-batch are few (months, days or
    hash buckets), so they are brought to the driver to prune partitions.
    """
    values = [tuple(r) for r in batch.select(*cols).distinct().collect()]
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(cols, v):
            term = term & (F.col(c) == F.lit(x))
        cond = cond | term
    return cond


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
