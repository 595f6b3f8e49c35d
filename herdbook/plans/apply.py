"""Persisting table changes.

A run writes into a fresh folder under the output root and never into the
folder it reads from.  Appended rows are written as new files of their table;
rewritten tables are written whole (a plain Parquet table has no row-level
update).  The reported rows are read back from what was written, so callers
never recompute the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.operators.changes import Changes
from herdbook.runtime import new_run_dir


def write_frame(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_changes(spark: SparkSession, changes: Changes, run_dir: str) -> DataFrame:
    """Write every part of ``changes`` under ``run_dir``; return the reported rows as written."""
    write_frame(changes.result, f"{run_dir}/result")
    write_frame(changes.rejects, f"{run_dir}/quarantine")
    for name, rows in changes.appended.items():
        write_frame(rows, f"{run_dir}/append/{name}")
    for name, table in changes.rewritten.items():
        write_frame(table, f"{run_dir}/tables/{name}")
    return spark.read.parquet(f"{run_dir}/result")


def run_changes(spark: SparkSession, job: str, changes: Changes) -> DataFrame:
    return write_changes(spark, changes, new_run_dir(spark, job))
