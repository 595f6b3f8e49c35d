"""Jobs that clean the tables and write them anew, with what was removed beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.operators.cleaning import consolidate_medicines, remove_double_entries
from herdbook.plans.apply import write_frame
from herdbook.runtime import new_run_dir
from herdbook.sources.tables import Ranch


def _write(spark: SparkSession, job: str, removed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    run_dir = new_run_dir(spark, job)
    write_frame(removed, f"{run_dir}/removed")
    for name, table in tables.items():
        write_frame(table, f"{run_dir}/tables/{name}")
    return spark.read.parquet(f"{run_dir}/removed")


def remove_double_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Write weighings and trade lines without double submissions; returns the removed rows and what stays for them."""
    return _write(spark, "remove_double_entries", *remove_double_entries(Ranch.open(spark, root)))


def consolidate_medicines_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge medicines that restocking entered again; returns the removed ones and what moved."""
    return _write(spark, "consolidate_medicines", *consolidate_medicines(Ranch.open(spark, root)))
