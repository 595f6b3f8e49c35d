"""The history of the animals' records as a dataset that can be read as of any date.

Versions are laid out by the year in which they ended, so that a date's herd is
read from the years since and the open versions alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators.log import animal_record_history
from herdbook.runtime import new_run_dir
from herdbook.sources.tables import Ranch

OPEN = 9999  # the year of versions still in force


def write_history(history: DataFrame, path: str) -> None:
    year = F.coalesce(F.year("valid_to"), F.lit(OPEN))
    history.withColumn("ended_in", year).repartition("ended_in", F.pmod(F.hash("animal_id"), F.lit(16))).write.partitionBy("ended_in").parquet(path)


def herd_on(spark: SparkSession, path: str, moment: dt.datetime) -> DataFrame:
    """The animals' records as they were at ``moment`` (UTC), from a history written to ``path``."""
    at = F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return (spark.read.parquet(path)
            .filter((F.col("ended_in") >= moment.year) & (F.col("valid_from").isNull() & F.col("seq").isNull() | (F.col("valid_from") <= at))
                    & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("ended_in"))


def animal_record_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all versions of the animals' records that the form log tells of, and return them."""
    path = f"{new_run_dir(spark, 'animal_record_history')}/history"
    write_history(animal_record_history(Ranch.open(spark, root)), path)
    return spark.read.parquet(path).drop("ended_in")
