"""Reading corpus tables and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, read from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``.

    A null key counts as the empty text.
    """
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))
