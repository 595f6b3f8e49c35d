"""Typed access to the ranch record tables.

A :class:`Ranch` is a bundle of lazily read DataFrames, one per table, read with
the declared schema from ``<root>/<table>.<fmt>`` (or a directory of that name).
Operators only ever see a ``Ranch``, so the same operator runs on extracts, on a
written snapshot, or on DataFrames built in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.schema import SCHEMAS, SIDE_SCHEMAS

ALL_SCHEMAS = SCHEMAS | SIDE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; columns are selected by name.

    ``fmt`` "parquet" reads ``<root>/<name>.parquet``; "parquet_dir", "json",
    "csv" or "orc" read the folder ``<root>/<name>``.
    """
    schema = ALL_SCHEMAS[name]
    if fmt == "parquet":
        path = f"{root.rstrip('/')}/{name}.parquet"
    else:
        # A folder per table, as written by the snapshot and change jobs.
        path = f"{root.rstrip('/')}/{name}"
        fmt = "parquet" if fmt == "parquet_dir" else fmt
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv",):
        reader = reader.option("header", "true")
    return reader.load(path).select(*schema.fieldNames())


def read_jdbc_table(spark: SparkSession, url: str, name: str, source_table: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table from a database, split into ``partitions`` ranges of its key.

    The key range (``lower`` to ``upper``) spreads the read over that many
    tasks; the columns are cast to the declared schema.
    """
    key = SCHEMAS[name].fields[0].name
    df = spark.read.jdbc(url, source_table, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return conform(name, df)


def conform(name: str, df: DataFrame) -> DataFrame:
    """Cast an in-memory frame to the declared schema of table ``name``."""
    schema = ALL_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Ranch:
    """The ranch tables as DataFrames, read on first use."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None, distinct: bool = False):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        # True when every table is known to hold distinct rows (a written
        # snapshot): repeated deliveries need not be collapsed again.
        self.distinct = distinct

    @classmethod
    def open(cls, spark: SparkSession, root: str, fmt: str = "parquet", distinct: bool = False) -> "Ranch":
        return cls(spark, root, fmt, distinct=distinct)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Ranch":
        """Build a ranch from in-memory frames; missing tables are empty."""
        conformed = {name: conform(name, df) for name, df in frames.items()}
        for name, schema in ALL_SCHEMAS.items():
            if name not in conformed:
                conformed[name] = spark.createDataFrame([], schema)
        return cls(spark, None, frames=conformed)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def with_tables(self, distinct: bool | None = None, **frames: DataFrame) -> "Ranch":
        """A ranch where the given tables are replaced, the others shared.

        It keeps the distinct flag unless ``distinct`` says otherwise.
        """
        merged = {name: self.table(name) for name in SCHEMAS if name in self._frames or self.root}
        merged.update({name: self._frames[name] for name in SIDE_SCHEMAS if name in self._frames})
        merged.update(frames)
        return Ranch(self.spark, None, frames=merged, distinct=self.distinct if distinct is None else distinct)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
