"""Ingest raw extracts into a typed snapshot, with key, null and reference checks.

Every table is read with its declared schema, exact repeated rows (repeated
deliveries) are collapsed, and the kept rows are written unchanged as the
snapshot.  The checks are computed from the written snapshot, so each raw
table is de-duplicated once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.ordering import first_of_each
from herdbook.operators.quality import orphan_references
from herdbook.runtime import new_run_dir
from herdbook.schema import NULLABLE, PRIMARY_KEYS, REFERENCES, SCHEMAS, TABLES
from herdbook.sources.tables import Ranch


# Fact tables are written clustered by their date, so that the date filters of
# trailing windows skip whole files and row groups through Parquet statistics.
CLUSTER_BY = {"weighings": "weighed_on", "feedings": "fed_on", "treatments": "treated_on", "trades": "traded_on",
              "form_posts": "seq"}


def clustered(name: str, df: DataFrame, distinct: bool = False) -> DataFrame:
    """``df`` range-partitioned and sorted by its date, ties split by the table key.

    The key keeps a date holding many rows from landing in one task.  With
    ``distinct`` equal rows are collapsed; they share a range, so the one
    shuffle serves both.
    """
    column = CLUSTER_BY.get(name)
    if column is None:
        return df.distinct() if distinct else df
    order = [column] if column == PRIMARY_KEYS[name] else [column, PRIMARY_KEYS[name]]
    ranged = df.repartitionByRange(*order)
    if distinct:
        ranged = first_of_each(ranged, *order, *(c for c in df.columns if c not in order))
    return ranged.sortWithinPartitions(*order)


def write_snapshot(spark: SparkSession, source: Ranch, run_dir: str) -> Ranch:
    """Write each table's distinct rows under ``run_dir/snapshot`` and open the snapshot."""
    for name in TABLES:
        clustered(name, source.table(name), distinct=True).write.mode("errorifexists").parquet(
            f"{run_dir}/snapshot/{name}")
    return Ranch.open(spark, f"{run_dir}/snapshot", fmt="parquet_dir", distinct=True)


def snapshot_checks(raw: Ranch, kept: Ranch) -> DataFrame:
    """Per table: rows read and kept, key conflicts, null violations and orphans."""
    parts = []
    for name in TABLES:
        key = PRIMARY_KEYS[name]
        required = [f.name for f in SCHEMAS[name].fields if (name, f.name) not in NULLABLE]
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        read = raw.table(name).agg(F.count(F.lit(1)).alias("rows_read"))
        stats = kept.table(name).agg(F.count(F.lit(1)).alias("rows_kept"),
                                     F.count_distinct(key).alias("_keys"),
                                     F.count_if(F.col(key).isNull()).alias("_null_keys"),
                                     F.count_if(any_null).alias("null_violations"))
        orphan_counts = [orphan_references(kept.table(child), column, kept.table(parent), parent_key)
                         .agg(F.count(F.lit(1)).alias("n"))
                         for child, column, parent, parent_key in REFERENCES if child == name]
        orphans = (reduce(DataFrame.unionByName, orphan_counts).agg(F.sum("n").alias("orphans"))
                   if orphan_counts else kept.spark.range(1).select(F.lit(0).alias("orphans")))
        parts.append(stats.select("*", read.scalar().alias("rows_read"), orphans.scalar().alias("orphans")).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_kept",
            (F.col("rows_kept") - F.col("_keys") - F.when(F.col("_null_keys") > 0, 1).otherwise(0))
            .alias("key_conflicts"),
            "null_violations", F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans")))
    return reduce(DataFrame.unionByName, parts)


def ranch_snapshot_ingest(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Ingest ``root`` into a new snapshot; returns the checks as written beside it."""
    run_dir = run_dir or new_run_dir(spark, "ranch_snapshot_ingest")
    raw = Ranch.open(spark, root)
    kept = write_snapshot(spark, raw, run_dir)
    snapshot_checks(raw, kept).write.mode("errorifexists").parquet(f"{run_dir}/checks")
    return spark.read.parquet(f"{run_dir}/checks")


def ranch_snapshot_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ranch_snapshot_ingest(spark, root)


def _ingest_sql() -> str:
    parts = []
    for name in TABLES:
        key = PRIMARY_KEYS[name]
        required = [f.name for f in SCHEMAS[name].fields if (name, f.name) not in NULLABLE]
        nulls = " OR ".join(f"{c} IS NULL" for c in required)
        orphan_terms = [f"(SELECT COUNT(*) FROM k_{name} WHERE {column} IS NOT NULL AND {column} NOT IN "
                        f"(SELECT {parent_key} FROM k_{parent}))"
                        for child, column, parent, parent_key in REFERENCES if child == name]
        orphans = " + ".join(orphan_terms) if orphan_terms else "0"
        parts.append(f"SELECT '{name}', (SELECT COUNT(*) FROM {name}), COUNT(*), COUNT(*) - COUNT(DISTINCT {key}) "
                     f"- CASE WHEN COUNT(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END, "
                     f"COUNT(*) FILTER (WHERE {nulls}), {orphans} FROM k_{name}")
    ctes = ", ".join(f"k_{n} AS (SELECT DISTINCT * FROM {n})" for n in TABLES)
    return f"WITH {ctes}\n" + "\nUNION ALL ".join(parts)


RANCH_SNAPSHOT_INGEST_SQL = _ingest_sql()
