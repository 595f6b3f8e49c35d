"""Data-quality reports: key, not-null, length and reference violations.

Parquet enforces none of the source schema's constraints, so they are checked
table-wide here.  Each table is read once for its counts; orphan detection first
reduces the child to its distinct reference values (a map-side aggregate), so
the full child table is never shuffled against its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.schema import NULLABLE, PRIMARY_KEYS, REFERENCES, SCHEMAS, TEXT_LIMITS
from herdbook.sources.tables import Ranch

CHECKED_TABLES = ["animals", "weighings", "feed_lots", "feedings", "treatments", "medicines", "medicine_packs",
                  "trades", "trade_lines", "counterparties", "staff"]


def _violations_of(name: str, df: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[name]
    checks = []  # (column, kind, count expression)
    for field in SCHEMAS[name].fields:
        if (name, field.name) not in NULLABLE:
            checks.append((field.name, "null", F.count_if(F.col(field.name).isNull())))
        limit = TEXT_LIMITS.get((name, field.name))
        if limit is not None:
            checks.append((field.name, "too_long", F.count_if(F.char_length(field.name) > limit)))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[c.alias(f"_c{i}") for i, (_, _, c) in enumerate(checks)])
    distinct_keys = df.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    row = counts.withColumn("_keys", distinct_keys)
    stacked = [F.struct(F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("kind"),
                        (F.col("_rows") - F.col("_keys")).alias("violations"))]
    stacked += [F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("kind"),
                         F.col(f"_c{i}").cast("bigint").alias("violations"))
                for i, (col, kind, _) in enumerate(checks)]
    return (row.select(F.explode(F.array(*stacked)).alias("v"))
            .select(F.lit(name).alias("table_name"), "v.column_name", "v.kind", "v.violations")
            .filter(F.col("violations") > 0))


def constraint_violations(t: Ranch) -> DataFrame:
    """One row per (table, column, kind) with a positive violation count."""
    return reduce(DataFrame.unionByName, [_violations_of(n, t.table(n)) for n in CHECKED_TABLES])


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` (all columns) whose ``column`` names no ``parent`` key."""
    refs = child.select(column).where(F.col(column).isNotNull()).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    # The missing ids are few; adaptive execution measures them at run time and
    # broadcasts them when they fit, so the child is never shuffled to its parent.
    return child.join(missing, column, "left_semi")


def foreign_key_orphans(t: Ranch) -> DataFrame:
    """For each reference between the tables: orphan rows (distinct keys) and missing ids."""
    parts = []
    for child, column, parent, parent_key in REFERENCES:
        key = PRIMARY_KEYS[child]
        orphans = orphan_references(t.table(child).select(key, column), column, t.table(parent), parent_key)
        parts.append(orphans.agg(F.count_distinct(key).alias("orphan_rows"),
                                 F.count_distinct(column).alias("orphan_ids"))
                     .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_ids"))
    return reduce(DataFrame.unionByName, parts)


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_violations(Ranch.open(spark, root))


def foreign_key_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_orphans(Ranch.open(spark, root))


def _violations_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        key = PRIMARY_KEYS[name]
        parts.append(f"SELECT '{name}', '{key}', 'duplicate_key', COUNT(*) - COUNT(DISTINCT {key}) FROM {name}")
        for field in SCHEMAS[name].fields:
            if (name, field.name) not in NULLABLE:
                parts.append(f"SELECT '{name}', '{field.name}', 'null', COUNT(*) FILTER (WHERE {field.name} IS NULL)"
                             f" FROM {name}")
            limit = TEXT_LIMITS.get((name, field.name))
            if limit is not None:
                parts.append(f"SELECT '{name}', '{field.name}', 'too_long', "
                             f"COUNT(*) FILTER (WHERE length({field.name}) > {limit}) FROM {name}")
    union = "\nUNION ALL ".join(parts)
    return f"SELECT * FROM ({union}) v(table_name, column_name, kind, violations) WHERE violations > 0"


def _orphans_sql() -> str:
    parts = []
    for child, column, parent, parent_key in REFERENCES:
        key = PRIMARY_KEYS[child]
        parts.append(f"SELECT '{child}', '{column}', '{parent}', COUNT(DISTINCT {key}), COUNT(DISTINCT {column}) "
                     f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent})")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()
FOREIGN_KEY_ORPHANS_SQL = _orphans_sql()
