"""Applying every submitted form, and the scheduled nightly run.

``form_posts_apply`` judges and applies all posts in seq order, across all forms
(see :mod:`herdbook.operators.log`); the nightly run chains it between the ingest
of the extracts and the dashboard and reports.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators import validation as V
from herdbook.operators.log import apply_log
from herdbook.operators.trade import purchase_ledger, sales_ledger
from herdbook.operators.feed import feeding_report
from herdbook.operators.health import medical_report
from herdbook.plans.ingest import clustered, snapshot_checks, write_snapshot
from herdbook.plans.refresh import dashboard_refresh
from herdbook.plans.reports import animal_dossiers
from herdbook.runtime import checkpointed, new_run_dir, output_root, path_exists, report_date
from herdbook.schema import PRIMARY_KEYS, SCHEMAS, TABLES
from herdbook.sources.tables import Ranch


def form_posts_apply(t: Ranch, collapse: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply every post of ``t.form_posts``; returns the new tables and one verdict per seq.

    With ``collapse`` repeated rows of the stored feedings are kept once.
    """
    applied = apply_log(t, collapse)
    posts = V.all_posts(t).select("seq", "form")
    return applied.tables, posts.join(applied.verdicts.select("seq", "reject_reason"), "seq", "left")


def write_tables(tables: dict[str, DataFrame], path: str) -> None:
    for name, df in tables.items():
        clustered(name, df).write.mode("errorifexists").parquet(f"{path}/{name}")


def form_posts_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all posts of ``root`` into a new snapshot; returns posts, accepted and rejected per form."""
    run_dir = new_run_dir(spark, "form_posts_apply")
    tables, log = form_posts_apply(Ranch.open(spark, root))
    write_tables(tables, f"{run_dir}/tables")
    log.write.mode("errorifexists").parquet(f"{run_dir}/verdicts")
    log = spark.read.parquet(f"{run_dir}/verdicts")
    log.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{run_dir}/quarantine")
    return (log.groupBy("form")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")))


def _state_dir(spark: SparkSession, job: str, root: str) -> str:
    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/source={key}"


def _carried_forward(spark: SparkSession, snap: Ranch, last_run: str) -> Ranch:
    """The tables the last run left, with the rows that are new or changed in the extracts since.

    An extract's new row takes the place of an applied one with its key: the
    record system numbers the posts it has applied itself in the same way.  Of a
    changed row only the changed columns are taken, so that what posts have set
    in the others stays; where both changed a column the extract wins.  A row
    that a post has deleted stays deleted, and one that the extracts no longer
    hold goes.
    """
    left = Ranch.open(spark, f"{last_run}/tables", fmt="parquet_dir", distinct=True)
    seen = Ranch.open(spark, f"{last_run}/snapshot", fmt="parquet_dir", distinct=True)
    tables = {}
    for name in TABLES:
        key, columns = PRIMARY_KEYS[name], SCHEMAS[name].fieldNames()
        new = snap.table(name).select(*columns).subtract(seen.table(name).select(*columns))

        def earlier(table: DataFrame, side: str) -> DataFrame:
            return (table.join(new.select(key), key, "left_semi").groupBy(key)
                    .agg(F.first(F.struct(*columns)).alias(side), F.count(F.lit(1)).alias(f"{side}_rows")))

        both = (new.join(earlier(seen.table(name), "_seen"), key, "left").join(earlier(left.table(name), "_left"), key, "left")
                .filter(F.col("_seen").isNull() | F.col("_left").isNotNull()))
        # A key that several rows share does not tell which of them has changed: the new row is taken whole.
        single = (F.col("_seen_rows") == 1) & (F.col("_left_rows") == 1)
        merged = both.select(*[F.when(single & F.col(c).eqNullSafe(F.col(f"_seen.{c}")), F.col(f"_left.{c}"))
                               .otherwise(F.col(c)).alias(c) for c in columns])
        dropped = seen.table(name).select(key).join(snap.table(name).select(key), key, "left_anti")
        kept = left.table(name).join(new.select(key).union(dropped), key, "left_anti").select(*columns)
        tables[name] = kept.unionByName(merged)
    return Ranch(spark, None, frames=tables, distinct=True)


def nightly_ranch_run(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Ingest, apply posts not applied by earlier runs, refresh the dashboard, write the reports.

    Each run starts from the tables the last one left.  The seqs it applies are
    recorded beside the runs, so every post is applied once, also one that
    arrives after posts with a higher seq.  Returns a manifest: one row per
    dataset written.
    """
    as_of = as_of or report_date(spark, "2024-06-15")
    state = _state_dir(spark, "nightly_ranch_run", root)
    run_dir = new_run_dir(spark, "nightly_ranch_run")
    raw = Ranch.open(spark, root)
    snap = write_snapshot(spark, raw, run_dir)
    snapshot_checks(raw, snap).write.parquet(f"{run_dir}/checks")
    # One row per applied seq, and one without a seq for each finished run.
    applied = "seq long, run string"
    done = (spark.read.schema(applied).parquet(f"{state}/applied_posts") if path_exists(spark, f"{state}/applied_posts")
            else spark.createDataFrame([], applied))
    last_run = done.agg(F.max("run").alias("run")).first().run  # their names rise with time
    new_posts = checkpointed(snap.form_posts.join(done.select("seq"), "seq", "left_anti").select(*snap.form_posts.columns))
    base = _carried_forward(spark, snap, last_run) if last_run else snap
    tables, log = form_posts_apply(base.with_tables(form_posts=new_posts))
    tables["form_posts"] = snap.form_posts
    write_tables(tables, f"{run_dir}/tables")
    log.write.parquet(f"{run_dir}/verdicts")
    current = Ranch.open(spark, f"{run_dir}/tables", fmt="parquet_dir", distinct=True)
    dashboard_refresh(current, as_of, f"{run_dir}/dashboard")
    reports = {"sales": sales_ledger(current), "purchases": purchase_ledger(current),
               "feeding": feeding_report(current), "medical": medical_report(current),
               "animal_dossiers": animal_dossiers(current)}
    for kind, df in reports.items():
        df.write.parquet(f"{run_dir}/reports/{kind}")
    (spark.read.parquet(f"{run_dir}/verdicts").select("seq").union(spark.range(1).select(F.lit(None).cast("long")))
     .withColumn("run", F.lit(run_dir)).write.mode("append").parquet(f"{state}/applied_posts"))
    datasets = ([f"checks"] + [f"tables/{n}" for n in TABLES] + ["verdicts", "dashboard/headline"]
                + [f"reports/{k}" for k in reports])
    parts = [spark.read.parquet(f"{run_dir}/{d}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(d).alias("dataset"), F.lit(f"{run_dir}/{d}").alias("path"), "rows") for d in datasets]
    return reduce(DataFrame.unionByName, parts)


def nightly_ranch_run_job(spark: SparkSession, root: str) -> DataFrame:
    return nightly_ranch_run(spark, root)
