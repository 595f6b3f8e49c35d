"""Streaming jobs: monthly feed cost, latest weighings, daily treatment cost,
form validation and continuous form application.

Each ``*_job(spark, root)`` processes what has arrived under ``root`` since its
last run (a stopped job resumes from its checkpoint) and returns its result
table as it stands.

No stream uses a watermark: records are entered weeks or years after their
date and must still count in their month or day, so no event-time bound may
drop them.  Instead the sinks keep the rows they have seen in tables
partitioned by month (or by a hash bucket of the key), so the state a batch
touches is found by partition pruning and its size follows the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdbook.functions.costs import priced
from herdbook.functions.text import ascii_integer, iso_day
from herdbook.operators import validation as V
from herdbook.runtime import checkpointed
from herdbook.schema import SCHEMAS
from herdbook.sources.tables import Ranch
from herdbook.streaming.common import (
    ensure_table,
    overwrite_partitions,
    read_table,
    run_available,
    stream_home,
    table_stream,
    touched_filter,
)

MONTH = ["year", "month"]

SHARE_SCHEMA = T.StructType([
    T.StructField("feeding_id", T.LongType()), T.StructField("fed_on", T.DateType()),
    T.StructField("animal_id", T.LongType()), T.StructField("quantity_kg", T.FloatType()),
    T.StructField("cost", T.FloatType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType())])

FEED_MONTH_SCHEMA = T.StructType([
    T.StructField("cost", T.DoubleType()), T.StructField("quantity_kg", T.DoubleType()),
    T.StructField("shares", T.LongType()), T.StructField("animals", T.LongType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


# ------------------------------------------------------------- feed cost

def feed_cost_stream(spark: SparkSession, source: DataFrame, checkpoint: str, home: str) -> DataFrame:
    """Maintain monthly feed cost from a stream of feed shares, each feeding_id once."""
    shares_path, months_path = f"{home}/shares", f"{home}/monthly"
    ensure_table(spark, shares_path, SHARE_SCHEMA, MONTH)
    ensure_table(spark, months_path, FEED_MONTH_SCHEMA, MONTH)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _with_month(batch.dropDuplicates(["feeding_id"]), "fed_on").select(*SHARE_SCHEMA.fieldNames())
        rows = checkpointed(rows)
        touched = touched_filter(rows, MONTH)
        stored = read_table(spark, shares_path, SHARE_SCHEMA).filter(touched)
        fresh = rows.join(stored.select("feeding_id"), "feeding_id", "left_anti")
        fresh.write.mode("append").partitionBy(*MONTH).parquet(shares_path)
        monthly = (read_table(spark, shares_path, SHARE_SCHEMA).filter(touched).groupBy(*MONTH)
                   .agg(F.sum(F.col("cost").cast("double")).alias("cost"),
                        F.sum(F.col("quantity_kg").cast("double")).alias("quantity_kg"),
                        F.count(F.lit(1)).alias("shares"), F.count_distinct("animal_id").alias("animals")))
        overwrite_partitions(monthly.select(*FEED_MONTH_SCHEMA.fieldNames()), months_path, MONTH)

    run_available(source.writeStream.foreachBatch(apply_batch), checkpoint)
    return read_table(spark, months_path, FEED_MONTH_SCHEMA).select(
        "year", "month", "cost", "quantity_kg", "shares", "animals")


def feed_cost_stream_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, home = stream_home(spark, "feed_cost_stream", root)
    return feed_cost_stream(spark, table_stream(spark, root, "feedings"), checkpoint, home)


# -------------------------------------------------------- latest weighing

LATEST_BUCKETS = 64
LATEST_SCHEMA = T.StructType([
    T.StructField("animal_id", T.LongType()), T.StructField("weighing_id", T.LongType()),
    T.StructField("weighed_on", T.DateType()), T.StructField("weight_kg", T.DoubleType()),
    T.StructField("size_m", T.DoubleType()), T.StructField("weighings_seen", T.LongType()),
    T.StructField("bucket", T.IntegerType())])


def latest_weighing_stream(spark: SparkSession, source: DataFrame, checkpoint: str, home: str) -> DataFrame:
    """Keep each animal's latest weighing by date (ties to the higher id) as weighings arrive.

    The per-animal state lives in Spark's state store; each micro-batch emits
    the animals it changed, which replace their rows in a table bucketed by
    animal id.
    """
    table = f"{home}/latest"
    ensure_table(spark, table, LATEST_SCHEMA, ["bucket"])
    latest = (source.groupBy("animal_id")
              .agg(F.max(F.struct("weighed_on", "weighing_id", F.col("weight_kg").cast("double").alias("weight_kg"),
                                  F.col("size_m").cast("double").alias("size_m"))).alias("l"),
                   F.count(F.lit(1)).alias("weighings_seen")))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changed = checkpointed(batch.select(
            "animal_id", "l.weighing_id", "l.weighed_on", "l.weight_kg", "l.size_m", "weighings_seen",
            F.pmod(F.col("animal_id"), F.lit(LATEST_BUCKETS)).cast("int").alias("bucket")))
        touched = touched_filter(changed, ["bucket"])
        kept = read_table(spark, table, LATEST_SCHEMA).filter(touched).join(
            changed.select("animal_id"), "animal_id", "left_anti")
        merged = checkpointed(kept.unionByName(changed))
        overwrite_partitions(merged, table, ["bucket"])

    run_available(latest.writeStream.outputMode("update").foreachBatch(apply_batch), checkpoint)
    return read_table(spark, table, LATEST_SCHEMA).drop("bucket")


def latest_weighing_stream_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, home = stream_home(spark, "latest_weighing_stream", root)
    return latest_weighing_stream(spark, table_stream(spark, root, "weighings"), checkpoint, home)


# ------------------------------------------------------ treatment cost

PRICED_SCHEMA = T.StructType([
    T.StructField("treatment_id", T.LongType()), T.StructField("treated_on", T.DateType()),
    T.StructField("animal_id", T.LongType()), T.StructField("cost", T.DoubleType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])

DAY_SCHEMA = T.StructType([
    T.StructField("treated_on", T.DateType()), T.StructField("treatments", T.LongType()),
    T.StructField("cost", T.DoubleType()), T.StructField("unpriced", T.LongType()),
    T.StructField("animals", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType())])


def daily_treatment_cost_stream(spark: SparkSession, source: DataFrame, packs: DataFrame, checkpoint: str,
                                home: str) -> DataFrame:
    """Maintain daily treatment counts and medicine cost; packs are a fixed table."""
    priced_path, days_path = f"{home}/priced", f"{home}/daily"
    ensure_table(spark, priced_path, PRICED_SCHEMA, MONTH)
    ensure_table(spark, days_path, DAY_SCHEMA, MONTH)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _with_month(priced(batch.dropDuplicates(["treatment_id"]), packs), "treated_on")
        rows = checkpointed(rows.select(*PRICED_SCHEMA.fieldNames()))
        touched = touched_filter(rows, MONTH)
        stored = read_table(spark, priced_path, PRICED_SCHEMA).filter(touched)
        rows.join(stored.select("treatment_id"), "treatment_id", "left_anti").write.mode("append") \
            .partitionBy(*MONTH).parquet(priced_path)
        daily = (read_table(spark, priced_path, PRICED_SCHEMA).filter(touched)
                 .groupBy("treated_on", *MONTH)
                 .agg(F.count(F.lit(1)).alias("treatments"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
                      F.count_if(F.col("cost").isNull()).alias("unpriced"),
                      F.count_distinct("animal_id").alias("animals")))
        overwrite_partitions(daily.select(*DAY_SCHEMA.fieldNames()), days_path, MONTH)

    run_available(source.writeStream.foreachBatch(apply_batch), checkpoint)
    return read_table(spark, days_path, DAY_SCHEMA).select("treated_on", "treatments", "cost", "unpriced",
                                                           "animals")


def daily_treatment_cost_stream_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, home = stream_home(spark, "daily_treatment_cost_stream", root)
    packs = Ranch.open(spark, root).medicine_packs
    return daily_treatment_cost_stream(spark, table_stream(spark, root, "treatments"), packs, checkpoint, home)


# ------------------------------------------------------ form validation

POSTS_SCHEMA = T.StructType(list(SCHEMAS["form_posts"].fields) + [T.StructField("form_part", T.StringType())])
VERDICT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("form", T.StringType())])
DELIVERY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("deliveries", T.LongType()),
    T.StructField("batch_id", T.LongType())])
PASSED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("form", T.StringType())])

# Forms that claim keys of one kind against each other.
SISTER_FORMS = (("animal_new", "animal_edit"), ("counterparty_new", "counterparty_edit"))


def claim_key():
    """The key a post claims against lower-seq posts of its form and its sister form, NULL when it claims none."""
    f = V.field
    return (F.when(F.col("form").isin("animal_new", "animal_edit"), F.concat(F.lit("tag:"), f("tag")))
            .when(F.col("form").isin("counterparty_new", "counterparty_edit"),
                  F.concat(F.lit("registry:"), f("registry_code")))
            .when(F.col("form") == "feeding_new",
                  F.concat_ws("|", F.lit("feeding"), iso_day(f("fed_on")).cast("string"),
                              ascii_integer(f("lot_id")).cast("string")))
            .when(F.col("form") == "staff_new",
                  F.concat(F.lit("user:"), F.lower(F.concat(F.substring(f("name"), 1, 1), f("surname"))))))


def form_posts_validation_stream(spark: SparkSession, source: DataFrame, stored: Ranch, checkpoint: str,
                                 home: str) -> DataFrame:
    """Validate posts as they arrive, in seq order against the stored tables.

    Distinct posts are kept in a table partitioned by form.  A verdict depends
    only on the post and the lower-seq posts that claim the same key (tag, registry code, feeding date and lot, username), so each batch
    judges its new posts together with the stored posts sharing a key with
    them: a late post with a lower seq still claims its key first, and the
    work per batch follows the batch, not all posts seen.  A post is judged
    until it has a verdict, so a batch replayed after a stop loses none.
    ``accepted`` and ``quarantine`` hold each seq once, by its verdict as it
    stands: a seq whose key a late post claims first moves from one to the
    other.  Deliveries are counted per batch id, so a replayed batch overwrites
    its own count.
    """
    posts_path, verdicts_path = f"{home}/posts", f"{home}/verdicts"
    deliveries_path, accepted_path = f"{home}/deliveries", f"{home}/accepted"
    ensure_table(spark, posts_path, POSTS_SCHEMA, ["form_part"])
    ensure_table(spark, verdicts_path, VERDICT_SCHEMA, ["form"])
    ensure_table(spark, deliveries_path, DELIVERY_SCHEMA, ["batch_id"])
    ensure_table(spark, accepted_path, PASSED_SCHEMA, ["form"])
    ensure_table(spark, f"{home}/quarantine", VERDICT_SCHEMA, ["form"])
    post_cols = stored.form_posts.columns

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch)
        (batch.groupBy("seq").agg(F.count(F.lit(1)).alias("deliveries")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(deliveries_path))
        arrived = batch.dropDuplicates(["seq"]).withColumn("form_part", F.col("form"))
        # A form each: a few values.
        forms = {r.form_part for r in arrived.select("form_part").distinct().collect()}
        forms = sorted(forms.union(*[pair for pair in SISTER_FORMS if forms.intersection(pair)]))
        known = checkpointed(read_table(spark, posts_path, POSTS_SCHEMA).filter(F.col("form_part").isin(forms)))
        unseen = arrived.join(known.select("seq"), "seq", "left_anti")
        verdicts = read_table(spark, verdicts_path, VERDICT_SCHEMA).filter(F.col("form").isin(forms))
        fresh = checkpointed(arrived.join(verdicts.select("seq"), "seq", "left_anti"))
        unseen.write.mode("append").partitionBy("form_part").parquet(posts_path)
        keys = fresh.select(claim_key().alias("_key")).where(F.col("_key").isNotNull()).distinct()
        sharing = known.withColumn("_key", claim_key()).join(keys, "_key", "left_semi").drop("_key")
        judged_posts = fresh.unionByName(sharing).dropDuplicates(["seq"]).select(*post_cols)
        judged = checkpointed(V.all_verdicts(stored.with_tables(form_posts=judged_posts)))
        merged = checkpointed(verdicts.join(judged.select("seq"), "seq", "left_anti")
                              .unionByName(judged.select("seq", "reject_reason", "form")))
        # The verdicts come last: until they are written, a replay judges the same posts again.
        for rows, path in ((merged.filter(F.col("reject_reason").isNull()).select("seq", "form"), accepted_path),
                           (merged.filter(F.col("reject_reason").isNotNull()), f"{home}/quarantine"), (merged, verdicts_path)):
            overwrite_partitions(rows, path, ["form"])
            # A form whose last row has moved to the other table leaves an empty partition.
            filled = {r.form for r in rows.select("form").distinct().collect()}
            for form in set(forms) - filled:
                rows.filter(F.col("form") == form).drop("form").write.mode("overwrite").parquet(f"{path}/form={form}")

    run_available(source.writeStream.foreachBatch(apply_batch), checkpoint)
    deliveries = read_table(spark, deliveries_path, DELIVERY_SCHEMA).groupBy("seq").agg(
        F.sum("deliveries").alias("deliveries"))
    return (read_table(spark, verdicts_path, VERDICT_SCHEMA).join(deliveries, "seq", "left")
            .select("seq", "form", "reject_reason", F.coalesce("deliveries", F.lit(0)).cast("bigint")
                    .alias("deliveries")))


def form_posts_validation_stream_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, home = stream_home(spark, "form_posts_validation_stream", root)
    return form_posts_validation_stream(spark, table_stream(spark, root, "form_posts"), Ranch.open(spark, root),
                                        checkpoint, home)


# ------------------------------------------------------------ reference SQL

FEED_COST_STREAM_SQL = """
WITH fd AS (SELECT DISTINCT ON (feeding_id) * FROM feedings ORDER BY feeding_id)
SELECT CAST(year(fed_on) AS INTEGER), CAST(month(fed_on) AS INTEGER), SUM(CAST(cost AS DOUBLE)),
       SUM(CAST(quantity_kg AS DOUBLE)), COUNT(*), COUNT(DISTINCT animal_id)
FROM fd GROUP BY 1, 2
"""

LATEST_WEIGHING_STREAM_SQL = """
SELECT animal_id, arg_max(weighing_id, (weighed_on, weighing_id)), MAX(weighed_on),
       arg_max(CAST(weight_kg AS DOUBLE), (weighed_on, weighing_id)), arg_max(CAST(size_m AS DOUBLE), (weighed_on, weighing_id)),
       COUNT(*)
FROM weighings GROUP BY animal_id
"""


def _daily_sql() -> str:
    from herdbook.operators.sql_common import TREATMENT_COST_CTE
    return f"""
WITH {TREATMENT_COST_CTE}
SELECT treated_on, COUNT(*), COALESCE(SUM(cost), 0), COUNT(*) FILTER (WHERE cost IS NULL), COUNT(DISTINCT animal_id)
FROM treatment_cost GROUP BY treated_on
"""


DAILY_TREATMENT_COST_STREAM_SQL = _daily_sql()


# ------------------------------------------------------ continuous apply

APPLIED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("snapshot", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def form_posts_stream_apply(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                            home: str) -> DataFrame:
    """Apply arriving posts to a versioned snapshot of the ranch tables.

    Batch ``n`` starts from the snapshot of the latest earlier committed batch
    (or the tables under ``root``), applies the posts whose seq no earlier
    batch applied, writes snapshot version ``n`` and then its applied log,
    which is the commit mark.  A replayed batch finds the same starting
    version and the same posts, so it rewrites the same version: no post is
    lost or applied twice across stops and restarts.
    """
    from herdbook.plans.nightly import form_posts_apply

    applied_path = f"{home}/applied"
    ensure_table(spark, applied_path, APPLIED_SCHEMA, ["batch_id"])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        log = read_table(spark, applied_path, APPLIED_SCHEMA).filter(F.col("batch_id") < batch_id)
        last = log.agg(F.max(F.struct("batch_id", "snapshot")).alias("m")).collect()[0].m
        base = (Ranch.open(spark, last.snapshot, fmt="parquet_dir", distinct=True) if last
                else Ranch.open(spark, root))
        fresh = checkpointed(batch.dropDuplicates(["seq"]).join(log.select("seq"), "seq", "left_anti"))
        snapshot = f"{home}/snapshots/batch={batch_id}"
        tables, verdicts = form_posts_apply(base.with_tables(form_posts=fresh), collapse=not last)
        # The stored posts may hold the arriving ones already.
        tables["form_posts"] = base.form_posts.unionByName(fresh.select(*base.form_posts.columns)).dropDuplicates(["seq"])
        for name, df in tables.items():
            # The feedings are distinct already: new shares may be many times the stored ones and are not compared.
            (df if last or name == "feedings" else df.distinct()).write.mode("overwrite").parquet(f"{snapshot}/{name}")
        (verdicts.withColumn("snapshot", F.lit(snapshot)).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select(*APPLIED_SCHEMA.fieldNames())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(applied_path))

    run_available(source.writeStream.foreachBatch(apply_batch), checkpoint)
    return read_table(spark, applied_path, APPLIED_SCHEMA).select("seq", "form", "reject_reason", "batch_id")


def form_posts_stream_apply_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, home = stream_home(spark, "form_posts_stream_apply", root)
    return form_posts_stream_apply(spark, table_stream(spark, root, "form_posts"), root, checkpoint, home)
