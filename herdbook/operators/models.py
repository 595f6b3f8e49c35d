"""Learned views of the herd: expected weight by age and breed, and mortality risk.

Both models train only on animals outside their hold-out set, so held-out
animals measure quality honestly.  The growth curve is a distributed
aggregate (median weight per breed and 30-day age bin); the risk model is a
Spark ML gradient-boosted tree classifier over per-animal record features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.costs import distinct_shares
from herdbook.functions.joins import broadcast_if_small
from herdbook.schema import AVAILABLE, DEAD
from herdbook.runtime import checkpointed, report_date
from herdbook.sources.tables import Ranch

AGE_BIN_DAYS = 30
GROWTH_HOLDOUT = 10
RISK_HOLDOUT = 5
# breeds x age bins: a few thousand rows at most, checked before broadcast.
CURVE_ROWS = 100_000


def growth_training_rows(t: Ranch) -> DataFrame:
    """Weighings of existing animals with a plausible weight, with age and breed."""
    return (t.weighings.filter(F.col("weight_kg").between(20, 1000))
            .join(t.animals.select("animal_id", "born_on", "breed_id"), "animal_id")
            .select("animal_id", "breed_id", F.datediff("weighed_on", "born_on").alias("age_days"),
                    F.col("weight_kg").cast("double").alias("weight_kg")))


def fit_growth_curve(rows: DataFrame) -> DataFrame:
    """Median weight per (breed, age bin), plus an all-breed curve under breed_id NULL.

    Rows with age_bin NULL hold a breed's median over all ages (and, with
    breed_id NULL too, the median of all rows): the last fallbacks.
    """
    binned = rows.withColumn("age_bin", F.floor(F.col("age_days") / AGE_BIN_DAYS))
    median = F.percentile_approx("weight_kg", 0.5, 1000).alias("w")
    per_breed = binned.groupBy("breed_id", "age_bin").agg(median)
    overall = binned.groupBy("age_bin").agg(median).withColumn("breed_id", F.lit(None).cast("bigint"))
    breed_level = binned.groupBy("breed_id").agg(median).withColumn("age_bin", F.lit(None).cast("bigint"))
    everything = binned.agg(median).select(F.lit(None).cast("bigint").alias("breed_id"),
                                           F.lit(None).cast("bigint").alias("age_bin"), "w")
    return per_breed.unionByName(overall).unionByName(breed_level).unionByName(everything)


def predict_weight(curve: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``predicted_weight_kg`` to rows with ``breed_id`` and ``age_days``.

    Ages past a breed's trained range take its last bin; a bin the breed lacks
    falls back to the all-breed curve.
    """
    curve = broadcast_if_small(curve, CURVE_ROWS)
    fallback = curve.filter(F.col("age_bin").isNull())
    curve = curve.filter(F.col("age_bin").isNotNull())
    breed_median = fallback.filter(F.col("breed_id").isNotNull()).select(F.col("breed_id").alias("_fb"),
                                                                         F.col("w").alias("_wf"))
    global_median = fallback.filter(F.col("breed_id").isNull()).agg(F.max("w")).scalar()
    span = curve.filter(F.col("breed_id").isNotNull()).groupBy("breed_id").agg(
        F.min("age_bin").alias("lo"), F.max("age_bin").alias("hi"))
    overall = curve.filter(F.col("breed_id").isNull())
    # One row per breed of the curve, itself checked to stay under CURVE_ROWS.
    binned = (rows.join(F.broadcast(span), "breed_id", "left")
              .withColumn("all_lo", overall.agg(F.min("age_bin")).scalar())
              .withColumn("all_hi", overall.agg(F.max("age_bin")).scalar())
              .withColumn("_bin", F.floor(F.col("age_days") / AGE_BIN_DAYS))
              .withColumn("_b", F.least(F.greatest("_bin", F.coalesce("lo", "all_lo")), F.coalesce("hi", "all_hi")))
              .withColumn("_a", F.least(F.greatest("_bin", "all_lo"), "all_hi")))
    breed_curve = curve.filter(F.col("breed_id").isNotNull()).select(
        F.col("breed_id").alias("_cb"), F.col("age_bin").alias("_b"), F.col("w").alias("_wb"))
    all_curve = curve.filter(F.col("breed_id").isNull()).select(F.col("age_bin").alias("_a"), F.col("w").alias("_wa"))
    joined = (binned.join(breed_curve, (F.col("breed_id") == F.col("_cb")) & (binned["_b"] == breed_curve["_b"]),
                          "left")
              .join(all_curve, binned["_a"] == all_curve["_a"], "left")
              .join(breed_median, F.col("breed_id") == F.col("_fb"), "left")
              .withColumn("_wg", global_median))
    return joined.select(*rows.columns, F.coalesce("_wb", "_wa", "_wf", "_wg").alias("predicted_weight_kg"))


def weight_growth_model(t: Ranch, as_of="2024-06-15") -> DataFrame:
    """Predicted weight of every available animal on ``as_of``."""
    rows = growth_training_rows(t)
    # The prediction uses the curve, a few rows per breed, several times.
    curve = checkpointed(fit_growth_curve(rows.filter(F.col("animal_id") % GROWTH_HOLDOUT != 0)))
    day = F.lit(dt.date.fromisoformat(str(as_of)))
    herd = t.animals.filter(F.col("status_id") == AVAILABLE).select(
        "animal_id", "breed_id", F.datediff(day, "born_on").alias("age_days"))
    return predict_weight(curve, herd).select("animal_id", "age_days", "predicted_weight_kg")


def growth_holdout_error(t: Ranch) -> DataFrame:
    """Median absolute percentage error on held-out weighings (one row)."""
    rows = growth_training_rows(t)
    # The prediction uses the curve, a few rows per breed, several times.
    curve = checkpointed(fit_growth_curve(rows.filter(F.col("animal_id") % GROWTH_HOLDOUT != 0)))
    held = predict_weight(curve, rows.filter(F.col("animal_id") % GROWTH_HOLDOUT == 0))
    ape = F.abs(F.col("predicted_weight_kg") - F.col("weight_kg")) / F.col("weight_kg")
    return held.agg(F.percentile(ape, 0.5).alias("mdape"), F.count(F.lit(1)).alias("weighings"))


# ---------------------------------------------------------------- mortality

FEATURES = ["age_days", "weight_kg", "size_m", "breed_id", "origin_id", "weighings", "days_since_weighing",
            "weight_trend", "treatments", "diseases", "days_since_treatment", "feed_shares", "days_since_fed",
            "feed_cost"]


def risk_features(t: Ranch) -> DataFrame:
    """One row per animal: record features (never its status) and the dead label."""
    w = (t.weighings.groupBy("animal_id")
         .agg(F.count(F.lit(1)).alias("weighings"), F.max("weighed_on").alias("last_weighed"),
              F.max(F.struct("weighed_on", "weight_kg")).alias("lw"), F.min(F.struct("weighed_on", "weight_kg"))
              .alias("fw")))
    tr = (t.treatments.groupBy("animal_id")
          .agg(F.count(F.lit(1)).alias("treatments"), F.count_distinct("disease_id").alias("diseases"),
               F.max("treated_on").alias("last_treated")))
    fe = (distinct_shares(t.feedings, "animal_id", "fed_on", "cost", known_distinct=t.distinct).groupBy("animal_id")
          .agg(F.count(F.lit(1)).alias("feed_shares"), F.max("fed_on").alias("last_fed"),
               F.sum(F.col("cost").cast("double")).alias("feed_cost")))
    horizon = t.feedings.agg(F.max("fed_on")).scalar()
    a = (t.animals.select("animal_id", "born_on", "weight_kg", "size_m", "breed_id", "origin_id", "status_id")
         .join(w, "animal_id", "left").join(tr, "animal_id", "left").join(fe, "animal_id", "left")
         .withColumn("horizon", horizon))

    def since(c):
        return F.coalesce(F.datediff("horizon", c), F.lit(99999)).cast("double")

    return a.select(
        "animal_id", (F.col("status_id") == DEAD).cast("double").alias("label"),
        F.datediff("horizon", "born_on").cast("double").alias("age_days"),
        F.col("weight_kg").cast("double").alias("weight_kg"), F.col("size_m").cast("double").alias("size_m"),
        F.col("breed_id").cast("double").alias("breed_id"), F.col("origin_id").cast("double").alias("origin_id"),
        F.coalesce("weighings", F.lit(0)).cast("double").alias("weighings"),
        since("last_weighed").alias("days_since_weighing"),
        F.coalesce(F.col("lw.weight_kg") - F.col("fw.weight_kg"), F.lit(0.0)).cast("double").alias("weight_trend"),
        F.coalesce("treatments", F.lit(0)).cast("double").alias("treatments"),
        F.coalesce("diseases", F.lit(0)).cast("double").alias("diseases"),
        since("last_treated").alias("days_since_treatment"),
        F.coalesce("feed_shares", F.lit(0)).cast("double").alias("feed_shares"),
        since("last_fed").alias("days_since_fed"),
        F.coalesce("feed_cost", F.lit(0.0)).alias("feed_cost"))


def _risk_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    return Pipeline(stages=[assembler, model])


def mortality_risk_scores(t: Ranch) -> DataFrame:
    """Risk of death for every animal, from a model trained without the held-out animals."""
    features = risk_features(t).cache()
    model = _risk_pipeline().fit(features.filter(F.col("animal_id") % RISK_HOLDOUT != 0))
    scored = model.transform(features)
    return scored.select("animal_id", vector_to_array("probability")[1].alias("risk"), "label")


def mortality_risk_model(t: Ranch) -> DataFrame:
    """Risk of death, between 0 and 1, for every animal."""
    return mortality_risk_scores(t).select("animal_id", "risk")


def weight_growth_model_job(spark: SparkSession, root: str) -> DataFrame:
    return weight_growth_model(Ranch.open(spark, root), report_date(spark, "2024-06-15"))


def mortality_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    return mortality_risk_model(Ranch.open(spark, root))
