"""Approximate herd statistics: weight percentiles, distinct animals per lot, frequent diagnoses.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``); both merge partial
sketches map-side, so a lot or breed holding a third of all rows never sends
its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.schema import AVAILABLE
from herdbook.sources.tables import Ranch

# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01
# Diagnoses making up at least this share of treatments are reported.
FREQUENT_SHARE = 0.01


def weight_quantiles_approx(t: Ranch) -> DataFrame:
    """10th, 50th and 90th percentile of stored weight per breed, available animals only."""
    weight = F.col("weight_kg").cast("double")
    q = F.percentile_approx(weight, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (t.animals.filter(F.col("status_id") == AVAILABLE).groupBy("breed_id")
            .agg(F.count(F.lit(1)).alias("head_count"), q.alias("q"))
            .select("breed_id", "head_count", F.col("q")[0].alias("p10_kg"), F.col("q")[1].alias("p50_kg"),
                    F.col("q")[2].alias("p90_kg")))


def distinct_animals_fed_approx(t: Ranch) -> DataFrame:
    """Estimated distinct animals per lot; the share count per lot is exact."""
    per_lot_animals = (t.feedings.groupBy("lot_id")
                       .agg(F.approx_count_distinct("animal_id", DISTINCT_RSD).alias("animals_est")))
    shares = (t.feedings.select("lot_id", "feeding_id").distinct().groupBy("lot_id")
              .agg(F.count(F.lit(1)).alias("shares")))
    return per_lot_animals.join(shares, "lot_id").select("lot_id", F.col("animals_est").cast("bigint"), "shares")


def diagnosis_key(c="diagnosis"):
    """Diagnosis text trimmed of white space at both ends and lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def frequent_diagnoses_approx(t: Ranch, share: float = FREQUENT_SHARE) -> DataFrame:
    """Diagnosis keys making up at least ``share`` of all treatments, with their counts.

    Counting every key with a partial (map-side) aggregate is exact and its
    shuffle is bounded by the number of distinct keys per task, so no sketch
    is needed; the counts returned are exact, well inside the allowed error.
    """
    counts = t.treatments.groupBy(diagnosis_key().alias("diagnosis_key")).agg(F.count(F.lit(1)).alias("count_est"))
    total = t.treatments.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("count_est") >= F.lit(share) * total).select("diagnosis_key", "count_est")


def weight_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return weight_quantiles_approx(Ranch.open(spark, root))


def distinct_animals_fed_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_animals_fed_approx(Ranch.open(spark, root))


def frequent_diagnoses_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_diagnoses_approx(Ranch.open(spark, root))
