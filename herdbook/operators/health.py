"""Treatments, medicines and their costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.costs import priced
from herdbook.functions.joins import broadcast_if_small, narrowed, with_existing
from herdbook.functions.ordering import number_rows
from herdbook.functions.text import dose_amount
from herdbook.operators.sql_common import TREATMENT_COST_CTE
from herdbook.sources.tables import Ranch


def treatment_costs(t: Ranch, ids: DataFrame | None = None) -> DataFrame:
    """Price each treatment whose animal and medicine exist and whose medicine has a pack.

    ``ids`` (a frame with animal_id) narrows the animals.
    """
    medicines = broadcast_if_small(t.medicines.select("medicine_id", F.col("name").alias("medicine_name")))
    known = with_existing(narrowed(t.treatments, ids), "animal_id", t.animals).join(medicines, "medicine_id")
    return priced(known, t.medicine_packs, keep_unpacked=False).select(
        "treatment_id", "animal_id", "disease_id", "treated_on", "medicine_name", "dose", "diagnosis",
        "dose_amount", "cost")


def medicine_catalog(t: Ranch) -> DataFrame:
    """Packs of existing medicines, with the price of one unit of content."""
    medicines = broadcast_if_small(t.medicines.select("medicine_id", F.col("name").alias("medicine_name")))
    content = F.col("content").cast("double")
    return (t.medicine_packs.join(medicines, "medicine_id")
            .select("pack_id", "medicine_id", "medicine_name", "form_id", content.alias("content"), "stock",
                    F.col("price").cast("double").alias("price"),
                    F.when(content != 0, F.col("price").cast("double") / content).alias("price_per_unit")))


def medicine_pick_list(t: Ranch) -> DataFrame:
    """Medicines by name then id, repeated names included."""
    return number_rows(t.medicines.select("medicine_id", "name"), ["name", "medicine_id"]).select(
        "position", "medicine_id", "name")


def dose_parse_failures(t: Ranch) -> DataFrame:
    """Dose texts with no readable amount, and the treatments they leave unpriced."""
    return (t.treatments.filter(dose_amount("dose").isNull())
            .groupBy("dose")
            .agg(F.count(F.lit(1)).alias("treatments"),
                 F.count_distinct("medicine_id").alias("medicines"),
                 F.min("treated_on").alias("first_on"), F.max("treated_on").alias("last_on")))


def medical_lines(t: Ranch, ids: DataFrame | None = None) -> DataFrame:
    """Every treatment of an existing animal and medicine, in no order; ``ids`` narrows the animals."""
    medicines = broadcast_if_small(t.medicines.select("medicine_id", F.col("name").alias("medicine_name")))
    animals = narrowed(t.animals, ids).select("animal_id", "tag", F.col("name").alias("animal_name"))
    return (t.treatments.join(animals, "animal_id").join(medicines, "medicine_id")
            .select("treatment_id", "tag", "animal_name", "disease_id", "treated_on", "medicine_name",
                    "dose", "diagnosis"))


def medical_report(t: Ranch, ids: DataFrame | None = None) -> DataFrame:
    """The medical lines numbered by date, then id."""
    return number_rows(medical_lines(t, ids), ["treated_on", "treatment_id"]).select(
        "position", "treatment_id", "tag", "animal_name", "disease_id", "treated_on", "medicine_name",
        "dose", "diagnosis")


# ------------------------------------------------------------------ jobs

def treatment_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return treatment_costs(Ranch.open(spark, root))


def medicine_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return medicine_catalog(Ranch.open(spark, root))


def medicine_pick_list_job(spark: SparkSession, root: str) -> DataFrame:
    return medicine_pick_list(Ranch.open(spark, root))


def dose_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return dose_parse_failures(Ranch.open(spark, root))


# ------------------------------------------------------------ reference SQL

TREATMENT_COSTS_SQL = f"""
WITH {TREATMENT_COST_CTE}
SELECT tc.treatment_id, tc.animal_id, tc.disease_id, tc.treated_on, m.name AS medicine_name, tc.dose,
       tc.diagnosis, tc.dose_amount, tc.cost
FROM treatment_cost tc JOIN medicines m USING (medicine_id)
WHERE tc.packs > 0 AND tc.animal_id IN (SELECT animal_id FROM animals)
"""

MEDICINE_CATALOG_SQL = """
SELECT p.pack_id, p.medicine_id, m.name, p.form_id, CAST(p.content AS DOUBLE), p.stock, CAST(p.price AS DOUBLE),
       CASE WHEN p.content <> 0 THEN CAST(p.price AS DOUBLE) / CAST(p.content AS DOUBLE) END
FROM medicine_packs p JOIN medicines m USING (medicine_id)
"""

MEDICINE_PICK_LIST_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name COLLATE "C", medicine_id), medicine_id, name FROM medicines
"""

DOSE_PARSE_FAILURES_SQL = r"""
SELECT dose, COUNT(*), COUNT(DISTINCT medicine_id), MIN(treated_on), MAX(treated_on)
FROM treatments
WHERE NOT COALESCE(regexp_full_match(split_part(dose, ' ', 1), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), FALSE)
GROUP BY dose
"""

MEDICAL_REPORT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY t.treated_on, t.treatment_id), t.treatment_id, a.tag, a.name, t.disease_id,
       t.treated_on, m.name, t.dose, t.diagnosis
FROM treatments t JOIN animals a USING (animal_id) JOIN medicines m USING (medicine_id)
"""
