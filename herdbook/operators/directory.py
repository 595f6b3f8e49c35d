"""Directories of counterparties and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.ordering import number_rows
from herdbook.functions.text import code_label, is_empty
from herdbook.schema import COUNTERPARTY_TYPE_NAMES
from herdbook.sources.tables import Ranch


def counterparty_directory(t: Ranch) -> DataFrame:
    """Counterparties by name, with full name, a dash for a missing phone and the type label."""
    full = F.when(is_empty("surname"), F.col("name")).otherwise(F.concat_ws(" ", "name", "surname"))
    phone = F.when(is_empty("phone"), F.lit("-")).otherwise(F.col("phone"))
    rows = t.counterparties.select(
        "counterparty_id", "name", full.alias("full_name"), phone.alias("phone_shown"), "tax_id", "registry_code",
        code_label("type_id", COUNTERPARTY_TYPE_NAMES).alias("type_name"))
    return number_rows(rows, ["name", "counterparty_id"]).select(
        "position", "counterparty_id", "full_name", "phone_shown", "tax_id", "registry_code", "type_name")


def staff_directory(t: Ranch) -> DataFrame:
    """Staff other than the seeded administrator (id 1), with the count of all staff."""
    total = t.staff.agg(F.count(F.lit(1))).scalar()
    rows = t.staff.filter(F.col("staff_id") > 1)
    return number_rows(rows, ["name", "staff_id"]).select(
        "position", "staff_id", "name", "surname", "username", "is_admin", "is_active", total.alias("total_staff"))


def counterparty_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return counterparty_directory(Ranch.open(spark, root))


def staff_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_directory(Ranch.open(spark, root))


COUNTERPARTY_DIRECTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name COLLATE "C", counterparty_id), counterparty_id,
       CASE WHEN surname IS NULL OR surname = '' THEN name ELSE name || ' ' || surname END,
       CASE WHEN phone IS NULL OR phone = '' THEN '-' ELSE phone END, tax_id, registry_code,
       CASE type_id WHEN 1 THEN 'person' WHEN 2 THEN 'company' END
FROM counterparties
"""

STAFF_DIRECTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name COLLATE "C", staff_id), staff_id, name, surname, username, is_admin, is_active,
       (SELECT COUNT(*) FROM staff)
FROM staff WHERE staff_id > 1
"""


def lookup_lists(t: Ranch) -> DataFrame:
    """Code lists for form pick lists as (list, id, label).

    Statuses, origins and counterparty types carry their labels; medicines,
    diseases and breeds are listed by name and medicine forms by class, each from
    its table.  Ids of the last three that only records hold have no label.
    """
    from herdbook.schema import ORIGIN_NAMES, STATUS_NAMES

    spark = t.spark
    fixed = [("status", k, v) for k, v in STATUS_NAMES.items()] + [("origin", k, v) for k, v in ORIGIN_NAMES.items()]
    fixed += [("counterparty_type", k, v) for k, v in COUNTERPARTY_TYPE_NAMES.items()]
    labelled = spark.createDataFrame(fixed, "list string, id long, label string")
    medicines = t.medicines.select(F.lit("medicine").alias("list"), F.col("medicine_id").alias("id"),
                                   F.col("name").alias("label"))
    named = (t.breeds.select(F.lit("breed").alias("list"), F.col("breed_id").alias("id"), F.col("name").alias("label"))
             .unionByName(t.diseases.select(F.lit("disease").alias("list"), F.col("disease_id").alias("id"),
                                            F.col("name").alias("label")))
             .unionByName(t.medicine_forms.select(F.lit("medicine_form").alias("list"), F.col("form_id").alias("id"),
                                                  F.col("medicine_class").alias("label"))).distinct())
    observed = (t.animals.select(F.lit("breed").alias("list"), F.col("breed_id").alias("id"))
                .unionByName(t.treatments.select(F.lit("disease").alias("list"), F.col("disease_id").alias("id")))
                .unionByName(t.medicine_packs.select(F.lit("medicine_form").alias("list"), F.col("form_id").alias("id")))
                .distinct().join(named, ["list", "id"], "left_anti").withColumn("label", F.lit(None).cast("string")))
    rows = labelled.unionByName(medicines).unionByName(named).unionByName(observed)
    return number_rows(rows, ["list", "label", "id"]).select("position", "list", "id", "label")


def lookup_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_lists(Ranch.open(spark, root))


LOOKUP_LISTS_SQL = """
WITH r AS (
  SELECT * FROM (VALUES ('status', 1, 'available'), ('status', 2, 'sold'), ('status', 3, 'dead'),
                        ('origin', 1, 'home-bred'), ('origin', 2, 'bought'),
                        ('counterparty_type', 1, 'person'), ('counterparty_type', 2, 'company')) v(list, id, label)
  UNION ALL SELECT 'medicine', medicine_id, name FROM medicines
  UNION ALL SELECT DISTINCT 'breed', breed_id, name FROM breeds
  UNION ALL SELECT DISTINCT 'disease', disease_id, name FROM diseases
  UNION ALL SELECT DISTINCT 'medicine_form', form_id, medicine_class FROM medicine_forms
  UNION ALL SELECT DISTINCT 'breed', breed_id, NULL FROM animals a
            WHERE NOT EXISTS (SELECT 1 FROM breeds b WHERE b.breed_id = a.breed_id)
  UNION ALL SELECT DISTINCT 'disease', disease_id, NULL FROM treatments t
            WHERE NOT EXISTS (SELECT 1 FROM diseases d WHERE d.disease_id = t.disease_id)
  UNION ALL SELECT DISTINCT 'medicine_form', form_id, NULL FROM medicine_packs p
            WHERE NOT EXISTS (SELECT 1 FROM medicine_forms f WHERE f.form_id = p.form_id))
SELECT ROW_NUMBER() OVER (ORDER BY list COLLATE "C", label COLLATE "C" NULLS FIRST, id), list, CAST(id AS BIGINT), label FROM r
"""
