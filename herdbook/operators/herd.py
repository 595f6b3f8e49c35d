"""Herd listings: animals by status, search, pick lists, pages and tag lookups.

Listings that have a position number it from 1 in the stated order with a
distributed numbering (see :mod:`herdbook.functions.ordering`), never with a
window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdbook.functions.joins import narrowed
from herdbook.functions.ordering import number_rows
from herdbook.functions.text import code_label
from herdbook.runtime import report_date
from herdbook.schema import AVAILABLE, ORIGIN_NAMES, STATUS_NAMES
from herdbook.sources.tables import Ranch

REPORT_DATE = "2024-06-15"
# Pages deeper than this are cut from a numbered listing instead of a top-k sort.
TOP_K_ROWS = 100_000


def _d(c):
    return F.col(c).cast("double").alias(c)


def animals_by_status(t: Ranch, status_id: int = AVAILABLE) -> DataFrame:
    """Animals in one status with their descriptive columns, assigned or not."""
    return (t.animals.filter(F.col("status_id") == status_id)
            .select("animal_id", "tag", "name", "breed_id", "born_on", "color", _d("size_m"), _d("weight_kg")))


def animal_search(t: Ranch, text: str = "lu", status_id: int = AVAILABLE) -> DataFrame:
    """Animals in a status whose lower-cased name or tag is LIKE ``%text%``.

    ``%`` and ``_`` typed in the text act as wildcards, a backslash stands for
    itself; the text is not trimmed.
    """
    pattern = F.lower(F.lit("%" + text.replace("\\", "\\\\") + "%"))
    hit = F.like(F.lower("name"), pattern) | F.like(F.lower("tag"), pattern)
    return (t.animals.filter((F.col("status_id") == status_id) & hit)
            .select("animal_id", "tag", "name", "breed_id", _d("size_m"), _d("weight_kg")))


def animals_by_ids(t: Ranch, ids: DataFrame) -> DataFrame:
    """Stored values of the animals whose id is in ``ids`` (column animal_id), any status."""
    wanted = ids.select("animal_id").where(F.col("animal_id").isNotNull()).distinct()
    return (t.animals.join(wanted, "animal_id", "left_semi")
            .select("animal_id", "tag", "name", "breed_id", _d("size_m"), _d("weight_kg"), "status_id"))


def trade_form_animal_ids(t: Ranch) -> DataFrame:
    """Every animal id listed in a submitted trade form."""
    return t.form_posts.select(F.explode("animal_ids").alias("animal_id"))


def _candidates(animals: DataFrame) -> DataFrame:
    picked = animals.select("animal_id", "tag", "name", "breed_id", _d("size_m"), _d("weight_kg"))
    return number_rows(picked, ["animal_id"]).select(
        "position", "animal_id", "tag", "name", "breed_id", "size_m", "weight_kg")


def purchase_candidates(t: Ranch) -> DataFrame:
    """Bought animals awaiting their purchase record: available and unassigned."""
    return _candidates(t.animals.filter((F.col("status_id") == AVAILABLE) & ~F.col("is_assigned")))


def sale_candidates(t: Ranch) -> DataFrame:
    """Every available animal, assigned or not."""
    return _candidates(t.animals.filter(F.col("status_id") == AVAILABLE))


def animal_profile(t: Ranch, as_of=REPORT_DATE, ids: DataFrame | None = None) -> DataFrame:
    """Animal records with status and origin labels and age on ``as_of``; ``ids`` narrows the animals."""
    day = F.lit(dt.date.fromisoformat(str(as_of)))
    return narrowed(t.animals, ids).select(
        "animal_id", "tag", "name", "born_on", F.datediff(day, "born_on").alias("age_days"),
        "breed_id", "color", _d("size_m"), _d("weight_kg"),
        code_label("status_id", STATUS_NAMES).alias("status_name"),
        code_label("origin_id", ORIGIN_NAMES).alias("origin_name"),
        "is_assigned", "photo_url", "note")


def herd_page(t: Ranch, page: int = 1, per_page: int = 15) -> DataFrame:
    """One page of available animals, highest id first, with the available count."""
    available = t.animals.filter(F.col("status_id") == AVAILABLE)
    total = available.agg(F.count(F.lit(1))).scalar()
    first = (page - 1) * per_page
    cols = ["animal_id", "tag", "name", "breed_id", _d("weight_kg"), _d("size_m")]
    if first + per_page <= TOP_K_ROWS:
        # Top-k: each task keeps only its best first+per_page rows.
        top = available.select(*cols).orderBy(F.desc("animal_id")).limit(first + per_page)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("animal_id"))))
    else:
        ranked = number_rows(available.select(*cols), [F.desc("animal_id")])
    rows = ranked.filter(F.col("position") > first).filter(F.col("position") <= first + per_page)
    return rows.select(
        F.col("position").cast("bigint"), "animal_id", "tag", "name", "breed_id", "weight_kg", "size_m",
        total.alias("total_available"))


def active_roster(t: Ranch) -> DataFrame:
    """Available animals by tag compared byte by byte, then id."""
    available = t.animals.filter(F.col("status_id") == AVAILABLE).select("animal_id", "tag", "name")
    return number_rows(available, ["tag", "animal_id"]).select("position", "animal_id", "tag", "name")


def duplicate_tags(t: Ranch) -> DataFrame:
    """Tags held by two or more animals; the lowest id keeps the tag."""
    return (t.animals.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("animal_count"),
                 F.array_sort(F.collect_list("animal_id")).alias("animal_ids"),
                 F.min("animal_id").alias("keeper_id"))
            .filter(F.col("animal_count") >= 2))


def tag_owners(t: Ranch) -> DataFrame:
    """Per exact tag text: the lowest animal id carrying it and how many do."""
    return (t.animals.groupBy("tag")
            .agg(F.min("animal_id").alias("animal_id"), F.count(F.lit(1)).alias("match_count")))


def resolve_tags(t: Ranch, typed: DataFrame | None = None) -> DataFrame:
    """Map typed tag texts to the animal they name (lowest id), or to NULL."""
    if typed is None:
        typed = (t.form_posts.filter(F.col("form").isin("treatment_new", "treatment_edit"))
                 .select(F.col("fields.tag").alias("tag")))
    texts = typed.where(F.col("tag").isNotNull()).distinct()
    return (texts.join(tag_owners(t), "tag", "left")
            .select("tag", "animal_id", F.coalesce("match_count", F.lit(0)).alias("match_count")))


# ------------------------------------------------------------------ jobs

def animals_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return animals_by_status(Ranch.open(spark, root))


def animal_search_job(spark: SparkSession, root: str) -> DataFrame:
    return animal_search(Ranch.open(spark, root))


def animals_by_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ranch.open(spark, root)
    return animals_by_ids(t, trade_form_animal_ids(t))


def purchase_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_candidates(Ranch.open(spark, root))


def sale_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return sale_candidates(Ranch.open(spark, root))


def animal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return animal_profile(Ranch.open(spark, root), report_date(spark, REPORT_DATE))


def herd_page_job(spark: SparkSession, root: str) -> DataFrame:
    return herd_page(Ranch.open(spark, root))


def active_roster_job(spark: SparkSession, root: str) -> DataFrame:
    return active_roster(Ranch.open(spark, root))


def duplicate_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_tags(Ranch.open(spark, root))


def resolve_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_tags(Ranch.open(spark, root))


# ------------------------------------------------------------ reference SQL

ANIMALS_BY_STATUS_SQL = """
SELECT animal_id, tag, name, breed_id, born_on, color, CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE)
FROM animals WHERE status_id = 1
"""

ANIMAL_SEARCH_SQL = """
SELECT animal_id, tag, name, breed_id, CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE)
FROM animals WHERE status_id = 1 AND (lower(name) LIKE '%lu%' OR lower(tag) LIKE '%lu%')
"""

ANIMALS_BY_IDS_SQL = """
SELECT animal_id, tag, name, breed_id, CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE), status_id
FROM animals WHERE animal_id IN (SELECT UNNEST(animal_ids) FROM form_posts)
"""

PURCHASE_CANDIDATES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY animal_id), animal_id, tag, name, breed_id,
       CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE)
FROM animals WHERE status_id = 1 AND NOT is_assigned
"""

SALE_CANDIDATES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY animal_id), animal_id, tag, name, breed_id,
       CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE)
FROM animals WHERE status_id = 1
"""

ANIMAL_PROFILE_SQL = """
SELECT animal_id, tag, name, born_on, CAST(DATE '2024-06-15' - born_on AS INTEGER) AS age_days, breed_id, color,
       CAST(size_m AS DOUBLE), CAST(weight_kg AS DOUBLE),
       CASE status_id WHEN 1 THEN 'available' WHEN 2 THEN 'sold' WHEN 3 THEN 'dead' END,
       CASE origin_id WHEN 1 THEN 'home-bred' WHEN 2 THEN 'bought' END,
       is_assigned, photo_url, note
FROM animals
"""

HERD_PAGE_SQL = """
WITH a AS (SELECT ROW_NUMBER() OVER (ORDER BY animal_id DESC) AS position, animal_id, tag, name, breed_id,
                  CAST(weight_kg AS DOUBLE) AS weight_kg, CAST(size_m AS DOUBLE) AS size_m,
                  COUNT(*) OVER () AS total_available
           FROM animals WHERE status_id = 1)
SELECT * FROM a WHERE position BETWEEN 1 AND 15
"""

ACTIVE_ROSTER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY tag COLLATE "C", animal_id), animal_id, tag, name
FROM animals WHERE status_id = 1
"""

DUPLICATE_TAGS_SQL = """
SELECT tag, COUNT(*) AS animal_count, list_sort(list(animal_id)) AS animal_ids, MIN(animal_id) AS keeper_id
FROM animals GROUP BY tag HAVING COUNT(*) >= 2
"""

RESOLVE_TAGS_SQL = """
WITH typed AS (SELECT DISTINCT fields.tag AS tag FROM form_posts
               WHERE form IN ('treatment_new', 'treatment_edit') AND fields.tag IS NOT NULL),
own AS (SELECT tag, MIN(animal_id) AS animal_id, COUNT(*) AS n FROM animals GROUP BY tag)
SELECT typed.tag, own.animal_id, COALESCE(own.n, 0) AS match_count FROM typed LEFT JOIN own USING (tag)
"""


# Age bands of the herd profile: (label, first day of age, first day past it).
AGE_BANDS = [("under_6_months", 0, 183), ("6_to_12_months", 183, 365), ("1_to_2_years", 365, 730),
             ("2_to_3_years", 730, 1095), ("over_3_years", 1095, None)]


def herd_age_profile(t: Ranch, as_of=REPORT_DATE) -> DataFrame:
    """Head count and mean stored weight per status and age band on ``as_of``.

    Animals born after ``as_of`` fall in the band 'not_born_yet'.
    """
    age = F.datediff(F.lit(dt.date.fromisoformat(str(as_of))), "born_on")
    band = F.when(age < 0, F.lit("not_born_yet"))
    for label, lo, hi in AGE_BANDS:
        band = band.when(age < hi, F.lit(label)) if hi is not None else band.otherwise(F.lit(label))
    return (t.animals.groupBy("status_id", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("head_count"),
                 F.avg(F.col("weight_kg").cast("double")).alias("avg_weight_kg")))


def herd_age_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return herd_age_profile(Ranch.open(spark, root), report_date(spark, REPORT_DATE))


HERD_AGE_PROFILE_SQL = """
WITH a AS (SELECT status_id, DATE '2024-06-15' - born_on AS age, CAST(weight_kg AS DOUBLE) AS w FROM animals)
SELECT status_id,
       CASE WHEN age < 0 THEN 'not_born_yet' WHEN age < 183 THEN 'under_6_months' WHEN age < 365 THEN '6_to_12_months'
            WHEN age < 730 THEN '1_to_2_years' WHEN age < 1095 THEN '2_to_3_years' ELSE 'over_3_years' END,
       COUNT(*), AVG(w)
FROM a GROUP BY 1, 2
"""
