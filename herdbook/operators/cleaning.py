"""Removing records that were entered more than once.

Each operator returns the removed rows with the ones that stay in their place,
and the tables without them.  Running it again removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.joins import broadcast_if_small
from herdbook.functions.text import is_empty
from herdbook.sources.tables import Ranch, conform

WEIGHING = ["animal_id", "weighed_on", "weight_kg", "size_m", "staff_id"]


def _doubles(table: DataFrame, key: str, same: list[str], *more) -> DataFrame:
    """Values that several rows have in all of ``same``, with the lowest key as ``kept_id``."""
    return (table.groupBy(*same).agg(F.min(key).alias("kept_id"), F.max(key).alias("_last"), *more)
            .filter(F.col("kept_id") < F.col("_last")).drop("_last"))


def _removed(table: DataFrame, name: str, key: str, same: list[str], doubles: DataFrame) -> DataFrame:
    return (table.join(doubles.select(*same, "kept_id"), same).filter(F.col(key) != F.col("kept_id"))
            .select(F.lit(name).alias("table_name"), F.col(key).alias("removed_id"), "kept_id").distinct())


def remove_double_entries(t: Ranch) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Weighings and trade lines submitted twice under new keys; of each set the lowest key stays.

    A weighing that stays without a note takes the first one its doubles have.
    """
    noted = F.min(F.when(~is_empty("note"), F.struct("weighing_id", "note")))["note"].alias("_note")
    weighings = _doubles(t.weighings, "weighing_id", WEIGHING, noted)
    lines = _doubles(t.trade_lines, "line_id", ["trade_id", "animal_id"])
    gone = {"weighings": _removed(t.weighings, "weighings", "weighing_id", WEIGHING, weighings),
            "trade_lines": _removed(t.trade_lines, "trade_lines", "line_id", ["trade_id", "animal_id"], lines)}
    kept = {name: t.table(name).join(rows.select(F.col("removed_id").alias(key)), key, "left_anti")
            for (name, rows), key in zip(gone.items(), ("weighing_id", "line_id"))}
    notes = weighings.filter("_note IS NOT NULL").select(F.col("kept_id").alias("weighing_id"), "_note")
    kept["weighings"] = (kept["weighings"].join(notes, "weighing_id", "left")
                         .withColumn("note", F.when(is_empty("note"), F.coalesce("_note", "note")).otherwise(F.col("note"))))
    return gone["weighings"].unionByName(gone["trade_lines"]), {name: conform(name, rows) for name, rows in kept.items()}


def consolidate_medicines(t: Ranch) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Medicines of one name and one set of pack contents become one, with one stock per content.

    Names are compared without outer white space and case.  The lowest medicine
    and pack ids stay, with their name, price and form; treatments move along.
    """
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    sold = t.medicine_packs.groupBy("medicine_id").agg(F.array_sort(F.collect_set("content")).alias("contents"), F.sum("stock").alias("stock"))
    alike = t.medicines.select("medicine_id", name.alias("called")).join(sold, "medicine_id")
    first = alike.groupBy("called", "contents").agg(F.min("medicine_id").alias("kept_medicine_id"))
    merged = alike.join(first, ["called", "contents"]).filter("medicine_id != kept_medicine_id").select("medicine_id", "kept_medicine_id", "stock").distinct()
    moves = broadcast_if_small(merged.select("medicine_id", "kept_medicine_id"))
    moved = lambda rows: rows.join(moves, "medicine_id", "left").withColumn("medicine_id", F.coalesce("kept_medicine_id", "medicine_id"))

    treated = t.treatments.join(moves, "medicine_id", "left_semi").groupBy("medicine_id").agg(F.count(F.lit(1)).alias("treatments"))
    result = merged.join(treated, "medicine_id", "left").select(
        "medicine_id", "kept_medicine_id", F.coalesce("treatments", F.lit(0)).cast("long").alias("treatments_moved"), F.col("stock").cast("long").alias("stock_moved"))

    # Packs of a medicine that does not exist stay as they are.
    known = t.medicines.select("medicine_id", F.lit(0).cast("long").alias("_own")).distinct()
    packs = moved(t.medicine_packs.join(known, "medicine_id", "left").withColumn("_own", F.coalesce("_own", "pack_id")))
    packs = (packs.groupBy("medicine_id", "content", "_own").agg(F.min(F.struct("pack_id", "price", "form_id")).alias("first"), F.sum("stock").alias("stock"))
             .select("first.*", "medicine_id", "content", "stock"))
    tables = {"medicines": t.medicines.join(moves, "medicine_id", "left_anti"), "medicine_packs": packs, "treatments": moved(t.treatments)}
    return result, {name: conform(name, rows) for name, rows in tables.items()}


REMOVE_DOUBLE_ENTRIES_SQL = """
WITH w AS (SELECT weighing_id AS id, MIN(weighing_id) OVER (PARTITION BY animal_id, weighed_on, weight_kg, size_m, staff_id) AS kept FROM weighings),
l AS (SELECT line_id AS id, MIN(line_id) OVER (PARTITION BY trade_id, animal_id) AS kept FROM trade_lines)
SELECT DISTINCT 'weighings', id, kept FROM w WHERE id <> kept
UNION ALL SELECT DISTINCT 'trade_lines', id, kept FROM l WHERE id <> kept
"""

CONSOLIDATE_MEDICINES_SQL = r"""
WITH s AS (SELECT medicine_id, list_sort(list(DISTINCT content)) AS contents, SUM(stock) AS stock FROM medicine_packs GROUP BY 1),
m AS (SELECT DISTINCT medicine_id, stock,
             MIN(medicine_id) OVER (PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), contents) AS kept
      FROM medicines JOIN s USING (medicine_id))
SELECT medicine_id, kept, (SELECT COUNT(*) FROM treatments t WHERE t.medicine_id = m.medicine_id), CAST(stock AS BIGINT) FROM m WHERE medicine_id <> kept
"""
