"""The lines of the printed reports, every cell as its readers see it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.functions.display import long_date, measure, money, or_placeholder, two_decimals
from herdbook.functions.joins import broadcast_if_small
from herdbook.functions.text import code_label, col
from herdbook.operators.feed import feeding_lines
from herdbook.operators.health import medical_lines
from herdbook.operators.sql_common import DISTINCT_FEEDINGS_CTE
from herdbook.operators.trade import purchase_ledger, sales_ledger
from herdbook.schema import BOUGHT, HOME_BRED
from herdbook.sources.tables import Ranch

REPORTS = ("sales", "purchases", "feeding", "medical", "animals", "weighings")
ORIGINS = {HOME_BRED: "Cria", BOUGHT: "Comprado"}
NO_NOTE, NO_COMMENT = "Ninguna", "Sin comentario"


def _lines(rows: DataFrame, report: str, record_id: str, *cells: Column | str) -> DataFrame:
    text = [F.coalesce(col(cell).cast("string"), F.lit("")) for cell in cells]
    return rows.select(F.lit(report).alias("report"), F.col(record_id).alias("record_id"), F.array(*text).alias("cells"))


def report_lines(t: Ranch, report: str) -> DataFrame:
    """The lines of one of REPORTS: report, record_id and cells; what is missing prints as an empty cell."""
    if report in ("sales", "purchases"):
        ledger, partner = (sales_ledger(t), "customer_name") if report == "sales" else (purchase_ledger(t), "supplier_name")
        return _lines(ledger, report, "trade_id", "traded_on", partner, "head_count", money("amount"))
    if report == "feeding":
        return _lines(feeding_lines(t), report, "feeding_id", "tag", "fed_on", "feed_name", measure("quantity_kg", "Kg"), money("cost"))
    if report == "medical":
        diseases = broadcast_if_small(t.diseases.select("disease_id", F.col("name").alias("disease")))
        return _lines(medical_lines(t).join(diseases, "disease_id", "left"), report, "treatment_id",
                      "tag", "disease", "treated_on", "medicine_name", "dose", "diagnosis")
    if report == "animals":
        breeds = broadcast_if_small(t.breeds.select("breed_id", F.col("name").alias("breed")))
        return _lines(t.animals.join(breeds, "breed_id", "left"), report, "animal_id", "tag", "name", "breed", "born_on", "color",
                      measure("weight_kg", "kg"), measure("size_m", "metros"), code_label("origin_id", ORIGINS), or_placeholder("note", NO_NOTE))
    tags = t.animals.select("animal_id", "tag")
    return _lines(t.weighings.join(tags, "animal_id"), report, "weighing_id", "tag", "weighed_on", two_decimals("weight_kg"), two_decimals("size_m"),
                  or_placeholder("note", NO_COMMENT))


def printed_reports(t: Ranch, as_of: str = "2024-06-15") -> DataFrame:
    """Every line of every report, with the date it is printed on."""
    lines = reduce(DataFrame.unionByName, [report_lines(t, report) for report in REPORTS])
    return lines.select("report", "record_id", long_date(F.lit(as_of).cast("date")).alias("printed_on"), "cells")


def _number(x: str) -> str:
    return f"format('{{:,.2f}}', CAST(round(CAST(CAST({x} AS DOUBLE) AS DECIMAL(38,10)), 2) AS DOUBLE))"


def _cells(*cells: str) -> str:
    return "[" + ", ".join(f"COALESCE(CAST({cell} AS VARCHAR), '')" for cell in cells) + "]"


PRINTED_REPORTS_SQL = f"""
WITH {DISTINCT_FEEDINGS_CTE}
SELECT CASE side WHEN 'sale' THEN 'sales' ELSE 'purchases' END, trade_id, '15 de June 2024',
       {_cells('traded_on', 'c.name', 'head_count', "'C$ ' || " + _number('amount'))}
FROM trades JOIN counterparties c USING (counterparty_id)
WHERE staff_id IN (SELECT staff_id FROM staff) AND trade_id IN (SELECT trade_id FROM trade_lines JOIN animals USING (animal_id))
UNION ALL
SELECT 'feeding', feeding_id, '15 de June 2024', {_cells('tag', 'fed_on', 'l.name', _number('fd.quantity_kg') + " || ' Kg'", "'C$ ' || " + _number('cost'))}
FROM fd JOIN animals USING (animal_id) JOIN feed_lots l USING (lot_id)
UNION ALL
SELECT 'medical', treatment_id, '15 de June 2024', {_cells('tag', 'd.name', 'treated_on', 'm.name', 'dose', 'diagnosis')}
FROM treatments JOIN animals USING (animal_id) JOIN medicines m USING (medicine_id) LEFT JOIN diseases d USING (disease_id)
UNION ALL
SELECT 'animals', animal_id, '15 de June 2024',
       {_cells('tag', 'a.name', 'b.name', 'born_on', 'color', _number('weight_kg') + " || ' kg'", _number('size_m') + " || ' metros'",
               "CASE origin_id WHEN 1 THEN 'Cria' WHEN 2 THEN 'Comprado' END", "COALESCE(NULLIF(note, ''), 'Ninguna')")}
FROM animals a LEFT JOIN breeds b USING (breed_id)
UNION ALL
SELECT 'weighings', weighing_id, '15 de June 2024',
       {_cells('tag', 'weighed_on', _number('w.weight_kg'), _number('w.size_m'), "COALESCE(NULLIF(w.note, ''), 'Sin comentario')")}
FROM weighings w JOIN animals USING (animal_id)
"""
