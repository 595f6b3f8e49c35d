"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue tables (medicines, packs, staff, feed lots) stay in the thousands of
# rows whatever the herd size; this bound is checked before they are broadcast.
CATALOGUE_ROWS = 200_000
# Lists of a few numbers a row (ids, dates) take some tens of MB up to here.
KEY_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = CATALOGUE_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Past the bound the frame is returned as is, so Spark (and adaptive
    execution) plans an ordinary shuffled join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_existing(facts: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows of ``facts`` whose ``column`` names an existing ``parent`` row.

    Instead of joining the whole fact table to its parent, the distinct
    references (a map-side aggregate) are checked against the parent and only
    the missing ids, normally few, are anti-joined back; adaptive execution
    broadcasts them when they fit, so the facts are not shuffled for the check.
    """
    parent_key = parent_key or column
    refs = facts.select(column).where(F.col(column).isNotNull()).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return facts.where(F.col(column).isNotNull()).join(missing, column, "left_anti")


def narrowed(df: DataFrame, ids: DataFrame | None, column: str = "animal_id") -> DataFrame:
    """``df`` restricted to the ids in ``ids`` (its ``column``), by semi join; all rows when ``ids`` is None."""
    if ids is None:
        return df
    return df.join(ids.select(column).where(F.col(column).isNotNull()).distinct(), column, "left_semi")
