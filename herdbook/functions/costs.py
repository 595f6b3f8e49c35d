"""Pricing of treatments and de-duplication of feed shares.

A treatment's cost is read from its free-text dose and its medicine's packs:
``dose_amount * price / content`` summed over the medicine's packs whose content
is not 0, at today's pack price.  The dose amount is the text before the first
blank read as a plain decimal; ``5ml`` or ``dos ml`` give no amount and so no
cost.  Packs are a catalogue that does not grow with the herd, so they are
folded into one row per medicine and broadcast (after a size check); treatments
are then priced where they lie, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.joins import broadcast_if_small
from herdbook.functions.ordering import first_of_each
from herdbook.functions.text import dose_amount


def medicine_prices(packs: DataFrame) -> DataFrame:
    """One row per medicine with a pack: its usable packs and the pack count."""
    return (packs
            .groupBy("medicine_id")
            .agg(F.count(F.lit(1)).alias("pack_count"),
                 F.array_sort(F.collect_list(F.when(
                     F.col("content") != 0,
                     F.struct(F.col("pack_id"),
                              F.col("price").cast("double").alias("price"),
                              F.col("content").cast("double").alias("content"))))).alias("usable_packs")))


def priced(treatments: DataFrame, packs: DataFrame, keep_unpacked: bool = True) -> DataFrame:
    """Add ``dose_amount`` and ``cost`` to treatments.

    With ``keep_unpacked`` a treatment whose medicine has no pack stays, with a
    NULL cost; otherwise it is dropped, as in the treatment cost listing.
    """
    prices = broadcast_if_small(medicine_prices(packs))
    joined = treatments.join(prices, "medicine_id", "left" if keep_unpacked else "inner")
    amount = dose_amount("dose")
    cost = F.aggregate(
        F.col("usable_packs"), F.lit(0.0).cast("double"),
        lambda acc, p: acc + F.col("dose_amount") * p["price"] / p["content"])
    return (joined
            .withColumn("dose_amount", amount)
            .withColumn("cost", F.when(F.col("dose_amount").isNotNull()
                                       & (F.coalesce(F.size("usable_packs"), F.lit(0)) > 0), cost))
            .drop("usable_packs", "pack_count"))


def distinct_shares(feedings: DataFrame, *cols: str, known_distinct: bool = False, dealt_by: str | None = None) -> DataFrame:
    """Feed shares with each ``feeding_id`` once (repeated deliveries are copies).

    With ``known_distinct`` (tables of a written snapshot) the shares are
    already distinct and only the columns are projected: no shuffle.  Else
    they are shuffled by ``dealt_by``, if given: copies agree in it, and a join
    or grouping by that column needs no further shuffle.
    """
    keep = ["feeding_id", *[c for c in cols if c != "feeding_id"]] if cols else feedings.columns
    projected = feedings.select(*keep)
    if known_distinct:
        return projected
    if dealt_by:
        return first_of_each(projected.repartition(dealt_by), dealt_by, "feeding_id")
    return projected.dropDuplicates(["feeding_id"])

