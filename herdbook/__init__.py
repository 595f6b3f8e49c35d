"""Livestock record analytics on Spark.

The ranch record system keeps animals, weighings, feed lots and feed shares,
medicines and treatments, trades with their lines, counterparties, staff and a
log of submitted forms.  This package turns those tables into herd and profit
indicators, per-animal histories, trade ledgers, data-quality reports, and
applies the submitted forms as bulk table changes, all as DataFrame plans that
Spark distributes.
"""

from herdbook.sources.tables import Ranch

__all__ = ["Ranch"]
