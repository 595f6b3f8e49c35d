"""How values are shown to readers of printed reports.

Money is shown as ``C$ 1,234.50``, other numbers with two decimals and commas,
rounded half up, dates as ``15 de June 2024`` in headings and ``2024-06-15`` in
lines, and empty notes as a placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdbook.functions.text import col

CURRENCY = "C$"


def two_decimals(c) -> Column:
    """A number with comma thousands and two decimals, halves rounded away from zero."""
    return F.format_number(F.round(col(c).cast("double").cast("decimal(38,10)"), 2), 2)


def money(c) -> Column:
    return F.concat(F.lit(CURRENCY + " "), two_decimals(c))


def measure(c, unit: str) -> Column:
    return F.concat(two_decimals(c), F.lit(" " + unit))


def long_date(c) -> Column:
    return F.date_format(col(c), "dd 'de' MMMM yyyy")


def or_placeholder(c, placeholder: str) -> Column:
    """The text, or the placeholder when it is NULL or empty."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(placeholder))
