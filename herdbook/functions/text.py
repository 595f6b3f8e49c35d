"""Parsing and checking of typed text, as column expressions.

Forms arrive as text.  Each helper returns a Column that is NULL (for parsers)
or false (for checks) when the text does not qualify, so that one bad value never
fails a whole job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, ASCII digits, at most one dot, at least one digit.
PLAIN_DECIMAL = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ASCII digits only.
ASCII_DIGITS = r"\A[0-9]+\z"
# ASCII digits and at most one dot, at least one digit (a measure's shape).
UNSIGNED_DECIMAL = r"\A([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BLANK = r"(?U)\A\s*\z"
LETTERS = r"(?U)\A\p{L}+\z"
LETTERS_AND_DIGITS = r"(?U)\A[\p{L}\p{Nd}]+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL, empty, or white space only (Unicode white space)."""
    c = col(c)
    return c.isNull() | c.rlike(BLANK)


def is_empty(c) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_alphabetic(c) -> Column:
    """Non-empty and Unicode letters only."""
    c = col(c)
    return F.coalesce(c.rlike(LETTERS), F.lit(False))


def is_letters_and_digits(c) -> Column:
    c = col(c)
    return F.coalesce(c.rlike(LETTERS_AND_DIGITS), F.lit(False))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def plain_decimal(c) -> Column:
    """The value of a plain decimal text as double, else NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), _finite(c.try_cast("double")))


def unsigned_decimal(c) -> Column:
    """ASCII digits with at most one dot, as double, else NULL."""
    c = col(c)
    return F.when(c.rlike(UNSIGNED_DECIMAL), _finite(c.try_cast("double")))


def is_positive_digits(c) -> Column:
    """ASCII digits naming a value of at least 1, however long."""
    c = col(c)
    return F.coalesce(c.rlike(ASCII_DIGITS) & c.rlike("[1-9]"), F.lit(False))


def ascii_integer(c) -> Column:
    """ASCII digits read as a long; NULL when not digits or out of range."""
    c = col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("bigint"))


def iso_day(c) -> Column:
    """A yyyy-MM-dd text naming a real calendar day, as a date, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def is_measure(c) -> Column:
    """ASCII digits and at most one dot, read as a number of at least 1."""
    return F.coalesce(unsigned_decimal(c) >= F.lit(1.0), F.lit(False))


def in_range(value: Column, low: int, high: int) -> Column:
    return F.coalesce(value.between(low, high), F.lit(False))


def dose_amount(dose) -> Column:
    """Amount of a free-text dose: the text before its first blank, as a plain decimal."""
    return plain_decimal(F.split_part(col(dose), F.lit(" "), F.lit(1)))


def code_label(c, labels: dict[int, str]) -> Column:
    """Label of a code id, NULL for an unknown id."""
    c = col(c)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == key, F.lit(label)) if expr is None else expr.when(c == key, F.lit(label))
    return expr
