"""The text rules as column expressions agree with plain Python definitions of them."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from herdbook.functions.text import (
    dose_amount,
    is_alphabetic,
    is_blank,
    is_measure,
    is_positive_digits,
    iso_day,
    plain_decimal,
)

ALPHABET = list("0123456789.-  ,eEaZñÉ/\t") + ["١", " "]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=40)


def py_plain_decimal(s):
    if s is None or not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_measure(s):
    if s is None or not re.fullmatch(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return False
    return float(s) >= 1


def py_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        day = dt.date.fromisoformat(s)
    except ValueError:
        return None
    return day if day.year >= 1 else None


def py_dose(s):
    return None if s is None else py_plain_decimal(s.split(" ", 1)[0])


def py_blank(s):
    return s is None or s.strip() == ""


def py_alpha(s):
    return s is not None and s.isalpha()


def py_positive(s):
    return s is not None and re.fullmatch(r"[0-9]+", s) is not None and int(s) >= 1


@settings(max_examples=15, deadline=None)
@given(texts)
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(plain_decimal("v").alias("d"), is_measure("v").alias("m"), dose_amount("v").alias("a"),
                     is_blank("v").alias("b"), is_alphabetic("v").alias("al"),
                     is_positive_digits("v").alias("p")).collect()
    for v, r in zip(values, rows):
        assert r.d == py_plain_decimal(v), v
        assert r.m == py_measure(v), v
        assert r.a == py_dose(v), v
        assert r.b == py_blank(v), v
        assert r.al == py_alpha(v), v
        assert r.p == py_positive(v), v


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(
    lambda d: d.isoformat()), st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"), st.text(max_size=10)),
    min_size=1, max_size=40))
def test_iso_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(iso_day("v").alias("d")).collect()]
    assert got == [py_day(v) for v in values]
