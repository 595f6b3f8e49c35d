"""Personal data in made-up texts against plain patterns."""

import re
from time import perf_counter

import pytest
from hypothesis import given, settings, strategies as st

from herdbook.llm.personal_data import KINDS, candidates, find_personal_data, find_personal_data_job, luhn, mod_97, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_version(text):
    count = lambda m: sum(c in "0123456789" for c in m.group())
    fits = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.group().split(".")),
            "card": lambda m: 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m.group())), "phone": lambda m: 9 <= count(m) <= 15}
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if fits[kind](m)]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "-", "+", " ", "(", "7", "0", "19", "255", "300", "x@y.z", "1.2.3.4", "4539 1488 0343 6467", "é", "٣"]), max_size=25))
def test_base_kinds_match_plain_patterns(pieces):
    text = "".join(pieces)
    assert [c for c in candidates(text) if c[0] in PLAIN] == plain_version(text)


@pytest.mark.parametrize("text, expected", [
    # Made-up numbers that only have the right form.
    ("pay to GB82 WEST 1234 5698 7654 32 NOW", [("iban", 7, 34)]),
    ("pay to GB83 WEST 1234 5698 7654 32", []),
    ("call me: 555 0134 998", [("local_phone", 9, 21)]),
    ("part 555 0134 998", []),
    ("call about invoice 555 0134 998", []),
])
def test_checksums_and_nearby_words_decide(text, expected):
    assert [(KINDS[k], start, stop) for k, start, stop, _ in personal_spans(text)] == expected


def test_checksums():
    assert luhn("4539148803436467") and not luhn("4539148803436468")
    assert mod_97("DE89370400440532013000") and not mod_97("DE88370400440532013000")


@pytest.mark.parametrize("piece", ["7", "a", "@", "a@", "+1", "1.", "AB12", "1 ", "(12", "x@y."])
def test_very_long_texts_take_time_in_proportion(piece):
    start = perf_counter()
    personal_spans(piece * 200_000)
    assert perf_counter() - start < 10


def test_odd_rows(spark):
    text = "é a@b.cd"
    table = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, text, "x"), (3, text, "x"), (None, text, "x")], "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_personal_data(table).collect())
    span = [("email", 2, 8, 0.9)]
    assert found == [(0, span), (1, []), (2, []), (3, span), (3, span)]
    assert find_personal_data(table.where("doc_id > 9")).count() == 0


def test_every_document_has_a_row(spark, sf_small):
    found = find_personal_data_job(spark, sf_small)
    assert found.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert found.where("n_email + n_ip + n_card + n_phone > 0 and spans = ''").count() == 0
