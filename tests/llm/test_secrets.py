"""The secret scan against plain regular expressions.  All keys and passwords are made up."""

import random
import re
import string

import pytest

from herdbook.llm.secret_scan import redact_secrets, scan_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
WORDS = "herd pasture weighing counterparty registration acknowledgement 🙂 año responsibilities".split()


def plain_spans(text):
    text = text or ""
    return sorted([(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = [lambda: f"password = '{key(string.ascii_letters, rng.randrange(9, 16))}'", lambda: "API_KEY:" + key("ab/+=.", 14),
             lambda: "AKIA" + key(string.ascii_uppercase, rng.randrange(11, 17)), lambda: key("0123456789abcdef", rng.randrange(13, 40)),
             lambda: "token: short", lambda: "secret=", lambda: "xAKIAAKIA" + key("Z9", 14)]
    made = [" ".join(rng.choice(parts)() if rng.random() < 0.3 else rng.choice(WORDS) for _ in range(30)) for _ in range(80)]
    return list(enumerate(made + ["", None, "🙂🙂 passwd=abcdefghijklmnop"]))


def test_known_forms_equal_plain_matches(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, row string")
    found = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        assert [(s.start, s.kind, s.stop) for s in found[doc_id].secrets if s.kind < 3] == plain_spans(text)


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(8)
    letters = string.ascii_letters + string.digits
    rows = [(k, f"value {''.join(rng.choice(letters) for _ in range(40))} end") for k in range(100)]
    rows += [(k, "see " + "_".join(rng.choice(WORDS[:5]) for _ in range(5)) + " end") for k in range(100, 400)]
    rows += [(k, "zzzzzzzzzz1111111111zzzzzzzzzz1111111111") for k in range(400, 410)]
    found = {r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(secrets) > 0").collect()}
    assert len(found & set(range(100))) >= 90
    assert not found & set(range(100, 410))


def test_random_strings_are_found_without_long_words_to_compare(spark):
    rng = random.Random(40)
    lengths = (24, 32, 40, 64, 200)  # each is a class of its own
    key = lambda length: "7" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(length - 1))
    path = lambda length: "_".join(rng.choice(WORDS[:5]) for _ in range(40))[:length - 3] + "_12"
    rows = [(length * 1000 + k, f"value {key(length) if k < 60 else path(length)} end") for length in lengths for k in range(90)]
    found = lambda rows: [r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(secrets) > 0").collect()]
    every = found(rows)
    for length in lengths:
        own = [k % 1000 for k in every if k // 1000 == length]
        assert sum(k < 60 for k in own) >= 54 and sum(k >= 60 for k in own) <= 3, length
    # A random string is taken for an ordinary one with a chance of 1 in 20, also where it is the only one.
    assert len(found([row for row in rows if row[0] % 1000 == 0])) >= 4


def test_redacted_texts_keep_the_rest(spark):
    docs = spark.createDataFrame([(1, "🙂 passwd=abcdefghijklmnop and 0123456789abcdef0123.", "a"), (2, None, "b"), (3, "clean", None)],
                                 "doc_id long, text string, secrets string")
    rows = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert rows[1].text == "🙂 [secret] and [secret]." and rows[1].secrets == "a"
    assert rows[2].text is None and rows[3].text == "clean"
    assert redact_secrets(docs.where("doc_id > 5")).count() == 0


def test_keys_of_letters_are_found_and_hide_no_others(spark):
    rng = random.Random(11)
    made = lambda symbols: "".join(rng.choice(symbols) for _ in range(40))  # made-up keys
    mixed = [made(string.ascii_letters + string.digits) for _ in range(60)]
    plain = [made(string.ascii_letters) for _ in range(60)]
    for keys in (mixed, mixed + plain):
        docs = spark.createDataFrame([(k, f"see {key} here") for k, key in enumerate(keys)], "doc_id long, text string")
        found = {r.doc_id for r in scan_secrets(docs).collect() if any(s.start == 4 and s.stop == 44 for s in r.secrets)}
        assert len(found) >= 0.95 * len(keys)
