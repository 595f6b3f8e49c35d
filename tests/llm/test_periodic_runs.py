"""Runs of repeated words against a search of all stretches."""

import numpy as np
from hypothesis import given, settings, strategies as st

from herdbook.llm.periodic_runs import Positions, collapse_runs, find_runs, runs_of_text


def brute_force(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = 0
        for k, alike in enumerate(same):
            if not alike:
                length = k - start + period
                if length >= max(least, 2 * period) and not any(
                        all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                    found.append((start, length, period))
                start = k + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=60), st.integers(2, 12))
def test_runs_match_a_search_of_all_stretches(words, least):
    assert find_runs(np.array(words), least) == brute_force(words, least)


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 9), st.integers(1, 9), st.integers(0, 60), st.lists(st.integers(0, 3), max_size=30))
def test_planted_runs(before, period, length, after):
    words = list(range(10, 10 + before)) + [50 + k % period for k in range(length)] + after
    if len(words) >= 2:
        assert find_runs(np.array(words)) == brute_force(words, 12)


@given(st.permutations(range(40)))
def test_positions_know_their_neighbours(order):
    class Short(Positions):
        PART = 4

    held, seen = Short(order[0]), [order[0]]
    for x in order[1:]:
        below, above = [y for y in seen if y < x], [y for y in seen if y > x]
        assert held.add(x) == (max(below, default=None), min(above, default=None))
        seen.append(x)
    assert list(held) == sorted(seen)


def test_very_long_texts():
    runs, text = runs_of_text("so " * 150_000 + "but " + "so " * 150_000)
    assert runs == [(0, 150_000, 1), (150_001, 150_000, 1)] and text == "so but so"
    rng = np.random.default_rng(2)
    words = [f"w{k}" for k in rng.integers(0, 30_000, 50_000)]
    runs, text = runs_of_text(" ".join(words * 3 + ["end"]))
    assert runs == [(0, 150_000, 50_000)] and text == " ".join(words + ["end"])


def test_odd_rows(spark):
    loop = "a b c " * 5
    rows = [(1, None, "x"), (2, " \t\n", "x"), (3, loop + "d", "x"), (3, loop + "d", "x"), (None, "one", "x"), (4, "é é é " * 6, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, r.text, [tuple(run) for run in r.runs]) for r in collapse_runs(table).collect()))
    assert found == [(0, "one", []), (1, "", []), (2, "", []), (3, "a b c d", [(0, 15, 3)]), (3, "a b c d", [(0, 15, 3)]),
                     (4, "é é é", [(0, 12, 2)])]
    assert collapse_runs(table.where("doc_id > 9")).count() == 0
