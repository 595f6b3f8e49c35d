"""Near-duplicate groups against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from herdbook.llm import near_duplicates
from herdbook.llm.near_duplicates import _by_rare_shingles, _rows_to_compare, _still_apart, _uses, near_duplicate_groups
from herdbook.llm.shingles import shingle_set, signatures, similar


def words_of(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {k: " " for k in (9, 10, 11, 12, 13)}).split(" ")


def plain_shingles(text):
    words = [w for w in words_of(text) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """{doc_id: (n_shingles, smallest reachable doc_id)} by comparing all pairs."""
    sets = [(doc_id, plain_shingles(text)) for doc_id, text in rows]
    label = list(range(len(sets)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            one, other = sets[a][1], sets[b][1]
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    smallest = {}
    for k, (doc_id, _) in enumerate(sets):
        smallest[root(k)] = min(doc_id, smallest.get(root(k), doc_id))
    return {doc_id: (len(found), smallest[root(k)]) for k, (doc_id, found) in enumerate(sets)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        if rng.random() < 0.5:
            words[k] = f"new{rng.randrange(10**6)}"
        else:
            del words[k]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = []
    for length in (3, 5, 6, 12, 30, 60, 150, 700):
        for _ in range(4):
            base = [f"w{rng.randrange(3000)}" for _ in range(length)]
            made.append(" ".join(base))
            for _ in range(5):  # edits around the limit, and chains of them
                base = edited(rng, base, rng.randrange(0, max(2, length // 20)))
                made.append(" ".join(base))
    hot = [f"h{k}" for k in range(120)]  # many different copies of one text
    made += [" ".join(edited(rng, hot, rng.randrange(0, 4))) for _ in range(150)]
    made += ["", " \t\n", None, "Same Words Here", "same words\there", "same words here", "ÄRGER über alles und mehr", "ärger über alles und mehr"]
    rng.shuffle(made)
    return [(3 * k + 7, text) for k, text in enumerate(made)]


@pytest.mark.parametrize("block_sets", [near_duplicates.BLOCK_SETS, 40])
def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)
    assert len(found) == len(texts)


def near_copies(n):
    """Sets with a label: n copies of one text, most like it and one group, every fourth too different and a group of its own."""
    rng = np.random.default_rng(n)
    base = rng.integers(0, 1 << 62, 150, np.uint64)
    rows = []
    for k in range(n):
        swapped = rng.integers(18, 28) if k % 4 == 0 else rng.integers(1, 14)
        own = np.concatenate([rng.choice(base, 150 - swapped, replace=False), rng.integers(0, 1 << 62, swapped, np.uint64)])
        rows.append((k + 1, k + 1 if k % 4 == 0 else 0, bytearray(np.unique(own).tobytes())))
    return rows


def test_compared_rows_grow_in_proportion_to_a_group(spark):
    compared = []
    for n in (1_000, 2_000, 4_000):
        sets = spark.createDataFrame(near_copies(n), "set_id long, label long, shingles binary")
        compared.append(_rows_to_compare(_still_apart(_by_rare_shingles(sets, 80))).count())
    assert compared[1] < 2.6 * compared[0] and compared[2] < 2.6 * compared[1]


def test_lists_of_rare_shingles_miss_no_link(spark):
    rows = [(k, k, s) for k, _, s in near_copies(300)]
    lists = _by_rare_shingles(spark.createDataFrame(rows, "set_id long, label long, shingles binary"), 80).collect()
    held = {}
    for r in lists:
        held.setdefault(r.set_id, set()).add(r.signature)
    sets = {k: np.frombuffer(s, np.uint64) for k, _, s in rows}
    links = [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b], 80)]
    assert len(links) > 1_000 and all(held[a] & held[b] for a, b in links)


def test_uses_count_the_shingles_of_all_tasks(spark):
    rows = near_copies(200)
    uses = _uses(spark.createDataFrame(rows, "set_id long, label long, shingles binary").repartition(5))
    values = np.concatenate([np.frombuffer(s, np.uint64) for _, _, s in rows])
    expected = np.bincount((values % np.uint64(near_duplicates.USE_BINS)).astype(np.int64), minlength=near_duplicates.USE_BINS)
    assert (uses == expected).all()


def test_repeated_rows_nulls_and_other_columns(spark):
    rows = [(4, "one two three four five six", "x"), (4, "one two three four five six", "x"), (2, "one two three four five six", None),
            (None, None, "y"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string")
    found = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == [
        ("2", 2, "2"), ("4", 2, "2"), ("4", 2, "2"), ("9", 0, "9"), ("None", 0, "None")]
    assert near_duplicate_groups(docs.where("doc_id > 100")).count() == 0


def test_one_row_of_each_group_stays(spark):
    text, other = "one two three four five six seven", "quite another text of seven words here"
    rows = [(4, text), (4, text), (4, other), (2, text), (None, text), (None, "a third text"), (None, "a third text"), (7, None), (8, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, text), (4, other), (None, "a third text"), (7, None), (8, None)], key=str)


@pytest.mark.parametrize("size", [9, 10, 40, 95, 200, 500, 2_000, 20_000])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(60):
        own = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        swapped = size // 9  # as different as similar sets of equal size can be
        other = np.unique(np.concatenate([own[swapped:], rng.integers(0, 1 << 63, swapped, np.uint64)]))
        assert similar(own, other, 80)
        assert len(np.intersect1d(signatures(own, 80), signatures(other, 80)))
        shorter = own[size // 5:]
        assert similar(own, shorter, 80) and len(np.intersect1d(signatures(own, 80), signatures(shorter, 80)))


@pytest.mark.parametrize("size, more", [(5, 1), (9, 2), (24, 6), (64, 16)])
def test_many_pairs_of_small_sets_share_a_signature(size, more):
    rng = np.random.default_rng(size)
    for _ in range(12_000 if size < 20 else 2_000):
        longer = rng.integers(0, 1 << 63, size + more, np.uint64)
        assert np.isin(signatures(np.sort(longer[:size]), 80), signatures(np.sort(longer), 80)).any()


def test_very_long_text():
    assert len(shingle_set(" ".join(map(str, range(300_000))))) == 299_996
