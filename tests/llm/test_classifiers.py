"""Held-out results of the language, toxicity and quality models, and odd texts."""

import random
import string

import pytest

from herdbook.llm.common import read_corpus
from herdbook.llm.language_id import UNKNOWN, identify_languages, identify_languages_job, keep_identified, language_samples
from herdbook.llm.quality import learn_quality, score_quality, score_quality_job
from herdbook.llm.toxicity import FuzzyLexicon, context_features, learn_toxicity, score_toxicity, score_toxicity_job


def test_languages_of_held_out_documents(spark, sf_mid):
    found = identify_languages_job(spark, sf_mid).where("held_out").join(read_corpus(spark, sf_mid, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) >= 0.97


def test_languages_of_odd_texts(spark):
    # Made-up sentences.
    known = spark.createDataFrame([(1, "the cow stands in the green field and eats", "en"), (2, "la vaca come hierba en el campo verde", "es"),
                                   (3, None, "es"), (4, "no label here", None)], "doc_id long, text string, lang string")
    samples = language_samples(known)
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "123 !?", "c"), (4, "the cow stands in the green field", "d"),
                                  (5, "vaca come hierba en el campo " * 20_000, "e")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(docs, samples).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == [UNKNOWN] * 3 + ["en", "es"]
    assert [r.doc_id for r in keep_identified(docs, samples).orderBy("doc_id").collect()] == [4, 5]
    assert keep_identified(docs, samples).columns == docs.drop("score").columns + ["score"]
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {UNKNOWN}


def test_gibberish_of_any_length_has_no_language(spark, sf_mid):
    known = read_corpus(spark, sf_mid, "documents").where("lang is not null")
    samples = language_samples(known)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randrange(2, 10)))
    made = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([4] * 50 + [20] * 50 + [200] * 50 + [2_000] * 20)]  # made-up letters
    assert keep_identified(spark.createDataFrame(made, "doc_id long, text string"), samples).count() <= 2
    assert keep_identified(known, samples).count() >= 0.98 * known.count()


@pytest.mark.parametrize("job, label, recall, precision", [(score_toxicity_job, "toxic", 0.7, 0.9), (score_quality_job, "quality", 0.95, 0.95)])
def test_labels_of_held_out_documents(spark, sf_mid, job, label, recall, precision):
    rows = job(spark, sf_mid).where("held_out").join(read_corpus(spark, sf_mid, "labels").where(f"{label} is not null"), "doc_id").collect()
    hits = sum(r[label] and r.predicted for r in rows)
    assert hits / sum(r[label] for r in rows) >= recall
    assert hits / sum(r.predicted for r in rows) >= precision


@pytest.mark.parametrize("learn, score", [(learn_toxicity, score_toxicity), (lambda known: learn_quality(known, known), score_quality)])
def test_models_take_odd_rows(spark, learn, score):
    labelled = spark.createDataFrame([(k, text, k % 2) for k, text in enumerate(["good text here", "bad", None, "", "more words"] * 4)],
                                     "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", "b"), (3, "word " * 100_000, None)],
                                 "doc_id long, text string, features string")
    for known in (labelled, labelled.where("doc_id < 0")):
        rows = score(docs, learn(known)).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
    assert score(docs.where("doc_id > 5"), learn(labelled)).count() == 0


def test_terms_counted_in_parts_make_the_same_lexicon(spark):
    # Random words made up for the test; one more marks the toxic texts.
    rng = random.Random(3)
    words = lambda: ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20)]
    rows = [(k, " ".join(words() + ["grobbly"] * (k % 2)), k % 2) for k in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, label int").coalesce(1)
    whole, parts = learn_toxicity(known), learn_toxicity(known, held_terms=50)
    assert whole.terms == parts.terms == [("grobbly", False)]
    assert whole.weights == pytest.approx(parts.weights)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_what_edit_distance_finds():
    terms = ["grumble", "vexing", "snarl"]  # made-up lexicon
    lexicon = FuzzyLexicon([(t, False) for t in terms], frozenset(terms))
    for term in terms:
        near = {term[:k] + c + term[k + d:] for k in range(len(term) + 1) for d in (0, 1, 2) for c in ("", "q", "e", "qe")}
        for word in near:
            found = lexicon.find(word)
            distance = edits(word, term)
            assert (found[0] if found else None) == (distance if distance <= 1 else None), word


def test_lexicon_finds_masked_letters():
    lexicon = FuzzyLexicon([("snarl", False), ("vexing", True)], frozenset(["snarl", "vexing"]))  # made-up lexicon
    for word in ("$narl", "5narl", "sn*rl", '"sn@rl!"', "(snar!", "sna-rl", "v€xing", "v*xingly,"):
        assert lexicon.find(word)[0] == 1, word
    assert lexicon.find("(snarl)")[0] == 0 and lexicon.find("sn**l") is None


def test_quoted_terms_count_less():
    lexicon = FuzzyLexicon([("grumble", False)])
    plain, quoted = context_features("you grumble now", lexicon), context_features('she said "grumble" now', lexicon)
    assert plain[0] > quoted[0] and quoted[3] == 1
