"""Toxicity scores from a learnt lexicon, found with misspellings and in context.

The lexicon holds words, and stems that take any ending, which mark texts
labelled toxic.  It is kept as a trie; a Levenshtein automaton runs over the
trie, so that one pass over a word finds the terms within an edit of it.  Each
find is weighed by its surroundings: other finds nearby raise it, quotation
marks and words of reporting lower it.  A small logistic model turns the weights
into a score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from herdbook.llm.common import fold, read_corpus

#: The labelled rows that the lexicon and the model are fitted on, at most about this many.
SAMPLE_ROWS = 40_000
#: So many counted terms take some 20 MB of a task's memory.
HELD_TERMS = 100_000
TOXIC = 0.7
STEM_LENGTHS = range(4, 13)
#: Terms from this length on are also found with one letter wrong, missing or too many.
FUZZY_LENGTH = 5
WINDOW = 8
QUOTES = "\"'«»“”„‘’"
#: Signs that stand before or after a word without being part of it.
OPENING, CLOSING = "([{¿¡" + QUOTES, ".,;:!?)]}…" + QUOTES
#: Words that report speech, in the corpus languages.
REPORTING = frozenset("said says called quoted wrote sagte nannte schrieb dit disait appelle dijo llama escribió".split())
FEATURES = ("strongest", "exact", "fuzzy", "quoted")

Term = tuple[str, bool]  # the letters, and whether any ending may follow


class FuzzyLexicon:
    """Finds lexicon terms in a word, exactly or with one edit.

    A state is the set of trie nodes reachable with no or one edit.  States and
    their transitions are made when a word first needs them.
    """

    def __init__(self, terms: list[Term], fuzzy: frozenset[str] = frozenset()):
        self.terms, self.fuzzy = terms, fuzzy
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        for k, (letters, _) in enumerate(terms):
            node = 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append(k)
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.finds: list[tuple[int, int] | None] = []
        self._numbers: dict[frozenset, int] = {}
        self._number(frozenset())  # 0: nothing can be found any more
        self._start = self._number(frozenset([(0, 0)]))

    def _number(self, state: frozenset) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.finds.append(self._found(state))
        return self._numbers[state]

    def _allowed(self, term: int, edits: int) -> bool:
        return not edits or self.terms[term][0] in self.fuzzy

    def _found(self, state: frozenset) -> tuple[int, int] | None:
        """(edits, term) of the nearest term that a word ending here is, if any."""
        found = []
        for node, edits in state:
            if node < 0:
                found.append((edits, -node - 1))
                continue
            found += [(edits, k) for k in self.ends[node] if self._allowed(k, edits)]
            if node and not edits:  # the last letter is missing
                found += [(1, k) for child in self.children[node].values() for k in self.ends[child] if self._allowed(k, 1)]
        return min(found, default=None)

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if node < 0:  # a stem has been found: any ending follows
                reached.add((node, edits))
                continue
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits:
                reached.add((node, 1))  # a letter too many
                for child in children.values():
                    reached.add((child, 1))  # a wrong letter
                    if letter in self.children[child]:  # a missing one
                        reached.add((self.children[child][letter], 1))
        for node, edits in list(reached):
            if node > 0:
                reached |= {(-k - 1, edits) for k in self.ends[node] if self.terms[k][1] and self._allowed(k, edits)}
        self.steps[state][letter] = number = self._number(frozenset(reached))
        return number

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term) of the nearest lexicon term in ``word``.

        Signs part a word, and any inside it may also stand for a wrong letter or one too many.
        """
        best = self._find_parts(word)
        if word.isalnum() or best and not best[0]:
            return best
        state = self._start
        for letter in word.lstrip(OPENING).rstrip(CLOSING):
            steps = self.steps[state]
            state = steps[letter] if letter in steps else self._step(state, letter)
            if not state:
                return best
        return min(filter(None, (best, self.finds[state])), default=None)

    def _find_parts(self, word: str) -> tuple[int, int] | None:
        state, best = self._start, None
        for letter in word:
            if not letter.isalnum():
                best = min(filter(None, (best, self.finds[state])), default=None)
                state = self._start
            elif state:
                steps = self.steps[state]
                state = steps[letter] if letter in steps else self._step(state, letter)
        return min(filter(None, (best, self.finds[state])), default=None)


@dataclass
class ToxicityModel:
    """A lexicon and the logistic weights of FEATURES, the constant last."""

    terms: list[Term]
    fuzzy: frozenset[str]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1])))


def context_features(text: str | None, lexicon: FuzzyLexicon) -> tuple[float, float, float, float]:
    """FEATURES of a whole text: its strongest window, and its finds that are exact, misspelled and quoted."""
    words = (text or "").lower().split()
    found = {word: hit for word in set(words) if (hit := lexicon.find(word))}
    if not found:
        return 0.0, 0.0, 0.0, 0.0
    places = [k for k, word in enumerate(words) if word in found]
    weights, quoted = [], 0
    for k in places:
        before = words[max(0, k - WINDOW):k]
        marks = sum(word.startswith(tuple(QUOTES)) for word in before) - sum(word.rstrip(".,;:!?").endswith(tuple(QUOTES)) for word in before)
        quote = marks > 0 or words[k][0] in QUOTES or any(word.strip(".,;:!?") in REPORTING for word in before[-3:])
        quoted += quote
        weights.append((0.5 if found[words[k]][0] else 1.0) * (0.25 if quote else 1.0))
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    ends = np.searchsorted(places, np.array(places) + WINDOW, side="right")
    strongest = float((sums[ends] - sums[:-1]).max())
    exact = sum(not found[words[k]][0] for k in places)
    return min(strongest, 3.0), float(np.log1p(exact)), float(np.log1p(len(places) - exact)), quoted / len(places)


def _fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights by Newton's method with a small ridge; the constant is last."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def _candidates(text: str) -> set[Term]:
    """The words of a text and their stems."""
    words = {word.strip(".,;:!?|()[]" + QUOTES) for word in set(text.lower().split())}
    return ({(word, False) for word in words if len(word) >= 4 and word.isalpha()}
            | {(word[:n], True) for word in words if word.isalpha() for n in STEM_LENGTHS if n < len(word)})


def _sketch(text: str) -> list[int]:
    """Four minimal hashes of a text's three-word runs: copies share most of them."""
    words = text.lower().encode().split()
    runs = np.array([zlib.crc32(b" ".join(words[k:k + 3])) for k in range(max(1, len(words) - 2))], np.uint64)
    return [int((runs * np.uint64(factor) % np.uint64(4294967291)).min()) for factor in (1, 40503, 69069, 1664525)]


def _copies(sketches: list[list[int]]) -> list[int]:
    """For each text the number of its group of copies, which share a minimal hash."""
    group = list(range(len(sketches)))

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    first: dict[tuple[int, int], int] = {}
    for k, sketch in enumerate(sketches):
        for key in enumerate(sketch):
            group[root(k)] = root(first.setdefault(key, k))
    return [root(k) for k in range(len(group))]


def choose_terms(texts: list[tuple[int, set[Term]]], least: int = 6, least_share: float = 0.01) -> list[Term]:
    """The terms that mark toxic texts, given each one's group of copies and candidate terms.

    A term must stand in ``least`` groups and ``least_share`` of all of them.
    Words and stems that say the same are settled for one: the one in most
    groups, among equals the longest, and a whole word before a stem.
    """
    marks: dict[Term, set[int]] = {}
    for group, terms in texts:
        for term in terms:
            marks.setdefault(term, set()).add(group)
    least = max(least, int(least_share * len({group for group, _ in texts})))
    chosen: list[Term] = []
    for term in sorted((t for t in marks if len(marks[t]) >= least), key=lambda t: (-len(marks[t]), -len(t[0]), t[1], t[0])):
        alike = [marks[t] for t in chosen if t[0].startswith(term[0]) or term[0].startswith(t[0])]
        if len(marks[term].difference(*alike)) >= least:
            chosen.append(term)
    return chosen


def learn_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, held_terms: int = HELD_TERMS) -> ToxicityModel:
    """Learn lexicon and weights from ``labelled`` (doc_id, text, label 0 or 1), or from a sample of about ``sample_rows``.

    A task counts about ``held_terms`` terms at a time; Spark adds up the counts.
    """
    rows = labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    share = min(1.0, sample_rows / max(1, rows.count()))
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    # Copies of a text would make all its words look like marks of its label.
    sample = rows.where(chance < share).select("label", F.col("text").cast("string")).distinct().persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def counted() -> Iterator[pa.RecordBatch]:
            for label, terms in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t[0] for t in terms], pa.string()), pa.array([t[1] for t in terms], pa.bool_()),
                     pa.array([n if label else 0 for n in terms.values()], pa.int64()),
                     pa.array([0 if label else n for n in terms.values()], pa.int64())], ["term", "is_stem", "toxic", "clean"])
                terms.clear()

        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                seen[label].update(_candidates(text.as_py()))
                if len(seen[0]) + len(seen[1]) > held_terms:
                    yield from counted()
        yield from counted()

    counts = (sample.mapInArrow(count, "term string, is_stem boolean, toxic long, clean long")
              .groupBy("term", "is_stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    marking = {(r.term, r.is_stem) for r in counts.where("toxic >= 6 and toxic > 20 * clean").collect()}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            terms = [[t + "*" * stem for t, stem in sorted(_candidates(text) & marking)] for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.string())),
                                              pa.array(map(_sketch, texts), pa.list_(pa.int64()))], ["terms", "sketch"])

    toxic = sample.where("label = 1").select("text").mapInArrow(pick, "terms array<string>, sketch array<long>").collect()
    terms = choose_terms([(group, {(t.rstrip("*"), t.endswith("*")) for t in r.terms})
                          for group, r in zip(_copies([r.sketch for r in toxic]), toxic)])
    fuzzy = frozenset(t for t, _ in terms if len(t) >= FUZZY_LENGTH)

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen = FuzzyLexicon(terms, fuzzy), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update({terms[hit[1]][0] for word in set(text.as_py().lower().split()) if (hit := lexicon.find(word)) and hit[0]})
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

    # A term whose misspellings are ordinary words is only looked for as it is spelled.
    clean = sample.where("label = 0")
    ordinary = clean.select("text").mapInArrow(misspelled, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    often = max(1, clean.count() // 5_000)
    fuzzy -= {r.term for r in ordinary.where(F.col("n") > often).collect()}
    rows = _with_context(sample, terms, fuzzy).collect()
    sample.unpersist()
    features = np.array([r.features for r in rows] or [(0.0,) * len(FEATURES)])
    return ToxicityModel(terms, fuzzy, _fit_logistic(features, np.array([float(r.label) for r in rows] or [0.0])))


def _with_context(docs: DataFrame, terms: list[Term], fuzzy: frozenset[str]) -> DataFrame:
    """``docs`` with its text replaced by an array of FEATURES."""
    names = [name for name in docs.columns if name not in ("text", "features")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms, fuzzy)
        for batch in batches:
            rows = [context_features(text.as_py(), lexicon) for text in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))], [*names, "features"])

    schema = docs.select(*names, F.array(F.lit(0.0)).alias("features")).schema
    return docs.select(*names, F.col("text").cast("string")).mapInArrow(measure, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic: float = TOXIC) -> DataFrame:
    """Add score, the chance of a toxic label, and predicted, 1 from ``toxic`` on; the text stays.

    A null or empty text holds no term and gets the score of any such text.
    """
    docs = docs.drop("score", "predicted")
    names = docs.columns
    lexicon = model.terms, model.fuzzy
    # The texts are most of the data: they go to the tasks once, and a second time only if they need a cast.
    if docs.schema["text"].dataType == StringType():
        sent, at = docs, names.index("text")
    else:
        sent, at = docs.withColumn("_text", F.col("text").cast("string")), len(names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = FuzzyLexicon(*lexicon)
        for batch in batches:
            score = model.score(np.array([context_features(t.as_py(), finder) for t in batch.column(at)]).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(score), pa.array((score >= toxic).astype(np.int32))],
                                             [*names, "score", "predicted"])

    schema = docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return sent.mapInArrow(judge, schema)


def score_toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, labels = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
