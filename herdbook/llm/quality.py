"""A quality classifier whose score is a sum of looked-up numbers.

A generalised additive model with pairwise interactions: every feature of a
text falls in a bin, every bin has a number, and so has every pair of bins of a
few feature pairs.  The sum is the log-odds of good text.  The tables are learnt
by boosting shallow trees, one feature after the other in turn.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import fold, read_corpus

FEATURES = ("words", "word_length", "distinct_words", "repeated_words", "bars", "signs", "digits", "capitals",
            "sentence_marks", "lines", "beyond_ascii", "longest_word")
#: The labelled rows that the model is fitted on, at most about this many.
SAMPLE_ROWS = 60_000
GOOD = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_DROP = {name: bytes(sorted(chars)) for name, chars in
         {"bars": b"|", "signs": b"#$%&*+<=>@\\^_`{}~", "digits": b"0123456789", "capitals": bytes(range(65, 91)),
          "sentence_marks": b".,;:!?", "lines": b"\n", "beyond_ascii": bytes(range(128, 256))}.items()}


def text_features(text: str | None) -> tuple[float, ...]:
    """FEATURES of a whole text; zeros for a null or blank one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    share = {name: (size - len(data.translate(None, chars))) / size for name, chars in _DROP.items()}
    return (np.log1p(n), size / n, len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n, share["bars"],
            share["signs"], share["digits"], share["capitals"], share["sentence_marks"], share["lines"],
            share["beyond_ascii"], len(max(words, key=len)))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The value of each bin after the best splits of a row of bins, ``depth`` deep."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        if gain.max() > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            cut = int(gain.argmax()) + 1
            value = np.concatenate([_tree(gradient[a], weight[a], depth - 1) for a in (slice(0, cut), slice(cut, None))])
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Like _tree for a table of two features' bins: split along one, then each side along the other."""
    best = None
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            value = np.concatenate([np.tile(_tree(g[a].sum(0), w[a].sum(0), 1), (len(g[a]), 1))
                                    for a in (slice(0, cut), slice(cut, None))])
            gain = (value * g).sum() - (value ** 2 * w).sum() / 2
            if best is None or gain > best[0]:
                best = gain, value.T if turned else value
    return best[1]


@dataclass
class AdditiveModel:
    """Bin edges and looked-up numbers of every feature and of a few pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], side="right")]
        coarse = [np.searchsorted(edges, features[:, k], side="right") for k, edges in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return 1 / (1 + np.exp(-self.log_odds(features)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15) -> AdditiveModel:
    """Boost one-feature tables in turn, then tables for the pairs that explain most of the rest."""
    n, width = features.shape
    cut = lambda bins: [np.unique(np.quantile(features[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(width)]
    edges, pair_edges = cut(BINS), cut(PAIR_BINS)
    binned = [np.searchsorted(edges[k], features[:, k], side="right") for k in range(width)]
    coarse = [np.searchsorted(pair_edges[k], features[:, k], side="right") for k in range(width)]
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    tables = [np.zeros(len(e) + 1) for e in edges]
    odds = np.full(n, start)

    def slopes(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return np.bincount(index, labels - chance, size), np.bincount(index, chance * (1 - chance), size)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            step = rate * _tree(*slopes(binned[k], len(table)), 2)
            table += step
            odds += step[binned[k]]

    shape = lambda a, b: (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = shape(a, b)
        return tuple(x.reshape(rows, columns) for x in slopes(coarse[a] * columns + coarse[b], rows * columns))

    def left(pair: tuple[int, int]) -> float:
        g, w = grid(*pair)
        return float((g ** 2 / (w + 1)).sum())

    pairs = sorted(((a, b) for a in range(width) for b in range(a)), key=left, reverse=True)[:PAIRS]
    pair_tables = [np.zeros(shape(a, b)) for a, b in pairs]
    for _ in range(rounds // 5):
        for (a, b), table in zip(pairs, pair_tables):
            step = rate * _pair_tree(*grid(a, b))
            table += step
            odds += step[coarse[a], coarse[b]]
    return AdditiveModel(start, edges, tables, pair_edges, pairs, pair_tables)


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by an array of FEATURES."""
    names = [name for name in docs.columns if name not in ("text", "features")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))], [*names, "features"])

    schema = docs.select(*names, F.array(F.lit(0.0)).alias("features")).schema
    return docs.select(*names, F.col("text").cast("string")).mapInArrow(measure, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    Of more than ``sample_rows`` labels about so many are used, picked before any
    text is read.  Without labelled texts every text scores one half.
    """
    rows = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    share = min(1.0, sample_rows / max(1, rows.count()))
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    picked = docs.select("doc_id", "text").join(F.broadcast(rows.where(chance < share)), "doc_id")
    sample = sorted(with_features(picked.select("doc_id", "label", "text")).collect())
    features = np.array([r.features for r in sample] or [(0.0,) * len(FEATURES)])
    return fit_additive_model(features, np.array([float(r.label) for r in sample] or [0.5]))


def score_quality(docs: DataFrame, model: AdditiveModel, good: float = GOOD) -> DataFrame:
    """``docs`` with its text replaced by score, the chance of good text, and predicted, 1 from ``good`` on.

    A null, empty or blank text is scored like any other, by its zero features.
    """
    names = [name for name in docs.columns if name not in ("text", "features", "score", "predicted")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(len(names)).flatten().to_numpy().reshape(-1, len(FEATURES))
            score = model.score(features)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(score), pa.array((score >= good).astype(np.int32))],
                [*names, "score", "predicted"])

    schema = docs.select(*names, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return with_features(docs.select(*names, "text")).mapInArrow(look_up, schema)


def score_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs, known)
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
