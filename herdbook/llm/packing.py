"""Packing documents into training sequences by length patterns.

The lengths of all pieces are counted, which leaves one number per length
however large the corpus is.  Patterns of two or three lengths that fill a
sequence exactly are fitted to those counts by non-negative least squares; the
rounded repeat counts give full sequences, and what is left over is packed
best-fit, still on counts.  The pieces then look up their place: each knows its
rank among the pieces of its length, and the plan says which sequence and
offset that rank has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdbook.llm.bpe import encoder, read_tokenizer
from herdbook.llm.common import read_corpus
from herdbook.runtime import checkpointed

CAPACITY = 2048
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
_RANK_BITS = 40


def fit_patterns(counts: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Length patterns that fill a sequence, and how often each is used.

    ``counts[n]`` is the number of pieces of length n; its last index is the
    capacity.  A pattern is a row of three lengths, 0 for none.  The repeat
    counts minimise the squared distance to ``counts`` without going below 0,
    by multiplicative updates, and are rounded down.
    """
    capacity = len(counts) - 1
    lengths = np.arange(1, capacity)
    pairs = np.stack([lengths, capacity - lengths, 0 * lengths], 1)
    # For each length, the rest of the sequence is shared out between two others in a few proportions.
    triples = [np.stack([lengths, rest := (capacity - lengths) * share // 12, capacity - lengths - rest], 1)
               for share in (2, 3, 4, 5, 6)]
    patterns = np.unique(np.sort(np.concatenate([pairs, *triples]), axis=1), axis=0)
    here = (counts > 0) | (np.arange(capacity + 1) == 0)
    patterns = patterns[here[patterns].all(axis=1)]
    if not len(patterns):
        return patterns, np.zeros(0, np.int64)
    target = counts.astype(float)
    target[0] = 0
    used = patterns > 0
    wanted = (target[patterns] * used).sum(1)
    repeats = np.full(len(patterns), target.sum() / 3 / len(patterns))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)
        repeats *= wanted / np.maximum((made[patterns] * used).sum(1), 1e-12)
    return patterns, np.floor(repeats).astype(np.int64)


@dataclass
class PackingPlan:
    """Where the pieces of each length go: slots sorted by (length, first rank)."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    n_sequences: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence id and offset of the pieces with these lengths and ranks."""
        keys = (lengths << _RANK_BITS) | ranks
        slot = np.searchsorted(self.keys, keys, side="right") - 1
        return self.sequences[slot] + keys - self.keys[slot], self.offsets[slot]


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1``.

    Its work depends on the capacity, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    capacity = len(counts) - 1
    given = np.zeros_like(left)
    slots: list[tuple[int, int, int]] = []
    total = 0

    def use(pattern: list[int], times: int) -> None:
        nonlocal total
        offset = 0
        for k, length in enumerate(pattern):
            slots.append(((length << _RANK_BITS) | int(given[length]), total, offset))
            given[length] += times
            left[length] -= times
            offset += length
        total += times

    if left[capacity]:
        use([capacity], int(left[capacity]))
    patterns, repeats = fit_patterns(left)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths, needed = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        if times := min(int(repeats[k]), int((left[lengths] // needed).min())):
            use([int(x) for x in patterns[k] if x], times)
    while len(have := np.flatnonzero(left)):
        pattern, room, taken = [], capacity, {}
        while len(have) and have[0] <= room:
            longest = int(have[np.searchsorted(have, room, side="right") - 1])
            pattern.append(longest)
            room -= longest
            taken[longest] = taken.get(longest, 0) + 1
            if taken[longest] == left[longest]:
                have = have[have != longest]
        use(pattern, min(int(left[length]) // n for length, n in taken.items()))
    slots.sort()
    keys, sequences, offsets = (np.array(x, np.int64) for x in zip(*slots)) if slots else (np.zeros(0, np.int64),) * 3
    return PackingPlan(keys, sequences, offsets, total)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut those longer than a sequence.

    Per piece: where it starts in its document, its length, the crc32 of its
    ids, and its number (``nth``) among the pieces of that length in its
    partition (``part``).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(texts)):
                ids = memoryview(ids + end)
                n = len(ids) // 4
                stop, start = (n - 1) % capacity + 1, 0
                for piece in range((n - 1) // capacity + 1):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part,
                                 int(seen[stop - start])))
                    seen[stop - start] += 1
                    start, stop = stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 7
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [field.split()[0] for field in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    A null or empty text is a document of the end id alone; repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    pieces = checkpointed(cut_documents(docs, tokenizer, capacity, end_id))
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = checkpointed(per_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        counts[row.length] = row.n
    plan = plan_packing(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            kept = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = (pieces.join(per_part.select("part", "length", "before"), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing plan of the whole corpus: one row per document piece."""
    return pack_documents(read_corpus(spark, sf_dir, "documents"), read_tokenizer())
