"""Finding stretches of words that repeat with a period, and cutting them to one period.

Suffixes of a text (from each word to the end) that begin alike form classes.
Going down from the longest common beginning, classes are united, each with its
positions in order.  Where two positions become neighbours at a distance within
the length that they have in common, that length repeats itself: a run, whose
period is the distance.  Each run shows up once at its own start.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


class Positions:
    """An ordered set of positions, held in short sorted lists so that adding stays cheap in a long text."""

    PART = 2_048

    def __init__(self, first: int):
        self.parts, self.size = [[first]], 1

    def __iter__(self) -> Iterator[int]:
        return (x for part in self.parts for x in part)

    def add(self, x: int) -> tuple[int | None, int | None]:
        """Add ``x``; its neighbours before and after."""
        parts = self.parts
        k = len(parts) - 1 if x > parts[-1][0] else max(0, bisect_left(parts, x, key=lambda part: part[0]) - 1)
        part = parts[k]
        at = bisect_left(part, x)
        before = part[at - 1] if at else parts[k - 1][-1] if k else None
        after = part[at] if at < len(part) else parts[k + 1][0] if k + 1 < len(parts) else None
        part.insert(at, x)
        self.size += 1
        if len(part) > self.PART:
            # A full last part is most often added to at its end, and then stays whole.
            cut = len(part) - 1 if k == len(parts) - 1 and at == len(part) - 1 else len(part) // 2
            parts.insert(k + 1, part[cut:])
            del part[cut:]
        return before, after


def common_beginnings(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of suffixes that share ``least`` words or more: (one, next, length shared).

    Suffixes are ranked by their first 1, 2, 4, ... words until no two are
    alike; the ranks then tell how many words neighbours share.
    """
    n = len(ids)
    rank = np.zeros(2 * n + 1, np.int32)  # 0 stands for the end of the text
    rank[:n] = np.unique(ids, return_inverse=True)[1] + 1
    ranks, width = [rank], 1
    while True:
        keys = rank[:n].astype(np.int64) * (n + 1) + rank[width:width + n]
        order = np.argsort(keys, kind="stable")
        fresh = np.diff(keys[order], prepend=-1) != 0
        rank = np.zeros(2 * n + 1, np.int32)
        rank[order] = np.cumsum(fresh)
        if fresh.all():
            break
        ranks.append(rank)
        width *= 2
    one, two = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(ranks))):
        shared += (ranks[k][one + shared] == ranks[k][two + shared]).astype(np.int64) << k
    kept = shared >= least
    return one[kept], two[kept], shared[kept]


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    A run has at least ``least`` words and two periods, no neighbouring word
    continues it, and its period is the smallest it has.
    """
    half = -(-least // 2)  # a run's first suffix shares half of its words with the one a period later
    one, two, shared = common_beginnings(ids, half)
    order = np.argsort(-shared, kind="stable")
    root: dict[int, int] = {}
    classes: dict[int, Positions] = {}
    runs: list[Run] = []

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    words = ids.tolist()
    for a, b, length in zip(one[order].tolist(), two[order].tolist(), shared[order].tolist()):
        a, b = find(a), find(b)
        large, small = (classes.get(x) or Positions(x) for x in (a, b))
        if large.size < small.size:
            a, b, large, small = b, a, small, large
        root[b] = a
        classes.pop(b, None)
        classes[a] = large
        moved = list(small)
        for last, x, following in zip([-1, *moved], moved, [*moved[1:], len(words)]):
            before, after = large.add(x)
            # Neighbours from the same class are not new; those with another one to come in between do not last.
            for i, j in ((None if before == last else before, x), (x, None if after is None or following < after else after)):
                if i is not None and j is not None and j - i <= length and length + j - i >= least and (i == 0 or words[i - 1] != words[j - 1]):
                    runs.append((i, length + j - i, j - i))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeats_itself(hashes: np.ndarray, width: int) -> bool:
    """Whether any ``width`` words in a row may occur twice, judged by hashes: never wrongly no."""
    count = len(hashes) - width + 1
    if count < 2:
        return False
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = (total ^ (total >> np.uint64(29))) * _MIX + hashes[k:k + count]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def runs_of_text(text: str | None, least: int = LEAST_WORDS) -> tuple[list[Run], str]:
    """The runs among the words of ``text``, and its words with each run cut to its first period."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs: list[Run] = []
    if len(words) >= least:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        if repeats_itself(hashes, -(-least // 2)):
            numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least)
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with ``runs``, and ``text`` cut to the first period of each run.

    Words end at ASCII white space and are told apart exactly; runs are (start,
    length, period), counted in words from 0, and may overlap.  The words that
    stay are joined by one space.  A null or empty text has no runs and becomes
    empty; repeated rows and null ids stay; other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            found = [runs_of_text(text.as_py(), least) for text in batch["text"]]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own, _ in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([text for _, text in found], pa.string()), pa.array(runs, pa.list_(run))],
                                             ["doc_id", "text", "runs"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        collapse, "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the longest one, and checksums of all runs and of the text left.

    Of runs of equal length the one with the smallest start, then period, is shown.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length, start, period = (F.col(f"top.{name}") for name in ("length", "start", "period"))
    return (found.withColumn("top", top.cast("struct<length:long,start:long,period:long>"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"), (-period).alias("period"),
                    F.floor(1000 * length / -period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
