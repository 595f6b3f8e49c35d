"""Groups of near-duplicate documents by an exact similarity join of shingle sets.

Equal sets count once.  Sets that share a signature (see ``shingles``) form a
bucket.  First every set is compared with one hub of each of its buckets: the
set that meets most others, such as the original of many copies.  What is then
still apart is compared in full, in small buckets pair by pair.  Sets of large
buckets are first dealt anew by their rarest shingles, one of which similar sets
must share; what still is a large list is compared by matrices of overlaps, each
set outside the list's main group with all others.  So no link between different
groups is missed, and the copies of one text are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from herdbook.llm.common import read_corpus
from herdbook.llm.shingles import (SKETCH_BINS, links_within, may_be_similar, shingle_set, signatures, similar, sketch)
from herdbook.runtime import checkpointed

PERCENT = 80
#: Buckets of up to this many sets are compared pair by pair.
SMALL_BUCKET = 48
#: Larger ones are compared in blocks of about this many sets.
BLOCK_SETS = 512
#: Lists of sets by rare shingles also part them by size, in steps of this factor.
SIZE_STEP = 1.05
#: How rare a shingle is, is told by how often those with the same remainder by this number are used.
USE_BINS = 1 << 20
#: Up to this many ids (a few MB) are sent to every task to pick texts; more are joined by a shuffle.
SENT_IDS = 500_000


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set; 0 for the empty one."""
    key = xxh3_64_intdigest(shingles.tobytes()) if len(shingles) else 0
    return key - (1 << 64) if key >> 63 else key


def _sets(docs: DataFrame) -> DataFrame:
    """Per document its set's size, id and sketch; 0 is the empty set's id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                found.append((len(shingles), _set_id(shingles), sketch(shingles)))
            n, ids, marks = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(marks, pa.binary())],
                                             ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_id long, sketch binary")


def _signature_rows(docs: DataFrame, percent: int) -> DataFrame:
    """(signature, set_id) of every set; a task lists equal sets once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                keys, found = [], []
                for text in batch["text"].slice(start, 256):
                    shingles = shingle_set(text.as_py())
                    key = _set_id(shingles)
                    if len(shingles) and key not in seen:
                        seen.add(key)
                        keys.append(key)
                        found.append(signatures(shingles, percent))
                if keys:
                    owner = np.repeat(np.array(keys, np.int64), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owner)], ["signature", "set_id"])

    return docs.select("text").mapInArrow(sign, "signature long, set_id long")


def _shingles_of(docs: DataFrame, wanted: DataFrame, first: DataFrame) -> DataFrame:
    """(set_id, shingles) of the wanted sets, each from the text of its first document."""
    ids = checkpointed(first.join(wanted.distinct(), "set_id", "left_semi").select("doc_id", "set_id"))
    picked = docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, shingles.tobytes()) for key, text in zip(batch["set_id"].to_pylist(), batch["text"])
                     if _set_id(shingles := shingle_set(text.as_py())) == key]  # a repeated doc_id may have other texts
            keys, sets = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    return picked.select("set_id", "text").mapInArrow(read, "set_id long, shingles binary")


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``table`` for either side, suffixed _a and _b."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _similar_pairs(pairs: DataFrame, docs: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SKETCH_BINS) for c in ("sketch_a", "sketch_b"))
            kept = may_be_similar(a, b, batch["n_shingles_a"].to_numpy(), batch["n_shingles_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                    for x, y in zip(batch["shingles_a"], batch["shingles_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    likely = checkpointed(_with_both(pairs, first, "sketch", "n_shingles").mapInArrow(possible, "a long, b long"))
    sets = _shingles_of(docs, likely.select(F.explode(F.array("a", "b")).alias("set_id")), first)
    return checkpointed(_with_both(likely, checkpointed(sets), "shingles").mapInArrow(compare, "a long, b long"))


def _uses(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall in each of USE_BINS bins: a table of a few MB, whatever their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, n = np.unique(_use_bin(np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(n)], ["bin", "n"])

    found = sets.select("shingles").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(USE_BINS, np.uint32)
    uses[found["bin"].to_numpy()] = np.minimum(found["n"].to_numpy(), (1 << 32) - 1)
    return uses


def _use_bin(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(USE_BINS)).astype(np.int64)


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(signature, set_id, label): lists of ``sets`` (set_id, label, shingles) in which any similar ones with different labels meet.

    All sets order their shingles alike, by how often those of the same bin are
    used, and a list holds sets by one of their rarest shingles.  What comes before
    the first shingle that two sets share limits how similar they can be, and so
    which sizes a set's partners have: lists are kept by size as well.  Sets that
    differ too much from the many copies of one text thus do not meet these.
    """
    uses = _uses(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, label, data in zip(*(batch[c].to_pylist() for c in ("set_id", "label", "shingles"))):
                shingles = np.frombuffer(data, np.uint64)
                n, met = len(shingles), uses[_use_bin(shingles)]
                # Of either of two similar sets, one of the first shingles is shared; one alone in its bin is not.
                first = np.lexsort((shingles, met))[:n + 1 + -n * percent // 100]
                before = np.flatnonzero(met[first] > 1)
                same = lambda value: pa.array(np.full(len(before), value, np.int64))
                yield pa.RecordBatch.from_arrays([same(set_id), same(label), same(n), pa.array(before), pa.array(shingles[first[before]].view(np.int64))],
                                                 ["set_id", "label", "own_size", "before", "signature"])

    share = percent / 100
    entries = sets.select("set_id", "label", "shingles").mapInArrow(
        rarest, "set_id long, label long, own_size long, before long, signature long")
    entries = checkpointed(_still_apart(entries).drop("main", "others"))
    band = lambda n: F.floor(F.log(F.greatest(F.lit(1.0), n)) / log(SIZE_STEP)).cast("int")
    n, before = F.col("own_size"), F.col("before")
    least = F.ceil(n * share - 1e-6)
    most = F.least(n, F.floor((n - before) * (1 + 1 / share) - n + 1e-6))
    listed = lambda bands: bands.select(F.xxhash64("signature", "band").alias("signature"), "set_id", "label")
    own = listed(entries.where(before <= n - F.ceil(n * 2 * share / (1 + share) - 1e-6)).withColumn("band", band(n)))
    # Each set looks for partners of its own size or less, where there are any.
    looking = listed(entries.where(most >= least).withColumn("band", F.explode(F.sequence(band(least), band(most)))))
    return looking.join(own.select("signature").distinct(), "signature", "left_semi").union(own).distinct()


def _still_apart(lists: DataFrame) -> DataFrame:
    """The ``lists`` (signature, set_id, label, ...) that hold several labels, with their size, main label and how many rows have another one."""
    counts = lists.groupBy("signature", "label").agg(F.count("*").alias("n"))
    sizes = (counts.groupBy("signature").agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main"))
             .select("signature", "size", F.col("main.label").alias("main"), (F.col("size") - F.col("main.n")).alias("others")))
    return lists.join(sizes.where("others > 0"), "signature")


def _rows_to_compare(lists: DataFrame) -> DataFrame:
    """Rows of large ``lists`` dealt over blocks, so that each set without the main label meets every other one once."""
    parts = lambda size: F.ceil(F.col(size) / BLOCK_SETS).cast("int")
    place = lambda count: F.pmod(F.hash("set_id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    row = ["signature", "set_id", "label"]
    return (lists.select(*row, place(parts("size")).alias("one"), every(parts("others")).alias("two"))
            .union(lists.where("label != main").select(*row, every(parts("size")), place(parts("others")))).distinct())


def _links_in_large(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A similar pair for any two labels with one in the same large list, block against block."""

    def compare(table: pa.Table) -> pa.Table:
        ids, labels = table["set_id"].to_numpy(), table["label"].to_numpy()
        found = links_within([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], labels, percent)
        found = list({(labels[a], labels[b]): (a, b) for a, b in found}.values())  # one link joins two groups
        return pa.table({c: pa.array([ids[pair[k]] for pair in found], pa.int64()) for k, c in enumerate("ab")})

    return (_rows_to_compare(lists).join(sets.select("set_id", "shingles"), "set_id")
            .groupBy("signature", "one", "two").applyInArrow(compare, "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """(set_id, label) of every linked id: the label is the smallest id reachable.

    Each round takes the smallest label around and then the label's own label,
    so the rounds grow with the logarithm of the longest chain.
    """
    both = checkpointed(links.union(links.select("b", "a")).toDF("set_id", "next").distinct())
    labels = checkpointed(both.groupBy("set_id").agg(F.least("set_id", F.min("next")).alias("label")))
    while True:
        of = lambda key: labels.select(F.col("set_id").alias(key), F.col("label").alias("reached"))
        around = both.join(of("next"), "next").groupBy("set_id").agg(F.min("reached").alias("near"))
        closer = labels.join(around, "set_id").select("set_id", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        moved = checkpointed(closer.join(of("label"), "label", "left")
                             .select("set_id", "before", F.least("label", "reached").alias("label")))
        labels = moved.select("set_id", "label")
        if moved.where("label != before").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document of ``docs`` (doc_id, text).

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest doc_id reachable by links.  Documents without words are linked with
    none.  Repeated rows stay; a null doc_id stands alone unless it has copies.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    by_doc = checkpointed(_sets(docs))
    first = checkpointed(by_doc.where("n_shingles > 0").groupBy("set_id")
                         .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    alike = Window.partitionBy("signature")
    buckets = (_signature_rows(docs, percent)
               .withColumns({"least": F.min("set_id").over(alike), "most": F.max("set_id").over(alike)})
               .where("least < most").select("signature", "set_id").distinct())
    # Copies share many signatures: buckets with the same sets count once.
    members = F.xxhash64(F.bit_xor(F.xxhash64("set_id")).over(alike), F.sum(F.lit(1)).over(alike))
    buckets = checkpointed(buckets.select(members.alias("signature"), "set_id", F.count("*").over(alike).alias("size")).distinct())

    meets = buckets.groupBy("set_id").agg(F.sum("size").alias("meets"))
    hub = F.max(F.struct("meets", "set_id")).over(alike)["set_id"]
    pairs = (buckets.join(meets, "set_id").select("set_id", hub.alias("hub")).where("set_id != hub")
             .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())
    links = _similar_pairs(pairs, docs, first, percent)
    labels = connected(links)

    label = F.coalesce("label", "set_id")
    apart = (buckets.join(labels, "set_id", "left").select("signature", "set_id", "size", label.alias("label"))
             .withColumns({"least": F.min("label").over(alike), "most": F.max("label").over(alike)}).where("least < most"))
    apart = checkpointed(apart.drop("least", "most"))
    small = apart.where(F.col("size") <= SMALL_BUCKET).select("signature", "set_id", "label")
    large = checkpointed(apart.where(F.col("size") > SMALL_BUCKET).select("set_id", "label").distinct())
    more = None
    if not large.isEmpty():
        sets = checkpointed(_shingles_of(docs, large.select("set_id"), first).join(large, "set_id"))
        lists = checkpointed(_still_apart(_by_rare_shingles(sets, percent)))
        small = small.union(lists.where(F.col("size") <= SMALL_BUCKET).select("signature", "set_id", "label"))
        more = _links_in_large(lists.where(F.col("size") > SMALL_BUCKET), sets, percent)
    others = small.select("signature", F.col("set_id").alias("b"), F.col("label").alias("label_b"))
    rest = (small.join(others, "signature").where("set_id < b and label != label_b").select(F.col("set_id").alias("a"), "b")
            .distinct().join(pairs, ["a", "b"], "left_anti"))
    rest = _similar_pairs(rest, docs, first, percent)
    more = rest.union(more) if more else rest
    more = checkpointed(more)
    if not more.isEmpty():
        labels = connected(links.union(more))

    of_set = first.join(labels, "set_id", "left").select("set_id", "doc_id", label.alias("label"))
    smallest = of_set.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_set = of_set.join(smallest, "label").select("set_id", "component_id")
    return (by_doc.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))
