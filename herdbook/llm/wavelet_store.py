"""Token ids of a corpus in wavelet matrices, written and read as Parquet.

The documents are encoded where they are read, and their ids, which take less room
than the texts, are sorted by doc_id and cut into shards of about a million tokens.
Each shard is one row of the written table: the bit planes of its wavelet matrix,
the number of zeros in each plane, running counts of ones, and its documents' ids
and lengths.  Planes and counts answer which token stands at a position, how often
a token occurs before a position, and where its k-th occurrence is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdbook.llm.bpe import encoder, read_tokenizer, vocabulary_size
from herdbook.llm.common import read_corpus
from herdbook.runtime import new_run_dir

END_ID = 2
SHARD_TOKENS = 1 << 20
#: Bytes of a plane between two running counts of its ones.
RANK_BYTES = 256

SHARDS = ("part int, shard int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "zeros array<int>, planes array<binary>, ranks array<binary>")
_ARROW = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("zeros", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


class WaveletMatrix:
    """A sequence of token ids as bit planes, highest bit first.

    Each plane holds one bit of every token, in an order where tokens with a 0
    in the plane above come first.  ``ranks`` holds, for each plane, how many ones
    stand before every RANK_BYTES bytes of it, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for shift in range(bits - 1, -1, -1):
            ones = (tokens & tokens.dtype.type(1 << shift)) != 0
            plane = np.packbits(ones, bitorder="little")
            planes.append(plane.tobytes())
            blocks = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), RANK_BYTES), dtype=np.uint32) if len(plane) else plane
            ranks.append((np.cumsum(blocks, dtype="<u4") - blocks).astype("<u4").tobytes())
            low = np.compress(~ones, tokens)
            zeros.append(len(low))
            tokens = np.concatenate([low, np.compress(ones, tokens)])
        return cls(len(tokens), zeros, planes, ranks)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[plane], np.uint8), count=self.n, bitorder="little").view(bool)

    def tokens(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        found = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones, above = self._bits(plane), np.empty_like(found)
            above[~ones] = found[:self.zeros[plane]]
            above[ones] = found[self.zeros[plane]:] | found.dtype.type(1 << (len(self.planes) - 1 - plane))
            found = above
        return found

    def _ones_before(self, plane: int, position: int) -> int:
        """The number of ones before ``position``: the last running count before it, and the bits from there."""
        block, bits = divmod(position, 8 * RANK_BYTES)
        if not bits:  # the count may lie behind the last block
            block, bits = (block - 1, 8 * RANK_BYTES) if block else (0, 0)
        count = int.from_bytes(self.ranks[plane][4 * block:4 * block + 4], "little")
        part = int.from_bytes(self.planes[plane][RANK_BYTES * block:RANK_BYTES * (block + 1)], "little")
        return count + (part & ((1 << bits) - 1)).bit_count()

    def access(self, position: int) -> int:
        """The token at ``position``."""
        token = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones_before(plane, position)
            bit = self.planes[plane][position >> 3] >> (position & 7) & 1
            position = zeros + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, position: int) -> tuple[int, int]:
        """Where the tokens equal to ``token`` stand below the last plane, for the prefix up to ``position``."""
        start, stop = 0, position
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones_before(plane, start), self._ones_before(plane, stop)
            one = token >> (len(self.zeros) - 1 - plane) & 1
            start, stop = (zeros + a, zeros + b) if one else (start - a, stop - b)
        return start, stop

    def rank(self, token: int, position: int) -> int:
        """How often ``token`` occurs before ``position``."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, position)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of ``token``, from 0; -1 if there are fewer."""
        if k < 0 or k >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > k else (middle + 1, high)
        return low


def _shards(docs: Iterable[tuple[int | None, bytes]], kind: str, part: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows of SHARDS from doc_ids and token ids of the given kind.

    A document is never split, so a longer one has a shard of its own size.
    """
    width = np.dtype(kind).itemsize
    ids, lengths, data, filled, shard, start = [], [], [], 0, 0, 0

    def row() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(data), kind))
        return pa.RecordBatch.from_pylist([dict(
            part=part, shard=shard, start_in_part=start, n_tokens=filled, doc_ids=ids, lengths=lengths,
            zeros=matrix.zeros, planes=matrix.planes, ranks=matrix.ranks)], _ARROW)

    for doc_id, tokens in docs:
        ids.append(doc_id)
        lengths.append(len(tokens) // width)
        data.append(tokens)
        filled += lengths[-1]
        if filled >= size:
            yield row()
            start, shard = start + filled, shard + 1
            ids, lengths, data, filled = [], [], [], 0
    if ids:
        yield row()


def write_store(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``.  Null or empty texts hold that id
    alone; a null doc_id sorts first; repeated rows are written as often as
    they occur, all rows of a doc_id by one task.  No rows give an empty store.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    end = np.array([end_id], "<u4").tobytes()
    kind = "<u2" if max(vocabulary_size(tokenizer) - 1, end_id) < 1 << 16 else "<u4"
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only the ids are read to find the borders of the parts.
    borders = docs.agg(F.percentile_approx("doc_id", [k / n_parts for k in range(1, n_parts)] or [0.5], 100 * n_parts)).first()[0]
    borders = np.unique(np.array(borders or [], np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                found = [ids + end for ids in words.encode(text.as_py() for text in rows["text"])]
                data = np.frombuffer(b"".join(found), "<u4").astype(kind)
                stops = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4 * data.itemsize
                tokens = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(stops), pa.py_buffer(data)])
                # A null doc_id stands in the first part, before all others.
                part = np.searchsorted(borders, rows["doc_id"].fill_null(-1 << 63).to_numpy(), "left")
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), rows["doc_id"], tokens.cast(pa.binary())], ["part", "doc_id", "tokens"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, tokens.as_py()) for batch in batches for doc_id, tokens in zip(batch["doc_id"].to_pylist(), batch["tokens"]))
        yield from _shards(rows, kind, TaskContext.get().partitionId(), shard_tokens)

    (docs.mapInArrow(encode, "part int, doc_id long, tokens binary")
     .repartitionById(n_parts, "part").select("doc_id", "tokens").sortWithinPartitions("doc_id", "tokens")
     .mapInArrow(build, SHARDS)
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start, n_tokens and the crc32 of their ids."""
    store = spark.read.schema(SHARDS).parquet(path).drop("ranks")
    # One row per written part; the scan reads two small columns.
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # one shard's planes at a time
                x = batch.slice(row, 1).to_pylist()[0]
                data = memoryview(WaveletMatrix(x["n_tokens"], x["zeros"], x["planes"], []).tokens().astype("<u4")).cast("B")
                stops = np.cumsum(x["lengths"])
                starts = stops - x["lengths"]
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["part"]] * len(sums), pa.int32()), pa.array(x["doc_ids"], pa.int64()),
                     pa.array(starts + x["start_in_part"], pa.int64()), pa.array(x["lengths"], pa.int64()),
                     pa.array(sums, pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = store.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                                           "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard of a store: part, shard, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x["part"], x["shard"], WaveletMatrix(x["n_tokens"], x["zeros"], x["planes"], x["ranks"]).rank(token, x["n_tokens"]))
                    for row in range(batch.num_rows) for x in batch.slice(row, 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64()))], ["part", "shard", "n"])

    store = spark.read.schema(SHARDS).parquet(path).select("part", "shard", "n_tokens", "zeros", "planes", "ranks")
    return store.mapInArrow(count, "part int, shard int, n long")


def token_store_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole corpus to a new token store and list its documents as read back."""
    path = new_run_dir(spark, "token_store")
    write_store(read_corpus(spark, sf_dir, "documents"), read_tokenizer(), path)
    return read_documents(spark, path)
