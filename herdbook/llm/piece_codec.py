"""SentencePiece encoding and decoding, with giant documents split over tasks.

A sequence of BPE pieces is the encoding of its text exactly when every two
neighbours in it are the encoding of theirs.  A text is therefore a lattice of
pieces, and its encoding the one way through it.  A giant document is cut into
chunks of equal size, wherever that falls.  The states at a cut are the pieces
that may lie across it or end there.  Each chunk yields a matrix that says which
state at its start can lead to which at its end: 0 or minus infinity, in
max-plus terms.  The order in which neighbouring matrices are multiplied does not
matter, so blocks of chunks are multiplied side by side.  The products fix the
piece at every border of blocks, these the pieces at the cuts inside each block,
and each chunk is then encoded on its own.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import read_corpus
from herdbook.runtime import checkpointed

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
#: Chunks whose matrices one task multiplies; the longest text that Spark can hold has as many such blocks.
BLOCK_CHUNKS = 256
_WORD = re.compile(r" *[^ ]+| +\Z")

#: (end of the piece, counted from the cut; the piece)
State = tuple[int, str]
START: State = (0, "")

ENCODED = "doc_id long, row long, chunk int, n_ids long, ids binary, text string"


def read_model(path: str | None = None) -> bytes:
    """A BPE model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model that leaves its text as it is.

    Texts are given as the model sees them: with a space in front, and spaces
    where it writes its own mark.
    """

    def __init__(self, model: bytes, keep: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        if self.processor.normalize("  ﬁ x ") != "▁▁▁ﬁ▁x▁":
            raise ValueError("the model changes its text before encoding")
        pieces = [self.processor.id_to_piece(k) for k in range(self.processor.vocab_size())]
        special = [self.processor.is_control(k) or self.processor.is_unknown(k) for k in range(len(pieces))]
        is_byte = [self.processor.is_byte(k) for k in range(len(pieces))]
        texts = [p.replace("▁", " ") for p in pieces]
        self.ids = {t: k for k, t in enumerate(texts) if not special[k] and not is_byte[k]}
        self.scores = {t: self.processor.get_score(k) for t, k in self.ids.items()}
        self.byte_ids = {int(p[3:5], 16): k for k, p in enumerate(pieces) if is_byte[k]}
        self.longest = max(map(len, self.ids))
        self._data = [bytes([int(p[3:5], 16)]) if is_byte[k] else b"" if special[k] else texts[k].encode() for k, p in enumerate(pieces)]
        self._keep, self._words = keep, {}
        self.follows = lru_cache(500_000)(lambda a, b: self.pieces(a + b) == [a, b])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text: the neighbours whose union scores best are joined first, from the left."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(parts) and (both := parts[k] + parts[after[k]]) in self.scores:
                heapq.heappush(heap, (-self.scores[both], k, both))

        for k in range(len(parts)):
            offer(k)
        while heap:
            _, k, both = heapq.heappop(heap)
            if parts[k] is None or after[k] >= len(parts) or parts[k] + parts[after[k]] != both:
                continue
            parts[k], parts[after[k]] = both, None
            after[k] = after[after[k]]
            if after[k] < len(parts):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [part for part in parts if part is not None]

    def _ids_of(self, text: str) -> bytes:
        found = []
        for piece in self.pieces(text):
            found += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return np.array(found, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        No piece runs from a word into the space after it, so words are encoded
        once and looked up again.
        """
        held = [_WORD.findall(text) for text in texts]
        new = set().union(*held).difference(self._words)
        if len(self._words) + len(new) > self._keep:
            self._words.clear()
            new = set().union(*held)
        whole = [word for word in new if word[0] == " " and len(word) > 1]
        self._words.update(zip(whole, (np.array(x, "<u4").tobytes() for x in self.processor.encode([w[1:] for w in whole], num_threads=1))))
        self._words.update({word: self._ids_of(word) for word in new if word[0] != " " or len(word) == 1})
        return [b"".join(map(self._words.__getitem__, words)) for words in held]

    def decode(self, ids: bytes) -> str:
        """The text of some ids, as ``encode`` takes it."""
        return b"".join(map(self._data.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def states(self, text: str, cut: int) -> list[State]:
        """The pieces that may lie across ``cut`` or end there."""
        if cut == 0:
            return [START]
        found = {(0, text[cut - 1])}
        for start in range(max(0, cut - self.longest), cut):
            found |= {(end - cut, text[start:end]) for end in range(cut, min(len(text), start + self.longest) + 1) if text[start:end] in self.ids}
        return sorted(found)

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Which state at ``start`` leads to which at ``stop``; ``text`` reaches a piece beyond both.

        No piece runs from a word into the space after it, so whole words pass
        on what reaches them: only text up to the first gap and from the last
        one is walked.
        """
        entries, exits = self.states(text, start), self.states(text, stop)
        at: dict[int, dict[str, int]] = {}
        for k, (over, piece) in enumerate(entries):
            here = at.setdefault(start + over, {})
            here[piece] = here.get(piece, 0) | 1 << k
        last_gap = text.rfind(" ", start + 1, stop)
        while last_gap > start and text[last_gap - 1] == " ":
            last_gap -= 1
        for position in range(start, stop):
            before = at.pop(position, None)
            if not before:
                continue
            if 0 < position < last_gap and text[position] == " " != text[position - 1]:
                at = {last_gap: {text[last_gap - 1]: reduce(or_, before.values())}}
                continue
            for end in range(position + 1, min(len(text), position + self.longest) + 1):
                piece = text[position:end]
                if piece in self.ids or end == position + 1:
                    from_ = 0
                    for last, entry in before.items():
                        if not last or self.follows(last, piece):
                            from_ |= entry
                    if from_:
                        here = at.setdefault(end, {})
                        here[piece] = here.get(piece, 0) | from_
        return np.array([[bool(at.get(stop + over, {}).get(piece, 0) >> k & 1) for over, piece in exits] for k in range(len(entries))])


_codecs: dict[int, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """This process's codec for ``model``."""
    if (key := hash(model)) not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def settle_cuts(matrices: list[np.ndarray], first: int = 0, last: int | None = None) -> list[int]:
    """The number of the state at each cut from state ``first`` to ``last``, both included.

    Products from the left say what can be reached, and going back from the end
    leaves one state at each cut.  Without ``last`` any state may be the end.
    """
    reached = [np.arange(len(matrices[0])) == first]
    for matrix in matrices:
        reached.append(reached[-1] @ matrix)
    state = int(np.flatnonzero(reached[-1])[0]) if last is None else last
    found = [state]
    for matrix, here in zip(reversed(matrices), reversed(reached[:-1])):
        state = int(np.flatnonzero(here & matrix[:, state])[0])
        found.append(state)
    return found[::-1]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "row", "chunk", "n_ids", "ids", "text"])


_MATRICES = pa.schema([("row", pa.int64()), ("block", pa.int32()), ("chunk", pa.int32()), ("height", pa.int32()), ("width", pa.int32()),
                       ("matrix", pa.binary())])


def _packed(matrix: np.ndarray) -> dict:
    return dict(height=matrix.shape[0], width=matrix.shape[1], matrix=np.packbits(matrix).tobytes())


def _matrix(row: dict) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(row["matrix"], np.uint8), count=row["height"] * row["width"])
    return bits.reshape(row["height"], row["width"]).astype(bool)


def _in_order(table: pa.Table) -> list[dict]:
    return sorted(table.to_pylist(), key=lambda x: x["chunk"] if "chunk" in x else x["block"])


def _encode_whole(docs: DataFrame, model: bytes) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [" " + t if t else "" for t in part["text"].to_pylist()]
                yield _rows([(d, None, 0, len(ids) // 4, ids, t) for d, t, ids in zip(part["doc_id"].to_pylist(), texts, pieces.encode(texts))])

    return docs.mapInArrow(encode, ENCODED)


def _encode_giant(docs: DataFrame, model: bytes, chunk_chars: int, block_chunks: int) -> DataFrame:
    around = codec(model).longest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                row, text = row + 1, " " + text.as_py()
                for chunk, start in enumerate(range(0, len(text), chunk_chars)):
                    first, stop = max(0, start - around), min(len(text), start + chunk_chars)
                    yield pa.RecordBatch.from_pylist([dict(
                        row=row, doc_id=doc_id, chunk=chunk, start=start - first, stop=stop - first, last=stop == len(text),
                        text=text[first:stop + around])], arrow)

    arrow = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("chunk", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
                       ("last", pa.bool_()), ("text", pa.string())])
    schema = "row long, doc_id long, chunk int, start int, stop int, last boolean, text string"
    chunks = checkpointed(docs.mapInArrow(cut, schema).repartition("row", "chunk"))

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                matrix = pieces.transfer(x["text"], x["start"], x["stop"])
                if x["last"]:  # the document's last piece ends with it
                    matrix = matrix & np.array([over == 0 for over, _ in pieces.states(x["text"], x["stop"])])
                rows.append(dict(row=x["row"], block=x["chunk"] // block_chunks, chunk=x["chunk"], **_packed(matrix)))
            yield pa.RecordBatch.from_pylist(rows, _MATRICES)

    def multiply(table: pa.Table) -> pa.Table:
        rows = _in_order(table)
        product = reduce(np.matmul, map(_matrix, rows))
        return pa.Table.from_pylist([dict(row=rows[0]["row"], block=rows[0]["block"], chunk=rows[0]["chunk"], **_packed(product))], _MATRICES)

    def settle_blocks(table: pa.Table) -> pa.Table:
        rows = _in_order(table)
        states = settle_cuts(list(map(_matrix, rows)))
        return pa.table({"row": pa.array([x["row"] for x in rows], pa.int64()), "block": pa.array([x["block"] for x in rows], pa.int32()),
                         "first": pa.array(states[:-1], pa.int32()), "last": pa.array(states[1:], pa.int32())})

    def settle_chunks(table: pa.Table) -> pa.Table:
        rows = _in_order(table)
        states = settle_cuts(list(map(_matrix, rows)), rows[0]["first"], rows[0]["last"])
        return pa.table({"row": pa.array([x["row"] for x in rows], pa.int64()), "chunk": pa.array([x["chunk"] for x in rows], pa.int32()),
                         "entry": pa.array(states[:-1], pa.int32()), "exit": pa.array(states[1:], pa.int32())})

    schema = "row long, block int, chunk int, height int, width int, matrix binary"
    matrices = checkpointed(chunks.select("row", "chunk", "start", "stop", "last", "text").mapInArrow(transfer, schema))
    borders = (matrices.groupBy("row", "block").applyInArrow(multiply, schema)
               .groupBy("row").applyInArrow(settle_blocks, "row long, block int, first int, last int"))
    states = (matrices.join(borders, ["row", "block"]).groupBy("row", "block")
              .applyInArrow(settle_chunks, "row long, chunk int, entry int, exit int"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                text, start, stop = x["text"], x["start"], x["stop"]
                begin = start + pieces.states(text, start)[x["entry"]][0]
                own = text[begin:stop + pieces.states(text, stop)[x["exit"]][0]]
                ids = pieces.encode([own])[0]
                rows.append((x["doc_id"], x["row"], x["chunk"], len(ids) // 4, ids, own))
            yield _rows(rows)

    return chunks.join(states, ["row", "chunk"]).mapInArrow(encode, ENCODED)


def _by_length(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` (doc_id, text) of up to ``chunk_chars`` characters, and the longer ones."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    return docs.where(~giant), docs.where(giant)


def encode_documents(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """ENCODED rows of ``docs`` (doc_id, text): the ids of each document in chunks, with the text they stand for.

    Documents of up to ``chunk_chars`` characters have one chunk and a null
    ``row``.  The chunks of longer ones, in order, give the same ids as the whole
    text would; ``row`` tells repeated rows apart.  Null and empty texts have no
    ids; repeated rows are encoded as often as they occur; no rows give no rows.
    """
    whole, giant = _by_length(docs, chunk_chars)
    return _encode_whole(whole, model).union(_encode_giant(giant, model, chunk_chars, block_chunks))


def check_decoding(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ENCODED rows: doc_id, row, chunk, n_ids, ids_crc32, and whether the text came back."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            ids = [x.as_py() for x in batch["ids"]]
            same = [pieces.decode(x) == text.as_py().replace("▁", " ") for x, text in zip(ids, batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "row", "chunk", "n_ids")), pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(same, pa.bool_())],
                ["doc_id", "row", "chunk", "n_ids", "ids_crc32", "round_trip"])

    return encoded.mapInArrow(decode, "doc_id long, row long, chunk int, n_ids long, ids_crc32 long, round_trip boolean")


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """The crc32 of joined data from each part's crc32 and length in bytes."""
    whole = 0
    for own, length in parts:
        zeros = bytes(length)
        whole = own ^ zlib.crc32(zeros, whole) ^ zlib.crc32(zeros)
    return whole


def encode_and_decode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """One row per document: doc_id, n_ids, ids_crc32 of all its ids, and whether its text came back."""

    def join(table: pa.Table) -> pa.Table:  # a few numbers for each chunk of one document
        rows = _in_order(table)
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "n_ids": pa.array([sum(x["n_ids"] for x in rows)], pa.int64()),
                         "ids_crc32": pa.array([joined_crc32([(x["ids_crc32"], 4 * x["n_ids"]) for x in rows])], pa.int64()),
                         "round_trip": pa.array([all(x["round_trip"] for x in rows)])})

    whole, giant = _by_length(docs, chunk_chars)
    columns = ["doc_id", "n_ids", "ids_crc32", "round_trip"]
    return (check_decoding(_encode_whole(whole, model), model).select(*columns)
            .union(check_decoding(_encode_giant(giant, model, chunk_chars, block_chunks), model)
                   .groupBy("row").applyInArrow(join, "doc_id long, n_ids long, ids_crc32 long, round_trip boolean")))


def encode_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode the whole corpus: one row per document."""
    return encode_and_decode(read_corpus(spark, sf_dir, "documents"), read_model())
