"""Whitening embeddings with an exact covariance, counted from bit planes.

Components are read as whole numbers of 1/64.  Less its dimension's smallest
value, each becomes a short binary number, and the bits of one place in one
dimension over many vectors form a bit plane.  How often two planes both hold a 1
is a count of bits in words, and these counts, each with its place value, add up
to exact sums of products, which are centred as whole numbers before their
eigenvectors are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import read_corpus

SCALE = 64
COMPONENTS = 16
#: Whole numbers from this size on are not told from infinite ones.
LARGEST = 2.0 ** 62
#: Vectors whose planes are counted at once: few enough for the planes to stay in the processor's cache.
BLOCK = 16_384
#: Sums are passed on in digits of so many bits, which add up without overflow.
DIGIT_BITS = 40


def whole_numbers(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length of vector: the rows that take part and floor(scale * component) of each."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        with np.errstate(invalid="ignore", over="ignore"):
            values = np.floor(scale * values.reshape(-1, length))
            kept = (np.abs(values) < LARGEST).all(axis=1)
        yield rows[kept], values[kept].astype(np.int64)


def plane_overlaps(numbers: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """For each pair of bit planes, in how many rows of ``numbers`` both hold a 1.

    ``widths`` tells how many planes each column has; numbers are not negative.
    """
    owner = np.repeat(np.arange(len(widths)), widths)
    place = _places(widths).astype(numbers.dtype)
    both = np.zeros((len(owner), len(owner)), np.int64)
    for start in range(0, len(numbers), BLOCK):
        block = numbers[start:start + BLOCK]
        bits = np.zeros((len(owner), -(-len(block) // 64) * 64), np.uint8)
        bits[:, :len(block)] = (block.T[owner] >> place[:, None]) & 1
        planes = np.packbits(bits, axis=1).view(np.uint64)
        for k, plane in enumerate(planes):
            both[k, k:] += np.bitwise_count(plane & planes[k:]).sum(axis=1, dtype=np.int64)
    return both + np.triu(both, 1).T


def _places(widths: np.ndarray) -> np.ndarray:
    """The bit that each plane holds, plane after plane."""
    return np.concatenate([np.arange(w) for w in widths])


def cross_products(both: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python ints, from the overlaps of their planes."""
    value = np.array([1 << int(p) for p in _places(widths)], object)
    weighted = both * value[:, None] * value[None, :]
    owner = np.repeat(np.arange(len(widths)), widths)
    products = np.zeros((len(widths), len(widths)), object)
    np.add.at(products, (owner[:, None], owner[None, :]), weighted)
    return products


@dataclass(frozen=True)
class Whitening:
    """What turns the vectors of one length into uncorrelated components of variance 1."""

    count: int
    lows: np.ndarray
    #: Per dimension the sum of all fitted numbers less the dimension's lowest.
    sums: list[int]
    #: One column per component; a component without variance has only NaN.
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        """count * number - sum for each number: exact, as Python ints where 64 bits may not do."""
        shifted = numbers - self.lows
        room = self.count * int(shifted.max(initial=1)) + max(self.sums)
        kind = np.int64 if len(self.sums) * room ** 2 < 1 << 63 else object
        return shifted.astype(kind) * self.count - np.array(self.sums, kind)


def _fit(count: int, lows: np.ndarray, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    """Eigenvectors of the covariance, from sums over ``count`` vectors."""
    size = len(lows)
    centred = [[count * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    covariance = np.array([[value / count ** 2 for value in row] for row in centred])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > size * np.finfo(float).eps * max(values[0], 0)
    weights = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), np.nan)
    own = weights[:, varied]
    error = float(np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max()) if varied.any() else None
    total = sum(centred[i][i] for i in range(size)) / count ** 2
    explained = np.maximum(values, 0) / total if total else np.zeros(len(values))
    return Whitening(count, lows, sums, weights, explained, error)


def fit_whitening(table: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of the distinct vectors in ``table`` (embedding), per length of vector.

    Only sums over all vectors reach the driver, one per pair of dimensions.
    """

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in whole_numbers(batch["embedding"], scale):
                if len(rows):
                    size = numbers.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, size, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                         pa.array(numbers.min(axis=0)), pa.array(numbers.max(axis=0))], ["size", "dimension", "low", "high"])

    vectors = table.select("embedding")
    found = (vectors.mapInArrow(bounds, "size int, dimension int, low long, high long")
             .groupBy("size", "dimension").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
    lows, widths = defaultdict(dict), defaultdict(dict)
    for row in found:
        lows[row.size][row.dimension], widths[row.size][row.dimension] = row.low, (row.high - row.low).bit_length()
    in_order = lambda by_place: np.array([by_place[k] for k in range(len(by_place))], np.int64)
    lows, widths = ({size: in_order(own) for size, own in each.items()} for each in (lows, widths))
    # The shortest whole number of bytes that holds every number of a vector.
    kinds = {size: next(f"<u{b}" for b in (1, 2, 4, 8) if own.max() <= 8 * b) for size, own in widths.items()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in whole_numbers(batch["embedding"], scale):
                if len(rows):
                    size = numbers.shape[1]
                    packed = np.ascontiguousarray((numbers - lows[size]).astype(kinds[size]))
                    width = pa.binary(size * packed.itemsize)
                    packed = pa.FixedSizeBinaryArray.from_buffers(width, len(rows), [None, pa.py_buffer(packed)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), size, np.int32)), packed.cast(pa.binary())], ["size", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                packed = batch["packed"].filter(pa.array(sizes == size))
                numbers = np.frombuffer(b"".join(packed.to_pylist()), kinds[size]).reshape(-1, size)
                # A column of ones gives the number of vectors and the sum of each dimension.
                numbers = np.column_stack([numbers, np.ones(len(numbers), numbers.dtype)])
                both[size] = both.get(size, 0) + plane_overlaps(numbers, np.append(widths[size], 1))
        rows = [(size, place, digit, part) for size, own in both.items()
                for place, value in enumerate(cross_products(own, np.append(widths[size], 1)).ravel().tolist())
                for digit in range(-(-value.bit_length() // DIGIT_BITS)) if (part := value >> digit * DIGIT_BITS & (1 << DIGIT_BITS) - 1)]
        yield pa.RecordBatch.from_pylist([dict(zip(("size", "place", "digit", "part"), row)) for row in rows],
                                         pa.schema([("size", pa.int32()), ("place", pa.int32()), ("digit", pa.int32()), ("part", pa.int64())]))

    parts = (vectors.mapInArrow(pack, "size int, packed binary").distinct()
             .mapInArrow(count, "size int, place int, digit int, part long")
             .groupBy("size", "place", "digit").agg(F.sum("part").alias("part")).collect())
    totals = {size: [0] * (size + 1) ** 2 for size in lows}
    for row in parts:
        totals[row.size][row.place] += row.part << row.digit * DIGIT_BITS
    fitted = {}
    for size, own in totals.items():
        products = [own[k * (size + 1):(k + 1) * (size + 1)] for k in range(size + 1)]
        fitted[size] = _fit(products[size][size], lows[size], products[size][:size], products, components)
    return fitted


def whiten(table: DataFrame, fitted: dict[int, Whitening], scale: int = SCALE) -> DataFrame:
    """vec_id, size, deviation and whitened of the rows of ``table`` (vec_id, embedding).

    ``whitened`` lists the vector's leading components, each of mean 0 and variance
    1 over the fitted vectors; one without variance is null.  ``deviation`` is the
    squared distance from the mean, times count squared: exact, null beyond
    38 digits.  Vectors that are null, empty, or hold null, non-finite or huge
    components are left out.  Repeated rows stay, and each length of vector has
    its own whitening.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in whole_numbers(batch["embedding"], scale):
                if not len(rows):
                    continue
                own = fitted[numbers.shape[1]]
                centred = own.centred(numbers)
                deviation = (centred * centred).sum(axis=1)
                if deviation.dtype == object:
                    deviation = [str(d) if d < 10 ** 38 else None for d in deviation]
                white = (centred / own.count).astype(np.float64) @ own.weights
                flat = pa.array(white.ravel(), from_pandas=True)
                starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), pa.array(np.full(len(rows), numbers.shape[1], np.int32)),
                     pa.array(deviation).cast(pa.decimal128(38, 0)), pa.ListArray.from_arrays(starts, flat)],
                    ["vec_id", "size", "deviation", "whitened"])

    return (table.select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(project, "vec_id long, size int, deviation decimal(38,0), whitened array<double>"))


def whiten_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each; a deviation too large for a long is null."""
    table = read_corpus(spark, sf_dir, "embeddings")
    fitted = fit_whitening(table)
    facts = spark.createDataFrame(
        [(size, k + 1, own.count, float(share), own.identity_error) for size, own in fitted.items() for k, share in enumerate(own.explained)],
        "size int, component int, n long, explained double, identity_error double")
    rows = whiten(table, fitted).select("vec_id", "size", F.col("deviation").try_cast("long").alias("deviation"),
                                        F.posexplode("whitened").alias("place", "whitened"))
    # One row per length of vector and component.
    return (rows.withColumn("component", F.col("place") + 1).join(F.broadcast(facts), ["size", "component"])
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))
