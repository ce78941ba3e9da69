"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is exact. Entries become integers; a block of rows is cut into bit planes, one
for each dimension and binary digit, with 64 rows in a word. The number of ones that two planes
share, weighted by their digits, gives the sum of the products of two dimensions without
rounding. Spark adds the sums of all blocks, so the driver gets one number for each pair of
dimensions, however many rows there are. The sums are centred as integers and only then
decomposed into eigenvectors.

Defined results: rows whose vector is null, empty or holds null or non-finite entries are left
out; a component without variance (constant dimensions, or fewer rows than dimensions) has null
values; repeated rows count as often as they occur; a null id stays null; an empty table gives
an empty result; vectors of different lengths are an error. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.vectors import integer_blocks, usable, width_of

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32


def cross_products(block: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns of integers, as Python integers."""
    low = block.min(axis=0)
    shifted = (block - low).astype(np.uint64)
    digits = max(1, int(shifted.max()).bit_length())
    rows, width = block.shape
    planes = np.zeros((digits, width, -(-rows // 64) * 8), dtype=np.uint8)
    for digit in range(digits):
        bits = (shifted >> np.uint64(digit) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(bits, axis=0)
        planes[digit, :, :len(packed)] = packed.T
    words = planes.view(np.uint64)
    totals = np.zeros((width, width), dtype=object)
    for a in range(digits):
        shared = np.zeros((width, width), dtype=object)
        for b in range(digits):
            ones = np.stack([np.bitwise_count(plane & words[b]).sum(axis=1, dtype=np.int64) for plane in words[a]])
            shared += ones.astype(object) << b
        totals += shared << a
    low, sums = low.astype(object), shifted.astype(object).sum(axis=0)
    # (u + l)(v + m) = uv + um + lv + lm
    return totals + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)


@dataclass
class Whitening:
    """What a table's whitening needs: row count, sums by dimension, and the components by falling variance."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def width(self) -> int:
        return len(self.sums)

    @property
    def scales(self) -> np.ndarray:
        """Factors that give each component unit variance; NaN without variance."""
        least = self.variances.max(initial=0) * self.width * np.finfo(float).eps
        return np.array([v ** -0.5 if v > least else np.nan for v in self.variances.tolist()])

    def centred(self, block: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Integers near the mean, and what to take from ``rows`` times them to centre them exactly."""
        base = [round(s / self.rows) for s in self.sums]
        return block - np.array(base, dtype=np.int64), [s - self.rows * b for s, b in zip(self.sums, base, strict=True)]

    def apply(self, block: np.ndarray) -> np.ndarray:
        """The whitened components of integer vectors."""
        near, rest = self.centred(block)
        return (near - np.array([r / self.rows for r in rest])) @ self.directions * self.scales

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Sums over dimensions of (rows * x - sum)^2; None beyond 64 bits."""
        near, rest = self.centred(block)
        largest = self.rows * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if largest ** 2 * self.width < 1 << 63 else object
        found = ((near.astype(kind) * self.rows - np.array(rest, dtype=kind)) ** 2).sum(axis=1).tolist()
        return [x if x < 1 << 63 else None for x in found]


def fit(vectors: DataFrame, vector: str, top: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable ``vectors`` by their ``top`` components; None for an empty table."""
    width = width_of(vectors, vector)
    if not width:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = 0
        for _, block in integer_blocks(batches, vector, SCALE, width):
            # A last column of ones adds the row count and the plain sums to the products.
            totals = totals + cross_products(np.column_stack([block + OFFSET, np.ones(len(block), dtype=np.int64)]))
        if isinstance(totals, np.ndarray):
            a, b = np.triu_indices(width + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                pa.array([Decimal(int(x)) for x in totals[a, b]], pa.decimal128(38, 0))], names=["a", "b", "total"])

    sums = np.zeros((width + 1, width + 1), dtype=object)
    for a, b, total in (vectors.select(vector).mapInArrow(run, "a int, b int, total decimal(38,0)")
                        .groupBy("a", "b").agg(F.sum("total")).toLocalIterator()):
        sums[a, b] = sums[b, a] = int(total)
    n, plain = sums[width, width], sums[width, :width]
    scatter = n * sums[:width, :width] - np.outer(plain, plain)
    covariance = np.array([[x / n ** 2 for x in row] for row in scatter.tolist()])
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:top]
    return Whitening(n, plain.tolist(), directions[:, order], np.maximum(variances[order], 0), float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, key: str, vector: str) -> DataFrame:
    """``key``, the whitened vector (array of doubles) and its deviation, for each row."""
    schema = T.StructType([vectors.schema[key], T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in integer_blocks(batches, vector, SCALE, model.width):
            found = model.apply(block + OFFSET)
            values = pa.array(found.ravel(), mask=np.isnan(found.ravel()))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column(key), pa.ListArray.from_arrays(ends, values),
                                              pa.array(model.deviations(block + OFFSET), pa.int64())], names=schema.names)

    return vectors.select(key, vector).mapInArrow(run, schema)


def identity_error(vectors: DataFrame, model: Whitening, vector: str) -> float:
    """The largest entry by which the covariance of all whitened vectors misses the identity.

    Components without variance don't count.
    """
    varied = ~np.isnan(model.scales)
    size = int(varied.sum())
    if not size:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, block in integer_blocks(batches, vector, SCALE, model.width):
            found = model.apply(block + OFFSET)[:, varied]
            total += found.T @ found
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), pa.int32()), pa.array(b.ravel(), pa.int32()),
                                          pa.array(total.ravel())], names=["a", "b", "total"])

    mean = F.sum("total") / model.rows
    return (vectors.select(vector).mapInArrow(run, "a int, b int, total double").groupBy("a", "b")
            .agg(F.abs(mean - (F.col("a") == F.col("b")).cast("double")).alias("error")).agg(F.max("error")).first()[0])


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """Each usable embedding's components, a row for each, with measures of the whole fit."""
    vectors = usable(embeddings.select("vec_id", "embedding"), "embedding")
    model = fit(vectors, "embedding")
    if model is None:
        return embeddings.sparkSession.createDataFrame([], T.StructType([embeddings.schema["vec_id"], *T.StructType.fromDDL(
            "component int, n long, deviation long, whitened double, explained double, identity_error double")]))
    shares = F.array(*[F.lit(float(v / model.total) if model.total else 0.0) for v in model.variances])
    return (whiten(vectors, model, "vec_id", "embedding")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(identity_error(vectors, model, "embedding")).alias("identity_error")))
