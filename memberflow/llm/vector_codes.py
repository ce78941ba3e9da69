"""Compression of embeddings to one byte for each part, by codebooks fitted with k-means.

Vectors are cut into equal parts, and each part position has a codebook. Rounds assign every
part to the nearest entry of its codebook and move each entry to the mean of its parts. Most
parts keep their entry from round to round, and bounds prove it without comparing them:

* Each part keeps the entries that were nearest to it when it was last searched, ordered, with
  a lower bound of its distance to each, and one outer bound for all other entries.
* When entries move, the bounds shrink by the distance moved. An entry whose bound stays above
  the distance to the present one can't be nearer.
* If only listed entries are in doubt, those up to the last doubtful one are compared; if the
  outer bound is, all entries are. Comparisons use exact integers; ties go to the lower index.
* The lists are shortened to what the last round needed.

The table with the bounds is written once a round, so a lost executor costs a re-read, and the
one before is removed. The driver holds the codebooks only.

Defined results: rows whose vector is null, empty or holds null or non-finite entries are left
out; tables of fewer rows than entries get a smaller codebook; repeated rows count as often as
they occur, also among the first entries; a null id gets a code but starts no entry, unless
there is no other; an empty table gives an empty result. Vectors of different lengths, lengths
that can't be cut into equal parts, and entries too large for exact distances are errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.storage import new_folder, remove_folder, stored
from memberflow.llm.vectors import integer_blocks, usable, width_of

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Listed entries of a part at first.
LISTED = 16
# Copies of each label's total, so that rows of one label are joined in several tasks.
SALTS = 32


@dataclass
class Nearest:
    """Per part of a block of vectors: listed entries (nearest first), their lower bounds, the
    outer bound, the exact squared distance to the first, and how many entries were compared."""

    entries: np.ndarray
    lower: np.ndarray
    outer: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (n, w) to entries (k, w) or to a choice for each (n, k, w)."""
    return ((parts[:, None, :] - entries) ** 2).sum(axis=2)


def _all_distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances to all entries; as floats only where these hold the integers exactly."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    if (2 * largest) ** 2 * parts.shape[1] >= 1 << 53:
        return np.concatenate([squared_distances(parts[at:at + 256], book) for at in range(0, len(parts), 256)])
    x, c = parts.astype(np.float64), book.astype(np.float64)
    return ((x ** 2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c ** 2).sum(axis=1)).astype(np.int64)


def search(parts: np.ndarray, book: np.ndarray, listed: int) -> Nearest:
    """Compare all parts with all entries."""
    listed = min(listed, len(book))
    ranked = _all_distances(parts, book) * len(book) + np.arange(len(book))
    if listed + 1 < len(book):
        ranked = np.partition(ranked, listed, axis=1)[:, :listed + 1]
    ranked.sort(axis=1)
    distance, entries = np.divmod(ranked, len(book))
    bounds = np.sqrt(distance)
    outer = bounds[:, listed] if len(book) > listed else np.full(len(parts), np.inf)
    return Nearest(entries[:, :listed], bounds[:, :listed], outer, distance[:, 0], np.full(len(parts), len(book)))


def update(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Nearest, listed: int) -> Nearest:
    """Nearest entries after each entry moved by at most ``moved``, comparing doubtful ones only."""
    entries, lower = old.entries[:, :listed].copy(), old.lower[:, :listed] - moved[old.entries[:, :listed]]
    outer = np.minimum(old.outer, old.lower[:, listed:].min(axis=1, initial=np.inf)) - moved.max()
    distance = ((parts - book[entries[:, 0]]) ** 2).sum(axis=1)
    lower[:, 0] = np.sqrt(distance)
    limit = np.sqrt(distance) * (1 + 1e-9) + 1e-6
    doubtful = lower <= limit[:, None]
    doubtful[:, 0] = False
    upto = np.where(doubtful.any(axis=1), doubtful.shape[1] - doubtful[:, ::-1].argmax(axis=1), 1)
    compared = upto.copy()
    everything = outer <= limit
    for n in np.unique(upto[~everything & (upto > 1)]).tolist():
        rows = np.flatnonzero(~everything & (upto == n))
        ranked = squared_distances(parts[rows], book[entries[rows, :n]]) * len(book) + entries[rows, :n]
        ranked.sort(axis=1)
        found, entries[rows, :n] = np.divmod(ranked, len(book))
        lower[rows, :n], distance[rows] = np.sqrt(found), found[:, 0]
    rows = np.flatnonzero(everything)
    if len(rows):
        new = search(parts[rows], book, listed)
        entries[rows], lower[rows], outer[rows], distance[rows], compared[rows] = (
            new.entries, new.lower, new.outer, new.distance, new.compared)
    return Nearest(entries, lower, outer, distance, compared)


# Columns of the table that each round writes: the integers of a vector, and the fields of Nearest.
_KINDS = {"values": np.int64, "entries": np.int16, "lower": np.float32, "outer": np.float32, "distance": np.int64,
          "compared": np.int16}
_TYPES = {np.int64: T.LongType(), np.int16: T.ShortType(), np.float32: T.FloatType()}
_STATE = [T.StructField(name, T.ArrayType(_TYPES[kind])) for name, kind in _KINDS.items()]


def _rows(batch: pa.RecordBatch, column: str, *shape: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, *shape)


def _record(kept: list[pa.Array], names: list[str], values: np.ndarray, found: list[Nearest]) -> pa.RecordBatch:
    """A batch of the state table: ``found`` has the entries of each part position."""
    arrays = []
    for name, kind in _KINDS.items():
        column = values if name == "values" else np.stack([getattr(f, name) for f in found], axis=1)
        flat = column.reshape(len(values), -1).astype(kind)
        if kind is np.float32:  # rounded down, so that a bound stays one
            flat = np.nextafter(flat, np.float32(-np.inf))
        ends = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        arrays.append(pa.ListArray.from_arrays(ends, pa.array(flat.ravel())))
    return pa.RecordBatch.from_arrays([*kept, *arrays], names=names)


def _first_books(vectors: DataFrame, key: str, vector: str, width: int) -> np.ndarray:
    """The codebooks (parts, entries, width of a part) of the vectors with the smallest ids."""
    rows = vectors.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(ENTRIES).toArrow()
    ids, blocks = rows.column(key), [b for _, b in integer_blocks(rows.to_batches(), vector, SCALE, width)]
    known = ids.is_valid().to_numpy()
    values = np.concatenate(blocks)[known if known.any() else slice(None)]
    return values.reshape(len(values), PARTS, -1).transpose(1, 0, 2)


def _check_range(values: np.ndarray) -> None:
    # Distances times the number of entries must fit into 64 bits.
    if (2 * int(np.abs(values).max(initial=0))) ** 2 * (values.shape[1] // PARTS) * ENTRIES >= 1 << 63:
        raise ValueError("an entry is too large for exact distances")


def _assign_first(vectors: DataFrame, keep: list[str], vector: str, books: np.ndarray) -> DataFrame:
    schema = T.StructType([*(vectors.schema[c] for c in keep), *_STATE])
    width = books.shape[0] * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in integer_blocks(batches, vector, SCALE, width):
            _check_range(values)
            parts = values.reshape(len(values), PARTS, -1)
            found = [search(parts[:, p], books[p], LISTED) for p in range(PARTS)]
            yield _record([rows.column(c) for c in keep], schema.names, values, found)

    return vectors.select(*keep, vector).mapInArrow(run, schema)


def _assign_again(state: DataFrame, keep: list[str], books: np.ndarray, moved: np.ndarray, before: int, listed: int) -> DataFrame:
    names = state.schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _rows(batch, "values", PARTS, -1)
            entries, lower = (_rows(batch, c, PARTS, before) for c in ("entries", "lower"))
            outer, distance, compared = (_rows(batch, c, PARTS) for c in ("outer", "distance", "compared"))
            found = [update(parts[:, p], books[p], moved[p], Nearest(
                entries[:, p].astype(np.int64), lower[:, p].astype(np.float64), outer[:, p].astype(np.float64),
                distance[:, p], compared[:, p]), listed) for p in range(PARTS)]
            yield _record([batch.column(c) for c in keep], names, parts.reshape(len(parts), -1), found)

    return state.mapInArrow(run, state.schema)


def _moved_books(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, float]:
    """The codebooks after each entry moves to the mean of its parts, and how many comparisons a part took."""
    shape, size = books.shape, books.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two columns count the parts and their comparisons.
        totals = np.zeros((PARTS * size, shape[2] + 2), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            slot = batch.column("nearest").flatten().to_numpy().reshape(-1, PARTS) + np.arange(PARTS) * size
            parts = _rows(batch, "values", PARTS, -1)
            compared = _rows(batch, "compared", PARTS, 1)
            rows = np.concatenate([parts, np.ones_like(compared), compared], axis=2).reshape(-1, shape[2] + 2)
            np.add.at(totals, slot.ravel(), rows)
        used = np.flatnonzero(totals[:, -2])
        for column in range(totals.shape[1]):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), column)),
                                              pa.array(totals[used, column])], names=["slot", "at", "total"])

    nearest = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)),
                          lambda p: F.element_at("entries", p * (F.size("entries") / PARTS).cast("int") + 1))
    sums = (state.select("values", nearest.alias("nearest"), "compared").mapInArrow(run, "slot long, at long, total long")
            .groupBy("slot", "at").agg(F.sum("total").alias("total")).toArrow())
    totals = np.zeros((PARTS * size, shape[2] + 2), dtype=np.int64)
    totals[sums["slot"].to_numpy(), sums["at"].to_numpy()] = sums["total"].to_numpy()
    counts = totals[:, -2:-1]
    moved = np.where(counts > 0, totals[:, :-2] // np.maximum(counts, 1), books.reshape(PARTS * size, -1))
    return moved.reshape(shape), totals[:, -1].sum() / max(1, counts.sum())


def compress(vectors: DataFrame, keep: list[str], key: str, vector: str) -> tuple[DataFrame, np.ndarray | None]:
    """The columns ``keep`` with the code (array of entry indices) and squared error of each vector, and the codebooks."""
    width = width_of(vectors, vector)
    if not width:
        return vectors.select(*keep, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), None
    if width % PARTS:
        raise ValueError(f"vectors of {width} entries can't be cut into {PARTS} equal parts")
    books = _first_books(vectors, key, vector, width)
    spark, listed = vectors.sparkSession, min(LISTED, books.shape[1])
    path = new_folder(spark, "vector-bounds")
    state = stored(_assign_first(vectors, keep, vector, books), "vector-bounds", path)
    for turn in range(ROUNDS):
        new, compared = _moved_books(state, books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + 1e-9)
        shorter = listed if turn == 0 else min(listed, max(2, round(2 * compared)))
        last, path = path, new_folder(spark, "vector-bounds")
        state = stored(_assign_again(state, keep, new, moved, listed, shorter), "vector-bounds", path)
        remove_folder(spark, last)
        books, listed = new, shorter
    code = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.element_at("entries", p * listed + 1).cast("int"))
    return state.select(*keep, code.alias("code"), F.aggregate("distance", F.lit(0).cast("long"), lambda a, x: a + x).alias("error")), books


def compressed_embeddings(embeddings: DataFrame) -> DataFrame:
    """Code and error of each usable embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = usable(embeddings.select("vec_id", "label", "embedding"), "embedding")
    coded, books = compress(vectors, ["vec_id", "label"], "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()
    totals = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnRenamed("label", "same"))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")
    hexed = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (coded.withColumn("mine", salt).join(totals, F.col("label").eqNullSafe(F.col("same")) & (F.col("mine") == F.col("salt")))
            .select("vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
