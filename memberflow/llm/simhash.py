"""Near copies by SimHash fingerprints, found with the binary Golay code.

A fingerprint is the bitwise majority of the hashes of a text's word windows. Two texts are
linked when their 64-bit fingerprints differ in at most four bits. Steps:

1. A fingerprint is cut into three segments. Every word of 23 bits lies within three bits of
   exactly one of the Golay code's 4,096 codewords, and two words that differ in up to two
   bits share a codeword within four bits. So the indices of these one or six codewords are
   keys that survive two errors. Four errors leave either a segment without any and another
   with two at most, or at most two in each segment. Both cases have a key of their own:
   a whole segment with a codeword of another, or a codeword of each.
2. Fingerprints that share a key are compared. Of more than ``FEW``, only the links of a tree
   are kept, and a fingerprint that has been reached isn't compared again. If more than
   ``CROWD`` share a key, they aren't compared with each other. Instead each of them names all values within two bits of it: two
   fingerprints within four bits have such a value in common, and whatever has one in common
   is within four bits. So the cost grows with the size of a group, not with its square.
3. Linked fingerprints are joined to components.

Defined results: a null, empty or blank text has the fingerprint zero and is linked like any
other; a text of fewer words than a window is one window; repeated rows get equal results; a
row without an id gets its component from the others; an empty table gives an empty result.
Long texts are hashed whole, in slices of bounded memory. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from memberflow.llm.components import components
from memberflow.llm.storage import stored

WINDOW = 4
HASH_SEED = 42
# Fingerprints that share a key keep all their links up to this number.
FEW = 16
# Fingerprints that share a key are compared up to this number. Comparing one with so many others
# takes microseconds, far less than sorting the 2,081 values near it.
CROWD = 4096
# Windows whose bits are counted at a time.
SLICE = 1 << 16

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code; a codeword's index is its upper 12 bits.
GENERATOR = 0b101011100011
# (lowest bit, number of bits) of each segment; at most 23 bits each.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str | None) -> int:
    """The majority of the hashes of all word windows of a text."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(WINDOW, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), SLICE):
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED)
                  for a, b in zip(starts[at:at + SLICE], stops[at:at + SLICE], strict=False)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator, as polynomials over two elements."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << bit - 11), words)
    return words


def _decoding_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each upper half; per remainder the upper halves of its one or six errors, and their number."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    weights, remainders = np.bitwise_count(errors), _remainders(errors)
    halves = np.zeros((2048, 6), dtype=np.int64)
    number = np.zeros(2048, dtype=np.int64)
    for remainder, weight, error in zip(remainders.tolist(), weights.tolist(), errors.tolist(), strict=True):
        if weight < 4 or number[remainder]:
            halves[remainder, number[remainder]] = error >> 11
            number[remainder] += 1
    return _remainders(np.arange(4096) << 11), halves, number


_UPPER, _HALVES, _NUMBER = _decoding_tables()


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (n, 6) of the codewords within four bits of each 23-bit word, and which of them count."""
    remainder = (words & 2047) ^ _UPPER[words >> 11]
    return (words >> 11)[:, None] ^ _HALVES[remainder], np.arange(6) < _NUMBER[remainder][:, None]


def index_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints, and the position of the fingerprint each belongs to.

    Fingerprints that differ in at most four bits have a key in common.
    """
    parts = [(prints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64) for low, bits in SEGMENTS]
    near = [near_codewords(part) for part in parts]
    keys, owners, tag = [], [], 0
    for whole, part in enumerate(parts):
        for other, (codewords, valid) in enumerate(near):
            if other != whole:
                tag += 1
                keys.append((part[:, None] << 12 | codewords | tag << 40)[valid])
                owners.append(np.nonzero(valid)[0])
    (a, in_a), (b, in_b), (c, in_c) = near
    valid = in_a[:, :, None, None] & in_b[:, None, :, None] & in_c[:, None, None, :]
    triple = a[:, :, None, None] << 24 | b[:, None, :, None] << 12 | c[:, None, None, :]
    return np.concatenate([*keys, triple[valid]]), np.concatenate([*owners, np.nonzero(valid)[0]])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal sorted keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def _index(prints: DataFrame) -> DataFrame:
    """(key, print, crowded) of all fingerprints.

    A batch that has more than ``CROWD`` fingerprints of a key already knows them to be
    crowded. It says so in a row each and sends only as many rows for the key as others
    need to notice, so no key gathers all members of a large group in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0).to_numpy()
            keys, owners = index_keys(values.view(np.uint64))
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            starts, sizes = _runs(keys)
            rank = np.arange(len(keys)) - np.repeat(starts, sizes)
            crowded = values[np.unique(owners[np.repeat(sizes > CROWD, sizes)])]
            kept = rank <= CROWD
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[kept], crowded])),
                pa.array(np.concatenate([values[owners[kept]], crowded])),
                pa.array(np.arange(kept.sum() + len(crowded)) >= kept.sum())], names=["key", "print", "crowded"])

    return prints.select("print").mapInArrow(run, "key long, print long, crowded boolean")


def _tree(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints within four bits of each other, one less than each component has members."""
    left, right = [], []
    rest = np.unique(prints)
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        value = np.int64(reached.pop())
        near = np.bitwise_count((rest ^ value).view(np.uint64)) <= 4
        if near.any():
            found, rest = rest[near], rest[~near]
            left.append(np.minimum(found, value))
            right.append(np.maximum(found, value))
            reached += found.tolist()
    return left, right


def _compare(index: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints of a key; (a, null) for each one of a crowded key."""

    def judged(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts, sizes = _runs(keys)
        large = np.repeat(sizes > CROWD, sizes)
        crowded = np.unique(prints[large])
        left, right = [], []
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
            if FEW < size <= CROWD:
                more = _tree(prints[start:start + size])
                left += more[0]
                right += more[1]
        few = np.repeat(sizes <= FEW, sizes)
        keys, prints = keys[few], prints[few]
        for step in range(1, FEW):
            same = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(same):
                break
            a, b = prints[same], prints[same + step]
            near = (np.bitwise_count((a ^ b).view(np.uint64)) <= 4) & (a != b)
            left.append(np.minimum(a, b)[near])
            right.append(np.maximum(a, b)[near])
        links = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0) if left else \
            np.zeros((0, 2), dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([links[:, 0], crowded])),
            pa.concat_arrays([pa.array(np.ascontiguousarray(links[:, 1])), pa.nulls(len(crowded), pa.int64())])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the run that is still open
        for batch in batches:
            known = batch.column("crowded").to_numpy(zero_copy_only=False)
            entry, value = batch.column("key").to_numpy(), batch.column("print").to_numpy()
            if known.any():
                yield pa.RecordBatch.from_arrays([pa.array(value[known]), pa.nulls(int(known.sum()), pa.int64())],
                                                 names=["a", "b"])
            keys, prints = np.append(keys, entry[~known]), np.append(prints, value[~known])
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield judged(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
            if len(keys) > 2 * CROWD:  # enough are left for the rest of the run to be seen as crowded
                yield judged(keys, prints)
                keys, prints = keys[:CROWD + 1], prints[:CROWD + 1]
        if len(keys):
            yield judged(keys, prints)

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


_FLIPS = np.array([0, *(1 << a for a in range(64)), *(1 << a | 1 << b for a, b in combinations(range(64), 2))],
                  dtype=np.uint64)


def _crowd_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints of a crowd that are within four bits of each other."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                values = batch.column(0).slice(at, 500).to_numpy()
                points = (values.view(np.uint64)[:, None] ^ _FLIPS).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(np.repeat(values, len(_FLIPS)))],
                                                 names=["point", "print"])

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            points = np.append(points, batch.column("point").to_numpy())
            prints = np.append(prints, batch.column("print").to_numpy())
            same = points[1:] == points[:-1]
            links = np.unique(np.stack([prints[:-1][same], prints[1:][same]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(links[:, n])) for n in (0, 1)], names=["a", "b"])
            points, prints = points[-1:], prints[-1:]

    # A value has at most 2,081 different fingerprints within two bits.
    return (prints.mapInArrow(near, "point long, print long").repartition("point")
            .sortWithinPartitions("point", "print").mapInArrow(chained, "a long, b long").distinct())


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all values of ``print`` within four bits of each other."""
    compared = stored(_compare(_index(prints.select("print").distinct())), "print-links")
    links = compared.filter("b is not null").distinct()
    crowded = compared.filter("b is null").select(F.col("a").alias("print")).distinct()
    return links if crowded.isEmpty() else links.union(_crowd_links(crowded))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("print", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    ``component_id`` is the smallest id that the document reaches by links, itself included.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    groups = components(near_prints(prints)).toDF("print", "component")
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("low")).join(groups, "print", "left")
    lowest = lowest.withColumn("component", F.coalesce("component", "print"))
    smallest = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    by_print = lowest.join(smallest, "component").select("print", "component_id")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
