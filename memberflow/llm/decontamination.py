"""Finding benchmark passages in training texts, also when words were replaced.

Every window of ``SPAN`` words is hashed under a few fixed masks (spaced seeds). A mask
reads some positions and ignores the others, so a replaced word at an ignored position
doesn't change the hash. Windows of texts and of benchmark items that share a hash under
a mask are hits. Around each hit the text and the item are compared word by word, and the
hit counts if a long enough stretch agrees in most positions.

The benchmark's hashes first go into a bitmap of fixed size, which the tasks that read
the texts hold in memory. Only windows that pass it are shuffled to the exact join, and
the words around them travel once per distinct region, not once per hit.

Defined results: null or empty texts and items have no words and match nothing, and so
does an item of fewer than ``SPAN`` words; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.bitmaps import bitmap_of, in_bitmap
from memberflow.llm.storage import stored
from memberflow.llm.words import WordBlock, mix, word_blocks

SPAN = 12
# Positions that each mask reads, of the SPAN positions of a window. However a fifth of the
# words of a stretch of 13 to 25 are replaced, some mask reads none of them in some window.
# Longer stretches hold such a one that agrees as well.
MASKS = (
    (0, 1, 2, 5, 7, 10, 11),
    (0, 3, 4, 7, 8, 9, 11),
    (0, 2, 3, 4, 5, 6, 10),
    (1, 5, 6, 7, 8, 9, 11),
    (0, 1, 2, 4, 6, 7, 11),
    (0, 2, 3, 6, 9, 10, 11),
    (1, 3, 4, 7, 9, 10, 11),
    (0, 1, 2, 7, 8, 9, 10),
    (4, 6, 7, 8, 9, 10, 11),
)
# Words compared on either side of a hit.
REACH = 64
_PLACES = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)
_REGION = T.StructType([
    T.StructField("region", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("words", T.ArrayType(T.LongType(), False)),
    T.StructField("seeds", T.ArrayType(T.LongType(), False)),
    T.StructField("offsets", T.ArrayType(T.LongType(), False))])


def _seeds(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie within one text, a row per mask, and their positions."""
    words, counts = block.hashes, np.diff(block.offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - SPAN + 1)
    at = np.flatnonzero(owner[:n] == owner[SPAN - 1:])
    out = np.empty((len(MASKS), len(at)), dtype=np.uint64)
    for m, mask in enumerate(MASKS):
        total = np.full(n, m + 1, dtype=np.uint64)
        for k in mask:
            total += words[k:k + n] * _PLACES[k]
        out[m] = mix(total[at])
    return out, at


def _regions(texts, bitmap: np.ndarray | None) -> Iterator[tuple]:
    """(text, region, start, words, seeds, offsets) of the stretches that hold hits."""
    for block in word_blocks(texts):
        seeds, at = _seeds(block)
        hit = np.ones(seeds.shape, dtype=bool) if bitmap is None else in_bitmap(bitmap, seeds)
        columns = np.flatnonzero(hit.any(axis=0))
        if len(columns) == 0:
            continue
        places = at[columns]
        owner = np.searchsorted(block.offsets, places, side="right") - 1
        apart = (np.diff(places) > 2 * REACH) | (np.diff(owner) > 0)
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(places)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            text = owner[a]
            start = max(block.offsets[text], places[a] - REACH)
            words = block.hashes[start:min(block.offsets[text + 1], places[b - 1] + SPAN + REACH)]
            mask, column = np.nonzero(hit[:, columns[a:b]])
            found = seeds[:, columns[a:b]][mask, column]
            key = mix((words * (np.arange(len(words), dtype=np.uint64) * np.uint64(2) + np.uint64(1))).sum(keepdims=True))
            yield (block.first + text, int(key.view(np.int64)[0]), int(start - block.offsets[text]),
                   words.view(np.int64), found.view(np.int64), places[a:b][column] - start)


def regions(df: DataFrame, key: str, bitmap=None) -> DataFrame:
    """The stretches of each text that hold windows of the broadcast ``bitmap`` (None: all).

    Columns: ``key``, region (a hash of its words), start, words, and the hits' seeds and
    offsets in the region.
    """
    schema = T.StructType([df.schema[key], *_REGION.fields])
    longs = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_regions(batch.column("text"), None if bitmap is None else bitmap.value))
            for a in range(0, len(found), 1000):
                text, region, start, words, seeds, offsets = zip(*found[a:a + 1000], strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).take(pa.array(text, pa.int64())), pa.array(region, pa.int64()),
                    pa.array(start, pa.int64()), pa.array(words, longs), pa.array(seeds, longs),
                    pa.array(offsets, longs)], names=schema.names)

    return df.select(key, "text").mapInArrow(run, schema)


def best_stretch(same: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest stretch that agrees in at least ``share`` of its positions."""
    balance = np.concatenate([[0.0], np.cumsum(same - share)])
    lowest = np.minimum.accumulate(balance)
    starts = np.searchsorted(-lowest, -balance - 1e-9)
    end = int(np.argmax(np.arange(len(balance)) - starts))
    return int(starts[end]), end


def _compare(batches: Iterator[pa.RecordBatch], least: int, share: float,
             names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for mine, theirs, shift in zip(*(batch.column(c) for c in ("words", "item_words", "shift")), strict=True):
            a, b, shift = mine.values.to_numpy(), theirs.values.to_numpy(), shift.as_py()
            first = max(0, shift)
            n = min(len(a) - first, len(b) - (first - shift))
            same = a[first:first + n] == b[first - shift:first - shift + n]
            start, end = best_stretch(same, share)
            rows.append((first + start, int(same[start:end].sum()) if end - start >= least else 0))
        at, matched = zip(*rows, strict=True) if rows else ((), ())
        out = pa.RecordBatch.from_arrays([batch.column("region"), batch.column("item_id"),
                                          pa.array(at, pa.int64()), pa.array(matched, pa.int64())], names=names)
        yield out.filter(pc.greater(out.column("matched"), 0))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 13, share: float = 0.8) -> DataFrame:
    """Each document and benchmark item that overlap: doc_id, item_id, position, matched.

    They overlap if a stretch of at least ``least`` words around a hit agrees in at least
    ``share`` of its positions; ``position`` is the stretch's first word in the document
    and ``matched`` counts its agreeing words.
    """
    hits = F.explode(F.arrays_zip("seeds", "offsets")).alias("hit")
    items = stored(regions(benchmark.filter("text is not null"), "item_id"), "benchmark-windows")
    item_seeds = items.select("item_id", hits).select(
        "item_id", F.col("hit.seeds").alias("seed"), F.col("hit.offsets").alias("item_offset"))
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(item_seeds, "seed"))
    found = stored(regions(docs, "doc_id", bitmap), "benchmark-hits")
    pairs = (found.select("region", hits)
             .select("region", F.col("hit.seeds").alias("seed"), F.col("hit.offsets").alias("offset"))
             .distinct().join(item_seeds, "seed")
             .select("region", "item_id", (F.col("offset") - F.col("item_offset")).alias("shift")).distinct())
    texts = found.groupBy("region").agg(F.first("words").alias("words"))
    compared = pairs.join(texts, "region").join(
        items.select("item_id", F.col("words").alias("item_words")), "item_id")
    schema = T.StructType([T.StructField("region", T.LongType()), items.schema["item_id"],
                           T.StructField("at", T.LongType()), T.StructField("matched", T.LongType())])
    names = schema.names
    good = compared.mapInArrow(lambda batches: _compare(batches, least, share, names), schema)
    good = good.groupBy("region", "item_id").agg(F.max_by("at", F.struct("matched", -F.col("at"))).alias("at"),
                                                 F.max("matched").alias("matched"))
    return (found.select("doc_id", "region", "start").join(good, "region")
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.col("start") + F.col("at"), F.struct("matched", -F.col("start") - F.col("at"))).alias("position"),
                 F.max("matched").alias("matched")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The overlaps of all documents with all benchmark items."""
    return contaminated(docs, benchmark)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Each row is judged by its own text, so null and repeated ids do no harm.
    """
    found = contaminated(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    flagged = found.select(F.col("doc_id").alias("_digest")).distinct()
    return docs.join(flagged, F.xxhash64(docs.text) == flagged._digest, "left_anti")
