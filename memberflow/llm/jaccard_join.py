"""Groups of texts whose sets of word shingles overlap by at least four fifths.

Two sets of sizes a and b with a Jaccard similarity of 0.8 or more differ in at most
``(a + b) / 9`` shingles. So the universe of shingle hashes is cut into more segments than
that, and similar sets must agree entirely in several segments. Sets are put into bands by
size, and each band has its own number of segments. Steps:

1. Texts with equal sets become one set. Each set is indexed by the hash of its part in
   every segment, for its own band and, near the upper edge, for the next.
2. A set that agrees with others in fewer segments than a similar set would is dropped.
   The number of segments is the cheapest for which few sets have too many empty segments
   for this test. Those few are also indexed by larger segments and by what is left of a
   segment without one shingle, which finds similar sets that differ by one there.
3. Candidates are compared exactly, shingle by shingle. First each set is compared with
   one other of a segment, over several rounds. What is linked by then needs no further
   comparison, so a large group of near copies costs a few comparisons per text. When a
   round finds few links, the sets that share entries and aren't linked are indexed by the
   finest segments, single shingles: by as many of their rarest ones as similar sets need
   to meet. Sets that meet there are compared.

Defined results: a null, empty or blank text has no shingles and is linked with nothing; a
text of fewer than ``WIDTH`` words has one shingle; a row without an id gets no component of
its own id, but that of its equals; repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.bitmaps import bitmap_of, in_bitmap
from memberflow.llm.components import components
from memberflow.llm.storage import stored
from memberflow.llm.words import mix, shingles, word_blocks

WIDTH = 5
# Lower edges of the size bands; sets below the first are similar only if they are equal,
# or reach into the first band.
EDGES = [5, *(round(8 * 1.5 ** k) for k in range(44))]
# Low bits of an index entry that name its band; the last value marks larger segments.
BAND_BITS = 6
LARGE = (1 << BAND_BITS) - 1
# Agreements by which the test of step 2 goes beyond a single one.
SURPLUS = 2
# Fewest bits of a set's sketch; larger sets have about a bit for each element.
SKETCH_BITS = 1024
# Share of a round's comparisons that must find links for another round to pay.
WORTHWHILE = 0.2
# Ratio of the sizes at the edges of a class, for the last comparisons.
SIZE_STEP = 1.05


def most_differences(size: int) -> int:
    """Shingles by which similar sets of at most ``size`` elements can differ."""
    return 2 * size // 9


def _segments(band: int) -> int:
    """The number of segments that costs the fewest index entries for a band."""
    low, high = EDGES[band], EDGES[band + 1] - 1
    least = most_differences(high) + SURPLUS

    def cost(m: int) -> float:
        empty = math.exp(-low / m)
        mean = m * (1 - empty)
        spread = math.sqrt(max(m * empty * (1 - (1 + low / m) * empty), 1e-9))
        lacking = 0.5 * math.erfc((mean - least) / spread / math.sqrt(2))
        return m + lacking * (low + least)

    return min(range(least, 2 * least + 8, least // 50 + 1), key=cost)


SEGMENTS = [_segments(band) for band in range(len(EDGES) - 1)]


def shingle_sets(texts) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Row number of the first text, and the sorted distinct shingle hashes of each text."""
    for block in word_blocks(texts):
        hashes, offsets = shingles(block, WIDTH)
        sets = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = np.sort(hashes[a:b])
            if b - a > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            sets.append(found)
        yield block.first, sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    return mix(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(s))
                         for s in sets], dtype=np.uint64))


def bands_of(size: int) -> list[int]:
    """The set's own band, and the next if a similar set can be in it."""
    own = int(np.searchsorted(EDGES, size, side="right")) - 1
    return [b for b in (own, own + 1) if b >= 0 and (b == own or 5 * size >= 4 * EDGES[b])]


def entries(found: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Index entries of a set for a band, and in how many a similar set agrees at least.

    An agreement of 0 stands for a set with too many empty segments: two such sets find
    each other by the entries marked ``LARGE``.
    """
    m, most = SEGMENTS[band], most_differences(EDGES[band + 1] - 1)
    codes = mix(found + np.uint64(band))
    segment = (found >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    out = _named(np.add.reduceat(codes, starts), segment[starts], band, band)
    if len(starts) >= most + SURPLUS:
        return out, len(starts) - most
    m = most // 2 + 1
    segment = ((found >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
    totals = np.zeros(m, dtype=np.uint64)
    np.add.at(totals, segment, codes)
    whole = _named(totals, np.arange(m), band, LARGE)
    less_one = _named(totals[segment] - codes, segment, band, LARGE)
    return np.unique(np.concatenate([out, whole, less_one])), 0


def _named(totals: np.ndarray, segment: np.ndarray, band: int, mark: int) -> np.ndarray:
    hashes = mix(totals + (segment.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(band << 50))
    return hashes << np.uint64(BAND_BITS) | np.uint64(mark)


def _sets_table(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of each document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_id", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_ids(sets).view(np.int64))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _index(docs: DataFrame) -> DataFrame:
    """(entry, set_id) of all sets; equal sets of one task are indexed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets in shingle_sets(batch.column("text")):
                keys, owners = [], []
                for found, key in zip(sets, set_ids(sets).tolist(), strict=True):
                    if key in seen:
                        continue
                    seen.add(key)
                    for band in bands_of(len(found)) if len(found) else []:
                        keys.append(entries(found, band)[0])
                        owners.append(np.full(len(keys[-1]), key, dtype=np.uint64))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, owners)], names=["entry", "set_id"])

    return docs.select("text").mapInArrow(run, "entry long, set_id long")


def _shared(index: DataFrame) -> DataFrame:
    """The entries that two or more different sets have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, paired = None, False  # the last row so far, and whether it is known to be shared
        for batch in batches:
            entry, owner = (batch.column(c).to_numpy() for c in ("entry", "set_id"))
            if last is not None:
                entry, owner = np.append(last[0], entry), np.append(last[1], owner)
            new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (owner[1:] != owner[:-1])])
            entry, owner = entry[new], owner[new]
            same = entry[1:] == entry[:-1]
            kept = np.concatenate([[paired], same]) | np.concatenate([same, [False]])
            last, paired = (entry[-1], owner[-1]), bool(kept[-1])
            yield pa.RecordBatch.from_arrays([pa.array(entry[:-1][kept[:-1]]), pa.array(owner[:-1][kept[:-1]])],
                                             names=["entry", "set_id"])
        if paired:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in last], names=["entry", "set_id"])

    return index.repartition("entry").sortWithinPartitions("entry", "set_id").mapInArrow(run, index.schema)


def _candidate_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, text, size, sketch, needs) of one text for each wanted set.

    ``needs`` maps a band to the number of entries that a similar set shares at least.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted, "set_id"))
    schema = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("size", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType())),
                           T.StructField("needs", T.MapType(T.IntegerType(), T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text")):
                ids = set_ids(sets)
                rows = []
                for i in np.flatnonzero(in_bitmap(bitmap.value, ids)).tolist():
                    if len(sets[i]) and (key := int(ids[i])) not in seen:
                        seen.add(key)
                        rows.append((i, len(sets[i]), sketch(sets[i]),
                                     [(b, entries(sets[i], b)[1]) for b in bands_of(len(sets[i]))]))
                if rows:
                    at, sizes, sketches, needs = zip(*rows, strict=True)
                    at = pa.array(at, pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids.view(np.int64)).take(at), batch.column("text").slice(first).take(at),
                        pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())),
                        pa.array(needs, pa.map_(pa.int32(), pa.int32()))], names=schema.names)

    found = docs.select("text").mapInArrow(run, schema)
    return found.groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("text", "size", "sketch", "needs")))


def sketch(found: np.ndarray) -> np.ndarray:
    """Parities of a set: two sketches of a length differ in no more bits than the sets in elements.

    The length is a power of two. The halves of a sketch, one XOR the other, are the sketch
    of half the length.
    """
    bits = max(SKETCH_BITS, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _possible(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow them to be similar."""
    sides = texts.select("set_id", "size", "sketch")
    joined = pairs.join(sides.toDF("a", "size_a", "sketch_a"), "a").join(sides.toDF("b", "size_b", "sketch_b"), "b")

    def shortened(mine: str, other: str) -> Column:
        half = (F.size(mine) / 2).cast("int")
        folded = F.zip_with(F.slice(mine, F.lit(1), half), F.slice(mine, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(mine) > F.size(other), folded).otherwise(F.col(mine))

    # Sets of similar sizes have sketches of one length, or of one and twice that length.
    differing = F.aggregate(F.zip_with(shortened("sketch_a", "sketch_b"), shortened("sketch_b", "sketch_a"),
                                       lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return joined.filter(F.when(5 * F.least("size_a", "size_b") >= 4 * F.greatest("size_a", "size_b"),
                                9 * differing <= F.col("size_a") + F.col("size_b"))).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar, compared exactly."""
    pairs, texts = stored(_possible(pairs, texts), "possible-pairs"), texts.select("set_id", "text")
    joined = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
              .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100)
                mine, theirs = ([s for _, sets in shingle_sets(rows.column(c)) for s in sets] for c in ("text_a", "text_b"))
                similar = []
                for x, y in zip(mine, theirs, strict=True):
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    similar.append(100 * common >= 80 * (len(both) - common))
                yield rows.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return joined.mapInArrow(run, "a long, b long")


def _label(index: DataFrame, links: DataFrame) -> DataFrame:
    """The index entries whose sets aren't all in one component, with their components."""
    labels = components(links)
    rows = index.select("entry", "set_id").join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "entry", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed = rows.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(mixed.filter("low <> high").select("entry"), "entry")


def similar_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets of all documents, and links that connect all similar sets of them."""
    sets = stored(_sets_table(docs), "shingle-sets")
    shared = stored(_shared(_index(docs)), "shared-entries")
    texts = stored(_candidate_texts(docs, shared.select("set_id").distinct()), "candidate-texts")
    band = F.col("entry").bitwiseAND(LARGE).cast("int").alias("band")
    agreed = shared.groupBy("set_id", band).agg(F.count("*").alias("agreed"))
    needs = texts.select("set_id", F.explode("needs").alias("band", "need"))
    # A set that is short of segments in a band stays for both kinds of its entries.
    kept = needs.join(agreed, ["set_id", "band"], "left").filter("need = 0 or agreed >= need")
    kept = kept.select("set_id", "band").union(
        kept.filter("need = 0").select("set_id", F.lit(LARGE).alias("band"))).distinct()
    index = stored(shared.withColumn("band", band).join(kept, ["set_id", "band"]).select("entry", "set_id"), "index")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    # The set with the most shared entries is the likeliest to be similar to all others.
    shares = index.groupBy("set_id").agg(F.count("*").alias("shares"))
    open_rows, turn, worthwhile = index.join(shares, "set_id").withColumn("component", F.col("set_id")), 0, True
    while worthwhile:
        order = F.xxhash64("component", F.lit(turn)) if turn else -F.col("shares")
        centres = open_rows.groupBy("entry").agg(
            F.min_by(F.struct("set_id", "component"), F.struct(order, "set_id")).alias("centre"))
        pairs = (open_rows.join(centres, "entry").filter("component <> centre.component")
                 .groupBy("set_id", F.col("centre.set_id").alias("centre")).agg(F.count("*").alias("n"))
                 .groupBy("set_id").agg(F.max_by("centre", F.struct("n", "centre")).alias("centre")))
        pairs = stored(pairs.select(F.least("set_id", "centre").alias("a"),
                                    F.greatest("set_id", "centre").alias("b")).distinct(), "star-pairs")
        found = stored(_linked(pairs, texts), "similar")
        links, turn = links.union(found), turn + 1
        worthwhile = found.count() > WORTHWHILE * pairs.count()
        open_rows = stored(_label(index, links), "open-entries")
    return sets, links.union(stored(_linked(_remaining(open_rows, texts), texts), "similar"))


def _elements(texts: DataFrame) -> DataFrame:
    """(set_id, component, size, element) for each shingle hash of the sets."""
    schema = T.StructType([*(texts.schema[c] for c in ("set_id", "component", "size")), T.StructField("element", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text")):
                rows = pa.array(np.repeat(np.arange(first, first + len(sets)), [len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in schema.names[:3]),
                     pa.array(np.concatenate(sets).view(np.int64))], names=schema.names)

    return texts.mapInArrow(run, schema)


def rarest_elements(elements: DataFrame) -> DataFrame:
    """(key, side, set_id, component): two similar sets have a key in common, on opposite sides.

    Sets of sizes a and b share at least ``least = 4 (a + b) / 9`` elements if they are
    similar. With all elements in one order, the first ``a - least + 1`` of one set and the
    first ``b - least + 1`` of the other then have one in common. The order is by frequency,
    so a set with enough elements of its own has no key at all. Sizes are put into narrow
    classes, and a set has keys for each class that a similar set can be in.
    """
    counts = elements.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = (elements.join(counts, "element").groupBy("set_id", "component", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("ranked")))

    def size_class(size: str) -> str:
        return f"CAST(floor(ln({size}) / ln({SIZE_STEP})) AS INT)"

    smallest = f"greatest(ceil(0.8D * size - 1e-6D), ceil(pow({SIZE_STEP}, other) * (1 - 1e-9D)))"
    return (ranked.withColumn("own", F.expr(size_class("size")))
            .withColumn("other", F.explode(F.expr(
                f"sequence({size_class('ceil(0.8D * size - 1e-6D)')}, {size_class('floor(1.25D * size + 1e-6D)')})")))
            .withColumn("length", F.expr(f"CAST(size - (4 * (size + {smallest}) + 8) DIV 9 + 1 - (size - size(ranked)) AS INT)"))
            .filter("length > 0")
            .select("set_id", "component", "own", "other", F.explode(F.expr("slice(ranked.element, 1, length)")).alias("element"))
            .select(F.xxhash64("element", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                    F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "set_id", "component"))


def _remaining(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of unlinked sets that have one of their rarest elements in common.

    Sets of the largest component of a key are compared with the others only.
    """
    opened = rows.select("set_id", "component").distinct()
    elements = stored(_elements(texts.join(opened, "set_id").select("set_id", "component", "size", "text")), "elements")
    keys = stored(rarest_elements(elements), "rarest-elements")
    mixed = (keys.groupBy("key", "component").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
             .filter("parts > 1").select("key", "main"))
    keys = stored(keys.join(mixed, "key"), "open-elements")
    other = keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("side", "set_id", "component")))
    pairs = keys.filter("component <> main").join(other, "key").filter(
        "component <> other_component and side + other_side = 0 and (other_component = main or set_id < other_set_id)")
    return pairs.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    ``component_id`` is the smallest id that the document reaches by links between similar
    texts, itself included.
    """
    sets, links = similar_sets(docs)
    groups = components(links).withColumnRenamed("id", "set_id")
    lowest = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    grouped = lowest.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    by_set = grouped.join(smallest, "component").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
