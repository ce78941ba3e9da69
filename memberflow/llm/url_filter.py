"""Allow and block verdicts for page addresses.

Rules name a host and the start of a path; the longest fitting rule decides. Addresses
that no rule fits are blocked if their host is listed. Listed hosts are held in a cascade
of Bloom filters: the first level holds the listed hosts, the second the hosts of the pages
that pass the first by mistake, the third the listed hosts that pass the second, and so on
until nothing passes by mistake. For the hosts the cascade was built from, the answer is
exact, and the pages are judged in one scan without a join.

Defined results: an address that is null or has no ``://`` has an empty host and path and
is allowed unless the empty host is listed; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.storage import stored

# Bits and hashes per key of a level: about one foreign key in 100 passes a level.
BITS_PER_KEY, HASHES = 10, 4
# Size that one level may have in the memory of a task; room for 200 million listed hosts.
MAX_LEVEL_BYTES = 256 << 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths with a given start."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address."""
    has_host = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(has_host, lowered).otherwise(""), F.when(has_host, path).otherwise("")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, and the seed of its hashes."""

    bits: np.ndarray
    size: int
    seed: int

    def passes(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for n in range(HASHES):
            bit = _bit(keys, self.seed, n, self.size)
            found &= (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _bit(keys: np.ndarray, seed: int, n: int, size: int) -> np.ndarray:
    """The ``n``-th bit of each key hash in a level of ``size`` bits."""
    mixed = (keys ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    first, second = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((first + np.uint64(n) * second) % np.uint64(size)).astype(np.int64)


def _level(keys: DataFrame, seed: int) -> Level:
    """A Bloom filter of the ``key`` hashes; tasks send 64-bit words, joined by Spark."""
    size = max(64, math.ceil(keys.count() * BITS_PER_KEY / 64) * 64)
    if size // 8 > MAX_LEVEL_BYTES:
        raise ValueError(f"{size // BITS_PER_KEY} keys are too many for a filter of {MAX_LEVEL_BYTES} bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("key").to_numpy().view(np.uint64)
            bits = np.unique(np.concatenate([_bit(hashes, seed, n, size) for n in range(HASHES)]))
            yield pa.RecordBatch.from_arrays([pa.array(bits)], names=["bit"])

    words = (keys.mapInArrow(run, "bit long").groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow())
    bits = np.zeros(size // 64, dtype="<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return Level(bits.view(np.uint8), size, seed)


def _passing(keys: DataFrame, level: Level) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.passes(batch.column("key").to_numpy().view(np.uint64))))

    return keys.mapInArrow(run, "key long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell listed hosts from all others of ``universe`` without a mistake.

    Both tables have a column ``host``. Hosts count as equal if their 64-bit hashes are.
    """
    key = F.xxhash64("host").alias("key")
    inside = stored(listed.select(key).distinct(), "listed-hosts")
    outside = stored(universe.select(key).distinct().join(inside, "key", "left_anti"), "other-hosts")
    levels: list[Level] = []
    while not inside.isEmpty():
        levels.append(_level(inside, len(levels)))
        inside, outside = stored(_passing(outside, levels[-1]), "passing-hosts"), inside
    return levels


def is_listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key hash is listed: the first level that it fails decides."""
    listed = np.full(len(keys), len(levels) % 2 == 1)
    undecided = np.arange(len(keys))
    for depth, level in enumerate(levels):
        passed = level.passes(keys[undecided])
        listed[undecided[~passed]] = depth % 2 == 1
        undecided = undecided[passed]
    return listed


def judge_pages(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of each page.

    ``rule`` is the name of the longest fitting rule, null where the listed hosts decide.
    """
    host, path = split_address(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    levels = split.sparkSession.sparkContext.broadcast(build_cascade(listed, split))
    keyed = split.withColumn("key", F.xxhash64("host"))
    schema = T.StructType([*keyed.schema.fields, T.StructField("listed", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = is_listed(levels.value, batch.column("key").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=schema.names)

    judged = keyed.mapInArrow(run, schema).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
