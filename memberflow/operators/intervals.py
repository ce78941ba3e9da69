"""Interval attribution: which term of an account does a dated event fall in?

The join is an equi-join on the account plus a range of months, with the exact range
test as a residual condition. A term is copied once per month it spans, and each event
lands in exactly one month, so every (term, event) pair is produced once. Terms of more
than ``STEP`` months use ranges of ``STEP`` months instead, still longer ones ranges of
``STEP`` times that, so no term makes more than ``STEP`` + 1 copies. Events are looked up
once for each length of range that some term uses, which is one length in most tables.
The months in the key spread a hot account's events over many join partitions instead
of one, and keep the join a sort-merge or broadcast join, never a nested loop. Spark
estimates the terms' size from their compressed file, before they are copied, so the
join is told to shuffle when the copies are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.dates import month_index
from memberflow.sources.exports import MAX_BROADCAST_ROWS


# Ranges of months grow by this factor; 64 ^ 3 months are longer than the calendar.
STEP = 64
LEVELS = 3


def month_ranges(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """``intervals`` with a row for each range of months they touch: its number and its ``__level``.

    Level 0 has single months, each further one ranges ``STEP`` times as long.
    """
    first, last = month_index(start), month_index(end)
    level = F.lit(LEVELS - 1)
    for n in reversed(range(LEVELS - 1)):
        level = F.when(last - first < STEP ** (n + 1), n).otherwise(level)
    size = F.element_at(F.array(*[F.lit(STEP ** n) for n in range(LEVELS)]), F.col("__level") + 1)
    return intervals.withColumn("__level", level).withColumn(
        "__bucket", F.explode(F.sequence(F.floor(first / size), F.floor(last / size))))


def interval_pairs(intervals: DataFrame, events: DataFrame, key: str, start: str, end: str,
                   ts: str, closed: str = "both") -> DataFrame:
    """Inner interval join: every interval row with every event row of the same key
    whose ``ts`` lies in ``[start, end]`` (``closed='left'`` makes it ``[start, end)``).

    Output has all interval columns, then all event columns except ``key``.
    Rows with a null key, bound or time never pair.
    """
    spans = intervals.where(F.col(key).isNotNull() & F.col(start).isNotNull()
                            & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    months = month_index(end) - month_index(start)
    longest, copies = spans.agg(F.coalesce(F.max(months), F.lit(0)),
                                F.coalesce(F.sum(F.least(months, F.lit(STEP)) + 1), F.lit(0))).first()
    used = [n for n in range(LEVELS) if n == 0 or longest >= STEP ** n]
    spans = month_ranges(spans, start, end)
    ev = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    if len(used) > 1:
        ev = ev.withColumn("__at", F.explode(F.array(*[F.struct(
            F.lit(n).alias("level"), F.floor(month_index(ts) / STEP ** n).alias("bucket")) for n in used])))
        ev = ev.withColumns({"__level": F.col("__at.level"), "__bucket": F.col("__at.bucket")})
    else:
        ev = ev.withColumns({"__level": F.lit(0), "__bucket": month_index(ts).cast("long")})
    if copies > MAX_BROADCAST_ROWS:
        spans = spans.hint("merge")
    l, r = spans.alias("l"), ev.alias("r")
    upper = (F.col(f"r.{ts}") <= F.col(f"l.{end}")) if closed == "both" else (
        F.col(f"r.{ts}") < F.col(f"l.{end}"))
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l.__bucket") == F.col("r.__bucket"))
            & (F.col("l.__level") == F.col("r.__level"))
            & (F.col(f"l.{start}") <= F.col(f"r.{ts}")) & upper)
    joined = l.join(r, cond, "inner")
    ev_cols = [c for c in events.columns if c != key]
    return joined.select(*[F.col(f"l.{c}").alias(c) for c in intervals.columns],
                         *[F.col(f"r.{c}").alias(c) for c in ev_cols])


def keyed_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """All pairs of rows sharing a non-null key (an equi-join, never a cross join)."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")
    return joined.select(*[F.col(f"l.{c}").alias(c) for c in left.columns],
                         *[F.col(f"r.{c}").alias(c) for c in right.columns if c != key])


def with_keys_present(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (left semi join on distinct keys)."""
    keys = right.where(F.col(key).isNotNull()).select(key).distinct()
    return left.join(keys, on=key, how="left_semi").select(*left.columns)


def rollup_pairs(pairs: DataFrame, keys: Sequence[str], sums: Sequence[str],
                 means: Sequence[str] = ()) -> DataFrame:
    """Per interval: sums of ``sums`` and plain means of ``means`` over its pairs."""
    aggs = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    return pairs.groupBy(*keys).agg(*aggs)
