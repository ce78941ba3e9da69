"""Attorney activity exports: union by header, metric cleaning and quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.functions.dates import parse_timestamp, parse_timestamp_strict
from memberflow.functions.text import clean_decimal, clean_strip_integer, decimal_text, DECIMAL_PATTERN
from memberflow.sources.exports import broadcast_if_small

UNION_COLUMNS = ("account_id", "matched_at", "login_name", "attorney_id", *P.ACTIVITY_METRICS,
                 "export_file", "exported_at")


def enforce_file_headers(activity: DataFrame, files: DataFrame,
                         metrics: Sequence[str] = P.ACTIVITY_METRICS) -> DataFrame:
    """Null every metric that the row's export file does not list in its header.

    ``files`` has one row per export file (a listing that grows with the number
    of exports, not with the rows), so it is broadcast when small; rows of
    unlisted files keep their values.
    """
    listed = {m: F.col("header").isNull() | F.array_contains("header", m) for m in metrics}
    listing = files.select(F.col("file_name").alias("__file"),
                           *[F.coalesce(has, F.lit(False)).alias(f"__has_{m}") for m, has in listed.items()])
    joined = activity.join(broadcast_if_small(listing), activity["export_file"] == listing["__file"], "left")
    fixed = {m: F.when(F.coalesce(F.col(f"__has_{m}"), F.lit(True)), F.col(m)) for m in metrics}
    return joined.withColumns(fixed).drop(*listing.columns)


def with_matched_at(activity: DataFrame, strict: bool = True) -> DataFrame:
    """``matched_at`` from ``matched_raw`` (yyyy-MM-dd); with ``strict`` bad text fails the job."""
    if strict:
        ts = parse_timestamp_strict("matched_raw", ("yyyy-MM-dd",), "matched_raw")
    else:
        ts = parse_timestamp("matched_raw", ("yyyy-MM-dd",))
    return activity.withColumn("matched_at", ts)


def union_exports(activity: DataFrame, files: DataFrame) -> DataFrame:
    """The unioned exports with file headers enforced and a strictly parsed matched date."""
    return with_matched_at(enforce_file_headers(activity, files)).select(*UNION_COLUMNS)


CLEAN_KEYS = ("account_id", "attorney_id", "matched_at", "export_file", "exported_at")


def clean_metrics(activity: DataFrame, metrics: Sequence[str] = P.ACTIVITY_METRICS,
                  mode: str = "decimal") -> DataFrame:
    """Metric texts as numbers; null becomes 0 and a non-numeric value fails the job.

    ``mode='decimal'`` keeps decimal points and signs (``'2.5'`` is 2.5);
    ``mode='strip'`` deletes every non-word character and reads an integer
    (``'2.5'`` is 25), the rule of the original spreadsheet workflow.
    """
    if mode == "decimal":
        values = [clean_decimal(m, m).alias(m) for m in metrics]
    elif mode == "strip":
        values = [clean_strip_integer(m, m).alias(m) for m in metrics]
    else:
        raise ValueError(f"unknown cleaning mode {mode!r}")
    return activity.select(*CLEAN_KEYS, *values)


def metric_quality(activity: DataFrame, metrics: Sequence[str] = P.ACTIVITY_METRICS) -> DataFrame:
    """Per metric: rows, nulls, values with grouping commas and non-numeric values (one pass)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for m in metrics:
        c = F.col(m)
        aggs += [F.count_if(c.isNull()).alias(f"{m}__nulls"),
                 F.count_if(c.contains(",")).alias(f"{m}__grouped"),
                 F.count_if(c.isNotNull() & ~decimal_text(c).rlike(DECIMAL_PATTERN)).alias(f"{m}__bad")]
    wide = activity.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("__rows").alias("rows"),
                 F.col(f"{m}__nulls").alias("nulls"), F.col(f"{m}__grouped").alias("grouped"),
                 F.col(f"{m}__bad").alias("non_numeric")) for m in metrics]))
    return wide.select(stack.alias("s")).select("s.*")


def file_schema_check(activity: DataFrame, files: DataFrame,
                      metrics: Sequence[str] = P.ACTIVITY_METRICS) -> DataFrame:
    """Rows per export file and values present in columns the file's header lacks.

    The rows are reduced to one row per file (count and non-null count per
    metric) before they meet the listing, so the join sees two small tables.
    """
    per_file = activity.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(m).alias(f"__nn_{m}") for m in metrics])
    listing = files.select(F.col("file_name"), F.col("header"))
    joined = listing.join(per_file, listing["file_name"] == per_file["export_file"], "full_outer")
    name = F.coalesce(F.col("file_name"), F.col("export_file"))
    listed = F.col("file_name").isNotNull()
    metric_arr = F.array(*[F.lit(m) for m in metrics])
    missing = F.when(listed, F.array_sort(F.array_except(metric_arr, F.coalesce(
        F.col("header"), F.array().cast("array<string>")))))
    violations = F.lit(0).cast("bigint")
    for m in metrics:
        violations = violations + F.when(
            listed & ~F.array_contains(F.col("header"), m),
            F.coalesce(F.col(f"__nn_{m}"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return joined.select(name.alias("file_name"), listed.alias("listed"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                         missing.alias("missing_columns"),
                         F.when(listed, violations).otherwise(F.lit(0).cast("bigint")).alias("violations"))


def late_rows(activity: DataFrame) -> DataFrame:
    """Per export file: rows, rows whose matched month precedes the file's month, greatest lag."""
    ym = F.regexp_extract("export_file", r"^activity_export_(\d{4})_(\d{2})\.csv$", 1)
    mm = F.regexp_extract("export_file", r"^activity_export_(\d{4})_(\d{2})\.csv$", 2)
    export_month = ym.try_cast("int") * 12 + mm.try_cast("int") - 1
    matched = parse_timestamp("matched_raw", ("yyyy-MM-dd",))
    matched_month = F.year(matched) * 12 + F.month(matched) - 1
    lag = export_month - matched_month
    late = F.coalesce(lag > 0, F.lit(False))
    return activity.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_months"))
