"""Jobs over the attorney activity exports and their attribution to terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberflow import presets as P
from memberflow.operators import activity as A
from memberflow.operators.attribution import TERM_KEY, activity_rollup, with_activity
from memberflow.operators.intervals import interval_pairs
from memberflow.plans.deals import AS_OF
from memberflow.plans.opportunities import stored_funnel_features
from memberflow.session import stage_path
from memberflow.sources.exports import read_activity, read_activity_files, table_path
from memberflow.sources.files import parquet_store


def load_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_activity(spark, table_path(root, "attorney_activity"))


def load_files(spark: SparkSession, root: str) -> DataFrame:
    return read_activity_files(spark, table_path(root, "activity_files"))


def union(spark: SparkSession, root: str) -> DataFrame:
    return A.union_exports(load_activity(spark, root), load_files(spark, root))


def cleaned(spark: SparkSession, root: str, mode: str = "decimal") -> DataFrame:
    return A.clean_metrics(union(spark, root), mode=mode)


def stored_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned activity written once and read back.

    The text parsing then runs once, spread over all tasks, and the interval
    join scans typed columns whose null tests reach the Parquet reader, instead
    of re-evaluating the parse inside pushed-down filters.
    """
    return parquet_store(cleaned(spark, root), stage_path(spark, root, "clean_activity_metrics"))


def activity_exports_union(spark: SparkSession, root: str) -> DataFrame:
    """Activity exports as one table bound by column name, matched date parsed strictly."""
    return union(spark, root)


def clean_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Activity metric texts as decimals; nulls become 0."""
    return cleaned(spark, root)


def clean_activity_metrics_strip(spark: SparkSession, root: str) -> DataFrame:
    """Activity metric texts as integers after deleting every non-word character."""
    return cleaned(spark, root, mode="strip")


def activity_pairs(features: DataFrame, activity: DataFrame) -> DataFrame:
    t = features.select(*TERM_KEY, "account_id", "start_date", "end_date")
    pairs = interval_pairs(t, activity, "account_id", "start_date", "end_date", "matched_at")
    return pairs.select(*TERM_KEY, "attorney_id", "matched_at", "export_file", *P.ACTIVITY_METRICS)


def term_activity_interval_join(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Terms paired with the activity rows of their account inside their range."""
    return activity_pairs(stored_funnel_features(spark, root, as_of), stored_cleaned(spark, root))


def term_activity_rollup(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """In-range activity per term: means of average metrics, sums of the rest."""
    return activity_rollup(term_activity_interval_join(spark, root, as_of), P.ACTIVITY_METRICS)


def activity_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    features = stored_funnel_features(spark, root, as_of)
    rollup = activity_rollup(activity_pairs(features, stored_cleaned(spark, root)), P.ACTIVITY_METRICS)
    return with_activity(features, rollup, P.ACTIVITY_METRICS)


def term_activity_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Funnel feature table plus the activity metrics of each term, zero when none."""
    return activity_features(spark, root, as_of)


def activity_metric_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing, grouped and non-numeric values per activity metric."""
    return A.metric_quality(load_activity(spark, root))


def activity_file_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows checked against their export file's header."""
    return A.file_schema_check(load_activity(spark, root), load_files(spark, root))


def late_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows arriving in a later monthly export than their matched month."""
    return A.late_rows(load_activity(spark, root))
