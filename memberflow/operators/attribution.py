"""Per-term features built from events attributed to terms by date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.operators.intervals import interval_pairs, with_keys_present

TERM_KEY = ("deal_id", "seq")


def term_funnel_features(terms: DataFrame, counts: DataFrame, measures: Sequence[str],
                         keep_unmatched_accounts: bool = False,
                         closed: str = "both") -> DataFrame:
    """Sums of opportunity-count measures over the rows in each term's range.

    ``counts`` has one row per account and creation time (the output of
    :func:`memberflow.operators.funnel.category_counts`). Terms whose account
    has no count row at all are dropped unless ``keep_unmatched_accounts``. The length column of the term's bin holds
    the number of distinct in-range creation times; the other three are 0.
    Counts are aggregated per term before they meet the term table again,
    so the second join is one-to-one.
    """
    t = terms.select(*TERM_KEY, "account_id", "start_date", "end_date", "status", "length_bin")
    base = t if keep_unmatched_accounts else with_keys_present(t, counts, "account_id")
    pairs = interval_pairs(base.select(*TERM_KEY, "account_id", "start_date", "end_date"),
                           counts.select("account_id", "created_at", *measures),
                           "account_id", "start_date", "end_date", "created_at", closed)
    # ``counts`` has one row per account and creation time and a term has one
    # account, so each pair of a term is a distinct creation time: a plain count
    # gives the number of distinct in-range times without a distinct aggregate.
    per_term = pairs.groupBy(*TERM_KEY).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.count(F.lit(1)).alias("__times"))
    out = base.join(per_term, list(TERM_KEY), "left")
    times = F.coalesce(F.col("__times"), F.lit(0)).cast("bigint")
    len_cols = {field: F.when(F.col("length_bin") == F.lit(label), times).otherwise(F.lit(0).cast("bigint"))
                for label, field in zip(P.LENGTH_BIN_LABELS, P.LENGTH_BIN_FIELDS)}
    return out.select(
        *TERM_KEY, "account_id", "start_date", "end_date", "status",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
        *[c.alias(f) for f, c in len_cols.items()])


def activity_rollup(pairs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per term: plain means of the metrics whose name contains ``avg``, sums of the rest."""
    aggs = [(F.avg(m) if "avg" in m.lower() else F.sum(m)).alias(m) for m in metrics]
    return pairs.groupBy(*TERM_KEY).agg(*aggs)


def with_activity(features: DataFrame, rollup: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Every feature row with its term's activity metrics, 0 where it has none."""
    out = features.join(rollup, list(TERM_KEY), "left")
    return out.select(*features.columns,
                      *[F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias(m) for m in metrics])
