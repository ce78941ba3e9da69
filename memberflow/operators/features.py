"""The term feature table: contract check, scaling and cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow import presets as P
from memberflow.operators.deals import drop_columns
from memberflow.sources.exports import contract_rows


def contract_check(table: DataFrame, contract: DataFrame,
                   ignore: Sequence[str] = ("deal_id", "seq")) -> DataFrame:
    """Column names of ``table`` against the contract's field names, compared exactly.

    One row per name on either side; a row with ``in_table`` or ``in_contract``
    false is a violation.
    """
    spark = table.sparkSession
    names = [c for c in table.columns if c not in ignore]
    cols = spark.createDataFrame([(n,) for n in names],
                                 T.StructType([T.StructField("field_name", T.StringType())]))
    cols = cols.withColumn("in_table", F.lit(True))
    declared = contract.select("field_name").distinct().withColumn("in_contract", F.lit(True))
    joined = cols.join(declared, "field_name", "full_outer")
    return joined.select("field_name",
                         F.coalesce(F.col("in_table"), F.lit(False)).alias("in_table"),
                         F.coalesce(F.col("in_contract"), F.lit(False)).alias("in_contract"))


def require_contract(table: DataFrame, contract: DataFrame | Sequence[str]) -> None:
    """Raise when the table's columns differ from the contract (both are metadata-sized).

    ``contract`` is the contract table or its list of field names.
    """
    if isinstance(contract, DataFrame):
        declared = [r["field_name"] for r in contract_rows(contract)]
    else:
        declared = list(contract)
    names = [c for c in table.columns if c not in ("deal_id", "seq")]
    extra = sorted(set(names) - set(declared))
    missing = sorted(set(declared) - set(names))
    if extra or missing:
        raise ValueError(f"feature table differs from its column contract: "
                         f"unexpected {extra}, missing {missing}")


def min_max_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum of each column."""
    return df.agg(*[F.min(c).cast("double").alias(f"__min_{c}") for c in cols],
                  *[F.max(c).cast("double").alias(f"__max_{c}") for c in cols])


def apply_min_max(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` with the given statistics; a constant column is 0.

    ``stats`` is the one-row result of :func:`min_max_stats`; its values become
    literals of the scaling expressions.
    """
    row = stats.collect()[0]
    scaled = {}
    for c in cols:
        lo, hi = row[f"__min_{c}"], row[f"__max_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled[c] = F.lit(0.0)
        else:
            scaled[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(scaled)


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min-max scale ``cols`` over all rows of ``df``.

    The statistics are one global aggregate (partial per task, a single row),
    so nothing is shuffled by key.
    """
    return apply_min_max(df, min_max_stats(df, cols), cols)


def with_cohorts(df: DataFrame, status: str = "status") -> DataFrame:
    """Training (renewed 1, churned 0) or scoring (undecided, null label) per term."""
    s = F.col(status)
    return df.withColumns({
        "cohort": F.when(s.isin(P.RENEWAL, P.CHURNED), F.lit("training"))
        .when(s.isin(P.EXPIRED, P.ACTIVE), F.lit("scoring")),
        "label": F.when(s == P.RENEWAL, F.lit(1)).when(s == P.CHURNED, F.lit(0)).cast("int"),
    })


def feature_table(features: DataFrame, contract: DataFrame | Sequence[str],
                  features_list: Sequence[str],
                  scale_rows: DataFrame | None = None) -> DataFrame:
    """Checked, pruned and scaled feature table with cohort and label.

    ``scale_rows`` (default: all rows) are the rows whose minimum and maximum
    define the scaling; pass the training rows to keep test rows out of the fit.
    """
    require_contract(features, contract)
    pruned = drop_columns(features, P.NON_MODEL_COLUMNS)
    stats = min_max_stats(scale_rows if scale_rows is not None else pruned, features_list)
    scaled = apply_min_max(pruned, stats, features_list)
    keys = ["deal_id", "seq", "account_id", "start_date", "end_date", "status"]
    return with_cohorts(scaled).select(*keys, "cohort", "label", *features_list)
