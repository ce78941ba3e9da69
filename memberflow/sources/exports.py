"""Readers for the raw CRM and usage exports.

Every export is read with a declared schema (all text for the CRM exports)
and the missing-value token rule is applied in the same projection, so the
parquet scan keeps column pruning and filter pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow import presets as P


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


DEALS_SCHEMA = text_schema(P.DEAL_COLUMNS)
OPPORTUNITIES_SCHEMA = text_schema(P.OPPORTUNITY_COLUMNS)
ACTIVITY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in P.ACTIVITY_COLUMNS[:3]]
    + [T.StructField("attorney_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in P.ACTIVITY_METRICS]
    + [T.StructField("export_file", T.StringType(), True),
       T.StructField("exported_at", T.TimestampNTZType(), True)]
)
COLUMN_CONTRACT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), True),
    T.StructField("field_name", T.StringType(), True),
    T.StructField("ordinal", T.IntegerType(), True),
    T.StructField("feature_group", T.StringType(), True),
    T.StructField("is_feature", T.BooleanType(), True),
])
ACTIVITY_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("exported_at", T.TimestampNTZType(), True),
    T.StructField("header", T.ArrayType(T.StringType(), True), True),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Largest table we hint as a broadcast side: small lookup tables only.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged
    (the planner then picks a shuffle join)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_missing_tokens(df: DataFrame, columns: Sequence[str] | None = None,
                         tokens: Sequence[str] = P.MISSING_TOKENS) -> DataFrame:
    """Null out exact missing-value tokens in the string columns (all by default).

    Built as one SQL projection, so a wide export costs one planning call
    rather than one per column and token.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(columns) if columns is not None else text_cols
    listed = ", ".join(_sql_string(t) for t in tokens)
    exprs = []
    for c in df.columns:
        q = "`" + c.replace("`", "``") + "`"
        if c in targets and c in text_cols:
            exprs.append(f"CASE WHEN {q} IN ({listed}) THEN NULL ELSE {q} END AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session's parallelism.

    The exports carry per-row text parsing; a table stored as one or two large
    row groups would otherwise be parsed by one or two tasks. Scans of many
    files already have enough partitions and are left as they are.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read a table with a declared schema; ``fmt`` is any Spark batch format."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        options = {"header": "true", "encoding": "ISO-8859-1", "escape": '"', **options}
    return reader.options(**options).load(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet", **options) -> DataFrame:
    return apply_missing_tokens(spread(read_table(spark, path, schema, fmt, **options)))


def read_deals(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Deal export, all 18 columns as text, missing-value tokens as null."""
    return read_export(spark, path, DEALS_SCHEMA, fmt, **options)


def read_opportunities(spark: SparkSession, path: str, fmt: str = "parquet",
                       **options) -> DataFrame:
    """Opportunity export, all 15 columns as text, missing-value tokens as null."""
    return read_export(spark, path, OPPORTUNITIES_SCHEMA, fmt, **options)


def read_activity(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Unioned attorney activity exports, text metrics, missing-value tokens as null."""
    return read_export(spark, path, ACTIVITY_SCHEMA, fmt, **options)


def read_column_contract(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COLUMN_CONTRACT_SCHEMA)


def read_activity_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ACTIVITY_FILES_SCHEMA)


# Column-contract rows are table metadata: the contract "does not grow", and we
# refuse anything larger than this before bringing it to the driver.
MAX_CONTRACT_ROWS = 10_000


def contract_rows(contract: DataFrame) -> list:
    """The contract as a list of rows in ordinal order (bounded metadata)."""
    rows = contract.orderBy("ordinal").limit(MAX_CONTRACT_ROWS + 1).collect()
    if len(rows) > MAX_CONTRACT_ROWS:
        raise ValueError(f"column contract has more than {MAX_CONTRACT_ROWS} rows")
    return rows


def category_vocabulary(contract: DataFrame, group: str) -> list[tuple[str, str]]:
    """(business name, field name) pairs of one feature group, in contract order."""
    return [(r["column_name"], r["field_name"]) for r in contract_rows(contract)
            if r["feature_group"] == group]


def feature_fields(contract: DataFrame) -> list[str]:
    """Field names of the model features, in contract order."""
    return [r["field_name"] for r in contract_rows(contract) if r["is_feature"]]
