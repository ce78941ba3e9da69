"""CSV scans and sinks, and Parquet stores for intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.presets import MISSING_TOKENS
from memberflow.session import compiled_in_parts, remove_folder
from memberflow.sources.exports import apply_missing_tokens, broadcast_if_small

# Spark's CSV reader cannot read a Latin-1 file under the name "latin-1".
LATIN_1 = "ISO-8859-1"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a Latin-1 CSV with a header; missing-value tokens become null.

    Without a schema every column is read as text (no inference), so values keep
    their export spelling until a later step casts them explicitly.
    """
    reader = (spark.read.option("header", "true").option("encoding", LATIN_1)
              .option("escape", '"').option("multiLine", str(multi_line).lower())
              .option("inferSchema", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    return apply_missing_tokens(reader.csv(path))


def csv_by_name(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """The columns of ``schema`` as text from a CSV file or folder, wherever the header puts them.

    Values keep their blanks, quotes and line breaks. A file whose header differs from the
    first one's fails the job, as does a missing column.
    """
    options = {**EXACT_TEXT, "multiLine": "true", "encoding": encoding}
    found = spark.read.options(**options).csv(path).schema
    missing = sorted(set(schema.names) - set(found.names))
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    return spark.read.schema(found).options(**options, enforceSchema="false").csv(path).select(*schema.names)


def csv_glob_scan(spark: SparkSession, listing: DataFrame, root: str,
                  schema: T.StructType, name_col: str = "file_name",
                  header_col: str = "header", file_col: str = "export_file", encoding: str = LATIN_1,
                  tokens: Sequence[str] = MISSING_TOKENS, unlisted: Sequence[str] = ()) -> DataFrame:
    """Read all CSV files in a folder, whose headers differ, binding columns by name.

    ``listing`` has one row per file with its header (the file's columns in file order);
    files it lacks have the header ``unlisted``, or are left out without one. All files are
    one scan by position, and each row's values are then picked by its file's header, so the
    plan doesn't grow with the number of headers. A column that a file lacks comes from the
    listing if that has it, else it is null. A file whose first row is another header than
    the listed one fails the job. ``schema`` gives the final column types.
    """
    listed = listing.select(F.col(name_col).alias("__name"), F.col(header_col).alias("__header"),
                            *[F.col(f.name).alias(f"__{f.name}") for f in schema if f.name in listing.columns])
    widest = max(listed.agg(F.max(F.size("__header"))).first()[0] or 0, len(unlisted))
    if not widest:
        return spark.createDataFrame([], schema)
    cells = T.StructType([T.StructField(f"__{i}", T.StringType(), True) for i in range(widest)])
    scan = (spark.read.schema(cells).options(**{**EXACT_TEXT, "header": "false", "multiLine": "true", "encoding": encoding})
            .csv(f"{root.rstrip('/')}/*.csv")
            .withColumn("__file", F.url_decode(F.replace(
                F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))))
    rows = scan.join(broadcast_if_small(listed), F.col("__file") == F.col("__name"), "left")
    if unlisted:
        rows = rows.withColumn("__header", F.coalesce("__header", F.array(*map(F.lit, unlisted))))
    values = F.slice(F.array(*cells.names), F.lit(1), F.size("__header"))
    names = [f.name for f in schema]
    names_only = F.col("__0").isin(names) & F.forall(values, lambda x: x.isin(names))
    is_header = F.when(values == F.col("__header"), True).when(
        names_only, F.raise_error(F.concat(F.lit("header differs from the listed one: "), "__file")).cast("boolean")).otherwise(False)
    rows = rows.where(F.col("__header").isNotNull()).where(~is_header)
    bound = []
    for f in schema:
        place = F.array_position("__header", F.lit(f.name)).cast("int")
        other = F.col("__file") if f.name == file_col else F.col(f"__{f.name}") if f.name in listing.columns else F.lit(None)
        value = F.when(place > 0, F.get(F.array(*cells.names), place - 1)).otherwise(other.cast("string"))
        bound.append(value.alias(f.name))
    out = apply_missing_tokens(rows.select(*bound), tokens=tokens) if tokens else rows.select(*bound)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


# Text comes back as it was: blanks kept, quotes doubled, line breaks inside quotes.
EXACT_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing an earlier copy at ``path``."""
    df.write.mode("overwrite").options(**EXACT_TEXT).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**EXACT_TEXT, multiLine="true").csv(path)


def parquet_store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` (replacing it) and return the re-read table.

    Reading the written table back cuts the lineage, so later steps restart
    from durable files instead of recomputing the whole plan after a lost executor.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compiled_in_parts(df.sparkSession):
        writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(df.columns)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the one table at ``path``, in place of the last run's, and return it re-read.

    The table is computed into a new folder beside ``path`` first, so a job that fails leaves
    the last run's output as it was; only the copy of a complete table replaces it.
    """
    beside = f"{path}-{uuid.uuid4().hex}"
    try:
        return parquet_store(parquet_store(df, beside), path, partition_by)
    finally:
        remove_folder(df.sparkSession, beside)
