"""Streamed activity aggregates that stay exact while late export rows arrive.

Export files land in a folder over time; each micro-batch reads the new files.
The running aggregates live in Spark's state store (in the checkpoint folder),
so a restarted query continues from the last committed batch. Each batch's
updated groups are written to ``<output>/changes/batch_id=N`` with overwrite,
which makes a replayed batch idempotent; the current result is, per group,
the row of the latest batch. No watermark is set: a late row may update any
earlier month, so no state may be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.operators.activity import clean_metrics, union_exports
from memberflow.operators.attribution import TERM_KEY
from memberflow.operators.intervals import interval_pairs
from memberflow.session import compiled_in_parts
from memberflow.sources.exports import ACTIVITY_SCHEMA, apply_missing_tokens


def read_activity_stream(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity export files (Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return apply_missing_tokens(reader.parquet(source_dir))


def _changelog_sink(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output_dir}/changes/batch_id={batch_id}"))
    return write


def latest_state(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """Per group, the aggregate row written by the latest batch."""
    changes = spark.read.parquet(f"{output_dir}/changes")
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
            .drop("__r", "batch_id"))


def _run(agg: DataFrame, checkpoint_dir: str, output_dir: str) -> None:
    with compiled_in_parts(agg.sparkSession):
        query = (agg.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_changelog_sink(output_dir))
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def monthly_rollup_stream(spark: SparkSession, source_dir: str, files: DataFrame,
                          checkpoint_dir: str, output_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the monthly activity rollup over all landed files and return
    the current totals per account and month."""
    stream = read_activity_stream(spark, source_dir, max_files_per_trigger)
    rows = clean_metrics(union_exports(stream, files))
    rows = rows.where(F.col("account_id").isNotNull() & F.col("matched_at").isNotNull())
    agg = rows.groupBy("account_id", F.to_date(F.date_trunc("month", "matched_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("matched_count").alias("matched_count"),
        F.sum("response_count").alias("response_count"))
    _run(agg, checkpoint_dir, output_dir)
    return latest_state(spark, output_dir, ["account_id", "month"]).select(
        "account_id", "month", "rows", "matched_count", "response_count")


def term_activity_stream(spark: SparkSession, source_dir: str, files: DataFrame, terms: DataFrame,
                         checkpoint_dir: str, output_dir: str,
                         metrics: Sequence[str] = P.ACTIVITY_METRICS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-term activity metrics current as export files land.

    ``terms`` is a fixed table (deal_id, seq, account_id, start_date, end_date).
    Each batch's activity rows are interval-joined to it; the state holds, per
    term, the pair count and metric sums, so means are exact at any point.
    Terms without activity get zeros.
    """
    stream = read_activity_stream(spark, source_dir, max_files_per_trigger)
    rows = clean_metrics(union_exports(stream, files))
    t = terms.select(*TERM_KEY, "account_id", "start_date", "end_date")
    pairs = interval_pairs(t, rows.select("account_id", "matched_at", *metrics),
                           "account_id", "start_date", "end_date", "matched_at")
    agg = pairs.groupBy(*TERM_KEY).agg(F.count(F.lit(1)).alias("__pairs"),
                                       *[F.sum(m).alias(m) for m in metrics])
    _run(agg, checkpoint_dir, output_dir)
    state = latest_state(spark, output_dir, list(TERM_KEY))
    out = terms.select(*TERM_KEY).join(state, list(TERM_KEY), "left")
    values = []
    for m in metrics:
        v = (F.col(m) / F.col("__pairs")) if "avg" in m.lower() else F.col(m)
        values.append(F.coalesce(v, F.lit(0.0)).cast("double").alias(m))
    return out.select(*TERM_KEY, *values)
