"""Intermediate tables of the text operators, kept in the cluster's shared folder.

A stored table cuts the lineage: a lost executor costs a re-read, not a rebuild.
Every call writes to a new folder, so jobs never overwrite each other's tables. The shuffle
files behind a stored table are never read again, so Spark removes them after the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from memberflow.session import checkpoint_root


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other table has."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet to ``path`` (else to a new folder) and read back."""
    spark = df.sparkSession
    path = path or new_folder(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a table in a path from ``new_folder`` once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
