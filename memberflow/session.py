"""Where jobs write their outputs.

Outputs go under ``memberflow.output.dir`` when the session sets it, else under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a session
that runs in a single process may do without either: it gets a folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "memberflow.output.dir"

# Size in bytes from which the JVM leaves a method uncompiled.
_METHOD_LIMIT_CONF, _METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; a cluster without one is an error."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="memberflow-"))
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) "
                       "or memberflow.output.dir before running jobs that write")


def output_root(spark: SparkSession) -> str:
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/memberflow"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def tables_key(root: str) -> str:
    """A short name for a table folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def stage_path(spark: SparkSession, root: str, name: str) -> str:
    """A new folder for a table built from the tables under ``root``.

    Every call gets its own, so no job overwrites a table that another result still reads.
    """
    path = output_path(spark, "tables", tables_key(root), name, uuid.uuid4().hex)
    made = _temporary.get()
    if made is not None:
        made.append(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs put into paths of ``stage_path`` inside the block, at its end.

    For jobs that publish their results: nothing reads what led to them any more.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            remove_folder(spark, path)


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """Let Spark split the code of queries that start in the block where the JVM would not compile it.

    Parsing many text columns at once makes such large methods, which then run several times slower.
    """
    before = spark.conf.get(_METHOD_LIMIT_CONF, None)
    spark.conf.set(_METHOD_LIMIT_CONF, _METHOD_LIMIT)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_METHOD_LIMIT_CONF)
        else:
            spark.conf.set(_METHOD_LIMIT_CONF, before)


def published_path(spark: SparkSession, root: str, job: str, name: str) -> str:
    """The folder of an output that each run of ``job`` on the tables under ``root`` replaces."""
    return output_path(spark, "published", tables_key(root), job, name)
