"""CSV exports with odd text, and outputs that each run replaces."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.plans import deals
from memberflow.session import output_root, stage_path, temporary_tables
from memberflow.sources.files import EXACT_TEXT, csv_by_name, csv_glob_scan, publish

# Made up to be hard to read back from CSV.
ODD = [" blanks ", "two\nlines", "windows\r\nlines", 'say "hi", now', '"', '""', "back\\slash\\", "a,b;c\td", "Żółć 漢字 🙂",
       "'single'", "#no comment", "N/A", "x" * 5000]


def text_schema(*names):
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def files_in(spark, path):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def test_text_survives_csv_files(spark, scratch):
    rows = [(str(i), text, None if i % 2 else text[::-1]) for i, text in enumerate(ODD)]
    table = spark.createDataFrame(rows, text_schema("id", "a", "b"))
    table.repartition(3).write.options(**EXACT_TEXT).csv(f"{scratch}/t.csv")
    back = csv_by_name(spark, f"{scratch}/t.csv", text_schema("b", "id", "a"))
    assert back.columns == ["b", "id", "a"]
    assert sorted((r.id, r.a, r.b) for r in back.collect()) == sorted(rows)
    with pytest.raises(ValueError, match="missing"):
        csv_by_name(spark, f"{scratch}/t.csv", text_schema("id", "missing"))


def test_files_with_another_header_fail(spark, scratch):
    os.mkdir(f"{scratch}/two.csv")
    for name, text in (("a.csv", "x,y\n1,2\n"), ("b.csv", "y,x\n1,2\n")):
        with open(f"{scratch}/two.csv/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="header"):
        csv_by_name(spark, f"{scratch}/two.csv", text_schema("x", "y")).collect()
    listing = spark.createDataFrame([("a.csv", ["x", "y"]), ("b.csv", ["x", "y"])], "file_name string, header array<string>")
    with pytest.raises(Exception, match="header differs"):
        csv_glob_scan(spark, listing, f"{scratch}/two.csv", text_schema("x", "y")).collect()
    listing = spark.createDataFrame([("a.csv", ["x", "y"])], "file_name string, header array<string>")
    assert [tuple(r) for r in csv_glob_scan(spark, listing, f"{scratch}/two.csv", text_schema("x", "y")).collect()] == [("1", "2")]
    both = csv_glob_scan(spark, listing, f"{scratch}/two.csv", text_schema("x", "y"), unlisted=("y", "x")).collect()
    assert sorted(map(tuple, both)) == [("1", "2"), ("2", "1")]


def test_a_failed_run_keeps_the_published_table(spark, scratch):
    publish(spark.range(3), f"{scratch}/out")
    with pytest.raises(Exception, match="made up"):
        publish(spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    assert publish(spark.range(4), f"{scratch}/out").count() == 4 and files_in(spark, f"{scratch}/out*") == ["out"]


def test_temporary_tables_go_and_others_stay(spark, scratch):
    kept = stage_path(spark, scratch, "kept")
    spark.range(1).write.parquet(kept)
    with temporary_tables(spark):
        inside = stage_path(spark, scratch, "inside")
        spark.range(1).write.parquet(inside)
    assert files_in(spark, kept) and not files_in(spark, inside)


def test_two_runs_leave_one_terms_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = deals.membership_terms(spark, root).count()
    before = len(files_in(spark, f"{output_root(spark)}/tables/*/membership_terms/*"))
    second = deals.membership_terms(spark, root)
    assert second.count() == first
    assert len(files_in(spark, f"{output_root(spark)}/published/*/membership_terms/*")) == 1
    assert len(files_in(spark, f"{output_root(spark)}/tables/*/membership_terms/*")) == before
