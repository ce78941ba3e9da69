"""Unusual texts in dates, lengths, CSV values and file names, and tables that outlive later jobs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.functions.dates import add_months, parse_timestamp
from memberflow.functions.rules import length_months
from memberflow.plans import opportunities
from memberflow.sources.files import csv_glob_scan, csv_sink, read_csv_with_schema


def test_a_trailing_line_break_makes_a_date_unparseable(spark):
    df = spark.createDataFrame([("2021-01-02",), ("2021-01-02\n",), ("1/2/2021 3:04\n",)], "d string")
    got = [r[0] for r in df.select(parse_timestamp("d", ["yyyy-MM-dd", "M/d/yyyy H:mm"])).collect()]
    assert got == [dt.datetime(2021, 1, 2), None, None]


def test_huge_lengths_are_null_or_far_ends_but_no_errors(spark):
    df = spark.createDataFrame([("999999999999999999 year membership",), ("2 year membership",)], "t string")
    assert [r[0] for r in df.select(length_months("t")).collect()] == [None, 24]
    start = spark.range(1).select(F.lit("2021-01-31 05:00:00").cast("timestamp_ntz").alias("s"))
    ends = start.select(add_months("s", F.lit(999_999_999)), add_months("s", F.lit(1)), add_months("s", F.lit(-1))).first()
    assert tuple(ends) == (dt.datetime(9999, 12, 31, 23, 59, 59), dt.datetime(2021, 2, 28, 5), dt.datetime(2020, 12, 31, 5))


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    rows = [(" a ", 1), ("two\nlines", 2), ('say "hi", \\ now', 3), (None, 4)]
    csv_sink(spark.createDataFrame(rows, schema), f"{scratch}/out")
    back = read_csv_with_schema(spark, f"{scratch}/out", schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_file_names_with_blanks(spark, scratch):
    with open(f"{scratch}/a b+c.csv", "w") as file:
        file.write("x\n1\n")
    listing = spark.createDataFrame([("a b+c.csv", ["x"])], "file_name string, header array<string>")
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("export_file", T.StringType())])
    assert csv_glob_scan(spark, listing, scratch, schema).collect()[0].export_file == "a b+c.csv"


def test_results_stay_readable_after_other_jobs(spark, data_dir):
    first = opportunities.term_funnel_features(spark, f"{data_dir}/sf0.001")
    rows = first.count()
    opportunities.boundary_event_report(spark, f"{data_dir}/sf0.001").count()
    opportunities.term_funnel_features(spark, f"{data_dir}/odd").count()
    assert first.count() == rows
