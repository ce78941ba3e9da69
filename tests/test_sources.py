"""CSV scans and sinks, union by header, Parquet stores."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.sources.files import (
    csv_glob_scan,
    csv_scan,
    csv_sink,
    parquet_store,
    read_csv_with_schema,
)


def test_glob_scan_binds_columns_by_name(spark, scratch):
    files = {
        "a.csv": "account_id,matched_count,has_login\nx,1,0\ny,N/A,1\n",
        "b.csv": "has_login,account_id,matched_count\n1,z,5\n",
        "c.csv": "account_id,has_login\nw,0\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="latin-1") as fh:
            fh.write(text)
    listing = spark.createDataFrame(
        [(n, text.split("\n")[0].split(",")) for n, text in files.items()],
        "file_name string, header array<string>")
    schema = T.StructType([T.StructField("account_id", T.StringType()),
                           T.StructField("matched_count", T.StringType()),
                           T.StructField("has_login", T.StringType()),
                           T.StructField("export_file", T.StringType())])
    got = sorted(tuple(r) for r in csv_glob_scan(spark, listing, scratch, schema).collect())
    assert got == [("w", None, "0", "c.csv"), ("x", "1", "0", "a.csv"),
                   ("y", None, "1", "a.csv"), ("z", "5", "1", "b.csv")]


def test_latin1_csv_scan(spark, scratch):
    with open(f"{scratch}/d.csv", "w", encoding="latin-1") as fh:
        fh.write('name,n\n"Café, Inc",NULL\n')
    assert [tuple(r) for r in csv_scan(spark, f"{scratch}/d.csv").collect()] == [("Café, Inc", None)]


def test_csv_and_parquet_round_trips(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampNTZType()),
                           T.StructField("v", T.DoubleType())])
    rows = [("a", dt.datetime(2024, 2, 29, 10, 11, 12, 345678), 0.1 + 0.2), ("b", None, 1 / 3)]
    df = spark.createDataFrame(rows, schema)
    csv_sink(df, f"{scratch}/out")
    csv_sink(df, f"{scratch}/out")
    assert sorted(read_csv_with_schema(spark, f"{scratch}/out", schema).collect()) == sorted(df.collect())
    back = parquet_store(df.withColumn("p", F.lit("x")), f"{scratch}/pq", ["p"])
    assert sorted(back.drop("p").collect()) == sorted(df.collect())
