"""The interval join against hand-worked pairs."""

import datetime as dt

from pyspark.sql import functions as F

from memberflow.operators.intervals import STEP, interval_pairs, month_ranges


def day(text):
    return dt.datetime.strptime(text, "%Y-%m-%d")


def test_pairs_by_hand(spark):
    terms = [("a", 1, day("2020-01-31"), day("2020-03-01")), ("a", 2, day("2020-03-01"), day("2031-01-01")),
             ("a", 3, day("1000-01-01"), day("9000-01-01")), ("b", 4, day("2020-01-01"), day("2020-01-01")),
             ("b", 5, day("2021-01-01"), day("2020-01-01")), (None, 6, day("2020-01-01"), day("2021-01-01")),
             ("c", 7, None, day("2021-01-01"))]
    events = [("a", "x", day("2020-03-01")), ("a", "y", day("2020-01-30")), ("a", "z", day("9000-01-02")),
              ("b", "u", day("2020-01-01")), (None, "v", day("2020-01-01")), ("c", "w", day("2020-05-01")), ("a", "t", None)]
    left = spark.createDataFrame(terms, "account string, term int, start timestamp_ntz, end timestamp_ntz")
    right = spark.createDataFrame(events, "account string, event string, at timestamp_ntz")
    got = sorted((r.term, r.event) for r in interval_pairs(left, right, "account", "start", "end", "at").collect())
    assert got == [(1, "x"), (2, "x"), (3, "x"), (3, "y"), (4, "u")]
    half_open = interval_pairs(left, right, "account", "start", "end", "at", closed="left").collect()
    assert sorted((r.term, r.event) for r in half_open) == [(2, "x"), (3, "x"), (3, "y")]
    copies = month_ranges(left.where("term < 5"), "start", "end").groupBy("term").count().collect()
    assert all(r["count"] <= STEP + 1 for r in copies) and {r.term: r["count"] for r in copies}[1] == 3


def test_terms_of_many_months_are_not_broadcast(spark, scratch):
    # The file looks small to Spark, but the terms become 4,000 * 50 rows in the join.
    terms = spark.range(4000).select(
        F.lit("a").alias("account"), F.col("id").alias("term"), F.lit(day("2020-01-01")).cast("timestamp_ntz").alias("start"),
        F.lit(day("2024-01-31")).cast("timestamp_ntz").alias("end"))
    terms.write.parquet(f"{scratch}/terms")
    events = spark.createDataFrame([("a", "x", day("2021-05-01"))], "account string, event string, at timestamp_ntz")
    pairs = interval_pairs(spark.read.parquet(f"{scratch}/terms"), events, "account", "start", "end", "at")
    assert pairs.count() == 4000
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
