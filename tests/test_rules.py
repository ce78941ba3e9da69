"""Hand-worked cases of the business rules."""

import datetime as dt

import pytest

from memberflow import presets as P
from memberflow.functions.rules import dropout_stage, length_months
from memberflow.functions.text import clean_decimal, clean_strip_integer
from memberflow.operators import deals as D
from memberflow.operators.attribution import term_funnel_features
from memberflow.operators.features import min_max_scale
from memberflow.operators.funnel import percent_text

T = dt.datetime


def test_length_months(spark):
    rows = [("2 Year Membership", 24), ("18 Months", 18), ("24", 24), ("6 Months Membership", 72),
            ("1 year membership ", 12), ("36 months", 36), (" 24 ", 24), ("12.0", 12),
            ("1 month", None), ("TBD", None), ("no value", None), ("Lifetime Membership", None),
            ("Six Months", None)]
    df = spark.createDataFrame(rows, "t string, want int")
    got = df.select("want", length_months("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_length_months_strict_raises(spark):
    df = spark.createDataFrame([("Lifetime Membership",)], "t string")
    with pytest.raises(Exception):
        df.select(length_months("t", strict=True)).collect()


def test_dropout_stage(spark):
    d = T(2020, 1, 1)
    rows = [("No Deal", None, None, None, "Opportunity Created"),
            ("No Deal", None, d, None, "Case Review Completed"),
            ("No Deal", d, None, d, "Enrollment Meeting Set"),
            ("Prospect or Lead", d, None, None, "Case Review Set"),
            ("Prospect or Lead", None, None, None, "Opportunity Created"),
            ("Deal", None, None, d, "Deal"),
            ("Case Review Completed", None, None, d, "Case Review Completed"),
            ("Nurture", None, None, None, "Please Check"),
            (None, None, None, None, "Please Check")]
    df = spark.createDataFrame(rows, "stage string, a timestamp_ntz, b timestamp_ntz, c timestamp_ntz, want string")
    got = df.select("want", dropout_stage("stage", "a", "b", "c").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_metric_cleaning(spark):
    df = spark.createDataFrame([("1,234",), ("2.5",), ("-4",), ("45%",), (None,), ("1,022.26",)], "v string")
    dec = [r[0] for r in df.select(clean_decimal("v", "v")).collect()]
    assert dec == [1234.0, 2.5, -4.0, 45.0, 0.0, 1022.26]
    strip = [r[0] for r in df.select(clean_strip_integer("v", "v")).collect()]
    assert strip == [1234, 25, 4, 45, 0, 102226]


def test_metric_cleaning_fails_on_text(spark):
    df = spark.createDataFrame([("12",), ("lots",)], "v string")
    with pytest.raises(Exception):
        df.select(clean_decimal("v", "v")).collect()


def test_quantile_bins(spark):
    df = spark.createDataFrame([(m,) for m in (0, 6, 12, 18, 36, 60)], "months int")
    edges = D.quantile_edges(df, "months")
    assert edges.collect()[0].edges == [0.0, 7.5, 15.0, 31.5, 60.0]
    got = D.with_quantile_bins(df, "months", edges).orderBy("months").collect()
    assert [r.length_bin_ordinal for r in got] == [0, 0, 1, 2, 3, 3]
    assert got[0].length_bin == "Less than 1 year" and got[-1].length_bin == "3-5 years"


def test_quantile_bins_fail_on_repeated_edges(spark):
    df = spark.createDataFrame([(m,) for m in (12, 12, 12, 12, 36)], "months int")
    with pytest.raises(Exception):
        D.with_quantile_bins(df, "months", D.quantile_edges(df, "months")).collect()


def test_min_max_scale(spark):
    df = spark.createDataFrame([(1, 7), (3, 7)], "a int, b int")
    got = min_max_scale(df, ["a", "b"]).orderBy("a").collect()
    assert [(r.a, r.b) for r in got] == [(0.0, 0.0), (1.0, 0.0)]


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (5, 5), (1, 8)], "n long, t long")
    got = [r[0] for r in df.select(percent_text("n", "t")).collect()]
    assert got == ["3.12%", "33.33%", "66.67%", "100.00%", "12.50%"]


def hand_terms(spark):
    # Deals of six accounts labelled as of 2023-06-15 (fixed bins 0/12/18/36/60).
    rows = [("1", "A", T(2020, 1, 31), "New", 12), ("2", "A", T(2021, 1, 31), "Upgrade", 18),
            ("3", "B", T(2022, 3, 15), "New", 12), ("4", "C", T(2022, 6, 15), "New", 12),
            ("5", "D", T(2022, 8, 31), "New", 18), ("6", "E", T(2022, 1, 10), "New", 12),
            ("7", "E", None, "Renewal", 12), ("8", "F", T(2020, 5, 1), "New", 12),
            ("9", "F", T(2021, 5, 1), "no value", 36)]
    df = spark.createDataFrame(rows, "deal_id string, account_id string, activated_at timestamp_ntz, "
                                     "membership_type string, months int")
    df = D.with_fixed_length_bin(df, out="length_bin")
    return D.label_terms(D.successor_terms(df), T(2023, 6, 15))


def test_term_labels(spark):
    got = {r.deal_id: (r.end_date, r.status) for r in hand_terms(spark).collect()}
    assert got == {
        "1": (T(2021, 1, 31), P.RENEWAL), "2": (T(2022, 7, 31), P.CHURNED),
        "3": (T(2023, 3, 15), P.CHURNED), "4": (T(2023, 6, 15), P.EXPIRED),
        "5": (T(2024, 2, 29), P.ACTIVE), "6": (T(2023, 1, 10), P.RENEWAL),
        "9": (T(2024, 5, 1), P.ACTIVE)}


def test_repeated_deal_rows_follow_each_other(spark):
    rows = [("1", "A", T(2020, 1, 1), "New", 12)] * 3 + [("2", "A", T(2021, 1, 1), "Renewal", 12)]
    df = spark.createDataFrame(rows, "deal_id string, account_id string, activated_at timestamp_ntz, "
                                     "membership_type string, months int")
    df = D.with_fixed_length_bin(df, out="length_bin")
    got = sorted((r.deal_id, r.seq, r.next_start, r.has_successor)
                 for r in D.successor_terms(df).collect())
    assert got == [("1", 1, T(2020, 1, 1), True), ("1", 2, T(2020, 1, 1), True),
                   ("1", 3, T(2021, 1, 1), True), ("2", 1, None, False)]


def test_attribution_counts_boundary_twice(spark):
    terms = hand_terms(spark)
    counts = spark.createDataFrame(
        [("A", T(2020, 6, 1), 2), ("A", T(2021, 1, 31), 1), ("B", T(2019, 1, 1), 1)],
        "account_id string, created_at timestamp_ntz, oppty_count long")
    got = {r.deal_id: r for r in term_funnel_features(terms, counts, ["oppty_count"]).collect()}
    assert set(got) == {"1", "2", "3"}
    assert (got["1"].oppty_count, got["1"].len_less_than_1_year) == (3, 2)
    assert (got["2"].oppty_count, got["2"].len_1_2_years) == (1, 1)
    assert got["3"].oppty_count == 0 and got["3"].len_less_than_1_year == 0


def test_as_of_is_required(spark):
    with pytest.raises(ValueError):
        D.label_terms(hand_terms(spark), None)


def test_drop_columns_rejects_unknown_names(spark):
    # The two-row table of the original unit tests.
    df = spark.createDataFrame([(1, 3, 0), (2, 4, 1)], "X1 long, X2 long, Y long")
    assert D.drop_columns(df, ["X1"]).collect() == [(3, 0), (4, 1)]
    with pytest.raises(ValueError):
        D.drop_columns(df, ["X9"])
    assert df.select("X1", "X2").collect() == [(1, 3), (2, 4)]
    assert [r.Y for r in df.select("Y").collect()] == [0, 1]


def test_labels_do_not_depend_on_the_session_time_zone(spark):
    before = {r.deal_id: r.status for r in hand_terms(spark).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {r.deal_id: r.status for r in hand_terms(spark).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
