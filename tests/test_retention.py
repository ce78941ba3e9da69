"""Hand-worked cases of the retention measures. All rows are made up for the tests."""

import datetime as dt

from memberflow.operators import retention as R

D = dt.datetime
TERMS = "deal_id string, seq int, account_id string, status string, start_date timestamp_ntz, end_date timestamp_ntz"


def test_member_base_counts_an_account_once_and_sees_it_return(spark):
    terms = spark.createDataFrame([
        ("d1", 1, "a", "x", D(2024, 1, 31), D(2024, 3, 31)),   # active on 31 January and 29 February
        ("d2", 1, "a", "x", D(2024, 2, 1), D(2024, 3, 1)),     # overlaps d1
        ("d3", 1, "a", "x", D(2024, 4, 2), D(2030, 1, 1)),     # returns
        ("d4", 1, "b", "x", D(2024, 2, 2), D(2024, 2, 20)),    # between two month ends
    ], TERMS)
    rows = sorted(tuple(r) for r in R.member_base(terms, D(2024, 5, 31)).collect())
    assert rows == [(dt.date(2024, 1, 31), 1, 1, 0, None), (dt.date(2024, 2, 29), 1, 0, 0, 0.0),
                    (dt.date(2024, 3, 31), 0, 0, 1, 1.0), (dt.date(2024, 4, 30), 1, 1, 0, None),
                    (dt.date(2024, 5, 31), 1, 0, 0, 0.0)]


def test_engagement_changes_skip_months_without_activity(spark):
    terms = spark.createDataFrame([("d", 1, "a", "x", D(2024, 1, 10), D(2024, 3, 5))], TERMS)
    activity = spark.createDataFrame([
        ("a", D(2024, 1, 10), 4.0, 1.0), ("a", D(2024, 1, 10), 4.0, 1.0), ("a", D(2024, 3, 5), 2.0, 1.0),
        ("a", D(2024, 3, 6), 9.0, 9.0), (None, D(2024, 1, 11), 9.0, 9.0)],
        "account_id string, matched_at timestamp_ntz, matched_count double, engaged_or_hired_count double")
    rows = sorted(tuple(r)[4:] for r in R.engagement_trend(terms, activity, D(2024, 6, 30)).collect())
    assert rows == [(dt.date(2024, 1, 1), 8.0, 2.0, 0.25, None), (dt.date(2024, 2, 1), 0.0, 0.0, None, None),
                    (dt.date(2024, 3, 1), 2.0, 1.0, 0.5, 0.25)]


def test_calibration_groups_differ_by_one_at_most(spark):
    ranked = spark.createDataFrame([(i, i / 10, i % 2) for i in range(5)], "rank long, renew_probability double, label int")
    rows = sorted(tuple(r)[:3] for r in R.calibration(ranked, 5, groups=3).collect())
    assert rows == [(1, 2, 1), (2, 2, 1), (3, 1, 0)]


def test_drivers_rank_by_contribution_then_order(spark):
    rows = spark.createDataFrame([("d", 1, 1.0, 0.0, 0.0)], "deal_id string, seq int, p double, q double, r double")
    out = R.churn_drivers(rows, {"p": 2.0, "q": 1.0, "r": 0.0}, {"p": 0.5, "q": 0.5, "r": 0.0}, ["r", "p", "q"])
    assert sorted((x.driver_rank, x.feature, x.contribution) for x in out.collect()) == [
        (1, "q", 0.5), (2, "r", 0.0), (3, "p", -1.0)]
