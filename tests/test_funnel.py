"""Funnel operators on small tables, with expected values worked out by hand."""

from memberflow import presets as P
from memberflow.operators import funnel as FN

RAW = ("contact_id", "stage", "lead_source", "created_raw", "review_set_raw", "review_done_raw",
       "meeting_set_raw", "disposition_date_raw")


def opportunities(spark, rows):
    missing = [c for c in P.OPPORTUNITY_COLUMNS if c not in RAW]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW))
    return df.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in missing])


def test_cycle_times(spark):
    day = "2024-03-{:02d} 23:59:00".format
    rows = [("c", "Deal", "Web", day(1), "2024-03-02 00:00:00", None, "TBD", "2024-03-01"),
            ("c", "No Deal", "Web", day(1), day(5), day(3), None, "2024-02-28"),
            ("c", "Deal", "Web", "3/1/2024 0:05", day(11), None, None, None),
            ("c", "Deal", None, day(1), None, None, None, "2024-03-31"),
            ("c", "Nurture", "Web", day(1), day(2), day(2), day(2), "2024-03-02"),
            (None, "Deal", "Web", day(1), day(2), None, None, None),
            ("c", "Deal", "Web", "junk", day(2), None, None, None)]
    got = {(r.lead_source, r.milestone): tuple(r)[2:] for r in FN.cycle_times(opportunities(spark, rows)).collect()}
    none = (0, 0, None, None)
    assert got == {
        ("Web", "review_set"): (3, 0, 4.0, 8.8),  # 1, 4 and 10 days
        ("Web", "review_done"): (1, 0, 2.0, 2.0), ("Web", "meeting_set"): none,
        ("Web", "disposition"): (1, 1, 0.0, 0.0),
        ("SELF GEN", "review_set"): none, ("SELF GEN", "review_done"): none, ("SELF GEN", "meeting_set"): none,
        ("SELF GEN", "disposition"): (1, 0, 30.0, 30.0)}
    assert FN.cycle_times(opportunities(spark, rows).limit(0)).count() == 0


def test_category_counts(spark):
    rows = [("a", 1, "Web", "Deal"), ("a", 1, "web", "Deal"), ("a", 1, "Web", "Other"), ("a", 2, "Fair", "Deal"),
            (None, 1, "Web", "Deal"), ("a", None, "Web", "Deal")]
    closed = spark.createDataFrame(rows, "account_id string, created_at int, lead_source string, dropout_stage string")
    got = FN.category_counts(closed, [("Web", "src_web"), ("Fair", "src_fair")], [("Deal", "deal")]).collect()
    assert sorted(map(tuple, got)) == [("a", 1, 3, 2, 0, 2), ("a", 2, 1, 0, 1, 1)]


def test_value_breakdown(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("B",), ("b",), ("c",)], "v string")
    assert [tuple(r) for r in FN.value_breakdown(df, "v").collect()] == [
        ("b", 3, "50.00%"), ("B", 1, "16.67%"), ("a", 1, "16.67%"), ("c", 1, "16.67%")]


def test_one_hot_needs_the_exact_value(spark):
    df = spark.createDataFrame([("Web",), ("web",), ("Web ",), (None,)], "s string")
    got = FN.one_hot(df, "s", [("Web", "web_flag"), ("Fair", "fair_flag")]).collect()
    assert [(r.web_flag, r.fair_flag) for r in got] == [(1, 0), (0, 0), (0, 0), (0, 0)]


def test_calendar_parts_and_ordinals(spark):
    df = spark.sql("SELECT * FROM VALUES (TIMESTAMP '2023-12-31 23:59:59', 'Deal'), (NULL, 'Case Review Set'), "
                   "(TIMESTAMP '2024-04-01 00:00:00', 'Please Check') AS t(created_at, dropout_stage)")
    got = FN.with_funnel_ordinal(FN.with_calendar_parts(df)).collect()
    assert [(r.year, r.quarter, r.month, r.quarter_period) for r in got] == [
        (2023, 4, 12, "2023Q4"), (None, None, None, None), (2024, 2, 4, "2024Q2")]
    assert [(r.funnel_ordinal, r.funnel_stage) for r in got] == [(4, "Deal"), (1, "Case Review Set"), (None, None)]
