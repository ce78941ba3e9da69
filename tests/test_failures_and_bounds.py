"""Jobs that must fail on bad input, and the approximate quantiles' rank bound."""

import datetime as dt

import numpy as np
import pytest

from memberflow.operators import activity as A
from memberflow.operators.deals import approx_quantile_edges
from memberflow.operators.features import contract_check, require_contract
from memberflow.sources.exports import ACTIVITY_SCHEMA, COLUMN_CONTRACT_SCHEMA


def test_approx_quartiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 500, 20_000)]
    df = spark.createDataFrame([(v,) for v in values], "months int")
    got = {r.q: r.edge for r in approx_quantile_edges(df, "months").collect()}
    s = np.sort(values)
    n = len(s)
    assert got[0.0] == s[0] and got[1.0] == s[-1]
    for q, edge in got.items():
        lo, hi = np.searchsorted(s, edge, "left"), np.searchsorted(s, edge, "right")
        # Some rank of a row holding this value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert [got[q] for q in sorted(got)] == sorted(got.values())


def activity_rows(spark, matched_raw):
    # Invented activity rows for the test; only the matched date varies.
    row = ("001A", matched_raw, "login", 1, "1", "1", "2.5", "1", "1", None, None, "3.5", "1",
           "activity_export_2020_01.csv", dt.datetime(2020, 2, 1))
    return spark.createDataFrame([row], ACTIVITY_SCHEMA)


def test_unparseable_matched_date_fails_the_job(spark):
    files = spark.createDataFrame([], "file_name string, exported_at timestamp_ntz, header array<string>")
    ok = A.union_exports(activity_rows(spark, "2020-01-15"), files).collect()
    assert ok[0].matched_at == dt.datetime(2020, 1, 15)
    assert A.union_exports(activity_rows(spark, None), files).collect()[0].matched_at is None
    with pytest.raises(Exception):
        A.union_exports(activity_rows(spark, "2020-02-31"), files).collect()


def test_metrics_outside_the_file_header_are_null(spark):
    files = spark.createDataFrame([("activity_export_2020_01.csv", dt.datetime(2020, 2, 1),
                                    ["account_id", "matched_raw", "matched_count"])],
                                  "file_name string, exported_at timestamp_ntz, header array<string>")
    row = A.union_exports(activity_rows(spark, "2020-01-15"), files).collect()[0]
    assert row.matched_count == "1" and row.has_login is None and row.avg_response_hours is None


def test_contract_mismatch_fails(spark):
    contract = spark.createDataFrame([("A", "a", 1, "key", False), ("B", "b", 2, "count", True)],
                                     COLUMN_CONTRACT_SCHEMA)
    good = spark.createDataFrame([("d", 1, 1, 2)], "deal_id string, seq int, a int, b int")
    require_contract(good, contract)
    bad = good.withColumnRenamed("b", "B")
    with pytest.raises(ValueError):
        require_contract(bad, contract)
    rows = {r.field_name: (r.in_table, r.in_contract) for r in contract_check(bad, contract).collect()}
    assert rows == {"a": (True, True), "b": (False, True), "B": (True, False)}
