"""Plan shapes: pruned scans, pushed filters, no nested-loop joins, no Python in hot paths."""

from memberflow.plans import activity, deals, opportunities


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    p = plan(deals.drop_footer_rows(spark, root).select("deal_id"))
    assert "ReadSchema: struct<deal_id:string,opportunity_id:string>" in p
    assert "hashpartitioning" not in p


def test_interval_joins_are_equi_joins_without_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (opportunities.term_funnel_features(spark, root),
               activity.term_activity_features(spark, root),
               opportunities.term_opportunity_interval_join(spark, root)):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "EvalPython" not in p and "PythonUDF" not in p
