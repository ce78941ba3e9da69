"""Jobs that watch retention: member base, engagement, and how the churn model holds up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.operators import features as FT
from memberflow.operators import model as M
from memberflow.operators import retention as R
from memberflow.operators import sampling as S
from memberflow.operators.deals import with_activation
from memberflow.operators.funnel import with_opportunity_times
from memberflow.plans.activity import activity_features, cleaned, load_activity, load_files
from memberflow.plans.deals import AS_OF, load_deals, stored_terms, terms
from memberflow.plans.model import KEYS, SEED, TEST_SIZE, feature_table, fields, fitted_model
from memberflow.plans.opportunities import load_contract, load_opportunities
from memberflow.session import stage_path
from memberflow.sources.exports import contract_rows, table_path
from memberflow.sources.files import parquet_store

YEAR_AGO = dt.datetime(2023, 6, 30)


def membership_base_by_month(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Member accounts at each month end, with those joined and left, and the churn rate."""
    return R.member_base(stored_terms(spark, root, as_of), as_of)


def attorney_engagement_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Monthly engaged-or-hired rate over each term, to spot accounts that disengage."""
    return R.engagement_trend(stored_terms(spark, root, as_of), cleaned(spark, root), as_of)


def ranked_scores(scored: DataFrame, path: str) -> DataFrame:
    """Scored terms with their 0-based rank by renewal probability, ties by key.

    Rows are dealt to tasks by range and written, so each task numbers its own rows; the
    row counts of the ranges before it give the offset.
    """
    order = ["renew_probability", *KEYS]
    dealt = parquet_store(scored.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), path)
    counts = dealt.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__range").orderBy(*order)
    return dealt.join(offsets, "__range").withColumn(
        "rank", F.col("__before") + F.row_number().over(within) - 1).drop("__range", "__before")


def holdout_calibration(spark: SparkSession, root: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Predicted against observed renewal of the hold-out terms, by tenth of the prediction."""
    feats = fields(spark, root)
    rows = feature_table(spark, root).where(F.col("cohort") == "training")
    split = parquet_store(S.train_test_split(rows, KEYS, test_size, SEED), stage_path(spark, root, "calibration_split"))
    model = M.logistic_fit(split.where(F.col("split") == "train"), feats, "label", c=1.0, penalty="l2")
    scored = M.score(model, split.where(F.col("split") == "test"), [*KEYS, "label"])
    ranked = ranked_scores(scored.select(*KEYS, "label", "renew_probability"), stage_path(spark, root, "ranked_scores"))
    return R.calibration(ranked, split.where(F.col("split") == "test").count())


def churn_risk_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each feature adds to the churn risk of each undecided term.

    The length features say here which length a term has, not how often it was active.
    """
    rows = contract_rows(load_contract(spark, root))
    feats = [r["field_name"] for r in rows if r["is_feature"]]
    lengths = terms(spark, root).select(*KEYS, "length_bin")
    table = activity_features(spark, root)
    flagged = table.join(lengths, list(KEYS), "left").withColumns({
        field: F.coalesce(F.col("length_bin") == label, F.lit(False)).cast("bigint")
        for label, field in zip(P.LENGTH_BIN_LABELS, P.LENGTH_BIN_FIELDS, strict=True)}).select(table.columns)
    flagged = parquet_store(flagged, stage_path(spark, root, "length_flags"))
    scaled = parquet_store(FT.feature_table(flagged, [r["field_name"] for r in rows], feats),
                           stage_path(spark, root, "driver_features"))
    training = scaled.where(F.col("cohort") == "training")
    weights = dict(M.coefficients(fitted_model(spark, root, scaled)[0]))
    means = training.agg(*(F.avg(f).alias(f) for f in feats)).first().asDict()
    return R.churn_drivers(scaled.where(F.col("cohort") == "scoring"), weights, means, feats)


def known_at(spark: SparkSession, root: str, cutoff: dt.datetime) -> str:
    """A new table folder with what the exports under ``root`` held at ``cutoff``.

    Rows without a readable time stay.
    """
    folder, limit = stage_path(spark, root, "known_at"), F.lit(cutoff).cast("timestamp_ntz")

    def until(df: DataFrame, *times: str) -> DataFrame:
        for time in times:
            df = df.where(F.col(time).isNull() | (F.col(time) <= limit))
        return df

    deals, opportunities, activity = load_deals(spark, root), load_opportunities(spark, root), load_activity(spark, root)
    dated = [x for x in P.OPPORTUNITY_DATE_COLUMNS if x[0] in ("created_raw", "order_date_raw", "disposition_date_raw")]
    for name, table in {
        "deals": until(with_activation(deals), "activated_at").select(deals.columns),
        "opportunities": until(with_opportunity_times(opportunities, dated), *(out for _, out in dated)).select(
            opportunities.columns),
        "attorney_activity": until(activity, "exported_at"),
        "activity_files": load_files(spark, root),
        "column_contract": load_contract(spark, root),
    }.items():
        parquet_store(table, table_path(folder, name))
    return folder


def churn_backtest(spark: SparkSession, root: str, cutoff: dt.datetime = YEAR_AGO, as_of=AS_OF) -> DataFrame:
    """Renewal predictions made with what was known at ``cutoff``, with the outcome as of ``as_of``.

    Also stores how often each outcome met each prediction.
    """
    known = known_at(spark, root, cutoff)
    table = feature_table(spark, known, cutoff)
    model, _ = fitted_model(spark, known, table)
    scored = M.score(model, table.where(F.col("cohort") == "scoring"),
                     [*KEYS, "account_id", "start_date", "end_date", "status"])
    outcome = terms(spark, root, as_of).select(*KEYS, F.when(F.col("status") == P.RENEWAL, 1).when(
        F.col("status") == P.CHURNED, 0).alias("actual"))
    result = parquet_store(scored.join(outcome, list(KEYS), "left").select(
        *KEYS, "account_id", "start_date", "end_date", "status", "renew_probability", "prediction", "actual"),
        stage_path(spark, root, "backtest"))
    parquet_store(M.confusion_matrix(result.where("actual is not null"), "actual", "prediction"),
                  stage_path(spark, root, "backtest_confusion"))
    return result
