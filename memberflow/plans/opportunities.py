"""Jobs over the opportunity export and its attribution to membership terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.functions.dates import parse_timestamp
from memberflow.functions.rules import interval_position as position_expr
from memberflow.operators import funnel as FN
from memberflow.operators.attribution import term_funnel_features as build_funnel_features
from memberflow.operators.intervals import interval_pairs, keyed_pairs, with_keys_present
from memberflow.plans.deals import AS_OF, stored_terms as load_terms
from memberflow.session import stage_path
from memberflow.sources.files import parquet_store
from memberflow.sources.exports import (
    category_vocabulary,
    read_column_contract,
    read_opportunities,
    table_path,
)


def load_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return read_opportunities(spark, table_path(root, "opportunities"))


def load_contract(spark: SparkSession, root: str) -> DataFrame:
    return read_column_contract(spark, table_path(root, "column_contract"))


def lead_source_vocabulary(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    return category_vocabulary(load_contract(spark, root), "lead_source")


def stage_vocabulary() -> list[tuple[str, str]]:
    return list(zip(P.FUNNEL_ORDER, P.STAGE_FIELDS))


def closed(spark: SparkSession, root: str) -> DataFrame:
    return FN.closed_opportunities(load_opportunities(spark, root))


def counts(spark: SparkSession, root: str, sources: list[tuple[str, str]] | None = None) -> DataFrame:
    sources = sources if sources is not None else lead_source_vocabulary(spark, root)
    return FN.category_counts(closed(spark, root), sources, stage_vocabulary())


def opportunities_export_scan(spark: SparkSession, root: str) -> DataFrame:
    """All opportunity rows as text with missing-value tokens as null."""
    return load_opportunities(spark, root)


def parse_opportunity_dates(spark: SparkSession, root: str) -> DataFrame:
    """The eight opportunity date-time columns parsed, bad text to null."""
    df = FN.with_opportunity_times(load_opportunities(spark, root))
    return df.select("opportunity_id", *[out for _, out in P.OPPORTUNITY_DATE_COLUMNS])


def opportunity_row_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing raw values of each contactable opportunity."""
    df = FN.with_missing_share(FN.contactable(load_opportunities(spark, root)))
    return df.select("opportunity_id", "missing_share")


def opportunity_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter, month and quarter period of each opportunity's creation."""
    df = FN.with_opportunity_times(FN.contactable(load_opportunities(spark, root)),
                                   P.OPPORTUNITY_DATE_COLUMNS[:1])
    return FN.with_calendar_parts(df).select("opportunity_id", "year", "quarter", "month",
                                             "quarter_period")


def closed_flag(spark: SparkSession, root: str) -> DataFrame:
    """Closed or ongoing, by exact stage."""
    return FN.with_closed_flag(load_opportunities(spark, root)).select(
        "opportunity_id", "stage", "closed_status")


def funnel_dropout_stage(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stage where each contactable opportunity left."""
    df = FN.with_opportunity_times(FN.contactable(load_opportunities(spark, root)),
                                   P.OPPORTUNITY_DATE_COLUMNS[:4])
    return FN.with_dropout_stage(df).select("opportunity_id", "stage", "dropout_stage")


def funnel_stage_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dropout stage to funnel position 0..4 and back."""
    return FN.with_funnel_ordinal(closed(spark, root)).select(
        "opportunity_id", "dropout_stage", "funnel_ordinal", "funnel_stage")


def closed_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Closed, contactable opportunities with parsed times and dropout stage."""
    return closed(spark, root)


def opportunity_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Closed opportunities per account and creation time, by lead source and stage."""
    return counts(spark, root)


def lead_source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Lead source values with their count and share, most frequent first."""
    return FN.value_breakdown(load_opportunities(spark, root), "lead_source")


def funnel_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Days that closed opportunities took to each funnel milestone, by lead source."""
    return FN.cycle_times(load_opportunities(spark, root))


def one_hot_lead_source(spark: SparkSession, root: str) -> DataFrame:
    """0/1 lead-source indicators of each closed opportunity."""
    vocab = lead_source_vocabulary(spark, root)
    return FN.one_hot(closed(spark, root), "lead_source", vocab).select(
        "opportunity_id", *[f for _, f in vocab])


def opportunity_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of data-quality defects in the opportunity export."""
    opps = load_opportunities(spark, root)
    vocab = [name for name, _ in lead_source_vocabulary(spark, root)]
    created = parse_timestamp("created_raw", P.OPPORTUNITY_DATE_FORMATS)
    opps = opps.withColumn("created_at", created)
    totals = opps.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("contact_id").isNull()).alias("null_contact"),
        F.count_if(F.col("account_id").isNull()).alias("null_account"),
        F.count_if(F.col("created_raw").isNotNull() & F.col("created_at").isNull())
        .alias("unparseable_created"),
        F.count_if(F.col("stage").isin(list(P.CLOSED_STAGES))).alias("closed"),
        F.count_if(F.col("lead_source").isNotNull() & ~F.col("lead_source").isin(vocab))
        .alias("off_vocabulary_lead_source"))
    shared = (opps.where(F.col("account_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("account_id", "created_at").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                   .alias("shared_account_created")))
    names = ["rows", "null_contact", "null_account", "unparseable_created", "closed",
             "off_vocabulary_lead_source"]

    def stack(wide, cols):
        rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint")
                                            .alias("row_count")) for n in cols]))
        return wide.select(rows.alias("s")).select("s.*")

    return stack(totals, names).unionByName(stack(shared, ["shared_account_created"]))


def funnel_conversion_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Dropout stage mix of closed opportunities per creation quarter."""
    df = closed(spark, root).where(F.col("created_at").isNotNull())
    mix = df.groupBy("quarter_period", "dropout_stage").agg(F.count(F.lit(1)).alias("opportunities"))
    per_quarter = Window.partitionBy("quarter_period")
    return mix.withColumn("share", F.col("opportunities") / F.sum("opportunities").over(per_quarter))


# ---------------------------------------------------------------- attribution

def measure_fields(spark: SparkSession, root: str,
                   sources: list[tuple[str, str]] | None = None) -> list[str]:
    sources = sources if sources is not None else lead_source_vocabulary(spark, root)
    return ["oppty_count"] + [f for _, f in sources] + list(P.STAGE_FIELDS)


def stored_counts(spark: SparkSession, root: str,
                  sources: list[tuple[str, str]] | None = None) -> DataFrame:
    """Category counts written once and read back (the interval joins read them twice)."""
    return parquet_store(counts(spark, root, sources),
                         stage_path(spark, root, "opportunity_category_counts"))


def term_funnel_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Opportunity counts and length features attributed to each term by date range."""
    sources = lead_source_vocabulary(spark, root)
    return build_funnel_features(load_terms(spark, root, as_of), stored_counts(spark, root, sources),
                                 measure_fields(spark, root, sources))


def stored_funnel_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return parquet_store(term_funnel_features(spark, root, as_of),
                         stage_path(spark, root, "term_funnel_features"))


def interval_position(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Position of each closed opportunity's creation against each term of its account."""
    t = load_terms(spark, root, as_of).select("deal_id", "seq", "account_id", "start_date", "end_date")
    o = closed(spark, root).select("opportunity_id", "account_id", "created_at")
    pairs = keyed_pairs(t.where(F.col("account_id").isNotNull()), o, "account_id")
    return pairs.select("deal_id", "seq", "opportunity_id",
                        position_expr("created_at", "start_date", "end_date").alias("position"))


def term_opportunity_interval_join(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Left interval join of terms to the opportunity counts of their account."""
    t = load_terms(spark, root, as_of).select("deal_id", "seq", "account_id", "start_date", "end_date")
    c = stored_counts(spark, root).select("account_id", "created_at", "oppty_count")
    base = with_keys_present(t, c, "account_id")
    pairs = interval_pairs(base, c, "account_id", "start_date", "end_date", "created_at")
    unmatched = base.join(pairs.select("deal_id", "seq"), ["deal_id", "seq"], "left_anti")
    unmatched = unmatched.withColumns({"created_at": F.lit(None).cast("timestamp_ntz"),
                                       "oppty_count": F.lit(None).cast("bigint")})
    return pairs.unionByName(unmatched)


def masked_term_opportunity_pairs(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every term with every count row of its account, measures nulled outside the term."""
    t = load_terms(spark, root, as_of).select("deal_id", "seq", "account_id", "start_date", "end_date")
    c = counts(spark, root)
    measures = measure_fields(spark, root)
    pairs = keyed_pairs(t.where(F.col("account_id").isNotNull()), c, "account_id")
    in_range = (F.col("start_date") <= F.col("created_at")) & (F.col("created_at") <= F.col("end_date"))
    pairs = pairs.withColumn("in_range", F.coalesce(in_range, F.lit(False)))
    return pairs.select("deal_id", "seq", "created_at", "in_range",
                        *[F.when(F.col("in_range"), F.col(m)).alias(m) for m in measures])


def boundary_event_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Opportunity times that count for two or more terms of an account."""
    t = load_terms(spark, root, as_of).select("deal_id", "seq", "account_id", "start_date", "end_date")
    c = counts(spark, root).select("account_id", "created_at", "oppty_count")
    pairs = interval_pairs(t, c, "account_id", "start_date", "end_date", "created_at")
    return (pairs.groupBy("account_id", "created_at")
            .agg(F.count(F.lit(1)).alias("terms_matched"), F.max("oppty_count").alias("oppty_count"))
            .where(F.col("terms_matched") >= 2))


def renewal_rate_by_lead_source(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Renewal rate of decided terms touched by each lead source."""
    vocab = lead_source_vocabulary(spark, root)
    f = term_funnel_features(spark, root, as_of).where(F.col("status").isin(P.RENEWAL, P.CHURNED))
    renewed = F.col("status") == P.RENEWAL
    aggs = []
    for _, field in vocab:
        aggs += [F.count_if(F.col(field) > 0).alias(f"{field}__n"),
                 F.count_if((F.col(field) > 0) & renewed).alias(f"{field}__r")]
    wide = f.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("lead_source"), F.col(f"{field}__n").alias("terms_with_source"),
                 F.col(f"{field}__r").alias("renewed")) for name, field in vocab]))
    out = wide.select(stack.alias("s")).select("s.*")
    return out.withColumn("renewal_rate", F.when(F.col("terms_with_source") > 0,
                                                 F.col("renewed") / F.col("terms_with_source")))
