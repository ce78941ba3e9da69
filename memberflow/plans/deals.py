"""Jobs over the deal export: cleaning steps, membership terms and their summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.operators import deals as D
from memberflow.session import published_path, stage_path, temporary_tables
from memberflow.sources.exports import read_deals, table_path
from memberflow.sources.files import parquet_store, publish

# Exports run to this day; terms are labelled as of its start.
AS_OF = dt.datetime(2024, 6, 30)


def load_deals(spark: SparkSession, root: str) -> DataFrame:
    return read_deals(spark, table_path(root, "deals"))


def terms(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return D.membership_terms(load_deals(spark, root), as_of)


def stored_terms(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The term table written once and read back, for jobs that read it more than once."""
    return parquet_store(terms(spark, root, as_of), stage_path(spark, root, "membership_terms"))


def deals_export_scan(spark: SparkSession, root: str) -> DataFrame:
    """All deal rows as text with missing-value tokens as null."""
    return load_deals(spark, root)


def drop_footer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Deal rows with an opportunity id; footer lines and id-less rows go."""
    return D.drop_footer_rows(load_deals(spark, root))


def drop_deal_columns(spark: SparkSession, root: str) -> DataFrame:
    """Deals without the columns no later step reads; unknown names fail."""
    return D.drop_columns(load_deals(spark, root), P.UNUSED_DEAL_COLUMNS)


def parse_deal_dates(spark: SparkSession, root: str) -> DataFrame:
    """Activation text parsed to a timestamp, bad text to null."""
    df = D.with_activation(D.drop_footer_rows(load_deals(spark, root)))
    return df.select("deal_id", "activated_raw", "activated_at")


def waitlist_flag(spark: SparkSession, root: str) -> DataFrame:
    """Waitlist deals with no activation value."""
    df = D.with_waitlist_flag(D.drop_footer_rows(load_deals(spark, root)))
    return df.select("deal_id", "deal_name", "activated_raw", "waitlisted")


def waitlist_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Deals without any row whose id is a flagged waitlist deal."""
    return D.exclude_waitlisted(D.drop_footer_rows(load_deals(spark, root)))


def deal_row_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Nearly complete deals annotated with their share of missing key values."""
    df = D.exclude_waitlisted(D.drop_footer_rows(load_deals(spark, root)))
    df = D.with_missing_share(df, P.DEAL_COMPLETENESS_COLUMNS)
    return df.where(F.col("missing_share") <= P.DEAL_MAX_MISSING_SHARE).select(
        "deal_id", "account_id", "missing_share")


def length_sentinel_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Installment count used where the membership length is a placeholder."""
    df = D.with_length_used(D.drop_footer_rows(load_deals(spark, root)))
    return df.select("deal_id", "membership_length", "installments", "membership_length_used")


def membership_length_months(spark: SparkSession, root: str) -> DataFrame:
    """Free-text membership length converted to months."""
    df = D.with_months(D.with_length_used(D.drop_footer_rows(load_deals(spark, root))))
    return df.select("deal_id", "membership_length_used", F.col("months").cast("int"))


def membership_length_quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned deals binned at the exact length quartiles."""
    return D.binned_deals(load_deals(spark, root)).select(
        "deal_id", "months", "length_bin_ordinal", "length_bin", "lower_edge", "upper_edge")


def approx_length_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length quartile edges within a 1% rank error."""
    return D.approx_quantile_edges(D.cleaned_deals(load_deals(spark, root)), "months")


def deal_successors(spark: SparkSession, root: str) -> DataFrame:
    """Each deal with the next deal of its account."""
    return D.successor_terms(D.binned_deals(load_deals(spark, root))).select(
        "deal_id", "seq", "account_id", "start_date", "next_start", "next_type", "has_successor")


def membership_terms(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Labelled membership terms as of an instant, published as a Parquet table."""
    with temporary_tables(spark):
        return publish(terms(spark, root, as_of).select(*D.TERM_COLUMNS),
                       published_path(spark, root, "membership_terms", "terms"))


def term_status_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Number of terms per status."""
    return terms(spark, root, as_of).groupBy("status").agg(F.count(F.lit(1)).alias("terms"))


def deal_cleaning_funnel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Deal rows surviving each cleaning checkpoint."""
    deals = load_deals(spark, root)
    return D.cleaning_funnel(deals, D.membership_terms(deals, as_of))


def practice_area_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of practice areas of each deal, single or multiple."""
    df = D.with_practice_areas(D.drop_footer_rows(load_deals(spark, root)))
    return df.select("deal_id", "practice_area_count", "practice_area_type")


def length_bin_labels(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Term lengths labelled by the fixed month edges."""
    return D.with_fixed_length_bin(terms(spark, root, as_of)).select(
        "deal_id", "seq", "months", "fixed_length_bin")


def account_retention_history(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per account: terms, renewals, churns, first start, last end and latest status."""
    t = terms(spark, root, as_of)
    latest = F.max_by(F.col("status"), F.struct(F.col("start_date"), F.col("deal_id"), F.col("seq")))
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("terms"),
        F.count_if(F.col("status") == P.RENEWAL).alias("renewals"),
        F.count_if(F.col("status") == P.CHURNED).alias("churned"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        latest.alias("latest_status"))


def duplicate_term_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Terms repeating account, start and end."""
    t = terms(spark, root, as_of)
    return (t.groupBy("account_id", "start_date", "end_date")
            .agg(F.count(F.lit(1)).alias("term_count"),
                 F.countDistinct("deal_id").alias("distinct_deals"))
            .where(F.col("term_count") > 1))


def renewal_rate_by_length_bin(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Renewal rate of decided terms per length bin."""
    t = terms(spark, root, as_of).where(F.col("status").isin(P.RENEWAL, P.CHURNED))
    return (t.groupBy("length_bin")
            .agg(F.count(F.lit(1)).alias("terms"),
                 F.count_if(F.col("status") == P.RENEWAL).alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed") / F.col("terms")))


def cohort_renewal_curve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Retention by cohort: per first-term start year, the share of accounts that
    reached their 1st, 2nd, 3rd ... term.

    Terms are reduced to one row per account (cohort year, number of terms) and
    then to a histogram per cohort before the curve is expanded, so even an
    account with a huge number of terms costs one row.
    """
    per_account = terms(spark, root, as_of).groupBy("account_id").agg(
        F.year(F.min("start_date")).alias("cohort_year"), F.count(F.lit(1)).alias("n_terms"))
    histogram = per_account.groupBy("cohort_year", "n_terms").agg(F.count(F.lit(1)).alias("accounts"))
    curve = (histogram.withColumn("term_number", F.explode(F.sequence(F.lit(1), F.col("n_terms").cast("int"))))
             .groupBy("cohort_year", "term_number").agg(F.sum("accounts").alias("accounts")))
    cohort = Window.partitionBy("cohort_year")
    return curve.select(
        F.col("cohort_year").cast("int"), F.col("term_number").cast("int"),
        F.col("accounts").cast("bigint"),
        (F.col("accounts") / F.max("accounts").over(cohort)).alias("retention"))
