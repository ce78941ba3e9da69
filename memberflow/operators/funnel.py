"""Sales-funnel operators over the opportunity export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import presets as P
from memberflow.functions.dates import parse_timestamp
from memberflow.functions.rules import closed_flag, dropout_stage
from memberflow.functions.text import map_values
from memberflow.functions.text import null_count


def with_opportunity_times(opps: DataFrame,
                           columns: Sequence[tuple[str, str]] = P.OPPORTUNITY_DATE_COLUMNS,
                           formats: Sequence[str] = P.OPPORTUNITY_DATE_FORMATS) -> DataFrame:
    """Parse the raw date-time columns; text in no supported format becomes null."""
    return opps.withColumns({out: parse_timestamp(raw, formats) for raw, out in columns})


def with_missing_share(opps: DataFrame, cols: Sequence[str] = P.OPPORTUNITY_COLUMNS,
                       out: str = "missing_share") -> DataFrame:
    return opps.withColumn(out, null_count(cols).cast("double") / F.lit(float(len(cols))))


def with_calendar_parts(df: DataFrame, ts: str = "created_at") -> DataFrame:
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t), "quarter": F.quarter(t), "month": F.month(t),
        "quarter_period": F.concat(F.year(t).cast("string"), F.lit("Q"), F.quarter(t).cast("string")),
    })


def with_closed_flag(df: DataFrame, stage: str = "stage", out: str = "closed_status") -> DataFrame:
    return df.withColumn(out, closed_flag(stage))


def with_dropout_stage(df: DataFrame, out: str = "dropout_stage") -> DataFrame:
    return df.withColumn(out, dropout_stage("stage", "review_set_at", "review_done_at",
                                            "meeting_set_at"))


def with_funnel_ordinal(df: DataFrame, stage: str = "dropout_stage") -> DataFrame:
    """Funnel position 0..4 of a dropout stage, and the stage name read back from it."""
    forward = {s: i for i, s in enumerate(P.FUNNEL_ORDER)}
    backward = dict(enumerate(P.FUNNEL_ORDER))
    df = df.withColumn("funnel_ordinal", map_values(stage, forward, "int"))
    return df.withColumn("funnel_stage", map_values("funnel_ordinal", backward, "string"))


CLOSED_COLUMNS = ("opportunity_id", "account_id", "contact_id", "stage", "lead_source",
                  "created_at", "review_set_at", "review_done_at", "meeting_set_at",
                  "dropout_stage", "year", "quarter", "month", "quarter_period",
                  "missing_share", "closed_status")


def contactable(opps: DataFrame) -> DataFrame:
    return opps.where(F.col("contact_id").isNotNull())


def closed_opportunities(opps: DataFrame) -> DataFrame:
    """Contactable opportunities in a closing stage, with parsed times, dropout stage,
    calendar parts and completeness; a missing lead source reads as ``SELF GEN``."""
    df = contactable(opps).where(F.col("stage").isin(list(P.CLOSED_STAGES)))
    df = with_missing_share(df)
    df = with_opportunity_times(df, P.OPPORTUNITY_DATE_COLUMNS[:4])
    df = with_dropout_stage(with_calendar_parts(df))
    df = with_closed_flag(df)
    df = df.withColumn("lead_source", F.coalesce(F.col("lead_source"), F.lit(P.DEFAULT_LEAD_SOURCE)))
    return df.select(*CLOSED_COLUMNS)


def category_counts(closed: DataFrame, lead_sources: Sequence[tuple[str, str]],
                    stages: Sequence[tuple[str, str]],
                    keys: Sequence[str] = ("account_id", "created_at")) -> DataFrame:
    """Per account and creation time: total count and counts by lead source and stage.

    One grouped aggregation with a ``count_if`` per category, so absent
    categories are 0 and values outside the vocabulary only count in the total.
    Partial aggregation runs map-side, so a hot account is combined before the shuffle.
    """
    df = closed.where(F.col("account_id").isNotNull() & F.col("created_at").isNotNull())
    aggs = [F.count(F.lit(1)).alias("oppty_count")]
    aggs += [F.count_if(F.col("lead_source") == F.lit(name)).alias(field) for name, field in lead_sources]
    aggs += [F.count_if(F.col("dropout_stage") == F.lit(name)).alias(field) for name, field in stages]
    return df.groupBy(*keys).agg(*aggs)


def cycle_times(opps: DataFrame) -> DataFrame:
    """Calendar days from creation to each milestone of closed opportunities, by lead source.

    A milestone dated before the creation is out of order and left out of the quantiles.
    The quantiles are exact: Spark keeps one count per distinct number of days, so a
    frequent lead source needs no more memory than a rare one.
    """
    needed = ("created_at", *(time for _, time in P.FUNNEL_MILESTONES))
    df = contactable(opps).where(F.col("stage").isin(list(P.CLOSED_STAGES)))
    df = with_opportunity_times(df, [c for c in P.OPPORTUNITY_DATE_COLUMNS if c[1] in needed])
    source = F.coalesce(F.col("lead_source"), F.lit(P.DEFAULT_LEAD_SOURCE)).alias("lead_source")
    steps = F.array(*[F.struct(F.lit(name).alias("milestone"), F.datediff(time, "created_at").alias("days"))
                      for name, time in P.FUNNEL_MILESTONES])
    reached = F.when(F.col("days") >= 0, F.col("days"))
    return (df.where(F.col("created_at").isNotNull()).select(source, F.inline(steps))
            .groupBy("lead_source", "milestone")
            .agg(F.count(reached).alias("reached"), F.count_if(F.col("days") < 0).alias("out_of_order"),
                 F.percentile(reached, F.lit(0.5)).alias("median_days"),
                 F.percentile(reached, F.lit(0.9)).alias("p90_days")))


def one_hot(df: DataFrame, col: str, categories: Sequence[tuple[str, str]]) -> DataFrame:
    """One 0/1 column per category, 1 when the value equals the category exactly."""
    return df.withColumns({field: F.coalesce((F.col(col) == F.lit(name)).cast("int"), F.lit(0))
                           for name, field in categories})


def percent_text(part: str, total) -> "F.Column":
    """``part / total`` as a percent with two decimals and ``%``, rounded half to even.

    Computed in integer hundredths of a percent, so the rounding sees the exact ratio.
    """
    t = F.col(total) if isinstance(total, str) else F.lit(total)
    scaled = F.col(part).cast("long") * F.lit(10000)
    q = F.floor(scaled / t).cast("long")
    r = scaled - q * t
    up = (F.lit(2) * r > t) | ((F.lit(2) * r == t) & (q % 2 == 1))
    hundredths = q + up.cast("long")
    return F.concat((hundredths / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((hundredths % 100).cast("string"), 2, "0"), F.lit("%"))


def value_breakdown(df: DataFrame, col: str) -> DataFrame:
    """Count of each non-null value with its share of all non-null values as ``12.34%``,
    most frequent first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(col).alias("n")).collect()[0]["n"]
    out = counts.withColumn("share", percent_text("count", max(int(total), 1)))
    return out.orderBy(F.col("count").desc(), F.col(col))
