"""Retention measures over the term table: member base, engagement, calibration and drivers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.dates import month_index
from memberflow.operators.attribution import TERM_KEY
from memberflow.operators.intervals import interval_pairs


def month_start(index: str | Column) -> Column:
    """First day of a month given as months since year 0."""
    index = F.col(index) if isinstance(index, str) else index
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def member_base(terms: DataFrame, as_of) -> DataFrame:
    """Accounts with a running term at each month end up to ``as_of``, with those joined and left.

    Terms become distinct (account, month) rows first. An account joins in a month whose
    predecessor it lacks, and leaves in the month after one whose successor it lacks; so
    the months need no comparison with each other.
    """
    last = month_index(F.lit(as_of).cast("timestamp_ntz"))
    dated = terms.where(F.col("start_date").isNotNull())

    def closing(day: str) -> Column:
        return F.last_day(day).cast("timestamp_ntz")

    first = month_index("start_date") + (closing("start_date") < F.col("start_date")).cast("int")
    final = F.least(month_index("end_date") - (closing("end_date") >= F.col("end_date")).cast("int"), last)
    months = (dated.select("account_id", first.alias("lo"), final.alias("hi")).where("lo <= hi")
              .select("account_id", F.explode(F.sequence("lo", "hi")).alias("month")).distinct())
    by_account = Window.partitionBy("account_id").orderBy("month")
    runs = months.select("month", F.lag("month").over(by_account).alias("before"), F.lead("month").over(by_account).alias("after"))
    active = runs.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("before").isNull() | (F.col("before") < F.col("month") - 1)).alias("joined"))
    left = (runs.where("after is null or after > month + 1").groupBy((F.col("month") + 1).alias("month"))
            .agg(F.count(F.lit(1)).alias("left_accounts")))
    spine = (dated.agg(F.min(month_index("start_date")).alias("lo")).where(F.col("lo") <= last)
             .select(F.explode(F.sequence("lo", last)).alias("month")))
    counts = spine.join(active, "month", "left").join(left, "month", "left").na.fill(0)
    before = F.col("active_accounts") - F.col("joined") + F.col("left_accounts")
    return counts.select(F.last_day(month_start("month")).alias("month_end"), "active_accounts", "joined", "left_accounts",
                         F.when(before > 0, F.col("left_accounts") / before).alias("churn_rate"))


def engagement_trend(terms: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """Engaged-or-hired rate of each term and month up to ``as_of``, and its change.

    ``activity`` has account_id, matched_at, matched_count and engaged_or_hired_count; it is
    summed per account and day before it meets the terms.
    """
    sums = ("matched_count", "engaged_or_hired_count")
    daily = activity.where("account_id is not null and matched_at is not null").groupBy(
        "account_id", "matched_at").agg(*(F.sum(c).alias(c) for c in sums))
    counted = (interval_pairs(terms.select(*TERM_KEY, "account_id", "start_date", "end_date"), daily,
                              "account_id", "start_date", "end_date", "matched_at")
               .groupBy(*TERM_KEY, month_index("matched_at").alias("__month")).agg(*(F.sum(c).alias(c) for c in sums)))
    last = F.least(month_index("end_date"), month_index(F.lit(as_of).cast("timestamp_ntz")))
    months = (terms.select(*TERM_KEY, "account_id", "status", month_index("start_date").alias("lo"), last.alias("hi"))
              .where("lo <= hi").withColumn("__month", F.explode(F.sequence("lo", "hi"))))
    rows = months.join(counted, [*TERM_KEY, "__month"], "left").na.fill(0.0, list(sums))
    rows = rows.withColumn("engaged_rate", F.when(
        F.col("matched_count") != 0, F.col("engaged_or_hired_count") / F.col("matched_count")))
    earlier = Window.partitionBy(*TERM_KEY).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*TERM_KEY, "account_id", "status", month_start("__month").alias("month"),
                       *(F.col(c).cast("double").alias(c) for c in sums), "engaged_rate",
                       (F.col("engaged_rate") - F.last("engaged_rate", ignorenulls=True).over(earlier)).alias("rate_change"))


def calibration(ranked: DataFrame, total: int, groups: int = 10) -> DataFrame:
    """Mean predicted against observed renewal rate for equal groups of ranked terms.

    ``ranked`` has a 0-based ``rank`` by ``renew_probability``, and ``label``. Group sizes
    differ by at most one, larger groups first.
    """
    size, extra = divmod(total, groups)
    in_larger = F.col("rank") < extra * (size + 1)
    group = F.when(in_larger, F.floor(F.col("rank") / (size + 1))).otherwise(
        extra + F.floor((F.col("rank") - extra * (size + 1)) / max(size, 1))) + 1
    return ranked.groupBy(group.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("terms"), F.sum("label").cast("bigint").alias("renewed"),
        F.avg("renew_probability").alias("mean_predicted"), F.avg("label").alias("observed_rate"))


def churn_drivers(rows: DataFrame, weights: Mapping[str, float], means: Mapping[str, float],
                  features: Sequence[str]) -> DataFrame:
    """What each feature adds to a term's log-odds of churn compared with the average, ranked.

    A term's features are ranked inside its row, ties in the order of ``features``.
    """
    parts = F.array(*(F.struct(
        (F.lit(weights[f]) * (F.col(f) - F.lit(means[f]))).alias("renewal"), F.lit(i).alias("ordinal"),
        F.lit(f).alias("feature"), F.col(f).alias("value")) for i, f in enumerate(features)))
    ranked = rows.select(*TERM_KEY, F.posexplode(F.array_sort(parts)).alias("at", "part"))
    return ranked.select(*TERM_KEY, "part.feature", "part.value", (0.0 - F.col("part.renewal")).alias("contribution"),
                         (F.col("at") + 1).alias("driver_rank"))
