"""Signup counts and customer acquisition cost (CAC)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, CHANNEL_COL, STUDY_CUTOFF, STUDY_START
from cohortwise.functions.dates import month_starts
from cohortwise.functions.money import (
    TOTAL_TYPE,
    coalesce_total,
    rounded_ratio,
    sum_money,
    sum_money_or_zero,
)
from cohortwise.functions.numeric import safe_divide


def count_signups(
    customers: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Count registered customers per signup month, including those with no orders."""
    return customers.groupBy("signup_month", *keys).agg(
        F.count("*").alias("acquired_count")
    )


def acquisition_grid(
    signups: DataFrame,
    channels: DataFrame,
    start: date = STUDY_START,
    end: date = STUDY_CUTOFF,
) -> DataFrame:
    """Return signup counts for every month and listed channel, filling missing counts with 0."""
    grid = channels.select(
        F.explode(month_starts(start, end)).alias("signup_month"), CHANNEL_COL
    )
    return grid.join(signups, ["signup_month", CHANNEL_COL], "left").fillna(
        0, ["acquired_count"]
    )


def allocate_spend(
    cohorts: DataFrame,
    spend: DataFrame,
    size_col: str,
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Add each cohort month's spend and its decimal CAC, using ``size_col`` as the customer count.

    Spend is aggregated first so that multiple records in a month do not fan out the join.
    """
    monthly_spend = spend.groupBy(
        F.col("spend_month").alias("cohort_month"), *keys
    ).agg(sum_money("marketing_spend").alias("total_marketing_spend"))
    total_spend = coalesce_total("total_marketing_spend")
    return cohorts.join(monthly_spend, ["cohort_month", *keys], "left").withColumns(
        {
            "total_marketing_spend": total_spend,
            "channel_cac": rounded_ratio(total_spend, F.col(size_col), 2).cast(
                TOTAL_TYPE
            ),
        }
    )


def monthly_channel_cac(
    cohort_sizes: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add each cohort's spend and CAC; both are 0 for cohorts with no spend records."""
    allocated = allocate_spend(cohort_sizes, spend, "acquired_customers_count", keys)
    return allocated.withColumn("channel_cac", F.col("channel_cac").cast("double"))


def blended_cac(
    cohort_sizes: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Divide each group's total spend, including unallocated spend, by its acquired customers."""
    combined = cohort_sizes.select(*keys, "acquired_customers_count").unionByName(
        spend.select(*keys, "marketing_spend"), allowMissingColumns=True
    )
    return (
        combined.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("acquired_customers_count")).alias("acquired_customers"),
            sum_money_or_zero("marketing_spend").alias("total_spend"),
        )
        .withColumn(
            "blended_cac",
            safe_divide(F.col("total_spend"), F.col("acquired_customers")),
        )
    )


def unallocated_spend(spend: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """Summarize spend not allocated to any cohort, by month and channel, with the reason."""
    acquired = cohort_sizes.withColumnRenamed("cohort_month", "spend_month")
    reason = (
        F.when(F.col("spend_month").isNull(), "no_month")
        .when(F.col(CHANNEL_COL).isNull(), "no_channel")
        .when(F.dayofmonth("spend_month") != 1, "mid_month")
        .when(F.col("acquired_customers_count").isNull(), "no_acquisitions")
    )
    return (
        spend.groupBy("spend_month", CHANNEL_COL)
        .agg(
            F.count("*").alias("bookings"),
            sum_money_or_zero("marketing_spend").alias("lost_spend"),
        )
        .join(acquired, ["spend_month", CHANNEL_COL], "left")
        .select(
            "spend_month", CHANNEL_COL, reason.alias("reason"), "bookings", "lost_spend"
        )
        .filter(F.col("reason").isNotNull())
    )
