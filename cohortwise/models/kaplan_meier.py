"""Non-parametric survival analysis: Kaplan-Meier curves and the log-rank test.

All estimates are computed from a life table. Durations have two decimal places, so a group has at
most 100 rows per month of follow-up regardless of customer count, keeping window partitions small.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, HORIZON_MONTHS
from cohortwise.functions.numeric import safe_divide
from cohortwise.sources.scratch import materialize

DURATION = "observed_duration_t"
EVENT = "event_churned_e"

# Floating-point tolerance for checking whether the survival probability has dropped to 0.5.
MEDIAN_TOLERANCE = 1e-9


def _duration_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(DURATION)


def _at_risk_count(keys: Sequence[str]) -> Column:
    """Count subjects whose duration is at least this row's, including those censored at it."""
    exits = F.col("churn_events") + F.col("censored")
    window = _duration_window(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(exits).over(unbounded_window) - F.sum(exits).over(window) + exits


def life_table(
    subjects: DataFrame, keys: Sequence[str] = CHANNEL_KEYS, weight: Column | int = 1
) -> DataFrame:
    """Count churned and censored subjects per group and duration, dropping rows with null keys.

    Each input row represents ``weight`` subjects.
    """
    return (
        subjects.dropna(subset=[*keys, DURATION, EVENT])
        .groupBy(*keys, DURATION)
        .agg(
            F.sum(F.col(EVENT) * weight).alias("churn_events"),
            F.sum((1 - F.col(EVENT)) * weight).alias("censored"),
        )
    )


def kaplan_meier(table: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Compute the product-limit estimate at every duration of a life table."""
    conditional_survival = 1 - F.col("churn_events") / F.col("at_risk")
    return table.select(
        *keys,
        DURATION,
        _at_risk_count(keys).alias("at_risk"),
        "churn_events",
        "censored",
    ).withColumn(
        "survival_probability",
        F.product(conditional_survival).over(_duration_window(keys)),
    )


def kaplan_meier_curves(
    table: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate survival at whole months, with log-log Greenwood confidence bounds.

    Each step of the curve is exploded into the months it covers. The first step also covers
    all earlier months, where survival is 1.
    """
    window = _duration_window(keys)
    events = F.col("churn_events")
    at_risk = F.col("at_risk").cast("double")
    first_month = F.when(F.row_number().over(window) == 1, 0).otherwise(
        F.ceil(DURATION)
    )
    last_month = F.least(F.ceil(F.lead(DURATION).over(window)) - 1, F.lit(horizon))
    is_step_reached = F.col("tenure_month_t") >= F.col(DURATION)
    survival = F.when(is_step_reached, F.col("survival_probability")).otherwise(1.0)

    # Round the normal quantile to match tabulated values such as 1.959964.
    critical_value = round(NormalDist().inv_cdf(1 - alpha / 2), 6)
    half_width = F.zeroifnull(
        F.try_divide(critical_value * F.sqrt("greenwood"), F.abs(F.log(survival)))
    )
    return (
        kaplan_meier(table, keys)
        .withColumns(
            {
                "greenwood": F.sum(
                    safe_divide(events, at_risk * (at_risk - events))
                ).over(window),
                "first_month": first_month.cast("int"),
                "last_month": last_month.cast("int"),
            }
        )
        .filter(F.col("first_month") <= F.col("last_month"))
        .withColumn(
            "tenure_month_t", F.explode(F.sequence("first_month", "last_month"))
        )
        .select(
            *keys,
            "tenure_month_t",
            survival.alias("survival_probability_s_t"),
            F.pow(survival, F.exp(half_width)).alias("ci_lower_bound"),
            F.pow(survival, F.exp(-half_width)).alias("ci_upper_bound"),
        )
    )


def subject_counts() -> list[Column]:
    """Return aggregate expressions for a life table's ``customers`` and ``churned_customers``."""
    return [
        F.sum(F.col("churn_events") + F.col("censored")).alias("customers"),
        F.sum("churn_events").alias("churned_customers"),
    ]


def survival_summary(
    table: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    milestones: Sequence[int] = (3, 6, 12),
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute each group's milestone survival, median lifetime and restricted mean up to ``horizon``."""
    duration = F.col(DURATION)
    survival = F.col("survival_probability")
    start = F.least(duration.cast("double"), F.lit(horizon))
    end = F.least(
        F.lead(duration).over(_duration_window(keys)).cast("double"), F.lit(horizon)
    )
    is_median_reached = survival <= 0.5 + MEDIAN_TOLERANCE
    milestone_exprs = [
        F.min(F.when(duration <= month, survival).otherwise(1.0)).alias(
            f"survival_month_{month}"
        )
        for month in milestones
    ]
    return (
        kaplan_meier(table, keys)
        .withColumn("area", survival * (end - start))
        .groupBy(*keys)
        .agg(
            *subject_counts(),
            *milestone_exprs,
            F.min(F.when(is_median_reached, duration)).alias("median_lifetime"),
            (F.min(start) + F.sum("area")).alias("restricted_mean_lifetime"),
        )
    )


def _compute_pooled_cumulative_sums(table: DataFrame) -> DataFrame:
    """Compute cumulative sums over the life table pooled across groups, one row per duration."""
    events = F.col("churn_events")
    at_risk = F.col("pooled_at_risk").cast("double")
    tie_variance = F.zeroifnull(safe_divide(events * (at_risk - events), at_risk - 1))
    window = _duration_window([])
    return (
        table.groupBy(DURATION)
        .agg(F.sum(events).alias("churn_events"), F.sum("censored").alias("censored"))
        .withColumn("pooled_at_risk", _at_risk_count([]))
        .select(
            DURATION,
            F.sum(events / at_risk).over(window).alias("hazard"),
            F.sum(tie_variance / at_risk).over(window).alias("linear"),
            F.sum(tie_variance / at_risk**2).over(window).alias("quadratic"),
            F.max(F.when(tie_variance > 0, at_risk)).over(window).alias("contestants"),
        )
    )


def logrank_test(table: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group.

    Summation by parts rewrites sums over all durations as sums over the group's own durations,
    which avoids expanding each group to every duration.
    """
    table = materialize(table, "life-table")
    exits = F.col("churn_events") + F.col("censored")
    squared_at_risk_delta = exits * (2 * F.col("at_risk") - exits).cast("double")
    variance = F.sum(
        exits * F.col("linear") - squared_at_risk_delta * F.col("quadratic")
    )
    # If a group is the whole risk set at the first informative duration, it remains so: variance is exactly 0.
    group_at_risk = F.sum(F.when(F.col("contestants").isNotNull(), exits))
    has_other_groups = group_at_risk < F.max("contestants")
    excess_events = F.col("observed_events") - F.col("expected_events")
    return (
        table.join(_compute_pooled_cumulative_sums(table), DURATION)
        .withColumn("at_risk", _at_risk_count(keys))
        .groupBy(*keys)
        .agg(
            F.sum(exits).alias("customers"),
            F.sum("churn_events").alias("observed_events"),
            F.sum(exits * F.col("hazard")).alias("expected_events"),
            F.when(has_other_groups, variance).otherwise(0.0).alias("event_variance"),
        )
        .withColumn(
            "chi_square", safe_divide(excess_events**2, F.col("event_variance"))
        )
    )
