"""Maximum-likelihood Weibull retention curves, S(t) = exp(-(rate * t)^shape), from life tables.

For a given shape each rate has a closed form, which leaves one monotone equation in the shape.
Durations are normalized by the group's maximum and log-transformed to avoid overflow.
With n subjects and a mean event log time of -1 / k, the shape lies in [k, k * (1 + ln n)].
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, WEIBULL_RATE
from cohortwise.errors import FitError
from cohortwise.functions.finance import weibull_cumulative_hazard
from cohortwise.functions.numeric import array_sum, bisect, nested_literal
from cohortwise.models.kaplan_meier import DURATION, subject_counts
from cohortwise.operators.skew import spread_out
from cohortwise.sources.scratch import materialize

# Floor for lifetimes that round to 0.00 months, set to half the duration resolution.
MIN_DURATION = 0.005
SEARCH_PASSES = 3
SHAPES_PER_PASS = 40


def _collect_life_tables(life_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's life table into a single array, with at most 100 entries per month."""
    duration = F.greatest(F.col(DURATION).cast("double"), F.lit(MIN_DURATION))
    entry = F.struct(
        "log_time", (F.col("churn_events") + F.col("censored")).alias("subjects")
    )
    return (
        spread_out(life_table, keys)
        .withColumn("longest", F.max(duration).over(Window.partitionBy(*keys)))
        .withColumn("log_time", F.log(duration / F.col("longest")))
        .groupBy(*keys, "longest")
        .agg(
            *subject_counts(),
            F.sum(F.col("churn_events") * F.col("log_time")).alias("event_log_time"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )


def _exposure(entry: Column, shape: Column) -> Column:
    return entry["subjects"] * F.exp(shape * entry["log_time"])


def _total_exposure(shape: Column) -> Column:
    return array_sum("entries", lambda entry: _exposure(entry, shape))


def _negative_profile_score(shape: Column) -> Column:
    """Return the negative derivative of a group's profile log-likelihood, increasing in shape."""
    weighted_exposure = array_sum(
        "entries", lambda entry: _exposure(entry, shape) * entry["log_time"]
    )
    per_event = weighted_exposure / _total_exposure(shape) - 1 / shape
    return F.col("churned_customers") * per_event - F.col("event_log_time")


def _rate(shape: Column) -> Column:
    return F.pow(
        F.col("churned_customers") / _total_exposure(shape), 1 / shape
    ) / F.col("longest")


def _fit_shared_shape(profiles: DataFrame) -> float | None:
    """Grid-search the shared shape, narrowing the bracket each Spark pass; return None if empty."""
    totals = [
        F.sum(name) for name in ("customers", "churned_customers", "event_log_time")
    ]
    subject_count, event_count, event_log_time = profiles.agg(*totals).first()
    if not event_count:
        return None
    if event_log_time == 0:
        raise FitError(
            "the Weibull likelihood has no finite maximum: "
            "every churn falls on the longest duration of its group"
        )
    low = -event_count / event_log_time
    high = low * (1 + np.log(subject_count))
    for _ in range(SEARCH_PASSES):
        shapes = np.geomspace(low, high, SHAPES_PER_PASS)
        scores_by_shape = (
            profiles.withColumn(
                "shape", F.explode(nested_literal(shapes.tolist(), "array<double>"))
            )
            .groupBy("shape")
            .agg(F.sum(_negative_profile_score(F.col("shape"))))
        )
        scores = [score for _, score in sorted(scores_by_shape.collect())]
        upper_index = np.clip(np.searchsorted(scores, 0), 1, SHAPES_PER_PASS - 1)
        low = shapes[upper_index - 1]
        high = shapes[upper_index]
    return float(np.interp(0, scores, shapes))


def fit_weibull(
    life_table: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    baseline: Sequence = ("google_ads",),
) -> DataFrame:
    """Fit a shared shape and per-group rates for all groups with at least one churn event.

    ``hazard_mult`` is a group's rate divided by that of the ``baseline`` group, or by
    ``WEIBULL_RATE`` if it is absent. Raises ``FitError`` if the likelihood has no finite maximum.
    """
    groups_with_churn = _collect_life_tables(life_table, keys).filter(
        F.col("churned_customers") > 0
    )
    profiles = materialize(groups_with_churn, "weibull-profiles")
    shape = F.lit(_fit_shared_shape(profiles)).cast("double")
    fitted = profiles.select(
        *keys,
        "customers",
        "churned_customers",
        shape.alias("shape"),
        _rate(shape).alias("channel_rate"),
    )
    baseline_fit = fitted
    for key, value in zip(keys, baseline):
        baseline_fit = baseline_fit.filter(F.col(key) == value)
    baseline_row = baseline_fit.select("channel_rate").first()
    base_rate = F.lit(baseline_row.channel_rate if baseline_row else WEIBULL_RATE)
    return fitted.withColumns(
        {"base_rate": base_rate, "hazard_mult": F.col("channel_rate") / base_rate}
    )


def fit_weibull_per_group(life_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group independently, in parallel; groups without a finite maximum get nulls."""
    shape = F.col("shape")
    low = -F.col("churned_customers") / F.col("event_log_time")
    fitted_shape = bisect(_negative_profile_score, low, low * (1 + F.log("customers")))
    return (
        _collect_life_tables(life_table, keys)
        .withColumn("shape", F.when(F.col("event_log_time") < 0, fitted_shape))
        .select(
            *keys, "customers", "churned_customers", _rate(shape).alias("rate"), shape
        )
        .withColumn(
            "median_lifetime", F.pow(F.log(F.lit(2)), 1 / shape) / F.col("rate")
        )
    )


def compare_fit_to_kaplan_meier(
    fit: DataFrame, curves: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute Weibull minus Kaplan-Meier survival and flag fits within the confidence interval."""
    fitted = F.exp(
        -weibull_cumulative_hazard(
            F.col("tenure_month_t"), F.col("channel_rate"), F.col("shape")
        )
    )
    return curves.join(fit, list(keys)).select(
        *keys,
        "tenure_month_t",
        "survival_probability_s_t",
        fitted.alias("weibull_survival_s_t"),
        (fitted - F.col("survival_probability_s_t")).alias("survival_gap"),
        fitted.between(F.col("ci_lower_bound"), F.col("ci_upper_bound")).alias(
            "within_bounds"
        ),
    )
