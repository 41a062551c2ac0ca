"""Lifetime value (LTV) projections from a retention curve, margins and a cost of capital.

A plan is one row of ``hazard_mult``, ``ci_width``, ``m0``, ``aov_margin`` and ``cac`` at any
grain: a channel, a planned segment or a single customer.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwise.defaults import (
    ANNUAL_RATE,
    CHANNEL_KEYS,
    CHANNEL_COL,
    HORIZON_MONTHS,
    STANDARD_PLANS,
    WEIBULL_RATE,
    WEIBULL_SHAPE,
)
from cohortwise.functions import finance
from cohortwise.functions.numeric import is_finite, safe_divide, round_double
from cohortwise.operators.skew import spread_out
from cohortwise.sources.tables import create_local_df

ASSUMPTIONS = ("hazard_mult", "ci_width", "m0", "aov_margin", "cac")
MONTH = "forecast_month_t"
SURVIVAL = "weibull_survival_s_t"

# Decimal places for each column of the published projection.
OUTPUT_DECIMALS = {
    SURVIVAL: 4,
    "expected_period_margin": 2,
    "discount_factor": 4,
    "discounted_period_margin": 2,
    "cumulative_undiscounted_ltv": 2,
    "cumulative_dcf_ltv": 2,
    "dcf_ltv_to_cac_ratio": 2,
}


def standard_plans(spark: SparkSession) -> DataFrame:
    """Return the standard plan for each main channel."""
    schema = ", ".join(
        [f"{CHANNEL_COL} string", *[f"{name} double" for name in ASSUMPTIONS]]
    )
    return create_local_df(
        spark, [(name, *plan) for name, plan in STANDARD_PLANS.items()], schema
    )


def filter_valid_plans(plans: DataFrame) -> DataFrame:
    """Keep plans whose assumptions are all finite and whose ``hazard_mult`` is non-negative."""
    all_finite = reduce(and_, [is_finite(F.col(name)) for name in ASSUMPTIONS])
    return plans.filter(all_finite & (F.col("hazard_mult") >= 0))


def plan_hazard(
    months: Column,
    rate: Column | float = WEIBULL_RATE,
    shape: Column | float = WEIBULL_SHAPE,
) -> Column:
    """Return a plan's cumulative hazard. ``hazard_mult`` scales time; it is not a hazard ratio."""
    return finance.weibull_cumulative_hazard(months, F.col("hazard_mult") * rate, shape)


def weibull_survival(
    plans: DataFrame,
    horizon: int = HORIZON_MONTHS,
    rate: Column | float = WEIBULL_RATE,
    shape: Column | float = WEIBULL_SHAPE,
) -> DataFrame:
    """Explode each plan into months 0 to ``horizon`` and add the Weibull survival probability."""
    plan_months = plans.withColumn(
        MONTH, F.explode(F.sequence(F.lit(0), F.lit(horizon)))
    )
    return plan_months.withColumn(
        SURVIVAL, F.exp(-plan_hazard(F.col(MONTH), rate, shape))
    )


def with_survival_band(curve: DataFrame) -> DataFrame:
    """Add planning bounds that widen as customers churn. They are not a confidence interval."""
    survival = F.col(SURVIVAL)
    half_width = F.col("ci_width") * (1 - survival)
    return curve.withColumns(
        {
            "ci_lower_bound": F.greatest(survival - half_width, F.lit(0.0)),
            "ci_upper_bound": F.least(survival + half_width, F.lit(1.0)),
        }
    )


def expected_margin(curve: DataFrame) -> DataFrame:
    """Add the expected monthly margin per acquired customer.

    The margin is ``m0`` in month 0 and survival-weighted ``aov_margin`` afterwards.
    """
    margin = F.when(F.col(MONTH) == 0, F.col("m0")).otherwise(
        F.col(SURVIVAL) * F.col("aov_margin")
    )
    return curve.withColumn("expected_period_margin", margin)


def discount_cash_flows(
    periods: DataFrame, annual_rate: Column | float = ANNUAL_RATE
) -> DataFrame:
    """Add each month's discount factor and the present value of its margin."""
    return periods.withColumn(
        "discount_factor", finance.discount_factor(F.col(MONTH), annual_rate)
    ).withColumn(
        "discounted_period_margin",
        F.col("expected_period_margin") * F.col("discount_factor"),
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def cumulative_projection(
    periods: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add running totals of the nominal and discounted margins."""
    window = _cumulative_window(keys)
    return periods.withColumns(
        {
            "cumulative_undiscounted_ltv": F.sum("expected_period_margin").over(window),
            "cumulative_dcf_ltv": F.sum("discounted_period_margin").over(window),
        }
    )


def projected_payback(projection: DataFrame) -> DataFrame:
    """Add the discounted LTV-to-CAC ratio and the nominal and discounted payback flags."""
    nominal_ltv = F.col("cumulative_undiscounted_ltv")
    dcf_ltv = F.col("cumulative_dcf_ltv")
    cac = F.col("cac")
    return projection.withColumns(
        {
            "dcf_ltv_to_cac_ratio": finance.ltv_to_cac_ratio(dcf_ltv, cac),
            "undiscounted_payback_flag": finance.is_paid_back(nominal_ltv, cac).cast(
                "int"
            ),
            "dcf_payback_flag": finance.is_paid_back(dcf_ltv, cac).cast("int"),
        }
    )


def survival_curves(
    plans: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
    rate: Column | float = WEIBULL_RATE,
    shape: Column | float = WEIBULL_SHAPE,
) -> DataFrame:
    """Return each plan's survival curve and bounds to four decimal places, without a shuffle."""
    return with_survival_band(weibull_survival(plans, horizon, rate, shape)).select(
        *keys,
        F.col(MONTH).alias("tenure_month_t"),
        round_double(F.col(SURVIVAL), 4).alias("survival_probability_s_t"),
        round_double(F.col("ci_lower_bound"), 4).alias("ci_lower_bound"),
        round_double(F.col("ci_upper_bound"), 4).alias("ci_upper_bound"),
    )


def dcf_ltv_projections(
    plans: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
    annual_rate: Column | float = ANNUAL_RATE,
    rate: Column | float = WEIBULL_RATE,
    shape: Column | float = WEIBULL_SHAPE,
) -> DataFrame:
    """Project each plan's nominal LTV, discounted LTV and payback by month, without rounding."""
    return (
        weibull_survival(spread_out(plans, keys), horizon, rate, shape)
        .transform(expected_margin)
        .transform(discount_cash_flows, annual_rate)
        .transform(cumulative_projection, keys)
        .transform(projected_payback)
        .select(
            *keys,
            MONTH,
            SURVIVAL,
            "expected_period_margin",
            "discount_factor",
            "discounted_period_margin",
            "cumulative_undiscounted_ltv",
            "cumulative_dcf_ltv",
            F.col("cac").alias("allocated_cac"),
            "dcf_ltv_to_cac_ratio",
            "undiscounted_payback_flag",
            "dcf_payback_flag",
        )
    )


def round_projection(projection: DataFrame) -> DataFrame:
    """Round a projection for output. Apply this after all aggregations and comparisons."""
    return projection.withColumns(
        {
            name: round_double(F.col(name), decimals)
            for name, decimals in OUTPUT_DECIMALS.items()
        }
    )


def discounting_gap(
    plans: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Compute the gap between nominal and discounted value across all ``planned_customers``.

    Value is linear in the margins, so plans are aggregated by month before any running sum. The gap
    is accumulated monthly because subtracting the totals would lose precision when the initial
    margin is large.
    """
    planned_customers = F.col("planned_customers")
    nominal_value = F.col("cumulative_undiscounted_ltv")
    discounted_value = F.col("cumulative_dcf_ltv")
    period_gap = F.col("expected_period_margin") * (1 - F.col("discount_factor"))
    cumulative_gap = F.sum(period_gap).over(_cumulative_window(keys))
    return (
        expected_margin(weibull_survival(plans, horizon))
        .groupBy(*keys, MONTH)
        .agg(
            F.sum(planned_customers).alias("planned_customers"),
            F.sum(planned_customers * F.col("expected_period_margin")).alias(
                "expected_period_margin"
            ),
        )
        .transform(discount_cash_flows, annual_rate)
        .transform(cumulative_projection, keys)
        .select(
            *keys,
            MONTH,
            planned_customers,
            nominal_value.alias("nominal_value"),
            discounted_value.alias("discounted_value"),
            cumulative_gap.alias("discounting_gap"),
            safe_divide(cumulative_gap, planned_customers).alias("gap_per_customer"),
        )
    )


def channel_scorecard(
    projection: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Return one row per plan with CAC, payback month, final LTV, LTV-to-CAC ratio and status."""
    dcf_ltv = F.col("dcf_ltv")
    cac = F.col("blended_cac")
    return (
        projection.groupBy(*keys, F.col("allocated_cac").alias("blended_cac"))
        .agg(
            F.min(F.when(F.col("dcf_payback_flag") == 1, F.col(MONTH))).alias(
                "payback_month"
            ),
            F.max_by("cumulative_undiscounted_ltv", MONTH).alias("nominal_ltv"),
            F.max_by("cumulative_dcf_ltv", MONTH).alias("dcf_ltv"),
        )
        .withColumn("dcf_ltv_to_cac_ratio", finance.ltv_to_cac_ratio(dcf_ltv, cac))
        .withColumn("payback_status", finance.classify_payback(dcf_ltv, cac))
    )
