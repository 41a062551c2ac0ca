"""Channel and customer valuation queries based on observed orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import ANNUAL_RATE, STUDY_CUTOFF
from cohortwise.models import channel_value, kaplan_meier, weibull
from cohortwise.models.cox import NUMERIC_COVARIATES
from cohortwise.operators import measured_value, portfolio, valuation
from cohortwise.plans.layers import Layers
from cohortwise.sources.scratch import materialize


def _build_projections(layers: Layers, annual_rate: float) -> DataFrame:
    activity, life_table = channel_value.build_activity_and_life_table(
        layers.buyer_months, layers.cutoff
    )
    return channel_value.project_channel_value(
        activity, weibull.fit_weibull(life_table), layers.spend, annual_rate
    )


def channel_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's observed first-month margin, repeat margin and CAC."""
    layers = Layers.from_parquet(spark, data_dir)
    return measured_value.channel_economics(layers.activity, layers.spend)


def empirical_dcf_ltv(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Compute each channel's discounted LTV from observed margins and Kaplan-Meier survival."""
    layers = Layers.from_parquet(spark, data_dir)
    activity, life_table = channel_value.build_activity_and_life_table(
        layers.buyer_months, cutoff
    )
    curves = kaplan_meier.kaplan_meier_curves(life_table)
    return measured_value.empirical_dcf_ltv(activity, curves, annual_rate=annual_rate)


def fitted_dcf_projections(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Project each channel's LTV from fitted Weibull survival and observed margins."""
    return _build_projections(Layers.from_parquet(spark, data_dir, cutoff), annual_rate)


def channel_scorecard(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Return one row per channel: CAC, payback month, 24-month LTV, LTV-to-CAC ratio and class."""
    return valuation.channel_scorecard(
        fitted_dcf_projections(spark, data_dir, cutoff, annual_rate)
    )


def portfolio_capital_actions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
    min_customers: int = portfolio.MIN_CUSTOMERS,
) -> DataFrame:
    """Return each channel's portfolio role and recommended budget, discount or payout action."""
    layers = Layers.from_parquet(spark, data_dir, cutoff).pinned()
    scorecard = valuation.channel_scorecard(_build_projections(layers, annual_rate))
    return portfolio.portfolio_capital_actions(
        scorecard, layers.survival_input, layers.spend, min_customers=min_customers
    )


def customer_residual_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's margin to date, CAC and discounted expected future margin."""
    layers = Layers.from_parquet(spark, data_dir)
    subjects = materialize(layers.survival_input.drop(*NUMERIC_COVARIATES), "subjects")
    plans = valuation.standard_plans(spark)
    return measured_value.customer_residual_value(subjects, layers.spend, plans)


def plan_vs_actual_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's realised margin per customer with its channel's standard plan."""
    planned = valuation.dcf_ltv_projections(valuation.standard_plans(spark))
    actual = Layers.from_parquet(spark, data_dir).framed_retention
    return measured_value.plan_vs_actual_ltv(actual, planned)
