"""Queries on planning segments: survival curves, projections and stress tests."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import CHANNEL_COL
from cohortwise.operators import stress, valuation
from cohortwise.sources.tables import read_table

SEGMENT_KEYS = ("segment_id", CHANNEL_COL)


def usable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning segments whose manually entered assumptions are valid."""
    return valuation.filter_valid_plans(
        read_table(spark, data_dir, "valuation_segments")
    )


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's 24-month survival curve and confidence band."""
    return valuation.survival_curves(usable_segments(spark, data_dir), SEGMENT_KEYS)


def dcf_ltv_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each segment's nominal and discounted LTV and payback over 24 months."""
    projection = valuation.dcf_ltv_projections(
        usable_segments(spark, data_dir), SEGMENT_KEYS
    )
    return valuation.round_projection(projection)


def discounting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between nominal and discounted planned value by channel and month."""
    return valuation.discounting_gap(usable_segments(spark, data_dir))


def scenario_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's value and payback under each cost-of-capital and margin scenario."""
    scenarios = read_table(spark, data_dir, "dim_scenario_params")
    valuations = stress.scenario_valuation(
        usable_segments(spark, data_dir), scenarios, SEGMENT_KEYS
    )
    key_cols = ["segment_id", "param_id"]
    return valuations.select(
        *key_cols, *[name for name in valuations.columns if name not in key_cols]
    )


def scenario_capital_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net value and capital at risk of planned investment by channel and scenario."""
    scenarios = read_table(spark, data_dir, "dim_scenario_params")
    passthrough_cols = [*SEGMENT_KEYS, "planned_customers", "cac"]
    valuations = stress.scenario_valuation(
        usable_segments(spark, data_dir), scenarios, passthrough_cols
    )
    return stress.capital_at_risk(valuations)


def breakeven_hurdle_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest cost of capital at which each segment still recovers its CAC."""
    return stress.breakeven_hurdle_rate(usable_segments(spark, data_dir), SEGMENT_KEYS)
