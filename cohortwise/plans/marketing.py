"""Marketing queries: signups, customer acquisition cost (CAC) and budget allocation."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import acquisition, attribution, budget, cohorts, staging
from cohortwise.plans.layers import Layers


def signup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered customers by signup month and channel, including those with no orders."""
    return acquisition.count_signups(Layers.from_parquet(spark, data_dir).customers)


def acquisition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups for every study month and listed channel, including empty combinations."""
    layers = Layers.from_parquet(spark, data_dir)
    signups = acquisition.count_signups(layers.customers)
    return acquisition.acquisition_grid(
        signups, layers.table("dim_acquisition_channel")
    )


def blended_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blended CAC per channel over the full history."""
    layers = Layers.from_parquet(spark, data_dir)
    return acquisition.blended_cac(layers.sizes, layers.spend)


def attributed_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cost and return under recorded and visit-based attribution."""
    layers = Layers.from_parquet(spark, data_dir)
    visits = layers.table("landing_visits")
    utm_rules = layers.table("utm_rules")
    touch_credits = attribution.compute_touch_credits(
        layers.customers, visits, utm_rules
    )
    return attribution.attributed_unit_economics(
        layers.survival_input, touch_credits, layers.spend
    )


def unallocated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend excluded from monthly CAC, with the reason for exclusion."""
    layers = Layers.from_parquet(spark, data_dir)
    spend_records = staging.clean_bookings(layers.table("raw_channel_spend"))
    return acquisition.unallocated_spend(spend_records, layers.sizes)


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's margin and marginal return at 0.5x to 2x its budget."""
    layers = Layers.from_parquet(spark, data_dir)
    return budget.spend_response(
        cohorts.cohort_totals(layers.survival_input), layers.spend
    )


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly budget allocation across channels that would have maximised margin."""
    layers = Layers.from_parquet(spark, data_dir)
    return budget.reallocate_budget(
        cohorts.cohort_totals(layers.survival_input), layers.spend
    )
