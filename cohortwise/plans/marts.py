"""Queries on the intermediate models and the marts: cohorts, the order fact, payback and churn."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import lifetimes, payback
from cohortwise.plans.layers import Layers
from cohortwise.sources.scratch import materialize


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered buyer to a cohort by first order month."""
    return Layers.from_parquet(spark, data_dir).assignments


def fact_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its cohort, per-customer sequence number and margin."""
    return Layers.from_parquet(spark, data_dir).fact


def monthly_channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost (CAC) by monthly cohort and channel."""
    return Layers.from_parquet(spark, data_dir).monthly_cac


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active customers, orders and amounts by cohort and month index."""
    return Layers.from_parquet(spark, data_dir).activity.drop("orders_with_margin")


def cohort_retention_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and CAC payback for each cohort and channel."""
    return Layers.from_parquet(spark, data_dir).payback_mart


def framed_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payback mart densified over months 0 to 24, including inactive months."""
    return Layers.from_parquet(spark, data_dir).framed_mart


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention to one row per cohort and channel and one column per month index."""
    return payback.retention_heatmap(
        Layers.from_parquet(spark, data_dir).framed_retention
    )


def channel_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's cohorts into one curve of lifetime value (LTV) against CAC."""
    return payback.channel_payback_curve(
        Layers.from_parquet(spark, data_dir).framed_mart
    )


def completed_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each cohort's LTV per customer to months that are not yet observed."""
    dense_mart = materialize(
        Layers.from_parquet(spark, data_dir).framed_mart, "framed-mart"
    )
    return payback.extrapolate_cohort_matrix(dense_mart)


def payback_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's payback month and whether payback was sustained."""
    return payback.payback_horizon(Layers.from_parquet(spark, data_dir).payback_mart)


def customer_survival_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's observed lifetime, churn event and first-order covariates."""
    return Layers.from_parquet(spark, data_dir).survival_input


def monthly_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, churned and reactivated customers per channel at each month end."""
    layers = Layers.from_parquet(spark, data_dir)
    return lifetimes.monthly_churn_snapshots(layers.customers, layers.order_times)
