"""Intermediate steps of the marts and projections, for tracing how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import (
    cohorts,
    lifetimes,
    order_fact,
    payback,
    reporting,
    valuation,
)
from cohortwise.operators.skew import spread_out
from cohortwise.operators.slices import SLICE
from cohortwise.plans.layers import Layers
from cohortwise.plans.planning import SEGMENT_KEYS, usable_segments
from cohortwise.sources import exports
from cohortwise.sources.schemas import PAYBACK_MART
from cohortwise.sources.scratch import materialize, create_scratch_dir


def flag_paid_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered customers with a paid acquisition flag."""
    return cohorts.flag_paid_acquisition(Layers.from_parquet(spark, data_dir).customers)


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first order timestamp per customer ID, including unregistered IDs."""
    return cohorts.get_first_orders(Layers.from_parquet(spark, data_dir).order_times)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each cohort and channel."""
    return Layers.from_parquet(spark, data_dir).sizes


def tag_channel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cohort assignment with the channel name and type."""
    layers = Layers.from_parquet(spark, data_dir)
    return reporting.with_channel_type(
        layers.assignments, layers.table("dim_acquisition_channel")
    )


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a per-customer sequence number and first and prior order timestamps."""
    layers = Layers.from_parquet(spark, data_dir)
    return order_fact.with_order_sequence(layers.order_times, layers.slices).drop(SLICE)


def days_since_prior_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequenced orders with the number of whole days since the prior order."""
    return order_fact.days_since_prior_order(order_sequence(spark, data_dir))


def cohort_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers' orders with the cohort age in months at order time."""
    orders_with_age = order_fact.with_cohort_age(
        Layers.from_parquet(spark, data_dir).timelines
    )
    return orders_with_age.select(
        "order_id", "customer_id", "cohort_month", "order_month", payback.AGE
    )


def attach_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers' orders with their cohort, channel and paid acquisition flag."""
    layers = Layers.from_parquet(spark, data_dir)
    orders = materialize(layers.orders, "orders")
    return cohorts.attach_cohorts(
        orders, cohorts.assign_cohorts(layers.customers, orders)
    )


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payback mart's cohort matrix, with cohort size and CAC on each row."""
    layers = Layers.from_parquet(spark, data_dir)
    return payback.build_cohort_matrix(layers.activity, layers.spend)


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with the share of each cohort that ordered in each month."""
    return payback.retention_rate(cohort_matrix(spark, data_dir))


def cumulative_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with each cohort's cumulative margin."""
    return payback.cumulative_margin(cohort_matrix(spark, data_dir))


def cumulative_margin_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with cumulative margin per starting customer."""
    return payback.cumulative_margin_ltv(cumulative_margin(spark, data_dir))


def capital_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with cumulative margin net of the cohort's acquisition cost."""
    return payback.capital_recovery(cumulative_margin(spark, data_dir))


def ltv_to_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with the LTV-to-CAC ratio."""
    return payback.ltv_to_cac(cumulative_margin_ltv(spark, data_dir))


def payback_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix with the payback status."""
    return payback.payback_status(cumulative_margin_ltv(spark, data_dir))


def write_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payback mart to CSV and read it back as downstream consumers would."""
    path = f"{create_scratch_dir(spark, 'export')}/payback"
    exports.write_mart(Layers.from_parquet(spark, data_dir).payback_mart, path)
    return exports.read_raw_csv(spark, path, PAYBACK_MART)


def customer_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order time range, count and margin per customer ID, including unregistered IDs."""
    return lifetimes.customer_lifetimes(Layers.from_parquet(spark, data_dir).orders)


def first_order_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first order's value and discount share for each customer ID."""
    return lifetimes.first_order_covariates(Layers.from_parquet(spark, data_dir).orders)


def attach_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetimes with their first-order covariates."""
    return lifetimes.attach_covariates(Layers.from_parquet(spark, data_dir).orders)


def observed_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetimes with their observed duration in months."""
    return lifetimes.observed_duration(customer_lifetimes(spark, data_dir))


def churn_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetimes with their duration and a churn indicator as of the cutoff."""
    return lifetimes.churn_event(observed_duration(spark, data_dir))


def weibull_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's assumptions and unrounded survival probability by month."""
    return valuation.weibull_survival(
        spread_out(usable_segments(spark, data_dir), SEGMENT_KEYS)
    )


def survival_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-month rows with the unrounded survival confidence band."""
    return valuation.with_survival_band(weibull_survival(spark, data_dir))


def expected_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-month rows with the expected margin."""
    return valuation.expected_margin(weibull_survival(spark, data_dir))


def discount_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-month rows with margins discounted to present value."""
    return valuation.discount_cash_flows(expected_margin(spark, data_dir))


def cumulative_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-month rows with unrounded nominal and discounted running totals."""
    return valuation.cumulative_projection(
        discount_cash_flows(spark, data_dir), SEGMENT_KEYS
    )


def projected_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment-month rows with the unrounded LTV-to-CAC ratio and payback flags."""
    return valuation.projected_payback(cumulative_projection(spark, data_dir))
