"""Dashboard queries: totals, purchase behaviour and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import cohorts, estimates, reporting
from cohortwise.plans.layers import Layers
from cohortwise.sources.scratch import materialize


def channel_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers, revenue and margin by channel type, channel and country."""
    layers = Layers.from_parquet(spark, data_dir)
    channels = layers.table("dim_acquisition_channel")
    return reporting.channel_type_rollup(layers.customers, layers.orders, channels)


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, discounts and margin by calendar month and channel."""
    return reporting.calendar_summary(Layers.from_parquet(spark, data_dir).activity)


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer share, order value, discount and refund rates and cost ratio by channel."""
    layers = Layers.from_parquet(spark, data_dir)
    return reporting.channel_profile(layers.customers, layers.orders)


def margin_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's sales into discounts, refunds, COGS, marketing and margin."""
    layers = Layers.from_parquet(spark, data_dir)
    return reporting.margin_waterfall(layers.customers, layers.orders, layers.spend)


def repeat_purchase_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customer counts and time to next order by order sequence number."""
    return reporting.repeat_purchase_ladder(
        Layers.from_parquet(spark, data_dir).timelines
    )


def refund_by_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare refund rates between deeply discounted orders and all other orders."""
    layers = Layers.from_parquet(spark, data_dir)
    return reporting.refund_by_discount_depth(layers.customers, layers.orders)


def ltv_by_first_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchases, churn and margin by first-order discount depth."""
    return reporting.ltv_by_first_discount(
        Layers.from_parquet(spark, data_dir).survival_input
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 90-day active customers by day and channel."""
    layers = Layers.from_parquet(spark, data_dir)
    return estimates.rolling_active_customers(layers.customers, layers.order_times)


def approx_active_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month, quarter, year and overall from stored monthly sketches."""
    layers = Layers.from_parquet(spark, data_dir)
    customer_months = cohorts.aggregate_customer_months(layers.order_times).join(
        layers.customers, "customer_id"
    )
    sketches = materialize(
        estimates.monthly_buyer_sketches(customer_months), "buyer-sketches"
    )
    return estimates.active_customer_rollup(sketches)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of lifetime margin, first-order value and repurchase days by channel."""
    layers = Layers.from_parquet(spark, data_dir)
    is_first_order = F.col("customer_order_sequence") == 1
    buyer_metrics = {"lifetime_margin": F.col("lifetime_margin_total")}
    order_metrics = {
        "first_order_value": F.when(is_first_order, F.col("gross_order_value")),
        "repurchase_days": F.when(~is_first_order, F.col("days_since_prior_order")),
    }
    return estimates.quantiles(layers.survival_input, buyer_metrics).unionByName(
        estimates.quantiles(layers.fact, order_metrics)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace and reseller accounts, whose order volume skews cohort averages."""
    return estimates.find_heavy_hitters(
        Layers.from_parquet(spark, data_dir).staged_orders
    )


def bootstrap_ltv_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised margin per customer by channel, with a 95% bootstrap confidence interval."""
    return estimates.bootstrap_ltv_intervals(
        Layers.from_parquet(spark, data_dir).survival_input
    )
