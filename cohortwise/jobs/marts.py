"""The main job: build, validate and export the marts from the raw CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL, STUDY_CUTOFF
from cohortwise.functions.money import sum_money, sum_money_or_zero
from cohortwise.operators import quality
from cohortwise.operators.skew import shuffles_sized_for
from cohortwise.plans.layers import Layers
from cohortwise.sources import schemas
from cohortwise.sources.exports import ALL_FILES, BULK_COMPRESSION, publish, read_export
from cohortwise.sources.scratch import cached

FACT_TABLE = "fact_order_transactions"
PAYBACK_TABLE = "mart_cohort_retention_payback"
SURVIVAL_TABLE = "mart_customer_survival_input"
SPEND_TABLE = "stg_channel_spend"

_SCHEMAS = {
    FACT_TABLE: schemas.ORDER_FACT,
    PAYBACK_TABLE: schemas.PAYBACK_MART,
    SURVIVAL_TABLE: schemas.SURVIVAL_INPUT,
    SPEND_TABLE: schemas.STAGED_SPEND,
}


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """Read one of this job's exports with its declared schema."""
    return read_export(spark, marts_dir, name, _SCHEMAS[name])


def build_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    multiline: str = ALL_FILES,
    compression: str = BULK_COMPRESSION,
) -> DataFrame:
    """Build, validate and export the three marts, plus the staged spend needed for valuation.

    A failed check raises ``DataQualityError`` before anything is exported. Returns a summary
    of the exports. Input files whose names do not match the ``multiline`` pattern are read in
    parallel splits and must not contain embedded newlines. The exported CSV files are gzipped
    unless ``compression`` is "none".
    """
    layers = Layers(
        lambda name: read_export(
            spark, input_dir, name, schemas.INPUTS[name], multiline
        ),
        cutoff,
    ).pinned()
    with (
        shuffles_sized_for(layers.orders),
        cached(layers.payback_mart) as payback,
        cached(layers.survival_input) as survival,
    ):
        quality.require(quality.check_marts(payback, survival))
        marts = {
            FACT_TABLE: layers.fact,
            PAYBACK_TABLE: payback,
            SURVIVAL_TABLE: survival,
            SPEND_TABLE: layers.spend,
        }
        publish(marts, output_dir, compression=compression)
    return summarise_marts(spark, output_dir)


def summarise_marts(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Return control totals for the three exported marts, per cohort and channel."""
    keys = ["cohort_month", CHANNEL_COL]
    latest_value_cols = ["channel_cac", "cumulative_margin_ltv", "payback_status"]
    fact, survival, payback = (
        read_mart(spark, marts_dir, name)
        for name in (FACT_TABLE, SURVIVAL_TABLE, PAYBACK_TABLE)
    )
    # Selecting the latest status sorts all input rows, so pre-aggregate the large marts.
    orders = fact.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        sum_money("gross_contribution_margin").alias("order_margin"),
    )
    customers = survival.groupBy(*keys).agg(
        F.count("*").alias("customers"),
        F.sum("event_churned_e").alias("churned_customers"),
        sum_money("observed_duration_t").alias("total_duration"),
    )
    payback_months = payback.select(
        *keys, F.lit(1).alias("payback_rows"), "cohort_month_index", *latest_value_cols
    )
    return (
        orders.unionByName(customers, allowMissingColumns=True)
        .unionByName(payback_months, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            sum_money_or_zero("order_margin").alias("order_margin"),
            F.zeroifnull(F.sum("customers")).alias("customers"),
            F.zeroifnull(F.sum("churned_customers")).alias("churned_customers"),
            sum_money_or_zero("total_duration").alias("total_duration"),
            F.count("payback_rows").alias("payback_rows"),
            *[
                F.max_by(name, "cohort_month_index").alias(name)
                for name in latest_value_cols
            ],
        )
    )
