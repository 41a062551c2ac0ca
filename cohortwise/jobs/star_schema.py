"""Publish the order fact, its dimensions and valuation marts as catalog tables for dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import (
    ANNUAL_RATE,
    CHANNEL_KEYS,
    CHANNEL_COL,
    HORIZON_MONTHS,
    STUDY_CUTOFF,
)
from cohortwise.functions.money import coalesce_total, sum_money
from cohortwise.jobs.valuation_marts import CURVES_TABLE, PROJECTIONS_TABLE
from cohortwise.models import channel_value, kaplan_meier, weibull
from cohortwise.operators import quality, reporting
from cohortwise.plans.layers import Layers
from cohortwise.sources.exports import ExportTransaction
from cohortwise.sources.folders import Folder
from cohortwise.sources.scratch import create_scratch_dir

FACT_TABLE = "fact_order_transactions"
DATE_DIM_TABLE = "dim_date"
CHANNEL_DIM_TABLE = "dim_acquisition_channel"
SCENARIO_DIM_TABLE = "dim_scenario_params"
PRIMARY_KEYS = {
    FACT_TABLE: "order_id",
    DATE_DIM_TABLE: "calendar_date",
    CHANNEL_DIM_TABLE: CHANNEL_COL,
    SCENARIO_DIM_TABLE: "param_id",
}

# Each mart's composite key is the channel plus this month column.
MART_MONTH_COLS = {
    CURVES_TABLE: "tenure_month_t",
    PROJECTIONS_TABLE: "forecast_month_t",
}


def check_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Check that every primary key is unique and every order date is in the date dimension."""
    key_checks = [
        quality.check_unique_keys(tables[name], key)
        for name, key in PRIMARY_KEYS.items()
    ]
    return quality.union_reports(
        *key_checks,
        quality.check_order_dates(tables[FACT_TABLE], tables[DATE_DIM_TABLE]),
    )


def check_valuation_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Check that (channel, month) is unique in both marts and that their invariants hold."""
    key_checks = [
        quality.check_unique_keys(
            tables[name].select(F.struct(CHANNEL_COL, month_col).alias(name)), name
        )
        for name, month_col in MART_MONTH_COLS.items()
    ]
    invariant_checks = quality.check_valuation(
        tables[CURVES_TABLE], tables[PROJECTIONS_TABLE], CHANNEL_KEYS
    )
    return quality.union_reports(*key_checks, invariant_checks)


def _check_replaceable(spark: SparkSession, table: str) -> None:
    """Raise if the table exists and is not external, since dropping it would delete its data."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} exists and is not an external table, so it is not replaced"
        )


def _register_tables(
    spark: SparkSession, database: str, folder: Folder, tables: dict[str, DataFrame]
) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [database, folder.uri()],
    )
    for name, df in tables.items():
        table = f"{database}.{name}"
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])
        spark.catalog.createTable(table, (folder / name).uri(), "parquet", df.schema)


def _publish(
    spark: SparkSession,
    layers: Layers,
    marts: dict[str, DataFrame],
    output_dir: str | None,
    database: str,
) -> None:
    """Stage the star schema and any valuation marts, validate them, then commit and register."""
    for name in (*PRIMARY_KEYS, *marts):
        _check_replaceable(spark, f"{database}.{name}")
    transaction = ExportTransaction(
        spark, output_dir or create_scratch_dir(spark, "star-schema"), "parquet"
    )

    def stage_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        transaction.draft(tables)
        return {
            name: spark.read.schema(df.schema).parquet(transaction.drafts[name].path)
            for name, df in tables.items()
        }

    # Sorted files let dashboard date filters skip most row groups.
    fact = layers.fact.sortWithinPartitions("order_timestamp")
    dimensions = {
        name: layers.table(name) for name in (CHANNEL_DIM_TABLE, SCENARIO_DIM_TABLE)
    }
    tables = stage_tables({FACT_TABLE: fact, **dimensions, **marts})
    tables |= stage_tables(
        {DATE_DIM_TABLE: reporting.date_dimension(tables[FACT_TABLE])}
    )
    quality.require(check_star_schema(tables))
    if marts:
        quality.require(check_valuation_tables(tables))
    transaction.commit()
    _register_tables(spark, database, transaction.folder, tables)


def publish_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "cohortwise",
) -> DataFrame:
    """Validate and publish the fact and its date, channel and scenario dimensions to ``database``.

    Returns daily sales as a dashboard would read them from the published tables.
    """
    _publish(spark, Layers.from_parquet(spark, data_dir), {}, output_dir, database)
    published = [
        spark.table(f"{database}.{name}")
        for name in (FACT_TABLE, DATE_DIM_TABLE, CHANNEL_DIM_TABLE)
    ]
    return reporting.daily_sales(*published)


def publish_valuation_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "cohortwise",
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Publish the star schema together with the fitted survival curves and projections.

    A failed fit or check leaves the existing tables untouched. Returns one row per channel and
    month, joined from the published tables as a dashboard would.
    """
    layers = Layers.from_parquet(spark, data_dir, cutoff).pinned()
    activity, life_table = channel_value.build_activity_and_life_table(
        layers.buyer_months, cutoff
    )
    weibull_fit = weibull.fit_weibull(life_table)
    marts = {
        CURVES_TABLE: kaplan_meier.kaplan_meier_curves(life_table),
        PROJECTIONS_TABLE: channel_value.project_channel_value(
            activity, weibull_fit, layers.spend, annual_rate
        ),
    }
    _publish(spark, layers, marts, output_dir, database)
    return channel_months(spark, database)


def channel_months(spark: SparkSession, database: str) -> DataFrame:
    """Return survival, projected LTV and orders per channel and tenure month.

    Includes every channel in the channel dimension or either valuation mart.
    """

    def load_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        return df.withColumnRenamed(
            MART_MONTH_COLS.get(name, "cohort_month_index"), "month_t"
        )

    join_keys = [CHANNEL_COL, "month_t"]
    channel_dim = load_table(CHANNEL_DIM_TABLE).select(
        CHANNEL_COL, F.lit(True).alias("is_listed"), "channel_name", "channel_type"
    )
    curves = load_table(CURVES_TABLE)
    projections = load_table(PROJECTIONS_TABLE).select(
        *join_keys, "weibull_survival_s_t", "discount_factor", "cumulative_dcf_ltv"
    )
    margin = sum_money("gross_contribution_margin").alias("order_margin")
    orders = (
        load_table(FACT_TABLE)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("orders"), margin)
    )
    return (
        channel_dim.select(CHANNEL_COL)
        .union(curves.select(CHANNEL_COL))
        .union(projections.select(CHANNEL_COL))
        .dropna()
        .distinct()
        .withColumn("month_t", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_MONTHS))))
        .join(channel_dim, CHANNEL_COL, "left")
        .join(curves, join_keys, "left")
        .join(projections, join_keys, "left")
        .join(orders, join_keys, "left")
        .fillna({"is_listed": False, "orders": 0})
        .withColumn("order_margin", coalesce_total("order_margin"))
    )
