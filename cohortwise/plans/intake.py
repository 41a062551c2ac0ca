"""Ingestion queries: staging, order file parsing and visit attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import attribution, order_lines, staging
from cohortwise.plans.layers import Layers
from cohortwise.sources.tables import read_table


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with normalised channel and country, keeping duplicates."""
    return Layers.from_parquet(spark, data_dir).staged_customers


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders that have an id and a positive value, at cent precision, keeping duplicates."""
    return Layers.from_parquet(spark, data_dir).staged_orders


def stage_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage dated marketing spend records with normalised channels and cent-precision amounts."""
    return Layers.from_parquet(spark, data_dir).spend


def order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with net revenue and contribution margin."""
    return staging.order_economics(
        staging.deduplicate_orders(stage_orders(spark, data_dir))
    )


def split_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify order CSV lines and parse each record into its eight string fields."""
    lines = read_table(spark, data_dir, "order_csv_lines")
    return order_lines.split_order_csv(lines).drop("line_number", "line_text")


def sanitize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the currency strings in order CSV records and count the unparseable values."""
    records = split_order_csv(spark, data_dir).filter(F.col("line_kind") == "record")
    return order_lines.sanitize_amounts(records).select(
        "line_id", "order_id", *order_lines.AMOUNT_FIELDS, "unparseable_count"
    )


def attribute_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each visit to an acquisition channel using the UTM tags in its landing URL."""
    visits = read_table(spark, data_dir, "landing_visits")
    return attribution.attribute_utm(visits, read_table(spark, data_dir, "utm_rules"))


def first_touch_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first visit and whether its channel matches the recorded channel."""
    layers = Layers.from_parquet(spark, data_dir)
    return attribution.first_touch_channel(
        layers.customers, layers.table("landing_visits"), layers.table("utm_rules")
    )
