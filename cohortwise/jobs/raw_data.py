"""Validate the raw tables and export them as CSV input for the mart job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import quality
from cohortwise.operators.quarantine import (
    PUBLISHED,
    classify_customers,
    classify_orders,
)
from cohortwise.sources.exports import BULK_COMPRESSION, publish
from cohortwise.sources.schemas import RAW_TABLES
from cohortwise.sources.scratch import create_scratch_dir
from cohortwise.sources.tables import read_table, create_local_df


def audit_and_export_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nine integrity checks, and export the raw tables as CSV only if all of them pass.

    Always returns the audit report; its ``exported`` column shows whether the export ran.
    """
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    checks = quality.audit_raw(raw["raw_customers"], raw["raw_orders"]).collect()
    passed = not any(check.violations for check in checks)
    if passed:
        publish(raw, output_dir or create_scratch_dir(spark, "raw-export"))
    return create_local_df(
        spark,
        [(*check, passed) for check in checks],
        "check_name string, rows_checked bigint, violations bigint, exported boolean",
    )


def quarantine_and_publish_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = BULK_COMPRESSION,
) -> DataFrame:
    """Write raw rows that pass the audit to ``published`` and the rest to ``quarantine``.

    Quarantined rows keep all their columns, plus a rejection reason. Returns every order row's
    outcome. The published CSV files are gzipped unless ``compression`` is "none".
    """
    output = output_dir or create_scratch_dir(spark, "quarantine")
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    classified = {
        "raw_customers": classify_customers(raw["raw_customers"]),
        "raw_orders": classify_orders(raw["raw_orders"], raw["raw_customers"]),
    }
    is_valid = F.col("outcome") == PUBLISHED
    published = {
        name: df.filter(is_valid).drop("outcome") for name, df in classified.items()
    }
    quarantined = {
        name: df.filter(~is_valid).withColumnRenamed("outcome", "reason")
        for name, df in classified.items()
    }

    quality.require(
        quality.audit_raw(published["raw_customers"], published["raw_orders"])
    )
    publish(quarantined, f"{output}/quarantine")
    publish(raw | published, f"{output}/published", compression=compression)
    return classified["raw_orders"].select(
        "order_id", "customer_id", "order_timestamp", "outcome"
    )
