"""Entry points for the streaming jobs.

Each reads the files that have arrived under ``data_dir`` since its last run on ``store_dir`` and
returns the stored result. If ``every`` sets a trigger interval, such as ``"5 minutes"``, it keeps
polling instead. Each job needs its own ``store_dir``; the default is a scratch directory that lasts
until the application ends.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import STUDY_CUTOFF
from cohortwise.sources.scratch import create_scratch_dir
from cohortwise.sources.tables import read_table
from cohortwise.streaming.base import read_input_stream
from cohortwise.streaming.conversion import SignupConversion, union_streams
from cohortwise.streaming.customers import ActivitySpells, CustomerLifetimes
from cohortwise.streaming.orders import DailyChannelMargin, OrderChecks, OrderIngest
from cohortwise.streaming.payback import CohortPayback


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage the order stream into a stored table, dropping duplicate rows."""
    job = OrderIngest(spark, store_dir or create_scratch_dir(spark, "order-ingest"))
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)


def stream_order_checks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count invalid amounts, unknown customers and pre-signup orders per day."""
    store = store_dir or create_scratch_dir(spark, "order-checks")
    job = OrderChecks(spark, store, read_table(spark, data_dir, "raw_customers"))
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)


def stream_daily_channel_margin(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily revenue and margin per acquisition channel."""
    store = store_dir or create_scratch_dir(spark, "daily-margin")
    job = DailyChannelMargin(spark, store, read_table(spark, data_dir, "raw_customers"))
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)


def stream_customer_lifetimes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    cutoff: datetime = STUDY_CUTOFF,
) -> DataFrame:
    """Incrementally update each customer's lifetime totals, duration and churn status."""
    job = CustomerLifetimes(
        spark, store_dir or create_scratch_dir(spark, "lifetimes"), cutoff
    )
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    cutoff: datetime = STUDY_CUTOFF,
) -> DataFrame:
    """Sessionise each customer's orders into activity spells using a 90-day inactivity gap."""
    job = ActivitySpells(
        spark, store_dir or create_scratch_dir(spark, "spells"), cutoff
    )
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)


def stream_signup_conversion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the registration and order streams to compute 30-day signup conversion."""
    job = SignupConversion(spark, store_dir or create_scratch_dir(spark, "conversion"))
    streams = [
        read_input_stream(spark, data_dir, name)
        for name in ("raw_customers", "raw_orders")
    ]
    return job.run(union_streams(*streams), every)


def stream_cohort_payback(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the retention and payback mart without a full rebuild."""
    static_dfs = [
        read_table(spark, data_dir, name)
        for name in ("raw_customers", "raw_channel_spend")
    ]
    job = CohortPayback(
        spark, store_dir or create_scratch_dir(spark, "payback"), *static_dfs
    )
    return job.run(read_input_stream(spark, data_dir, "raw_orders"), every)
