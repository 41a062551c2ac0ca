"""Signup-to-order conversion within a time window.

A customer id can have many signups and many orders. To avoid a many-to-many join, each customer's
events are scanned in reverse chronological order with a running count of orders in the window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import MICROS_PER_DAY, days_interval, epoch_micros
from cohortwise.operators.skew import lookup_join
from cohortwise.operators.slices import Slices

CONVERSION_DAYS = 30


def filter_orders_in_signup_window(
    orders: DataFrame, signups: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Keep orders between the customer's first signup and ``window_days`` after their last."""
    window_bounds = signups.groupBy("customer_id").agg(
        F.min("signup_timestamp").alias("opens"),
        (F.max("signup_timestamp") + days_interval(window_days)).alias("closes"),
    )
    return (
        lookup_join(orders, window_bounds, "customer_id")
        .filter(F.col("order_timestamp").between(F.col("opens"), F.col("closes")))
        .select(*orders.columns)
    )


def _get_window_boundaries(orders: DataFrame, window_micros: int) -> DataFrame:
    """Emit +1/-1 deltas where each order enters and leaves the conversion window in reverse time.

    Versions of an order with different timestamps can produce overlapping intervals. The overlaps
    are trimmed so that each order id is counted once.
    """
    order_micros = epoch_micros(F.col("order_timestamp"))
    previous_end = F.lag("last").over(
        Window.partitionBy("customer_id", "order_id").orderBy("last")
    )

    def build_delta(time_col: str, step: int) -> Column:
        return F.struct(F.col(time_col).alias("at"), F.lit(step).alias("step"))

    return (
        orders.groupBy(
            "customer_id",
            "order_id",
            order_micros - F.pmod(order_micros, window_micros),
        )
        .agg(F.min(order_micros).alias("first"), F.max(order_micros).alias("last"))
        .withColumn(
            "leaves", F.greatest(F.col("first") - window_micros - 1, previous_end)
        )
        .select(
            "customer_id",
            F.inline(F.array(build_delta("last", 1), build_delta("leaves", -1))),
        )
    )


def build_conversion_events(
    signups: DataFrame, orders: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Combine signups, orders and window boundaries into one row per customer and timestamp."""

    def select_events(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.select(
            "customer_id", timestamp_col, epoch_micros(F.col(timestamp_col)).alias("at")
        )

    return (
        _get_window_boundaries(orders, window_days * MICROS_PER_DAY)
        .unionByName(select_events(orders, "order_timestamp"), allowMissingColumns=True)
        .unionByName(
            select_events(signups, "signup_timestamp"), allowMissingColumns=True
        )
        .groupBy("customer_id", "at")
        .agg(
            F.zeroifnull(F.sum("step")).alias("step"),
            F.max("order_timestamp").alias("order_timestamp"),
            F.max("signup_timestamp").alias("signup_timestamp"),
        )
    )


def signup_conversion(
    events: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Return each signup's distinct order count and first order time in the window (inclusive)."""
    accumulated = Slices.measure(events, "customer_id", [-F.col("at")]).accumulate(
        events,
        in_reach=(F.sum, F.col("step")),
        next_order=(F.min, F.col("order_timestamp")),
    )
    order_count = F.col("in_reach") + F.col("step")
    return accumulated.filter(F.col("signup_timestamp").isNotNull()).select(
        "customer_id",
        "signup_timestamp",
        order_count.alias(f"orders_in_{window_days}_days"),
        F.when(order_count > 0, F.least("order_timestamp", "next_order")).alias(
            "first_order_timestamp"
        ),
        (order_count > 0).alias("converted"),
    )
