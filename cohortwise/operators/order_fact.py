"""Order fact table: orders enriched with per-customer sequence and cohort attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.defaults import PAID_CHANNELS
from cohortwise.functions.dates import days_interval, epoch_micros, month_start
from cohortwise.functions.numeric import integer_divide
from cohortwise.operators.cohorts import cohort_month_index, flag_paid_acquisition
from cohortwise.operators.skew import HOT_ROWS
from cohortwise.operators.slices import SLICE, Slices
from cohortwise.operators.staging import order_economics
from cohortwise.sources.schemas import ORDER_FACT


def build_history_slices(orders: DataFrame, min_slice_rows: int = HOT_ROWS) -> Slices:
    """Split long order histories into slices by timestamp, breaking ties by order ID."""
    sort_keys = [epoch_micros(F.col("order_timestamp")), F.col("order_id")]
    return Slices.measure(orders, "customer_id", sort_keys, min_slice_rows)


def with_order_sequence(orders: DataFrame, slices: Slices) -> DataFrame:
    """Number each customer's orders from 1 and add their first and prior order timestamps."""
    timestamp = F.col("order_timestamp")
    with_prior_aggs = slices.accumulate(
        orders,
        customer_order_sequence=(F.sum, F.lit(1)),
        first_order_timestamp=(F.min, timestamp),
        prior_order_timestamp=(F.max, timestamp),
    )
    return with_prior_aggs.withColumns(
        {
            "customer_order_sequence": F.col("customer_order_sequence") + 1,
            "first_order_timestamp": F.coalesce("first_order_timestamp", timestamp),
        }
    )


def days_since_prior_order(sequenced: DataFrame) -> DataFrame:
    """Add the number of full 24-hour periods since the prior order, or 0 for a first order."""
    gap_days = integer_divide(
        F.col("order_timestamp") - F.col("prior_order_timestamp"), days_interval(1)
    )
    return sequenced.withColumn("days_since_prior_order", F.zeroifnull(gap_days))


def build_order_histories(
    customers: DataFrame, orders: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Sequence orders and join them to registered customers, dropping unmatched orders.

    The join is on customer and slice, so it reuses the window's balanced partitioning.
    """
    slices = slices or build_history_slices(orders)
    sequenced = days_since_prior_order(with_order_sequence(orders, slices))
    return sequenced.join(slices.spread(customers), ["customer_id", SLICE]).drop(SLICE)


def with_cohort_age(histories: DataFrame) -> DataFrame:
    """Add each order's ``cohort_month`` and the cohort's age when the order was placed."""
    cohort_month = month_start(F.col("first_order_timestamp"))
    return cohort_month_index(histories.withColumn("cohort_month", cohort_month))


def fact_order_transactions(
    customers: DataFrame,
    orders: DataFrame,
    slices: Slices | None = None,
    paid_channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """Return registered customers' orders with cohort, age, sequence, gap in days and amounts."""
    # Recomputing month, revenue and margin is cheaper than carrying them through the shuffle.
    histories = order_economics(
        build_order_histories(customers, orders, slices)
    ).withColumn("order_month", month_start(F.col("order_timestamp")))
    fact = flag_paid_acquisition(with_cohort_age(histories), paid_channels)
    return fact.select(*StructType.fromDDL(ORDER_FACT).names)
