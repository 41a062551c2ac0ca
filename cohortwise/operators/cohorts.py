"""Acquisition cohorts and their activity by cohort age in months.

Orders are aggregated per customer before joining to the customer table. Partial aggregation runs
before the shuffle, so even an account with a third of all orders does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, CHANNEL_COL, PAID_CHANNELS
from cohortwise.functions.dates import month_start, months_apart
from cohortwise.functions.money import sum_money
from cohortwise.operators.skew import lookup_join

# Maps each order amount column to its period total column.
PERIOD_TOTALS = {
    "gross_order_value": "period_gross_revenue",
    "discount_amount": "period_discounts",
    "refund_amount": "period_refunds",
    "cogs_amount": "period_cogs",
    "net_order_revenue": "period_net_revenue",
    "gross_contribution_margin": "period_net_margin",
}
PERIOD_COUNTS = ("total_orders", "orders_with_margin")


def flag_paid_acquisition(
    df: DataFrame, paid_channels: Sequence[str] = PAID_CHANNELS
) -> DataFrame:
    """Add ``is_paid_acquisition``, treating null and unknown channels as unpaid."""
    return df.withColumn(
        "is_paid_acquisition",
        F.coalesce(F.col(CHANNEL_COL).isin(list(paid_channels)), F.lit(False)),
    )


def cohort_month_index(df: DataFrame) -> DataFrame:
    """Add ``cohort_month_index``: calendar months from ``cohort_month`` to ``order_month``."""
    return df.withColumn(
        "cohort_month_index", months_apart(F.col("cohort_month"), F.col("order_month"))
    )


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return the timestamp and month of each customer's first order."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_timestamp").alias("first_order_timestamp"))
        .withColumn("cohort_month", month_start(F.col("first_order_timestamp")))
    )


def assign_cohorts(
    customers: DataFrame,
    orders: DataFrame,
    paid_channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """Assign each registered buyer to a cohort by first order month, not signup month."""
    return flag_paid_acquisition(
        customers.join(get_first_orders(orders), "customer_id"), paid_channels
    ).select(
        "customer_id",
        CHANNEL_COL,
        "is_paid_acquisition",
        "country_code",
        "signup_timestamp",
        "first_order_timestamp",
        "cohort_month",
    )


def attach_cohorts(orders: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join each order to its customer's cohort, channel and paid flag, dropping unmatched orders.

    The join handles skew: order histories are not sorted, and hot keys stay spread across tasks.
    """
    cohort_cols = ["cohort_month", CHANNEL_COL, "is_paid_acquisition"]
    joined = lookup_join(
        orders, cohorts.select("customer_id", *cohort_cols), "customer_id"
    )
    return joined.select(*orders.columns, *cohort_cols)


def cohort_sizes(cohorts: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Count the buyers in each cohort. Expects one row per buyer."""
    return cohorts.groupBy("cohort_month", *keys).agg(
        F.count("*").alias("acquired_customers_count")
    )


def aggregate_customer_months(
    orders: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders by customer and month: first and last timestamps, count and any amounts."""
    agg_exprs = [
        sum_money(amount_col).alias(total_col)
        for amount_col, total_col in PERIOD_TOTALS.items()
        if amount_col in orders.columns
    ]
    if "gross_contribution_margin" in orders.columns:
        agg_exprs.append(
            F.count("gross_contribution_margin").alias("orders_with_margin")
        )
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_month", *carry)
        .agg(
            F.min("order_timestamp").alias("first_in_month"),
            F.max("order_timestamp").alias("last_in_month"),
            F.count("*").alias("total_orders"),
            *agg_exprs,
        )
    )


def attach_cohorts_to_months(
    customer_months: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add cohort, age and customer attributes to customer months, dropping unmatched customers."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    return cohort_month_index(
        customer_months.withColumn("cohort_month", cohort_month)
    ).join(customers, "customer_id")


def cohort_activity(
    customer_months: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Aggregate customer months by cohort and age. Each input row counts as one active customer."""
    return customer_months.groupBy("cohort_month", *keys, "cohort_month_index").agg(
        F.count("*").alias("active_retained_customers"),
        *[
            F.sum(name).alias(name)
            for name in PERIOD_COUNTS
            if name in customer_months.columns
        ],
        *[
            sum_money(name).alias(name)
            for name in PERIOD_TOTALS.values()
            if name in customer_months.columns
        ],
    )


def aggregate_fact_activity(
    order_fact: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute cohort activity from a stored order fact table."""
    customer_months = aggregate_customer_months(
        order_fact, carry=["cohort_month", *keys, "cohort_month_index"]
    )
    return cohort_activity(customer_months, keys)


def cohort_totals(buyers: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Compute the size and lifetime margin of each cohort. Expects one row per buyer."""
    return buyers.groupBy("cohort_month", *keys).agg(
        F.count("*").alias("acquired_customers_count"),
        sum_money("lifetime_margin_total").alias("cohort_margin"),
    )
