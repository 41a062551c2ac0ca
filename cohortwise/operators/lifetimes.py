"""Customer lifetimes under the inactivity rule for churn."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.defaults import (
    CHANNEL_KEYS,
    DAYS_PER_MONTH,
    INACTIVE_DAYS,
    PAID_CHANNELS,
    SINGLE_ORDER_DAYS,
    STUDY_CUTOFF,
    STUDY_START,
)
from cohortwise.functions import dates
from cohortwise.functions.money import from_cents, rounded_ratio, sum_money
from cohortwise.functions.numeric import integer_divide
from cohortwise.operators.cohorts import flag_paid_acquisition
from cohortwise.sources.schemas import SURVIVAL_INPUT


def _order_span_aggs() -> list[Column]:
    return [
        F.min("order_timestamp").alias("first_order_timestamp"),
        F.max("order_timestamp").alias("last_order_timestamp"),
        F.count("*").alias("lifetime_orders_count"),
    ]


def _lifetime_aggs() -> list[Column]:
    return [
        *_order_span_aggs(),
        sum_money("gross_contribution_margin").alias("lifetime_margin_total"),
    ]


def _first_order_aggs() -> list[Column]:
    first_order = F.min(
        F.struct("order_timestamp", "order_id", "gross_order_value", "discount_amount")
    )
    discount_share = rounded_ratio(
        first_order["discount_amount"], first_order["gross_order_value"], 4
    )
    return [
        first_order["gross_order_value"].alias("m0_gross_order_value"),
        discount_share.cast("double").alias("m0_discount_share"),
    ]


def _aggregate_by_customer(
    orders: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*aggregates)
    )


def aggregate_order_spans(orders: DataFrame) -> DataFrame:
    """Return each customer's first and last order timestamps and order count."""
    return _aggregate_by_customer(orders, _order_span_aggs())


def customer_lifetimes(orders: DataFrame) -> DataFrame:
    """Return each customer's first and last order timestamps, order count and total margin."""
    return _aggregate_by_customer(orders, _lifetime_aggs())


def first_order_covariates(orders: DataFrame) -> DataFrame:
    """Return the gross value and discount share of each customer's first order."""
    return _aggregate_by_customer(orders, _first_order_aggs())


def attach_covariates(orders: DataFrame) -> DataFrame:
    """Compute lifetimes and first-order covariates in a single aggregation to avoid a join."""
    return _aggregate_by_customer(orders, [*_lifetime_aggs(), *_first_order_aggs()])


def merge_lifetimes(partial_lifetimes: DataFrame) -> DataFrame:
    """Combine lifetimes that were computed from disjoint sets of orders."""
    return partial_lifetimes.groupBy("customer_id").agg(
        F.min("first_order_timestamp").alias("first_order_timestamp"),
        F.max("last_order_timestamp").alias("last_order_timestamp"),
        F.sum("lifetime_orders_count").alias("lifetime_orders_count"),
        sum_money("lifetime_margin_total").alias("lifetime_margin_total"),
    )


def observed_duration(
    lifetimes: DataFrame, single_order_days: int = SINGLE_ORDER_DAYS
) -> DataFrame:
    """Add the months from first to last order, rounded to three decimal places and then to two."""
    span_micros = F.when(
        F.col("lifetime_orders_count") == 1, single_order_days * dates.MICROS_PER_DAY
    ).otherwise(
        dates.micros_between(
            F.col("first_order_timestamp"), F.col("last_order_timestamp")
        )
    )
    micros_per_thousandth = round(DAYS_PER_MONTH * dates.MICROS_PER_DAY / 1000)
    month_thousandths = integer_divide(
        span_micros + micros_per_thousandth // 2, micros_per_thousandth
    )
    month_hundredths = integer_divide(month_thousandths + 5, 10)
    return lifetimes.withColumn("observed_duration_t", from_cents(month_hundredths))


def has_churned(
    last_order: Column,
    cutoff: datetime = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
) -> Column:
    """Return whether the last order is strictly more than ``inactive_days`` before the cutoff."""
    return last_order < dates.timestamp_literal(cutoff) - dates.days_interval(
        inactive_days
    )


def churn_event(
    lifetimes: DataFrame,
    cutoff: datetime = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Add ``event_churned_e``: 1 for churned customers, 0 for those censored at the cutoff."""
    churned = has_churned(F.col("last_order_timestamp"), cutoff, inactive_days)
    return lifetimes.withColumn("event_churned_e", churned.cast("int"))


def build_survival_subjects(
    lifetimes: DataFrame,
    customers: DataFrame,
    cutoff: datetime = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Join lifetimes to registered customers and add cohort month, duration and churn event."""
    return (
        lifetimes.join(customers, "customer_id")
        .withColumn("cohort_month", dates.month_start(F.col("first_order_timestamp")))
        .transform(observed_duration)
        .transform(churn_event, cutoff, inactive_days)
    )


def attach_lifetimes_to_months(
    customer_months: DataFrame,
    cutoff: datetime = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Add the customer's observed duration and churn event to each customer-month row."""
    customer_window = Window.partitionBy("customer_id")
    span_cols = {
        "first_order_timestamp": F.min("first_in_month").over(customer_window),
        "last_order_timestamp": F.max("last_in_month").over(customer_window),
        "lifetime_orders_count": F.sum("total_orders").over(customer_window),
    }
    return churn_event(
        observed_duration(customer_months.withColumns(span_cols)), cutoff, inactive_days
    )


def customer_survival_input(
    customers: DataFrame,
    orders: DataFrame,
    cutoff: datetime = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
    paid_channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """Build the right-censored churn dataset, with one row per registered buyer."""
    subjects = build_survival_subjects(
        attach_covariates(orders), customers, cutoff, inactive_days
    )
    return flag_paid_acquisition(subjects, paid_channels).select(
        *StructType.fromDDL(SURVIVAL_INPUT).names
    )


def aggregate_order_bursts(
    orders: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Aggregate each customer's orders into tumbling windows too short to contain a churn gap."""
    period = integer_divide(
        F.col("order_timestamp") - dates.timestamp_literal(datetime.min),
        dates.days_interval(inactive_days),
    )
    return (
        orders.dropna(subset=["customer_id", "order_timestamp"])
        .groupBy("customer_id", period.alias("period"))
        .agg(
            F.min("order_timestamp").alias("spell_start"),
            F.max("order_timestamp").alias("spell_end"),
            F.count("*").alias("orders"),
        )
        .drop("period")
    )


def merge_spells(bursts: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Sessionize bursts or existing spells, starting a new spell at gaps over ``inactive_days``."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    max_prior_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "returned",
            F.col("spell_start") > max_prior_end + dates.days_interval(inactive_days),
        )
        .withColumn("spell", F.count_if("returned").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("orders").alias("orders"),
        )
        .drop("spell")
    )


def _first_snapshot_on_or_after(timestamp: Column) -> Column:
    """Return the first month whose snapshot (last day, 23:59:59) is at or after ``timestamp``."""
    return dates.month_start(timestamp + dates.micros_interval(999_999))


def _get_state_transitions(orders: DataFrame, inactive_days: int) -> DataFrame:
    """Return the snapshot months in which each customer is acquired, churns or reactivates."""
    customer_window = Window.partitionBy("customer_id").orderBy("seen")
    churn_timestamp = (
        F.max("order_timestamp")
        + dates.days_interval(inactive_days)
        + dates.micros_interval(1)
    )
    prev_churn_month = F.lag("lapses").over(customer_window)
    next_order_month = F.lead("seen").over(customer_window)
    order_month = F.col("seen")
    churn_month = F.col("lapses")
    transition_months = {
        "new_customers": F.when(prev_churn_month.isNull(), order_month),
        "newly_churned": F.when(
            next_order_month.isNull() | (churn_month < next_order_month), churn_month
        ),
        "reactivated": F.when(prev_churn_month < order_month, order_month),
    }
    return (
        orders.groupBy(
            "customer_id",
            _first_snapshot_on_or_after(F.col("order_timestamp")).alias("seen"),
        )
        .agg(_first_snapshot_on_or_after(churn_timestamp).alias("lapses"))
        .select(
            "customer_id",
            *[month.alias(name) for name, month in transition_months.items()],
        )
    )


def monthly_churn_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    start: date = STUDY_START,
    end: date = STUDY_CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Count active and churned customers at each month end, plus that month's state transitions.

    Totals are cumulative sums of the transition counts, which avoids generating a row per
    customer per snapshot.
    """
    transitions = ["new_customers", "newly_churned", "reactivated"]
    transition_counts = (
        _get_state_transitions(orders, inactive_days)
        .join(customers, "customer_id")
        .unpivot(list(keys), transitions, "change", "month")
        .filter(F.col("month").isNotNull())
        .groupBy(*keys, "month")
        .agg(*[F.count_if(F.col("change") == name).alias(name) for name in transitions])
    )
    net_churned = F.sum("newly_churned") - F.sum("reactivated")
    is_snapshot_month = (F.col("month") == F.col("snapshot_month")).cast("int")
    return (
        transition_counts.withColumn(
            "snapshot_month", F.explode(dates.month_starts(start, end))
        )
        .filter(F.col("month") <= F.col("snapshot_month"))
        .groupBy("snapshot_month", *keys)
        .agg(
            (F.sum("new_customers") - net_churned).alias("active_customers"),
            net_churned.alias("churned_customers"),
            *[
                F.sum(F.col(name) * is_snapshot_month).alias(name)
                for name in transitions
            ],
        )
    )
