"""Staging, intermediate and mart layers built from one set of raw tables."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import STUDY_CUTOFF
from cohortwise.operators import (
    acquisition,
    cohorts,
    lifetimes,
    order_fact,
    payback,
    staging,
)
from cohortwise.operators.slices import Slices
from cohortwise.sources.schemas import STAGED_SPEND
from cohortwise.sources.tables import read_table, create_local_df


class Layers:
    """Expose each data model as a lazy DataFrame. ``table`` loads an input table by name.

    A table is loaded only when a model needs it. Models that do not depend on order sequence
    are built from per-customer aggregates, which avoids sorting the order fact table.
    """

    def __init__(
        self, table: Callable[[str], DataFrame], cutoff: datetime = STUDY_CUTOFF
    ):
        self.table = table
        self.cutoff = cutoff

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, cutoff: datetime = STUDY_CUTOFF
    ) -> "Layers":
        """Create the layers from a directory of Parquet tables."""
        return cls(partial(read_table, spark, data_dir), cutoff)

    def pinned(self) -> "Layers":
        """Return a copy with deduplicated customers and orders materialized for multi-mart jobs."""
        layers = Layers(self.table, self.cutoff)
        layers.customers = staging.deduplicate_customers(
            self.staged_customers, store=True
        )
        deduped_orders = staging.deduplicate_orders(
            self.staged_orders, through="refund_amount", store=True
        )
        layers.orders = layers.order_times = staging.order_economics(deduped_orders)
        layers.slices = order_fact.build_history_slices(layers.orders).of_stored_rows()
        return layers

    @cached_property
    def staged_customers(self) -> DataFrame:
        """Staged customers, including duplicates."""
        return staging.stage_customers(self.table("raw_customers"))

    @cached_property
    def staged_orders(self) -> DataFrame:
        """Staged orders, including duplicates."""
        return staging.stage_orders(self.table("raw_orders"))

    @cached_property
    def spend(self) -> DataFrame:
        """Marketing spend records with a non-null ``spend_month``."""
        return staging.stage_channel_spend(self.table("raw_channel_spend"))

    @cached_property
    def customers(self) -> DataFrame:
        """One row per registered customer."""
        return staging.deduplicate_customers(self.staged_customers)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with its amounts and margin."""
        deduped_orders = staging.deduplicate_orders(
            self.staged_orders, through="refund_amount"
        )
        return staging.order_economics(deduped_orders)

    @cached_property
    def order_times(self) -> DataFrame:
        """One row per order, with only its customer id, timestamp and month."""
        return staging.deduplicate_orders(self.staged_orders, through="customer_id")

    @cached_property
    def slices(self) -> Slices:
        """Split points for long order histories, sampled from the raw table to avoid a shuffle."""
        raw_orders = staging.cast_to_schema(self.table("raw_orders"), "raw_orders")
        return order_fact.build_history_slices(raw_orders)

    @cached_property
    def histories(self) -> DataFrame:
        """One row per order of a registered customer, with its position in their order sequence."""
        return order_fact.build_order_histories(
            self.customers, self.orders, self.slices
        )

    @cached_property
    def timelines(self) -> DataFrame:
        """Order histories without the amount columns."""
        return order_fact.build_order_histories(
            self.customers, self.order_times, self.slices
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The order fact table."""
        return order_fact.fact_order_transactions(
            self.customers, self.orders, self.slices
        )

    @cached_property
    def assignments(self) -> DataFrame:
        """One row per registered buyer, with their cohort."""
        return cohorts.assign_cohorts(self.customers, self.order_times)

    @cached_property
    def sizes(self) -> DataFrame:
        """Buyer counts per cohort and channel."""
        return cohorts.cohort_sizes(self.assignments)

    @cached_property
    def monthly_cac(self) -> DataFrame:
        """Customer acquisition cost (CAC) per cohort and channel."""
        return acquisition.monthly_channel_cac(self.sizes, self.spend)

    @cached_property
    def buyer_months(self) -> DataFrame:
        """One row per registered buyer and month with orders."""
        return cohorts.attach_cohorts_to_months(
            cohorts.aggregate_customer_months(self.orders), self.customers
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Activity totals per cohort, channel and cohort month index."""
        return cohorts.cohort_activity(self.buyer_months)

    @cached_property
    def payback_mart(self) -> DataFrame:
        """The retention and payback mart."""
        return payback.cohort_retention_payback(self.activity, self.spend)

    @cached_property
    def framed_mart(self) -> DataFrame:
        """The payback mart, densified to include months with no activity."""
        return payback.densify_cohort_matrix(self.payback_mart, self.cutoff)

    @cached_property
    def framed_retention(self) -> DataFrame:
        """The densified mart built without spend data, for views that do not report costs."""
        empty_spend = create_local_df(self.activity.sparkSession, [], STAGED_SPEND)
        mart = payback.cohort_retention_payback(self.activity, empty_spend)
        return payback.densify_cohort_matrix(mart, self.cutoff)

    @cached_property
    def subjects(self) -> DataFrame:
        """Each buyer's cohort, duration and churn event, built without shuffling amount columns."""
        order_spans = lifetimes.aggregate_order_spans(self.order_times)
        return lifetimes.build_survival_subjects(
            order_spans, self.customers, self.cutoff
        )

    @cached_property
    def survival_input(self) -> DataFrame:
        """The right-censored churn dataset."""
        return lifetimes.customer_survival_input(
            self.customers, self.orders, self.cutoff
        )
