"""Streaming jobs that maintain per-customer state from the order stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import STUDY_CUTOFF
from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import lifetimes
from cohortwise.operators.revisions import diff_rows
from cohortwise.sources.scratch import cached
from cohortwise.streaming.base import StreamJob
from cohortwise.streaming.orders import OrderIngest

_LIFETIMES_SCHEMA = """
    customer_id string, first_order_timestamp timestamp_ntz, last_order_timestamp timestamp_ntz,
    lifetime_orders_count bigint, lifetime_margin_total decimal(18,2)
"""
_SPELLS_SCHEMA = "customer_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, orders bigint"
_CUSTOMER_LAYOUT = TableLayout("customer_id")


class CustomerLifetimes(StreamJob):
    """Maintains each customer's lifetime totals.

    Churn is computed at read time, so changing the cutoff requires no rewrite.
    """

    def __init__(
        self, spark: SparkSession, store: str, cutoff: datetime = STUDY_CUTOFF
    ):
        super().__init__(store)
        self.ingest = OrderIngest(spark, store)
        self.table = StoredTable(
            spark,
            f"{store}/customer_lifetimes",
            _LIFETIMES_SCHEMA,
            ["customer_id"],
            _CUSTOMER_LAYOUT,
        )
        self.cutoff = cutoff

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.ingest.admit(batch_df, batch_id)
        existing = self.table.lookup(orders, "customer_id", batch_id - 1)
        partial_lifetimes = lifetimes.customer_lifetimes(orders).unionByName(existing)
        self.table.write(batch_id, lifetimes.merge_lifetimes(partial_lifetimes))

    def result(self) -> DataFrame:
        return lifetimes.churn_event(
            lifetimes.observed_duration(self.table.read()), self.cutoff
        )


class ActivitySpells(StreamJob):
    """Maintains each customer's activity spells. A late order can extend a spell or merge two."""

    def __init__(
        self, spark: SparkSession, store: str, cutoff: datetime = STUDY_CUTOFF
    ):
        super().__init__(store)
        self.ingest = OrderIngest(spark, store)
        keys = ["customer_id", "spell_start"]
        self.table = StoredTable(
            spark, f"{store}/activity_spells", _SPELLS_SCHEMA, keys, _CUSTOMER_LAYOUT
        )
        self.cutoff = cutoff

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.ingest.admit(batch_df, batch_id)
        with cached(self.table.lookup(orders, "customer_id", batch_id - 1)) as existing:
            merged = lifetimes.merge_spells(
                lifetimes.aggregate_order_bursts(orders).unionByName(existing)
            )
            changes = diff_rows(existing, merged, self.table.keys).select("*", "new.*")
            self.table.write(
                batch_id, changes, removed=F.col("change_type") == "deleted"
            )

    def result(self) -> DataFrame:
        churned = lifetimes.has_churned(F.col("spell_end"), self.cutoff)
        return self.table.read().withColumn("ended_in_churn", churned)
