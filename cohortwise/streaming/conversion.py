"""Incremental signup conversion from the registration and order streams."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import conversion, staging
from cohortwise.operators.skew import matching
from cohortwise.sources.scratch import cached, workspace
from cohortwise.streaming.base import StreamJob

_SIGNUPS_SCHEMA = "customer_id string, signup_timestamp timestamp_ntz"
_ORDER_TIMES_SCHEMA = (
    "customer_id string, order_id string, order_timestamp timestamp_ntz"
)
_CONVERSIONS_SCHEMA = f"""
    {_SIGNUPS_SCHEMA}, orders_in_30_days bigint, first_order_timestamp timestamp_ntz, converted boolean
"""


def union_streams(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Union the signup and order streams, so that a single checkpoint covers both."""
    signups = staging.stage_customers(raw_customers).select(
        "customer_id", "signup_timestamp"
    )
    orders = staging.stage_orders(raw_orders).select(
        "customer_id", "order_id", "order_timestamp"
    )
    return signups.unionByName(orders, allowMissingColumns=True)


class SignupConversion(StreamJob):
    """Tracks orders in the 30 days after each signup. Either event may arrive first."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(store)
        layout = TableLayout("customer_id", crowded=True)
        self.signups = StoredTable(
            spark, f"{store}/signups", _SIGNUPS_SCHEMA, layout=layout
        )
        self.orders = StoredTable(
            spark, f"{store}/order_times", _ORDER_TIMES_SCHEMA, layout=layout
        )
        keys = self.signups.columns
        self.table = StoredTable(
            spark, f"{store}/conversions", _CONVERSIONS_SCHEMA, keys, layout
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in (self.signups, self.orders):
            new_rows = batch_df.select(*table.columns).dropna()
            table.write(batch_id, new_rows, like=new_rows)
        if batch_id == 0:
            self._recount(
                batch_id, self.signups.read(batch_id), self.orders.read(batch_id)
            )
            return
        with workspace(self.table.spark, "conversion-batch") as scratch:
            signups = scratch.table(
                self.signups.lookup(batch_df, "customer_id", batch_id)
            )
            affected_customers = scratch.table(self._affected(batch_id, signups))
            orders = scratch.table(
                self.orders.lookup(affected_customers, "customer_id", batch_id)
            )
            self._recount(
                batch_id, matching(signups, affected_customers, "customer_id"), orders
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _affected(self, batch_id: int, signups: DataFrame) -> DataFrame:
        """Return only the customers with a new signup or a new order in a signup window."""
        orders = self.orders.written_in(batch_id)
        buyer_ids = conversion.filter_orders_in_signup_window(orders, signups).select(
            "customer_id"
        )
        return buyer_ids.union(
            self.signups.written_in(batch_id).select("customer_id")
        ).distinct()

    def _recount(self, batch_id: int, signups: DataFrame, orders: DataFrame) -> None:
        orders_in_window = conversion.filter_orders_in_signup_window(orders, signups)
        with cached(
            conversion.build_conversion_events(signups, orders_in_window)
        ) as events:
            self.table.write(
                batch_id, conversion.signup_conversion(events), like=signups
            )
