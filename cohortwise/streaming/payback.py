"""Incremental updates to the payback mart from the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.payback_store import PaybackStore
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import staging
from cohortwise.operators.skew import keep_first, nulls_last
from cohortwise.sources.schemas import STAGED_ORDERS
from cohortwise.sources.scratch import workspace
from cohortwise.streaming.base import StreamJob


class CohortPayback(StreamJob):
    """Upserts the highest-precedence version of each order and propagates changes to the mart."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        raw_customers: DataFrame,
        raw_spend: DataFrame,
    ):
        super().__init__(store)
        self.orders = StoredTable(
            spark,
            f"{store}/resolved_orders",
            STAGED_ORDERS,
            ["order_id"],
            TableLayout("order_id"),
        )
        self.published = PaybackStore(spark, store, raw_customers, raw_spend)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_orders = staging.stage_orders(batch_df).filter(
            F.col("order_timestamp").isNotNull()
        )
        with workspace(self.orders.spark, "stored-orders") as scratch:
            existing = scratch.table(
                self.orders.lookup(dated_orders, "order_id", batch_id - 1)
            )
            candidates = dated_orders.withColumn("is_new", F.lit(True)).unionByName(
                existing.withColumn("is_new", F.lit(False))
            )
            precedence = nulls_last(*staging.ORDER_PRECEDENCE, "is_new")
            deduplicated = keep_first(candidates, ["order_id"], precedence)
            self.orders.write(
                batch_id, deduplicated.filter("is_new"), like=dated_orders
            )

            upserted = self.orders.written_in(batch_id)
            superseded = existing.join(upserted, "order_id", "semi")
            self.published.apply(
                batch_id, *map(staging.order_economics, (superseded, upserted))
            )

    def result(self) -> DataFrame:
        return self.published.mart.read()
