"""Incremental maintenance of the orders table and order fact table from order revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import order_fact, revisions, staging
from cohortwise.operators.skew import matching
from cohortwise.sources.schemas import ORDER_FACT, PRICED_ORDERS
from cohortwise.sources.scratch import workspace

_ORDER_BOOK_SCHEMA = f"{PRICED_ORDERS}, revision_id bigint, revised_at timestamp_ntz, is_withdrawn boolean"
_ORDER_ATTRIBUTE_COLS = ("customer_id", "order_id", "order_timestamp", "order_month")
_MONEY_COLS = (*staging.AMOUNTS, "net_order_revenue", "gross_contribution_margin")


def _filter_active_orders(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_withdrawn")).drop("revised_at", "is_withdrawn")


class OrderBook:
    """Stored table with one row per order. Batch 0 is the initial load; later ones are revisions.

    Withdrawn orders are kept as tombstones so a late-arriving older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(
            spark,
            f"{store}/orders",
            _ORDER_BOOK_SCHEMA,
            ["order_id"],
            TableLayout("order_id"),
        )

    def load(self, raw_orders: DataFrame) -> None:
        """Write the initial load of orders, before any revisions, as batch 0."""
        orders_df = staging.order_economics(
            staging.deduplicate_orders(staging.stage_orders(raw_orders))
        )
        revision_defaults = {
            "revision_id": F.lit(None).cast("long"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
            "is_withdrawn": F.lit(False),
        }
        self.table.write(0, orders_df.withColumns(revision_defaults), like=raw_orders)

    def apply(
        self, batch_id: int, batch_df: DataFrame, checkpoint: dict | None = None
    ) -> None:
        """Upsert or soft-delete orders, keeping the latest revision regardless of arrival order.

        Any revision supersedes the initial load, so only earlier revision batches are read.
        """
        existing_df = self.table.lookup(
            batch_df, "order_id", through=batch_id - 1, after=0
        )
        newer_df = revisions.filter_newer_revisions(
            revisions.get_latest_revisions(batch_df), existing_df
        )
        self.table.write(batch_id, newer_df, note=checkpoint, like=batch_df)

    def work_off(self, backlog_df: DataFrame, batches: int) -> None:
        """Apply a backlog in the given number of batches, skipping revisions already processed."""
        for batch_df, checkpoint in revisions.split_backlog(
            backlog_df, batches, self.table.last_note()
        ):
            self.apply(self.table.last_batch() + 1, batch_df, checkpoint)

    def orders(self) -> DataFrame:
        """Return the active orders with their current revision IDs."""
        return _filter_active_orders(self.table.read())

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the old and new versions of orders changed by a batch, excluding tombstones."""
        new_orders_df = self.table.written_in(batch_id)
        old_orders_df = self.table.lookup(
            new_orders_df, "order_id", through=batch_id - 1
        )
        return _filter_active_orders(old_orders_df), _filter_active_orders(
            new_orders_df
        )


class FactStore:
    """Order fact table kept in sync with an ``OrderBook``, one batch at a time.

    Customer registrations are assumed to be static; rebuild the store when they change.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        order_book: OrderBook,
        raw_customers: DataFrame,
    ):
        keys = ["customer_id", "order_id"]
        layout = TableLayout("customer_id", crowded=True)
        self.table = StoredTable(spark, f"{store}/order_fact", ORDER_FACT, keys, layout)
        self.book = order_book
        self.registrations = staging.stage_customers(raw_customers)

    def catch_up(self) -> None:
        """Apply all order book batches that are not yet in the fact table."""
        for batch_id in range(
            self.table.last_batch() + 1, self.book.table.last_batch() + 1
        ):
            old_orders_df, new_orders_df = self.book.changes(batch_id)
            if batch_id == 0:
                self.table.write(
                    0,
                    self._build(self.registrations, new_orders_df),
                    like=new_orders_df,
                )
            else:
                self._refresh(batch_id, old_orders_df, new_orders_df)

    def _refresh(
        self, batch_id: int, old_orders_df: DataFrame, new_orders_df: DataFrame
    ) -> None:
        """Write only the fact rows affected by a batch.

        A customer's orders are resequenced only if one was added, removed or given a new timestamp.
        Other revisions, such as late refunds, update only the amounts of the revised order.
        """
        keys = self.table.keys
        upserts_df = new_orders_df.select(*_ORDER_ATTRIBUTE_COLS, *_MONEY_COLS)
        versions_df = old_orders_df.select(*_ORDER_ATTRIBUTE_COLS).union(
            new_orders_df.select(*_ORDER_ATTRIBUTE_COLS)
        )
        with workspace(self.table.spark, "fact-refresh") as scratch:
            version_counts_df = scratch.table(
                versions_df.groupBy(*_ORDER_ATTRIBUTE_COLS).count()
            )
            existing_df = scratch.table(
                self.table.lookup(version_counts_df, "customer_id", batch_id - 1)
            )
            resequence_keys_df = (
                version_counts_df.filter(F.col("count") == 1)
                .select("customer_id")
                .distinct()
            )
            repriced_df = upserts_df.join(resequence_keys_df, "customer_id", "anti")
            repriced_df = existing_df.drop(*_MONEY_COLS).join(
                repriced_df, list(_ORDER_ATTRIBUTE_COLS)
            )

            before_df = matching(existing_df, resequence_keys_df, "customer_id")
            unrevised_df = before_df.join(version_counts_df, keys, "anti").select(
                *upserts_df.columns
            )
            after_df = self._build(
                matching(self.registrations, resequence_keys_df, "customer_id"),
                scratch.table(
                    unrevised_df.unionByName(
                        matching(upserts_df, resequence_keys_df, "customer_id")
                    )
                ),
            )
            changes_df = revisions.diff_rows(before_df, after_df, keys)
            output_df = changes_df.select(*keys, "new.*", "change_type").unionByName(
                repriced_df.withColumn("change_type", F.lit("updated"))
            )
            self.table.write(
                batch_id, output_df, removed=F.col("change_type") == "deleted"
            )

    @staticmethod
    def _build(registrations_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        customers_df = staging.deduplicate_customers(registrations_df)
        slices = order_fact.build_history_slices(orders_df).of_stored_rows()
        return order_fact.fact_order_transactions(customers_df, orders_df, slices)
