"""Jobs that process a backlog of order revisions.

Each job can be rerun on the same store after an interruption or when the backlog grows, and skips
completed work. Without a ``store_dir``, the store lasts only as long as the Spark application.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.incremental.order_book import FactStore, OrderBook
from cohortwise.incremental.payback_store import PaybackStore
from cohortwise.sources.scratch import create_scratch_dir
from cohortwise.sources.tables import read_table


def _build_revised_order_book(
    spark: SparkSession, data_dir: str, store: str, batches: int
) -> OrderBook:
    order_book = OrderBook(spark, store)
    order_book.load(read_table(spark, data_dir, "raw_orders"))
    order_book.work_off(read_table(spark, data_dir, "order_revisions"), batches)
    return order_book


def merge_order_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge late refunds, corrections, new orders and deletions; return the active orders."""
    store = store_dir or create_scratch_dir(spark, "order-book")
    return _build_revised_order_book(spark, data_dir, store, batches).orders()


def refresh_order_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Refresh order sequences and cohorts for affected customers only; return the fact table."""
    store = store_dir or create_scratch_dir(spark, "order-fact")
    order_book = _build_revised_order_book(spark, data_dir, store, batches)
    fact_store = FactStore(
        spark, store, order_book, read_table(spark, data_dir, "raw_customers")
    )
    fact_store.catch_up()
    return fact_store.table.read()


def restate_cohort_payback(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restate the stored payback mart; return each cell that differs from its first publication."""
    store = store_dir or create_scratch_dir(spark, "restatement")
    order_book = _build_revised_order_book(spark, data_dir, store, batches=1)
    static_dfs = [
        read_table(spark, data_dir, name)
        for name in ("raw_customers", "raw_channel_spend")
    ]
    payback_store = PaybackStore(spark, store, *static_dfs)
    for batch_id in range(
        payback_store.mart.last_batch() + 1, order_book.table.last_batch() + 1
    ):
        payback_store.apply(batch_id, *order_book.changes(batch_id))
    return payback_store.net_restatements()
