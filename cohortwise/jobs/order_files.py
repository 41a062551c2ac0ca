"""Ingest delivered order files into a typed table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators.order_lines import LOADED, ORDER_COLUMNS, parse_order_lines
from cohortwise.sources.scratch import cached, create_scratch_dir
from cohortwise.sources.tables import read_table
from cohortwise.sources.text_lines import read_lines

_LINE_SCHEMA = "line_id bigint, file_name string, line_number bigint"
_ORDERS_SCHEMA = f"""
    {_LINE_SCHEMA}, order_id string, customer_id string, order_timestamp timestamp_ntz,
    gross_order_value decimal(12,2), discount_amount decimal(12,2), cogs_amount decimal(12,2),
    refund_amount decimal(12,2), order_status string
"""
_QUARANTINE_SCHEMA = f"{_LINE_SCHEMA}, line_text string, reason string"


class OrderFileStore:
    """Stores parsed orders and quarantined lines, identified by file name and line number."""

    def __init__(self, spark: SparkSession, store: str):
        layout = TableLayout("file_name", crowded=True)
        self.orders = StoredTable(
            spark, f"{store}/delivered_orders", _ORDERS_SCHEMA, (), layout
        )
        self.quarantine = StoredTable(
            spark, f"{store}/quarantined_lines", _QUARANTINE_SCHEMA, (), layout
        )

    def load(self, lines: DataFrame) -> None:
        """Append only lines not yet stored, so loads are idempotent and safe to retry."""
        files = lines.select("file_name").distinct()
        is_valid = F.col("reason") == LOADED
        with cached(
            parse_order_lines(lines).withColumnRenamed("outcome", "reason")
        ) as parsed:
            for table, condition in (
                (self.orders, is_valid),
                (self.quarantine, ~is_valid),
            ):
                existing = table.lookup(files, "file_name")
                new_lines = parsed.filter(condition).join(
                    existing, ["file_name", "line_number"], "anti"
                )
                table.write(table.last_batch() + 1, new_lines)

    def outcomes(self) -> DataFrame:
        """Return every stored line with its outcome, and its parsed order if it was loaded."""
        loaded = self.orders.read().withColumn("reason", F.lit(LOADED))
        return loaded.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        ).select(
            "line_id", "file_name", F.col("reason").alias("outcome"), *ORDER_COLUMNS
        )


def ingest_order_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse and load delivered order files, quarantining lines that fail to parse."""
    store = OrderFileStore(spark, store_dir or create_scratch_dir(spark, "order-files"))
    store.load(read_table(spark, data_dir, "order_csv_lines"))
    return store.outcomes()


def load_text_files(spark: SparkSession, files: str, store_dir: str) -> DataFrame:
    """Ingest order files directly from a path or glob, rather than from a table of lines."""
    store = OrderFileStore(spark, store_dir)
    store.load(read_lines(spark, files))
    return store.outcomes()
