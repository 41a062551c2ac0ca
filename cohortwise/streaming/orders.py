"""Row-level jobs on the order stream: staging, data quality monitoring and daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import quality, reporting, staging
from cohortwise.operators.skew import matching
from cohortwise.sources.schemas import STAGED_ORDERS
from cohortwise.streaming.base import StreamJob

_DAILY_CHECKS_SCHEMA = """
    order_date date, order_rows bigint, null_order_ids bigint, unknown_customers bigint,
    bad_amounts bigint, bad_times bigint, clean_rows bigint
"""
_DAILY_MARGIN_SCHEMA = """
    order_date date, acquisition_channel_id string, orders bigint, gross_order_value decimal(18,2),
    net_order_revenue decimal(18,2), gross_contribution_margin decimal(18,2)
"""


def _upsert_daily_totals(
    table: StoredTable, batch_id: int, increments: DataFrame
) -> None:
    """Add a batch's totals to a table of daily totals, upserting only the affected rows."""
    existing = table.read(batch_id - 1)
    sum_exprs = [
        F.zeroifnull(F.sum(field.name)).cast(field.dataType).alias(field.name)
        for field in existing.schema
        if field.name not in table.keys
    ]
    merged = (
        increments.withColumn("touched", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(*sum_exprs, F.bool_or("touched").alias("touched"))
    )
    table.write(batch_id, merged.filter("touched"))


class OrderIngest(StreamJob):
    """Deduplicates and stores staged order rows, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(store)
        layout = TableLayout("order_id", crowded=True, partition="order_month")
        self.table = StoredTable(
            spark, f"{store}/staged_orders", STAGED_ORDERS, layout=layout
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = staging.stage_orders(batch_df)
        candidates = staged.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            existing = self._earlier_versions(staged, batch_id)
            candidates = candidates.unionByName(
                existing.withColumn("is_new", F.lit(False))
            )
        deduplicated = candidates.groupBy(*staged.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        self.table.write(batch_id, deduplicated.filter("is_new"), like=staged)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch and return new rows that have a customer and timestamp, with margins."""
        self.apply(batch_df, batch_id)
        new_rows = self.table.written_in(batch_id).dropna(
            subset=["customer_id", "order_timestamp"]
        )
        return staging.order_economics(new_rows)

    def result(self) -> DataFrame:
        return self.table.read()

    def _earlier_versions(self, staged: DataFrame, batch_id: int) -> DataFrame:
        """Look up stored rows that the batch may duplicate, pruning partitions by order month."""
        month = F.col("order_month")
        month_filter = (
            month.isin(staged.agg(F.collect_set(month)).first()[0]) | month.isNull()
        )
        return self.table.lookup(staged, "order_id", batch_id - 1, within=month_filter)


class OrderChecks(StreamJob):
    """Counts raw rows with missing IDs, invalid amounts or invalid timestamps per order date."""

    def __init__(self, spark: SparkSession, store: str, raw_customers: DataFrame):
        super().__init__(store)
        self.table = StoredTable(
            spark, f"{store}/daily_checks", _DAILY_CHECKS_SCHEMA, ["order_date"]
        )
        self.raw_customers = raw_customers

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        registrations = matching(self.raw_customers, batch_df, "customer_id")
        flagged = quality.flag_order_violations(batch_df, registrations)
        _upsert_daily_totals(
            self.table, batch_id, quality.count_daily_violations(flagged)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyChannelMargin(StreamJob):
    """Aggregates revenue and margin by order date and acquisition channel."""

    def __init__(self, spark: SparkSession, store: str, raw_customers: DataFrame):
        super().__init__(store)
        self.ingest = OrderIngest(spark, store)
        keys = ["order_date", CHANNEL_COL]
        self.table = StoredTable(
            spark, f"{store}/daily_channel_margin", _DAILY_MARGIN_SCHEMA, keys
        )
        self.registrations = staging.stage_customers(raw_customers)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.ingest.admit(batch_df, batch_id)
        customers = staging.deduplicate_customers(
            matching(self.registrations, orders, "customer_id")
        )
        amount_cols = (
            "gross_order_value",
            "net_order_revenue",
            "gross_contribution_margin",
        )
        totals = reporting.aggregate_by_customer_attributes(
            customers,
            orders.withColumn("order_date", F.col("order_timestamp").cast("date")),
            {"orders": F.lit(1), **{name: F.col(name) for name in amount_cols}},
            within=["order_date"],
        )
        _upsert_daily_totals(self.table, batch_id, totals)

    def result(self) -> DataFrame:
        return self.table.read()
