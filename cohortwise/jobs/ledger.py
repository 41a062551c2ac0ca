"""Consolidate all orders into one ledger, deduplicated by source precedence."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.operators import cohorts, staging
from cohortwise.operators.order_lines import LOADED, ORDER_COLUMNS, parse_order_lines
from cohortwise.operators.revisions import get_latest_revisions
from cohortwise.operators.skew import keep_first, nulls_last
from cohortwise.plans.layers import Layers
from cohortwise.sources.exports import publish
from cohortwise.sources.schemas import ORDER_LEDGER
from cohortwise.sources.scratch import create_scratch_dir, workspace

LEDGER_TABLE = "order_ledger"


def resolve_orders_by_precedence(
    staged: DataFrame, revisions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per order with its ``order_source``: revision, then export, then file.

    Orders withdrawn by their latest revision are dropped regardless of the other sources. A single
    shuffle deduplicates both across and within sources.
    """
    has_timestamp = F.col("order_timestamp").isNotNull()
    file_orders = parse_order_lines(lines).filter(
        (F.col("outcome") == LOADED) & has_timestamp
    )
    sources = {
        "revision": get_latest_revisions(revisions).select(
            *ORDER_COLUMNS, "is_withdrawn"
        ),
        "export": staged.filter(has_timestamp).select(*ORDER_COLUMNS),
        "file": file_orders.select(*ORDER_COLUMNS, "line_id"),
    }
    ranked = [
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(sources.values())
    ]
    candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranked
    )
    return (
        keep_first(
            candidates,
            ["order_id"],
            nulls_last("rank", "line_id", *staging.ORDER_PRECEDENCE),
        )
        .filter(~F.col("is_withdrawn").eqNullSafe(True))
        .select(
            *ORDER_COLUMNS, F.lit(list(sources))[F.col("rank")].alias("order_source")
        )
    )


def consolidate_order_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exported, delivered and revised orders to one ledger, tagged with their cohorts.

    A rerun overwrites the ledger. Returns the ledger read back from storage.
    """
    output = output_dir or create_scratch_dir(spark, "ledger")
    layers = Layers.from_parquet(spark, data_dir)
    other_sources = [
        layers.table(name) for name in ("order_revisions", "order_csv_lines")
    ]
    with workspace(spark, "ledger-orders") as scratch:
        orders = scratch.table(
            resolve_orders_by_precedence(layers.staged_orders, *other_sources)
        )
        tagged = cohorts.attach_cohorts(
            orders, cohorts.assign_cohorts(layers.customers, orders)
        )
        ledger = staging.order_economics(tagged).select(
            *StructType.fromDDL(ORDER_LEDGER).names
        )
        publish({LEDGER_TABLE: ledger}, output, "parquet")
    return spark.read.schema(ORDER_LEDGER).parquet(f"{output}/{LEDGER_TABLE}")
