"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.sources.scratch import ScratchSpace


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a zero-based row number column, ordered by ``order_by``.

    Range partitions are numbered in parallel. Only their row counts (one row per partition) go
    through a single task, which computes the offsets to broadcast.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    with_ids = scratch.table(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = (
        with_ids.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min(output_col).alias("first"))
        .select("_range", (preceding_rows - F.col("first")).alias("_shift"))
    )
    row_number = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return with_ids.join(F.broadcast(scratch.table(offsets)), "_range").select(
        *df.columns, row_number
    )
