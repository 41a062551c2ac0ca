"""Text file reader that adds line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file name, line number and a deterministic ID.

    Large files are read in blocks in parallel. Lines are numbered within their block and then
    offset by the line counts of preceding blocks, so no task has to process a whole file.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        ),
        "lines",
    )
    cumulative_line_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("length"), F.max("position").alias("last"))
        .select(
            "file_name", "block", (cumulative_line_count - F.col("last")).alias("shift")
        )
    )
    line_number = F.col("position") + F.col("shift")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        F.xxhash64("file_name", line_number).alias("line_id"),
        "file_name",
        line_number.alias("line_number"),
        "line_text",
    )
