"""File stream sources and the base class for all streaming jobs.

Orders can be months late and none may be dropped, so no watermark could ever evict state.
State is therefore kept in stored tables, versioned by micro-batch ID, rather than on executors.
Processing is exactly-once: Spark replays a batch with the same ID after a restart, each step reads
the state from before that ID, and committed writes are skipped.
"""

import re
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwise.sources.schemas import INPUTS

BYTES_PER_BATCH = 256 * 2**30

# PySpark initialises its callbacks on first use, which is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": BYTES_PER_BATCH}
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUTS[table_name]).options(
        **rate_limit, maxFileAge="36500d"
    )
    # Spark accepts a single file as a stream source only when the path is a glob pattern.
    escaped_dir = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", data_dir)
    return reader.parquet(f"{escaped_dir}/{table_name}[.]parquet")


class StreamJob(ABC):
    """Base class for jobs that update tables under ``store`` from a stream and checkpoint there."""

    def __init__(self, store: str):
        self.store = store

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest committed state."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _REGISTRATION_LOCK:
            writer = stream_df.writeStream.foreachBatch(self.apply)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store}/_checkpoint"
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return the result."""
        self.start(stream_df, every).awaitTermination()
        return self.result()
