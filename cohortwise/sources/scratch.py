"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only local mode may go without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared directory that is deleted on application exit, and return its path."""
    name = f"cohortwise-{purpose}-{uuid.uuid4().hex}"
    return (Folder(spark, get_scratch_root(spark)) / name).create_temporary().path


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table that survives executor loss.

    Unlike a cache, the table truncates lineage, supports column pruning and has a known size.
    ``partition_by`` names a low-cardinality column to enable partition pruning. ``compression``
    overrides the session's Parquet codec.
    """
    path = f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    return _write_and_read_back(rows, path, partition_by, compression)


def _write_and_read_back(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Storage for scratch tables scoped to a single step of a job."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def new_path(self) -> str:
        """Return a unique, unused path in the workspace."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that is deleted along with the workspace."""
        return _write_and_read_back(rows, self.new_path())


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield shared scratch space that is deleted when the context exits.

    Within the context, Spark also deletes each action's shuffle files as soon as the action ends,
    so peak disk usage is that of the largest step rather than the sum of all steps. DataFrames
    used after exit must have been saved with ``materialize`` or be independent of the workspace.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Folder(spark, get_scratch_root(spark)).temporary_child(
            f"cohortwise-{purpose}"
        ) as folder:
            yield ScratchSpace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
