"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.sources.folders import Folder
from cohortwise.sources.scratch import create_scratch_dir

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Text processing uses tens of times the input size in memory, so this keeps a task near 100 MB.
CHUNK_BYTES = 2**21

# The JVM and Python hold several copies of each batch. Spark's default is 64 MB.
BATCH_BYTES = 2**23
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_UNLIMITED_BATCH_BYTES = 2**31 - 1

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once. If loaded from an archive, they already have it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        archive_path = (
            Folder(spark, create_scratch_dir(spark, "code"))
            / f"{_PACKAGE_DIR.name}-modules.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _shipped_contexts.add(spark.sparkContext)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package, and lower the Arrow batch byte limit unless the session already sets it."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the Arrow batch byte limit, provided a row limit is set.

    Spark checks the batch size after every row, which costs more than sending a small numeric row.
    """
    _configure_session(spark)
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    if int(spark.conf.get(_BATCH_ROWS_CONF)) > 0:
        spark.conf.set(_BATCH_BYTES_CONF, _UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` per partition. It must yield name-to-array mappings that match ``schema``."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker outlives the task and would otherwise sit idle on memory the JVM could use.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a vectorized function that returns one number per text."""
    _configure_session(spark)

    def run(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk_slice]) for chunk_slice in _parts(texts, CHUNK_BYTES // 4)
        ]
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(results))

    return F.arrow_udf(run, return_type)


def _find_runs(values: np.ndarray) -> list[slice]:
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        if start < end
    ]


def _parts(texts: pa.Array, size: int) -> list[slice]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return _find_runs((np.cumsum(lengths, dtype=np.int64) - lengths) // size)


def iter_text_chunks(batches: Batches, size: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``text``."""
    for batch in batches:
        for chunk_slice in _parts(batch["text"], size):
            yield batch[chunk_slice]


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group batches sorted by an integer ``key`` into (key value, batch iterator) pairs."""
    chunks = (
        batch[run] for batch in batches for run in _find_runs(batch[key].to_numpy())
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer ``key`` so that no key spans two batches.

    Use this for large numbers of bounded-size groups, where one call per group would be slow.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
