"""Lossless CSV reads and writes with headers, and transactional multi-table publishing."""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.folders import Folder

# Keep files small enough for one task to read, since quoted line breaks make them unsplittable.
ROWS_PER_FILE = 1_000_000
ALL_FILES = "*"

# Codec for order-level exports. Their files are never split, so gzip does not reduce parallelism.
BULK_COMPRESSION = "gzip"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else. This Unicode noncharacter is
# never written; using it as nullValue distinguishes empty strings from empty (null) fields.
_SENTINEL_CHAR = chr(0xFFFF)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multiline: str = ALL_FILES,
) -> DataFrame:
    """Read a CSV file or directory with headers in one pass, failing on a bad value or header.

    ``multiline`` is a glob matching the names of files that may have line breaks inside quoted
    values. Each matching file is read by one task; all others are splittable, so pass "" for
    large inputs without such breaks. Types are inferred only if no schema is given.
    """

    def read_files(paths: list[str], is_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=is_multiline, nullValue=_SENTINEL_CHAR
        )
        if schema is None:
            return reader.csv(paths, inferSchema=True, mode="FAILFAST")
        return reader.csv(paths, schema=schema, enforceSchema=False, mode="FAILFAST")

    if multiline in (ALL_FILES, ""):
        return read_files([path], multiline == ALL_FILES)
    files_by_mode: dict[bool, list[str]] = {}
    for file in Folder(spark, path).data_files() or [path]:
        files_by_mode.setdefault(
            fnmatchcase(file.rpartition("/")[2], multiline), []
        ).append(file)
    return reduce(
        DataFrame.unionByName,
        [
            read_files(files, is_multiline)
            for is_multiline, files in files_by_mode.items()
        ],
    )


def _staging_path(folder: Folder, run_id: str, name: str) -> Folder:
    return folder / f"draft-{run_id}-{name}"


def resolve_export_path(spark: SparkSession, folder: str, name: str) -> Folder:
    """Return the path of published table ``name``, even if its commit was interrupted mid-move."""
    export_dir = Folder(spark, folder)
    pending_paths = [
        _staging_path(export_dir, run_id, name)
        for run_id in (export_dir / "_committing").names()
    ]
    return next(
        (path for path in reversed(pending_paths) if path.exists()), export_dir / name
    )


def read_export(
    spark: SparkSession, folder: str, name: str, schema: str, multiline: str = ALL_FILES
) -> DataFrame:
    """Read CSV table ``name`` from a directory of part files, falling back to ``name.csv``."""
    table_dir = resolve_export_path(spark, folder, name)
    path = table_dir.path if table_dir.exists() else f"{table_dir.path}.csv"
    return read_raw_csv(spark, path, schema, multiline)


def write_mart(
    rows: DataFrame, path: str, file_format: str = "csv", compression: str | None = None
) -> None:
    """Write a DataFrame to a new directory.

    In CSV, nulls become empty fields, empty strings are quoted and whitespace is preserved.
    """
    codec_options = {"compression": compression} if compression else {}
    if file_format != "csv":
        rows.write.save(path, file_format, **codec_options)
        return
    # The CSV writer truncates to milliseconds; a cast keeps fractional seconds in full, if any.
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    formatted_df = rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    formatted_df.write.options(
        **_CSV_OPTIONS, **codec_options, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def recover_pending_commits(spark: SparkSession, folder: str) -> None:
    """Move the staged tables of committed but unfinished transactions to their final paths."""
    export_dir = Folder(spark, folder)
    for run_id in (export_dir / "_committing").names():
        manifest = export_dir / "_committing" / run_id
        for name in manifest.read_bytes().decode().splitlines():
            if _staging_path(export_dir, run_id, name).exists():
                if (export_dir / name).exists():
                    (export_dir / name).move_to(
                        export_dir / "_replaced" / run_id / name
                    )
                _staging_path(export_dir, run_id, name).move_to(export_dir / name)
        manifest.move_to(export_dir / "_committed" / run_id)


class ExportTransaction:
    """A transaction that stages tables and then replaces a previous run's exports with them.

    Any failure before ``commit`` leaves the existing exports untouched. The commit writes one
    manifest listing all tables; from then on ``read_export`` sees the new set, and the next
    transaction completes any interrupted moves. Nothing is ever deleted: replaced exports are
    archived under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "csv",
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.file_format = file_format
        self.compression = compression
        self.drafts: dict[str, Folder] = {}
        self._run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        recover_pending_commits(spark, folder)

    def draft(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables to their staging paths concurrently."""
        staging_paths = {
            name: _staging_path(self.folder, self._run, name) for name in tables
        }
        with_job_context = inheritable_thread_target(self.spark)
        format_args = (self.file_format, self.compression)
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    with_job_context(write_mart),
                    df,
                    staging_paths[name].path,
                    *format_args,
                )
                for name, df in tables.items()
            ]
        for future in futures:
            future.result()
        self.drafts.update(staging_paths)

    def commit(self) -> None:
        """Write the commit manifest, then move each staged table to ``folder/name``."""
        (self.folder / "_committing" / self._run).write_bytes(
            "\n".join(self.drafts).encode()
        )
        recover_pending_commits(self.spark, self.folder.path)


def publish(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "csv",
    compression: str | None = None,
) -> None:
    """Write each table to ``folder/name``, replacing earlier exports only if all writes succeed."""
    spark = next(iter(tables.values())).sparkSession
    transaction = ExportTransaction(spark, folder, file_format, compression)
    transaction.draft(tables)
    transaction.commit()
