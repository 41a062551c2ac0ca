"""Immutable parts of a stored table, bucketed so that lookups never shuffle the stored rows.

Rows are bucketed by a hash of the lookup column and sorted by that column. Lookup keys are
broadcast if their count is small enough, and otherwise shuffled to match the buckets. Rows with a
hot key are spread across all buckets instead, and retrieved with a filter.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators.skew import (
    BROADCAST_KEYS,
    detect_hot_keys,
    get_shuffle_partitions,
)
from cohortwise.sources.folders import Folder

# Target rows per bucket. The bucket count is capped at the session's shuffle partition count.
BUCKET_ROWS = 40_000

_SLOT_COL = "_slot"


@dataclass(frozen=True)
class TableLayout:
    """Physical table layout: a lookup column (``on``) and a ``partition`` column for pruning.

    ``crowded`` indicates that the lookup column may be skewed and enables hot key detection.
    """

    on: str | None = None
    crowded: bool = False
    partition: str | None = None


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog table."""
    table_name = f"spark_catalog.default.cohortwise_part_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class TablePart:
    """Immutable folder holding the rows of batches ``first`` to ``last``, keyed by ``key_cols``."""

    def __init__(
        self,
        folder: Folder,
        first: int,
        last: int,
        schema: str,
        key_cols: Sequence[str],
        layout: TableLayout,
    ):
        self.folder = folder
        self.first = first
        self.last = last
        self._schema = schema
        self._identity = list(key_cols)
        self._layout = layout

    def write(self, rows: DataFrame, like: DataFrame, note: object = None) -> None:
        """Write the rows and metadata, with a small JSON ``note``, then mark the folder complete.

        The bucket count and hot keys are estimated from ``like``, a cheap proxy for ``rows``.
        """
        path = (self.folder / "rows").uri()
        lookup_col = self._layout.on
        row_count = like.count()
        num_buckets = max(
            1, min(math.ceil(row_count / BUCKET_ROWS), get_shuffle_partitions(rows))
        )
        may_be_skewed = self._layout.crowded and num_buckets > 1
        hot_keys = (
            detect_hot_keys(like, lookup_col, max(1, row_count // num_buckets // 2))
            if may_be_skewed
            else []
        )
        if lookup_col is None:
            rows.repartition(num_buckets).write.parquet(
                path, partitionBy=self._layout.partition
            )
        else:
            hashed_df = rows.withColumn(_SLOT_COL, self._slot(hot_keys)).repartition(
                num_buckets, _SLOT_COL
            )
            writer = hashed_df.write.bucketBy(num_buckets, _SLOT_COL).sortBy(lookup_col)
            with _temporary_table(self.folder.spark) as table_name:
                writer.saveAsTable(
                    table_name, "parquet", partitionBy=self._layout.partition, path=path
                )
        metadata = {
            "rows": row_count,
            "buckets": num_buckets,
            "hot": hot_keys,
            "note": note,
        }
        (self.folder / "_facts.json").write_bytes(json.dumps(metadata).encode())
        self.folder.mark_complete()

    @cached_property
    def facts(self) -> dict:
        """Part metadata: estimated ``rows``, number of ``buckets``, ``hot`` keys and ``note``."""
        return json.loads((self.folder / "_facts.json").read_bytes())

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, read as plain Parquet so that input splits are not tied to buckets."""
        return self.folder.spark.read.schema(self._schema).parquet(
            f"{self.folder.path}/rows"
        )

    def matching(self, keys_df: DataFrame, num_keys: int) -> DataFrame:
        """Return rows whose lookup key is among the ``num_keys`` distinct keys in ``keys_df``."""
        lookup_col, hot_keys = self._layout.on, self.facts["hot"]
        if num_keys <= BROADCAST_KEYS:
            return self.rows.join(F.broadcast(keys_df), lookup_col, "semi").select(
                *self.rows.columns
            )
        if hot_keys:
            hot_keys = [
                row[0]
                for row in keys_df.filter(F.col(lookup_col).isin(hot_keys)).collect()
            ]
        matched_df = self._join(
            keys_df.withColumn(_SLOT_COL, F.xxhash64(lookup_col)),
            "left" if hot_keys else "semi",
        )
        if hot_keys:
            matched_df = matched_df.filter(
                F.col("_other").isNotNull() | F.col(lookup_col).isin(hot_keys)
            )
        return matched_df.select(*self.rows.columns)

    def without(self, newer_df: DataFrame) -> DataFrame:
        """Return the rows whose unique key does not appear in ``newer_df``."""
        can_broadcast = newer_df.count() <= BROADCAST_KEYS
        if can_broadcast or self._layout.on is None:
            keys_df = newer_df.select(F.struct(*self._identity).alias("_other"))
            keys_df = F.broadcast(keys_df) if can_broadcast else keys_df
            return self.rows.join(
                keys_df, F.struct(*self._identity) == F.col("_other"), "anti"
            )
        hashed_df = newer_df.withColumn(_SLOT_COL, self._slot(self.facts["hot"]))
        if self._identity == [self._layout.on]:
            return self._join(hashed_df, "anti").select(*self.rows.columns)
        return self._unreplaced(hashed_df)

    def _unreplaced(self, newer_df: DataFrame) -> DataFrame:
        """Co-partition pre-hashed rows with the buckets and drop the stored rows they supersede.

        Uses a window because rows with the same lookup key share a hash, making a join quadratic.
        """
        keys_df = newer_df.select(
            F.col(_SLOT_COL).alias("_other_slot"), *self._identity
        )
        keys_df = keys_df.repartition(self.facts["buckets"], "_other_slot")
        markers_df = keys_df.withColumnRenamed("_other_slot", _SLOT_COL).withColumn(
            "_replaced", F.lit(True)
        )
        # The union preserves bucketing only if the bucket column has no table qualifier.
        existing_df = self._in_buckets.select(
            F.col(_SLOT_COL).alias(_SLOT_COL), *self.rows.columns
        )
        is_replaced = F.max("_replaced").over(
            Window.partitionBy(_SLOT_COL, *self._identity)
        )
        return (
            existing_df.unionByName(markers_df, allowMissingColumns=True)
            .withColumn("_replaced", is_replaced)
            .filter(F.col("_replaced").isNull())
            .select(*self.rows.columns)
        )

    def _slot(self, hot: list) -> Column:
        lookup_col = F.col(self._layout.on)
        return F.when(lookup_col.isin(hot), F.xxhash64(*self._identity)).otherwise(
            F.xxhash64(lookup_col)
        )

    def _join(self, other_df: DataFrame, how: str) -> DataFrame:
        """Join pre-hashed rows on the lookup column without shuffling the stored rows."""
        lookup_key = F.struct(self._layout.on)
        other_df = other_df.select(
            F.col(_SLOT_COL).alias("_other_slot"), lookup_key.alias("_other")
        )
        # An equality would add a second join key, so Spark could no longer use the bucketing.
        keys_match = lookup_key.between(F.col("_other"), F.col("_other"))
        return self._in_buckets.join(
            other_df, (F.col(_SLOT_COL) == F.col("_other_slot")) & keys_match, how
        )

    @cached_property
    def _in_buckets(self) -> DataFrame:
        spark = self.folder.spark
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}, {_SLOT_COL} bigint) USING parquet "
                f"CLUSTERED BY ({_SLOT_COL}) INTO {self.facts['buckets']:d} BUCKETS LOCATION ?",
                [(self.folder / "rows").uri()],
            )
            return spark.table(table_name)
