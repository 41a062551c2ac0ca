"""Skew-resistant deduplication and joins."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.sources.scratch import materialize

BROADCAST_ROWS = 100_000
BROADCAST_KEYS = 1_000_000

# Sorting this many orders takes about 200 MB of task memory.
ROWS_PER_SORT = 1_000_000

# A key is hot if it has roughly HOT_ROWS rows or more. Only the MAX_HOT_KEYS most frequent are
# salted; any other key holds too small a share of the table to cause significant skew.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 4096
SAMPLES_PER_HOT_KEY = 32

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_BITS_PER_LONG = 64


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``max_rows`` rows. Triggers a count."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def spread_out(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that multiplies the row count.

    Adaptive query execution sizes partitions by their pre-expansion bytes and would leave too few.
    Later windows and aggregations on ``keys`` also avoid shuffling the expanded rows.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(rows)), *keys
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))


def estimate_sort_partitions(total_rows: int) -> int:
    """Estimate the minimum number of partitions needed for every task to sort in memory."""
    return math.ceil(total_rows / ROWS_PER_SORT)


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily increase the session's shuffle partitions if sorting ``rows`` would spill."""
    conf = rows.sparkSession.conf
    original_partitions = get_shuffle_partitions(rows)
    required_partitions = estimate_sort_partitions(rows.count())
    if required_partitions <= original_partitions:
        yield
        return
    conf.set(_SHUFFLE_PARTITIONS_CONF, required_partitions)
    try:
        yield
    finally:
        conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.asc_nulls_last(name) for name in columns]


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row when sorted by ``order``.

    Spark applies the limit within each input partition before the shuffle, so a key with
    millions of duplicates shuffles only one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def store_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate like ``keep_first`` into scratch tables, using one key scan and one full scan.

    Keys are hashed into millions of buckets, and only buckets with a duplicate key are shuffled and
    ranked. All other rows keep their input order, so they compress and aggregate better than they
    would after a shuffle. Ranking uses the actual keys, so hash collisions don't affect the result.
    """
    duplicate_counts = rows.groupBy(*keys).count().filter(F.col("count") > 1)
    duplicate_keys = materialize(duplicate_counts.select(*keys), "repeated-keys")
    num_buckets = BROADCAST_KEYS * _BITS_PER_LONG
    if duplicate_keys.count() >= num_buckets:
        return materialize(
            keep_first(rows, keys, order), "first-rows", compression="zstd"
        )
    flagged = _flag_buckets(rows, duplicate_keys, num_buckets, "_contested")
    materialized = materialize(flagged, "marked-rows", compression="zstd")
    is_dedup_candidate = F.col("_contested")
    first_rows = keep_first(materialized.filter(is_dedup_candidate), keys, order)
    deduplicated = materialize(first_rows, "first-rows", compression="zstd")
    return (
        materialized.filter(~is_dedup_candidate)
        .unionByName(deduplicated)
        .drop("_contested")
    )


def _flag_buckets(
    rows: DataFrame, keys_df: DataFrame, buckets: int, flag_col: str
) -> DataFrame:
    """Flag rows that share a hash bucket with a key in ``keys_df``, using a broadcast bitmap."""
    bucket = F.pmod(F.xxhash64(*keys_df.columns), F.lit(buckets))
    word_index = F.floor(bucket / _BITS_PER_LONG)
    bit_index = (bucket % _BITS_PER_LONG).cast("int")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "_bits"
        )
    )
    return rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left").select(
        *rows.columns, F.getbit("_bits", bit_index).eqNullSafe(1).alias(flag_col)
    )


def flag_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Flag duplicates with ``is_repeat``, false only for each key's first row in ``order``.

    Rows are first ranked within their input partition. Only each partition's first row per key is
    then ranked in a single task; the remaining duplicates stay distributed, which avoids skew.
    """
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) > 1
    )
    return (
        rows.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(is_duplicate, F.col("_heat")))
        .withColumn("is_repeat", F.col("_heat").isNotNull() | is_duplicate)
        .drop("_heat")
    )


def get_most_frequent_keys(key_counts: DataFrame, key: str, min_count: float) -> list:
    """Return up to MAX_HOT_KEYS of the most frequent non-null keys with ``count >= min_count``."""
    frequent_keys = key_counts.filter(
        F.col(key).isNotNull() & (F.col("count") >= min_count)
    )
    return [
        row[key]
        for row in frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def detect_hot_keys(rows: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> list:
    """Sample the key column to find non-null keys frequent enough to skew a shuffle.

    The estimate affects only how rows are partitioned, never the query results.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_rows)
    key_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return get_most_frequent_keys(key_counts, key, hot_rows * fraction)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
    more_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join skewed rows to a large lookup with unique keys, in one salted join.

    Rows with hot or null keys are salted by input partition ID to preserve their distribution, and
    lookup rows for hot keys are replicated for every salt value. Pass ``hot`` when the hot keys can
    be computed from a cheaper source than ``rows``.
    """
    is_hot = F.col(key).isin(list(detect_hot_keys(rows, key) if hot is None else hot))
    num_salts = get_shuffle_partitions(rows)
    salt = F.when(
        F.col(key).isNull() | is_hot, F.spark_partition_id() % num_salts
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = rows.withColumn("_salt", salt)
    joined = salted.join(
        lookup.withColumn("_salt", lookup_salts), [key, *more_keys, "_salt"], how
    )
    return joined.drop("_salt")


def join_dimension(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a dimension table, using a broadcast join if small and a salted join otherwise."""
    if dimension.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(dimension), list(keys), "left")
    return lookup_join(rows, dimension, keys[0], "left", more_keys=keys[1:])


def flag_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the row's key is in ``keys_df``, otherwise null.

    ``keys_df`` must have one row per key.
    """
    key_flags = keys_df.select(key, F.lit(True).alias(flag_col))
    if key_flags.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(key_flags), key, "left")
    return lookup_join(rows, key_flags, key, "left")


def matching(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``. Small key sets are broadcast to avoid shuffling rows."""
    distinct_keys = keys_df.select(
        F.col(key).cast(rows.schema[key].dataType)
    ).distinct()
    if distinct_keys.count() <= BROADCAST_KEYS:
        matched = rows.join(F.broadcast(distinct_keys), key, "semi")
    else:
        matched = lookup_join(rows, distinct_keys, key)
    return matched.select(*rows.columns)
