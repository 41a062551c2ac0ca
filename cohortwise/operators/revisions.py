"""Order revision processing and change detection for published tables."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.skew import keep_first
from cohortwise.operators.staging import (
    is_stageable_order,
    order_economics,
    staged_order_columns,
)

VERSION_COLUMNS = ("revised_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each order's latest revision, cleaned like a staged order, with ``is_withdrawn``.

    An order is withdrawn if the revision deletes it or makes it invalid.
    """
    is_valid = (
        is_stageable_order()
        & F.col("order_timestamp").isNotNull()
        & ~F.col("is_deleted")
    )
    return (
        keep_first(revisions, ["order_id"], [F.desc(name) for name in VERSION_COLUMNS])
        .select(
            *staged_order_columns(),
            *VERSION_COLUMNS,
            (~is_valid.eqNullSafe(True)).alias("is_withdrawn")
        )
        .transform(order_economics)
    )


def filter_newer_revisions(
    incoming_revisions: DataFrame, stored_revisions: DataFrame
) -> DataFrame:
    """Keep incoming revisions whose order has no stored revision or an older one."""
    stored_versions = stored_revisions.select(
        "order_id", F.struct(*VERSION_COLUMNS).alias("known")
    )
    return (
        incoming_revisions.join(stored_versions, "order_id", "left")
        .filter(F.col("known").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("known")))
        .drop("known")
    )


def split_backlog(
    revisions: DataFrame, num_batches: int, finished: dict | None = None
) -> list[tuple[DataFrame, dict]]:
    """Split a backlog into ``num_batches`` batches by revision ID range, each with a checkpoint.

    A checkpoint holds the range's last ID and a checksum of the backlog up to that ID. If
    ``finished``, the last completed batch's checkpoint, is given, only later IDs are returned. A
    checksum mismatch indicates a late-arriving revision, in which case the whole backlog is
    returned for reprocessing. Empty batches are omitted.
    """
    revision_id = F.col("revision_id")
    start_id, max_id = revisions.agg(F.min(revision_id), F.max(revision_id)).first()
    if start_id is None:
        return []
    end_ids = sorted(
        {
            start_id + (max_id - start_id) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    )
    checksum_bounds = [*end_ids, finished["through"]] if finished else end_ids
    id_hash = F.xxhash64(revision_id).cast("decimal(20,0)")
    hash_sums = revisions.agg(
        *[
            F.sum(F.when(revision_id <= end, id_hash)).cast("string")
            for end in checksum_bounds
        ]
    )
    checksums = dict(zip(checksum_bounds, hash_sums.first()))
    if finished and checksums[finished["through"]] == finished["checksum"]:
        start_id = finished["through"] + 1
    checkpoints = {end: {"through": end, "checksum": checksums[end]} for end in end_ids}
    return [
        (revisions.filter(revision_id.between(previous_end + 1, end)), checkpoints[end])
        for previous_end, end in pairwise(
            [start_id - 1, *[end for end in end_ids if end >= start_id]]
        )
        if checksums[end] != checksums.get(previous_end)
    ]


def classify_change(old: Column, new: Column) -> Column:
    """Classify a change as inserted (``old`` is null), deleted (``new`` is null) or updated."""
    return (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of changed rows, with ``change_type`` and ``old`` and ``new`` structs.

    Keys must be non-null.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    change_type = classify_change(F.col("old"), F.col("new"))
    return (
        old_df.select(*keys, F.struct(*value_cols).alias("old"))
        .join(
            new_df.select(*keys, F.struct(*value_cols).alias("new")), list(keys), "full"
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*keys, change_type.alias("change_type"), "old", "new")
    )
