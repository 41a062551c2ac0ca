"""Running aggregates over skewed keys whose histories are too large for a single task.

A window partitioned by customer sends a marketplace account's whole history to one task. To avoid
this, hot keys are split into slices of similar size at sampled split points. Each slice is
windowed independently, then merged with the aggregates of the preceding slices. Other keys use a
single slice and add no overhead. Results are exact regardless of the split points.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numeric import nested_literal, search_sorted
from cohortwise.operators.skew import (
    HOT_ROWS,
    get_shuffle_partitions,
    estimate_sort_partitions,
)
from cohortwise.sources.scratch import materialize

SLICE = "history_slice"
SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 8
MAX_SPLIT_POINTS = 50_000

Aggregate = tuple[Callable[[Column], Column], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    F.min: F.least,
    F.max: F.greatest,
}


def _sort_key(key: str, order_by: Sequence[Column]) -> Column:
    sort_cols = [
        column.alias(f"order_{index}") for index, column in enumerate(order_by)
    ]
    return F.struct(F.col(key).alias("key"), *sort_cols)


@dataclass(frozen=True)
class Slices:
    """Split points for a string key. ``order`` columns must be non-null integers or strings."""

    key: str
    order: Sequence[Column]
    cuts: list[dict]
    cut_type: str
    rows_stored: bool = False
    total_rows: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[Column],
        min_slice_rows: int = HOT_ROWS,
    ) -> "Slices":
        """Sample up to ``MAX_SPLIT_POINTS`` split points from ``df``.

        ``df`` can be the data itself or a cheaper table with a similar distribution.
        """
        sort_key = _sort_key(key, order_by).alias("at")
        split_point_type = df.select(sort_key).schema["at"].dataType.simpleString()
        row_count = df.count()
        if row_count <= min_slice_rows:
            return cls(key, order_by, [], split_point_type, total_rows=row_count)

        target_slices = min(
            MAX_SPLIT_POINTS,
            SLICES_PER_PARTITION
            * max(get_shuffle_partitions(df), estimate_sort_partitions(row_count)),
        )
        rows_per_slice = max(min_slice_rows, row_count // target_slices)
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        split_points = (
            df.sample(stride / rows_per_slice, seed=0)
            .filter(
                reduce(and_, [column.isNotNull() for column in (F.col(key), *order_by)])
            )
            .select(sort_key)
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("at.key").orderBy("at"))
            )
            .filter(F.col("place") % stride == 0)
            .agg(
                F.to_json(
                    F.slice(F.sort_array(F.collect_set("at")), 1, MAX_SPLIT_POINTS)
                )
            )
        )
        return cls(
            key,
            order_by,
            json.loads(split_points.first()[0]),
            split_point_type,
            total_rows=row_count,
        )

    def of_stored_rows(self) -> "Slices":
        """Return a copy for input that is read directly from a table and needs no scratch copy."""
        return replace(self, rows_stored=True)

    def spread(self, per_key_df: DataFrame) -> DataFrame:
        """Replicate each key's row once per slice, for joining on the key and ``SLICE``."""
        if not self.cuts:
            return per_key_df.withColumn(SLICE, F.lit(0))
        hot_key_slice_ids = nested_literal(
            self._slice_numbers, "map<string,array<int>>"
        )[F.col(self.key)]
        slice_ids = F.when(self._is_cut, hot_key_slice_ids).otherwise(F.array(F.lit(0)))
        return per_key_df.withColumn(SLICE, F.explode(slice_ids))

    def accumulate(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add ``SLICE`` and running aggregates per key, excluding the current row.

        Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with a column. With no preceding
        rows, the sum is 0 and min and max are null. Rows with a null key are dropped.
        If any key is split, the input is materialized to a scratch table unless already stored.
        Only the rows of split keys are read a second time.
        """
        sliced_df = df.filter(F.col(self.key).isNotNull()).withColumn(
            SLICE, self._slice()
        )
        hot_key_df = sliced_df.limit(0)
        if self.cuts and self.rows_stored:
            hot_key_df = sliced_df.filter(self._is_cut)
        elif self.cuts:
            materialized_df = materialize(
                sliced_df.withColumn("is_cut", self._is_cut), "slices", "is_cut"
            )
            sliced_df = materialized_df.drop("is_cut")
            hot_key_df = materialized_df.filter("is_cut")
        preceding_rows = (
            Window.partitionBy(self.key, SLICE)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        windowed_df = self._sortable(sliced_df).withColumns(
            {
                name: agg_fn(column).over(preceding_rows)
                for name, (agg_fn, column) in aggregates.items()
            }
        )
        # Safe to broadcast: one row per slice of a split key, so at most 2 * MAX_SPLIT_POINTS rows.
        prefix_aggs_df = F.broadcast(self._carried(hot_key_df, aggregates))
        return windowed_df.join(prefix_aggs_df, [self.key, SLICE], "left").select(
            *sliced_df.columns,
            *[
                _MERGE_FUNCTIONS[agg_fn](F.col(name), F.col(f"carried_{name}")).alias(
                    name
                )
                for name, (agg_fn, _) in aggregates.items()
            ],
        )

    def _sortable(self, sliced_df: DataFrame) -> DataFrame:
        """Replace the window's shuffle with a wider one if partitions are too large to sort."""
        num_partitions = estimate_sort_partitions(self.total_rows)
        if num_partitions <= get_shuffle_partitions(sliced_df):
            return sliced_df
        # Without split points, SLICE is constant and Spark drops it from the window partition keys.
        return sliced_df.repartition(
            num_partitions, *([self.key, SLICE] if self.cuts else [self.key])
        )

    def _carried(
        self, hot_key_df: DataFrame, aggregates: dict[str, Aggregate]
    ) -> DataFrame:
        preceding_slices = (
            Window.partitionBy(self.key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            hot_key_df.groupBy(self.key, SLICE)
            .agg(
                *[
                    agg_fn(column).alias(name)
                    for name, (agg_fn, column) in aggregates.items()
                ]
            )
            .select(
                self.key,
                SLICE,
                *[
                    agg_fn(F.col(name)).over(preceding_slices).alias(f"carried_{name}")
                    for name, (agg_fn, _) in aggregates.items()
                ],
            )
        )

    @cached_property
    def _slice_numbers(self) -> dict[str, list[int]]:
        slice_ids_by_key: dict[str, list[int]] = {}
        for index, split_point in enumerate(self.cuts):
            slice_ids_by_key.setdefault(split_point["key"], [index]).append(index + 1)
        return slice_ids_by_key

    @cached_property
    def _is_cut(self) -> Column:
        return F.col(self.key).isin(list(self._slice_numbers))

    def _slice(self) -> Column:
        slice_id = search_sorted(
            _sort_key(self.key, self.order), self.cuts, self.cut_type
        )
        return F.coalesce(F.when(self._is_cut, slice_id), F.lit(0))
