"""Exchange clustering: reassign items between classes to maximize the class bigram likelihood.

Uses the objective from Brown et al. (1992) and the exchange moves from Kneser and Ney (1993). As
in Uszkoreit and Brants (2008), tasks evaluate moves in parallel against a snapshot of the counts,
and only a subset of the items may move before the counts are recomputed.

Item contexts, class assignments and profiles (neighbour counts by class) are stored in distributed
tables. Only the class bigram counts are collected, so the driver does not limit the item count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    run_start_mask,
    unpack_segments,
)
from cohortwise.llm.tasks import Batches, Columns, iter_groups, map_batches
from cohortwise.operators.skew import BROADCAST_KEYS
from cohortwise.sources.scratch import materialize, workspace

# Counts are stored as (keys, values) cells of a sparse matrix with one row per item.
# Context columns: 2 * neighbour id, plus 1 if the neighbour precedes the item.
# Profile columns: successor classes, then predecessor classes, then the self-transition count.
_Cells = tuple[np.ndarray, np.ndarray]

# Most counts fit in one byte of ``small``. A 0 marks an overflow, stored as the next value in
# ``large``. Every step reads and shuffles these bytes, so their size dominates the cost.
_PACKED_CELLS_SCHEMA = "keys binary, small binary, large binary"
_CONTEXT_KEY_DTYPE = np.dtype(np.uint32)

# Shuffle cells in blocks of items, since one row per item would hold very few cells.
PARTIAL_COUNTS_SCHEMA = f"block int, {_PACKED_CELLS_SCHEMA}"
_ITEMS_PER_BLOCK = 1024
_MIN_BLOCKS = 1024

# These limits bound task memory and do not affect results.
_MAX_CELLS_PER_TASK = 2**20
_CELLS_PER_CHUNK = 2**18
_CELLS_PER_ROW = 256

# Minimum gain as a fraction of the total bigram count, so rounding error cannot trigger a move.
_MIN_GAIN = 1e-12


@dataclass(frozen=True)
class _BlockGrid:
    """Matrix layout that assigns items to blocks round-robin, with row-major keys in each block."""

    items: int
    width: int

    @property
    def blocks(self) -> int:
        return max(_MIN_BLOCKS, math.ceil(self.items / _ITEMS_PER_BLOCK))

    @property
    def height(self) -> int:
        return math.ceil(self.items / self.blocks)

    @property
    def area(self) -> int:
        return self.height * self.width

    @property
    def key_type(self) -> np.dtype:
        """The smallest dtype that can hold a block-relative key."""
        return np.min_scalar_type(self.area)

    def keys(self, items: np.ndarray, columns: np.ndarray | int) -> np.ndarray:
        row_idx = items // self.blocks
        return (
            (items - row_idx * self.blocks) * self.area + row_idx * self.width + columns
        )

    def block_items(self) -> Column:
        """Return the item id of each row in a ``block``. The last may be out of range and empty."""
        last_item = F.col("block") + (self.height - 1) * self.blocks
        return F.sequence("block", last_item, F.lit(self.blocks))


def _make_context_grid(items: int) -> _BlockGrid:
    return _BlockGrid(items, 2 * items)


def _pack_cells(keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> Columns:
    offsets = np.append(starts, len(keys))
    small_counts = counts.astype(np.int8)
    overflow_idx = np.flatnonzero(small_counts != counts)
    small_counts[overflow_idx] = 0
    return {
        "keys": pack_segments(keys, offsets),
        "small": pack_segments(small_counts, offsets),
        "large": pack_segments(
            counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
        ),
    }


def _unpack_cells(
    batch: pa.RecordBatch, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch into flat key and count arrays, plus row offsets into them."""
    keys, offsets = unpack_segments(batch["keys"], key_type)
    small_counts = unpack_segments(batch["small"], np.int8)[0]
    counts = small_counts.astype(np.int64)
    counts[small_counts == 0] = unpack_segments(batch["large"], np.int64)[0]
    return keys.astype(np.int64), counts, offsets


def _repeat_per_cell(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(values.to_numpy().astype(np.int64), np.diff(offsets))


def _pieces(batches: Batches, cells_per_row: int) -> Batches:
    step = math.ceil(_CELLS_PER_CHUNK / cells_per_row)
    return (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )


def _sort_cells(keys: np.ndarray, counts: np.ndarray) -> _Cells:
    min_count = counts.min(initial=0)
    count_bits = int(counts.max(initial=0) - min_count).bit_length()
    if int(keys.max(initial=0)).bit_length() + count_bits >= 64:
        order = np.argsort(keys)
        return keys[order], counts[order]
    # Sorting the key and count packed into one integer is several times faster than argsort.
    packed = keys << count_bits | counts - min_count
    packed.sort()
    return packed >> count_bits, (packed & (2**count_bits - 1)) + min_count


def _sum_cells_by_key(chunks: list[_Cells]) -> _Cells:
    """Sum counts by key and return the nonzero totals, sorted by key."""
    keys, counts = _sort_cells(*map(np.concatenate, zip(*chunks)))
    starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(lengths_to_offsets(counts)[np.append(starts, len(keys))])
    is_nonzero = counts != 0
    return keys[starts[is_nonzero]], counts[is_nonzero]


def _aggregate_partial_counts(
    chunks: Iterable[_Cells], grid: _BlockGrid
) -> Iterator[Columns]:
    """Pre-aggregate cells into ``PARTIAL_COUNTS_SCHEMA`` rows, flushing at the per-task limit."""

    def pack_rows(keys: np.ndarray, counts: np.ndarray) -> Columns:
        block = keys // grid.area
        starts = np.flatnonzero(run_start_mask(block))
        keys = (keys - block * grid.area).astype(grid.key_type)
        return {"block": block[starts], **_pack_cells(keys, counts, starts)}

    buffer, num_buffered = [], 0
    for keys, counts in chunks:
        buffer.append((keys, counts))
        num_buffered += len(keys)
        if num_buffered >= _MAX_CELLS_PER_TASK:
            yield pack_rows(*_sum_cells_by_key(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield pack_rows(*_sum_cells_by_key(buffer))


def _partition_by_block(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.repartition("block").sortWithinPartitions("block")


def build_successor_rows(
    sequences: Iterable[np.ndarray], items: int
) -> Iterator[Columns]:
    """Count item bigrams within each sequence and emit ``PARTIAL_COUNTS_SCHEMA`` rows."""
    grid = _make_context_grid(items)

    def iter_bigrams() -> Iterator[_Cells]:
        for sequence in sequences:
            for start in range(0, len(sequence) - 1, _CELLS_PER_CHUNK):
                chunk = sequence[start : start + _CELLS_PER_CHUNK + 1].astype(np.int64)
                yield grid.keys(chunk[:-1], 2 * chunk[1:]), np.ones_like(chunk[1:])

    return _aggregate_partial_counts(iter_bigrams(), grid)


def _build_predecessor_rows(items: int, successors: Batches) -> Iterator[Columns]:
    grid = _make_context_grid(items)

    def iter_reversed_bigrams() -> Iterator[_Cells]:
        for batch in _pieces(successors, _CELLS_PER_ROW):
            context, counts, offsets = _unpack_cells(batch, _CONTEXT_KEY_DTYPE)
            yield grid.keys(
                context >> 1, 2 * _repeat_per_cell(batch["item"], offsets) + 1
            ), counts

    return _aggregate_partial_counts(iter_reversed_bigrams(), grid)


def merge_contexts(partial_counts: DataFrame, items: int) -> DataFrame:
    """Sum ``PARTIAL_COUNTS_SCHEMA`` context counts. Items with many contexts span multiple rows."""
    grid = _make_context_grid(items)

    def pack_rows(block: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
        row_idx = keys // grid.width
        is_start = run_start_mask(row_idx)
        is_start[::_CELLS_PER_ROW] = True
        starts = np.flatnonzero(is_start)
        columns = (keys - row_idx * grid.width).astype(_CONTEXT_KEY_DTYPE)
        return {
            "item": block + row_idx[starts] * grid.blocks,
            **_pack_cells(columns, counts, starts),
        }

    def merge_blocks(batches: Batches) -> Iterator[Columns]:
        for block, chunks in iter_groups(batches, "block"):
            keys = counts = np.empty(0, np.int64)
            for chunk in chunks:
                if len(keys) >= _MAX_CELLS_PER_TASK:
                    yield pack_rows(block, keys, counts)
                    keys, counts = keys[:0], counts[:0]
                keys, counts = _sum_cells_by_key(
                    [(keys, counts), _unpack_cells(chunk, grid.key_type)[:2]]
                )
            yield pack_rows(block, keys, counts)

    return map_batches(
        _partition_by_block(partial_counts),
        merge_blocks,
        f"item int, {_PACKED_CELLS_SCHEMA}",
    )


def _merge_profiles(grid: _BlockGrid, batches: Batches) -> Iterator[Columns]:
    for block, chunks in iter_groups(batches, "block"):
        counts = np.zeros(grid.area, np.int64)
        for chunk in chunks:
            np.add.at(counts, *_unpack_cells(chunk, grid.key_type)[:2])
        keys = np.flatnonzero(counts != 0)
        cells = _pack_cells(keys.astype(grid.key_type), counts[keys], np.array([0]))
        yield {"block": [block], **cells}


def _compute_profile_deltas(grid: _BlockGrid, batches: Batches) -> Iterator[_Cells]:
    """Yield neighbour profile deltas for items moving to ``class`` from ``home``, if present."""
    num_classes = grid.width // 2
    for batch in _pieces(batches, _CELLS_PER_ROW):
        context, counts, offsets = _unpack_cells(batch, _CONTEXT_KEY_DTYPE)
        base_keys = grid.keys(context >> 1, (1 - (context & 1)) * num_classes)
        yield base_keys + _repeat_per_cell(batch["class"], offsets), counts
        if "home" in batch.schema.names:
            yield base_keys + _repeat_per_cell(batch["home"], offsets), -counts
        else:
            item_ids = _repeat_per_cell(batch["item"], offsets)
            is_self_loop = context == 2 * item_ids
            yield grid.keys(item_ids[is_self_loop], 2 * num_classes), counts[
                is_self_loop
            ]


def _update_profiles(
    moved_contexts: DataFrame, profiles: DataFrame | None, grid: _BlockGrid
) -> DataFrame:
    """Return per-block profiles after applying the class assignments in ``moved_contexts``."""

    def aggregate_deltas(batches: Batches) -> Iterator[Columns]:
        return _aggregate_partial_counts(_compute_profile_deltas(grid, batches), grid)

    counts = map_batches(moved_contexts, aggregate_deltas, PARTIAL_COUNTS_SCHEMA)
    if profiles is not None:
        counts = counts.unionByName(profiles.select(counts.columns))
    return map_batches(
        _partition_by_block(counts),
        partial(_merge_profiles, grid),
        PARTIAL_COUNTS_SCHEMA,
    )


def _unpack_profiles(
    batch: pa.RecordBatch, grid: _BlockGrid, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return successor class, predecessor class and self-transition counts for the given rows."""
    keys, counts, offsets = _unpack_cells(batch, grid.key_type)
    dense = np.zeros(len(batch) * grid.area)
    dense[offsets_to_segment_ids(offsets) * grid.area + keys] = counts
    dense = dense.reshape(-1, grid.width)[row_idx]
    num_classes = grid.width // 2
    return dense[:, :num_classes], dense[:, num_classes:-1], dense[:, -1]


def sum_partition_vectors(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting vectors of size ``length``."""

    def compute_sparse_vector(batches: Batches) -> Iterable[Columns]:
        vector = partition_fn(batches)
        return [{"cell": np.flatnonzero(vector), "n": vector[vector != 0]}]

    partial_sums = map_batches(df, compute_sparse_vector, "cell int, n double")
    totals = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), length
    ).astype(float)


def _count_class_bigrams(grid: _BlockGrid, batches: Batches) -> np.ndarray:
    num_classes = grid.width // 2
    totals = np.zeros(num_classes * grid.width)
    for batch in _pieces(batches, grid.area):
        keys, counts, offsets = _unpack_cells(batch, grid.key_type)
        row_idx = keys // grid.width
        classes = (
            batch["class"]
            .flatten()
            .to_numpy()[offsets_to_segment_ids(offsets) * grid.height + row_idx]
        )
        totals += np.bincount(
            keys + (classes - row_idx) * grid.width, counts, len(totals)
        )
    return totals.reshape(num_classes, -1)[:, :num_classes].ravel()


def _aggregate_class_bigrams(profiles: DataFrame, grid: _BlockGrid) -> np.ndarray:
    """Return the class bigram matrix, where entry (i, j) counts class i followed by class j."""
    num_classes = grid.width // 2
    return sum_partition_vectors(
        profiles, partial(_count_class_bigrams, grid), num_classes * num_classes
    ).reshape(num_classes, num_classes)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _sparse_n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    deltas = np.zeros(increments.size)
    nonzero_idx = np.flatnonzero(increments != 0)
    deltas[nonzero_idx] = _n_log_n_delta(
        counts.ravel()[nonzero_idx], increments.ravel()[nonzero_idx]
    )
    return deltas.reshape(increments.shape)


def _add_neighbour_deltas(
    gains: np.ndarray, pair_counts: np.ndarray, neighbour_counts: np.ndarray
) -> None:
    """Add the cross-class n log n deltas from ``neighbour_counts`` to ``gains`` in place."""
    # Most items have few neighbours and the same small counts, so compute each distinct delta once.
    classes, row_idx = np.nonzero(neighbour_counts.T != 0)
    keys = (
        neighbour_counts[row_idx, classes].astype(np.int64) * len(pair_counts) + classes
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    counts, class_idx = np.divmod(unique_keys, len(pair_counts))
    deltas = (
        _n_log_n(pair_counts.T[class_idx] + counts[:, None])
        - _n_log_n(pair_counts).T[class_idx]
    )
    deltas[np.arange(len(class_idx)), class_idx] = 0
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(classes)), len(classes)]
    ):
        gains[row_idx[start:end]] += deltas[inverse[start:end]]


def compute_move_gains(
    bigrams: np.ndarray,
    current_class: np.ndarray | int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray | float,
) -> np.ndarray:
    """Compute the log-likelihood change from moving one item from ``current_class`` to each class.

    Also accepts one row per item, in which case each item is evaluated independently and gets one
    row of gains.
    """
    shape = next_counts.shape
    current_class = np.atleast_1d(current_class)
    self_counts = np.reshape(self_counts, (-1, 1))
    is_current = np.arange(len(bigrams)) == current_class[:, None]
    item_counts = next_counts.sum(axis=-1).reshape(-1)
    next_counts = next_counts - self_counts * is_current
    prev_counts = prev_counts - self_counts * is_current

    diagonal_counts = next_counts + prev_counts + self_counts
    gains = _sparse_n_log_n_delta(
        bigrams.diagonal() - diagonal_counts * is_current, diagonal_counts
    )
    class_totals, (unique_counts, inverse) = bigrams.sum(axis=1), np.unique(
        item_counts, return_inverse=True
    )
    marginal_deltas = _n_log_n_delta(class_totals, unique_counts[:, None])[inverse]
    marginal_deltas[is_current] = _n_log_n_delta(
        class_totals[current_class] - item_counts, item_counts
    )
    gains -= 2 * marginal_deltas
    for pair_counts, neighbour_counts, reverse_counts in (
        (bigrams, next_counts, prev_counts),
        (bigrams.T, prev_counts, next_counts),
    ):
        # Only pairs involving the current class already include the item's own counts.
        same_class_counts = neighbour_counts[is_current]
        other_class_counts = neighbour_counts * ~is_current
        deltas = np.zeros(neighbour_counts.shape)
        row_idx = np.flatnonzero(same_class_counts)
        deltas[row_idx] = _n_log_n_delta(
            pair_counts.T[current_class[row_idx]] - reverse_counts[row_idx],
            same_class_counts[row_idx, None],
        )
        _add_neighbour_deltas(deltas, pair_counts, other_class_counts)
        deltas[is_current] = _sparse_n_log_n_delta(
            pair_counts[current_class] - neighbour_counts, other_class_counts
        ).sum(axis=1)
        gains += deltas
    return (gains - gains[is_current][:, None]).reshape(shape)


_MOVES_SCHEMA = "block int, home array<int>, class array<int>"


def _find_best_moves(
    grid: _BlockGrid, bigrams: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    gain_threshold = _MIN_GAIN * bigrams.sum()
    for batch in _pieces(batches, grid.area):
        movable_idx = np.flatnonzero(
            batch["movable"].flatten().to_numpy(zero_copy_only=False)
        )
        classes = batch["class"].flatten().to_numpy().copy()
        gains = compute_move_gains(
            bigrams, classes[movable_idx], *_unpack_profiles(batch, grid, movable_idx)
        )
        should_move = gains.max(axis=1) > gain_threshold
        classes[movable_idx[should_move]] = gains.argmax(axis=1)[should_move]
        block_classes = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * grid.height, classes
        )
        yield {"block": batch["block"], "home": batch["class"], "class": block_classes}


def _in_half(items: Column, sweep: int, half: int) -> Column:
    return F.transform(
        items, lambda item: F.pmod(F.hash(item, F.lit(sweep)), 2) == half
    )


def _explode_items(blocks: DataFrame, grid: _BlockGrid, *array_cols: str) -> DataFrame:
    """Explode blocks into one row per ``item``, with the matching element of each array column."""
    with_items = blocks.withColumn("item", grid.block_items())
    return with_items.select(F.inline(F.arrays_zip("item", *array_cols)))


def _broadcast_if_small(df: DataFrame, items: int) -> DataFrame:
    return F.broadcast(df) if items <= BROADCAST_KEYS else df


def exchange_clustering(
    successors: DataFrame, items: int, num_classes: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign each ``item`` a ``class`` and return the assignments and class bigram counts.

    Each sweep moves items to their best of ``num_classes`` classes, one half of the items at a
    time. ``successors`` is the merged output of ``build_successor_rows``; its partitioning does not
    affect the result.
    """
    spark = successors.sparkSession
    initial_class = F.col("item") % num_classes
    grid = _BlockGrid(items, 2 * num_classes + 1)
    with workspace(spark, "exchange") as context_scratch, ExitStack() as profile_stack:
        predecessors = map_batches(
            successors, partial(_build_predecessor_rows, items), PARTIAL_COUNTS_SCHEMA
        )
        contexts = successors.unionByName(
            context_scratch.table(merge_contexts(predecessors, items))
        )
        scratch = profile_stack.enter_context(workspace(spark, "profiles"))
        profiles = _update_profiles(
            contexts.withColumn("class", initial_class), None, grid
        )
        initial_classes = F.transform(
            grid.block_items(), lambda item: item % num_classes
        )
        profiles = scratch.table(profiles.withColumn("class", initial_classes))
        bigrams = _aggregate_class_bigrams(profiles, grid)
        for sweep in range(sweeps):
            prev_profiles = profiles
            for half in range(2):
                candidates = profiles.withColumn(
                    "movable", _in_half(grid.block_items(), sweep, half)
                )
                find_moves = partial(_find_best_moves, grid, bigrams)
                assignments = scratch.table(
                    map_batches(candidates, find_moves, _MOVES_SCHEMA)
                )
                moves = _explode_items(assignments, grid, "home", "class")
                moves = moves.filter(F.col("class") != F.col("home"))
                if num_moves := moves.count():
                    moved_contexts = contexts.join(
                        _broadcast_if_small(moves, num_moves), "item"
                    )
                    new_profiles = _update_profiles(moved_contexts, profiles, grid)
                    new_profiles = new_profiles.join(
                        _broadcast_if_small(assignments.drop("home"), items), "block"
                    )
                    # Release the previous profiles as soon as the new ones are materialized.
                    with profile_stack.pop_all():
                        scratch = profile_stack.enter_context(
                            workspace(spark, "profiles")
                        )
                        profiles = scratch.table(new_profiles)
                    bigrams = _aggregate_class_bigrams(profiles, grid)
            if profiles is prev_profiles:
                break
        # Items that never occur have no profile and keep their initial class.
        all_items = spark.range(items).select(F.col("id").cast("int").alias("item"))
        item_classes = all_items.join(
            _explode_items(profiles, grid, "class"), "item", "left"
        )
        classes = item_classes.withColumn("class", F.coalesce("class", initial_class))
        return materialize(classes, "classes"), bigrams
