"""Approximate nearest neighbours: retrieve candidates from a forest and rerank by exact distance.

Inputs must have ``vec_id`` and ``embedding`` columns; others are ignored. A row is excluded as both
query and candidate if its id is null, or if its vector is null, is all zeros, has a null or
non-finite component, or differs from the most common indexed dimension. Duplicate ids are
deduplicated by keeping the smallest distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from cohortwise.llm.projection_trees import Forest
from cohortwise.llm.sampling import bottom_k_sample
from cohortwise.llm.tasks import Batches, Columns, iter_groups, map_batches
from cohortwise.operators.skew import join_dimension, spread_out
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace

# Leaves are concatenated and split into cells of about this many rows, so small leaves share a
# cell and a skewed leaf spans several. Each task keeps one cell in memory at a time.
CELL_ROWS = 2**14

_VECTORS_SCHEMA = "vec_id bigint, vector array<double>"
_PROBES_SCHEMA = f"cell bigint, is_query boolean, {_VECTORS_SCHEMA}, leaves array<int>"
_DISTANCES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestIndex:
    """A forest and a materialized table of all valid rows with their ``leaves``, one per tree."""

    forest: Forest
    rows: DataFrame


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, total_rows: int) -> pa.Table:
    return bottom_k_sample(
        vectors, F.xxhash64("vec_id", "vector"), sample_size, total_rows
    ).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimensions)


def _to_list_array(values: np.ndarray, length: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, length), values.ravel()
    )


def build_index(
    embeddings: DataFrame,
    trees: int = 8,
    sample_size: int = 2**15,
    leaf_size: int = 16,
    seed: int = 0,
) -> ForestIndex:
    """Fit a forest on at most ``sample_size`` vectors and assign every row to a leaf in each tree.

    Each tree has about ``sample_size / leaf_size`` leaves, so use larger samples for larger tables.
    """
    vectors = _filter_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, total_rows = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    sample = _to_matrix(
        _sample_vectors(vectors, sample_size, total_rows)["vector"], dimensions
    )
    forest = Forest.grow(sample, trees, leaf_size, seed)

    def assign_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            leaves = _to_list_array(
                forest.leaves_of(_to_matrix(batch["vector"], dimensions)), trees
            )
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "leaves": leaves,
            }

    index_df = map_batches(
        vectors, assign_leaves, f"{_VECTORS_SCHEMA}, leaves array<int>"
    )
    return ForestIndex(forest, materialize(index_df, "forest-index"))


def _find_k_nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict[int, float]:
    """Return exact distances to the ``k`` nearest ids, excluding the query's own id."""
    distances = np.sqrt(np.square(vectors - query).sum(axis=1))
    nearest: dict[int, float] = {}
    for row_idx in np.lexsort((ids, distances)):
        if len(nearest) == k:
            break
        if ids[row_idx] != query_id:
            nearest.setdefault(ids[row_idx], distances[row_idx])
    return nearest


def _to_distance_rows(results: list[tuple[int, dict]]) -> Columns:
    return {
        "query_id": [query_id for query_id, nearest in results for _ in nearest],
        "vec_id": [vec_id for _, nearest in results for vec_id in nearest],
        "score": [score for _, nearest in results for score in nearest.values()],
    }


def _rank_top_k(distances: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    pairs = distances.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _brute_force_knn(
    index_df: DataFrame, query_sample: pa.Table, dimensions: int, k: int
) -> DataFrame:
    queries = list(
        zip(
            query_sample["vec_id"].to_pylist(),
            _to_matrix(query_sample["vector"], dimensions),
        )
    )

    def search_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            candidates = batch["vec_id"].to_numpy(), _to_matrix(
                batch["vector"], dimensions
            )
            yield _to_distance_rows(
                [
                    (query[0], _find_k_nearest(*query, *candidates, k))
                    for query in queries
                ]
            )

    return _rank_top_k(
        map_batches(
            index_df.select("vec_id", "vector"), search_batches, _DISTANCES_SCHEMA
        ),
        k,
    )


def _calibrate_probe_count(
    forest: Forest, index_df: DataFrame, query_sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the leaf probes needed to reach ``recall`` on the sample, and the recall achieved."""
    ground_truth = F.broadcast(
        _brute_force_knn(index_df, query_sample, forest.dimensions, k)
    )
    neighbour_leaves = (
        index_df.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    leaves_by_query: dict[int, list[set[int]]] = {}
    for query_id, _, leaves in neighbour_leaves.collect():
        leaves_by_query.setdefault(query_id, []).append(set(leaves))

    required_probes = []
    vectors = _to_matrix(query_sample["vector"], forest.dimensions)
    for query_id, query in zip(query_sample["vec_id"].to_pylist(), vectors):
        unmatched = leaves_by_query.pop(query_id, [])
        probes = enumerate(forest.nearest_leaves(query), 1)
        while unmatched:
            probe_rank, leaf = next(probes)
            required_probes += [probe_rank for leaves in unmatched if leaf in leaves]
            unmatched = [leaves for leaves in unmatched if leaf not in leaves]
    if not required_probes:
        return forest.trees, 1.0
    num_probes = max(
        forest.trees, int(np.quantile(required_probes, recall, method="inverted_cdf"))
    )
    return num_probes, float(np.mean(np.array(required_probes) <= num_probes))


@dataclass(frozen=True)
class _CellLayout:
    """Partitions the concatenated rows of all leaves into cells of ``size`` positions."""

    leaf_bounds: np.ndarray
    size: int

    def place_rows(self, batches: Batches) -> Iterator[Columns]:
        """Hash each row to one of the cells spanned by its ``leaf``."""
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            hashes = (mix64(batch["vec_id"].to_numpy().view(np.uint64)) >> 1).view(
                np.int64
            )
            positions = (
                self.leaf_bounds[leaves] + hashes % np.diff(self.leaf_bounds)[leaves]
            )
            yield {
                "cell": positions // self.size,
                "is_query": np.zeros(len(batch), bool),
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "leaves": _to_list_array(leaves, 1),
            }

    def place_queries(
        self, forest: Forest, min_leaves: int, min_candidates: int, batches: Batches
    ) -> Iterator[Columns]:
        """Search the forest and replicate each query once per cell spanned by its probed leaves."""
        leaf_sizes = np.diff(self.leaf_bounds).tolist()
        for batch in batches:
            for row_idx, query in enumerate(
                _to_matrix(batch["vector"], forest.dimensions)
            ):
                probed_leaves, num_candidates = [], 0
                for leaf in forest.nearest_leaves(query):
                    probed_leaves.append(leaf)
                    num_candidates += leaf_sizes[leaf]
                    if (
                        len(probed_leaves) >= min_leaves
                        and num_candidates >= min_candidates
                    ):
                        break
                leaves = np.array(
                    sorted(leaf for leaf in probed_leaves if leaf_sizes[leaf]), np.int32
                )
                first_cells = self.leaf_bounds[leaves] // self.size
                cells_per_leaf = (
                    (self.leaf_bounds[leaves + 1] - 1) // self.size - first_cells + 1
                )
                cells = concat_ranges(first_cells, cells_per_leaf)
                starts = np.flatnonzero(run_start_mask(cells))
                replicas = batch.take(np.full(len(starts), row_idx))
                yield {
                    "cell": cells[starts],
                    "is_query": np.ones(len(starts), bool),
                    "vec_id": replicas["vec_id"],
                    "vector": replicas["vector"],
                    "leaves": pa.ListArray.from_arrays(
                        np.append(starts, len(cells)), np.repeat(leaves, cells_per_leaf)
                    ),
                }


def _rerank(dimensions: int, k: int, batches: Batches) -> Iterator[Columns]:
    """Buffer each cell's candidates, then stream its queries and rank by exact distance.

    Within a cell, candidates must precede queries and be sorted by leaf.
    """
    for _, chunks in iter_groups(batches, "cell"):
        buffer = []
        for chunk in chunks:
            query_start = chunk["is_query"].false_count
            buffer = [pa.concat_batches([*buffer, chunk[:query_start]])]
            candidates = buffer[0]
            queries = chunk[query_start:]
            ids = candidates["vec_id"].to_numpy()
            vectors = _to_matrix(candidates["vector"], dimensions)
            candidate_leaves = candidates["leaves"].flatten().to_numpy()
            results = []
            for query_id, query, leaves in zip(
                queries["vec_id"].to_pylist(),
                _to_matrix(queries["vector"], dimensions),
                queries["leaves"].to_numpy(zero_copy_only=False),
            ):
                starts, ends = np.searchsorted(candidate_leaves, [leaves, leaves + 1])
                row_idx = concat_ranges(starts, ends - starts)
                results.append(
                    (
                        query_id,
                        _find_k_nearest(
                            query_id, query, ids[row_idx], vectors[row_idx], k
                        ),
                    )
                )
            yield _to_distance_rows(results)


def _prune_duplicate_vectors(
    index_df: DataFrame, k: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep only the ``k + 1`` lowest ids among identical vectors.

    Ties are broken by lowest id, so the rest can never be returned. Hashes are counted first so
    that only vectors with a duplicate hash need ranking.
    """
    hashed = index_df.withColumn("hash", F.xxhash64("vector"))
    duplicate_hashes = scratch.table(
        hashed.groupBy("hash").count().filter(F.col("count") > 1)
    )
    with_counts = join_dimension(hashed, duplicate_hashes, ["hash"])
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    duplicates = (
        with_counts.filter(F.col("count").isNotNull())
        .distinct()
        .withColumn("place", rank)
    )
    top_duplicates = duplicates.filter(F.col("place") <= k + 1).drop("place")
    return (
        with_counts.filter(F.col("count").isNull())
        .unionByName(top_duplicates)
        .select(*index_df.columns)
    )


def _filter_to_probed_leaves(leaf_rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep rows in leaves probed by any query. The broadcast is bounded by the number of leaves."""
    probed_leaves = probes.select(F.explode("leaves").alias("leaf")).distinct()
    return leaf_rows.join(F.broadcast(probed_leaves), "leaf", "semi")


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    trial_queries: int = 200,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, ``score`` (double-precision Euclidean
    distance) and ``trial_recall``. Ties are broken by lowest id. Each query gets ``k`` rows if the
    index has that many. The result is empty if the index or the query set is empty.

    The search is calibrated by running up to ``trial_queries`` queries by brute force. All queries
    then probe as many leaves as that sample needed to reach the target ``recall``, and
    ``trial_recall`` is the recall measured on the sample. Poorly clustered data therefore increases
    runtime instead of reducing accuracy.
    """
    forest = index.forest
    queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == forest.dimensions
    )
    with workspace(queries.sparkSession, "neighbours") as scratch:
        index_df = scratch.table(_prune_duplicate_vectors(index.rows, k, scratch))
        queries = scratch.table(queries.distinct())
        query_sample = _sample_vectors(queries, trial_queries, queries.count())
        num_probes, trial_recall = _calibrate_probe_count(
            forest, index_df, query_sample, k, recall
        )

        leaf_rows = index_df.select(
            "vec_id", "vector", F.explode("leaves").alias("leaf")
        )
        leaf_counts = leaf_rows.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(forest.leaves, np.int64)
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        layout = _CellLayout(lengths_to_offsets(leaf_sizes), cell_rows)

        # With trees * (k + 1) candidates, at least one tree contributes k + 1 distinct rows.
        route_queries = partial(
            layout.place_queries, forest, num_probes, forest.trees * (k + 1)
        )
        probes = scratch.table(
            map_batches(spread_out(queries, ["vec_id"]), route_queries, _PROBES_SCHEMA)
        )
        candidates = map_batches(
            _filter_to_probed_leaves(leaf_rows, probes),
            layout.place_rows,
            _PROBES_SCHEMA,
        )
        by_cell = spread_out(candidates.unionByName(probes), ["cell"])
        by_cell = by_cell.sortWithinPartitions("cell", "is_query", F.col("leaves")[0])
        distances = map_batches(
            by_cell, partial(_rerank, forest.dimensions, k), _DISTANCES_SCHEMA
        )
        neighbours = _rank_top_k(distances, k).withColumn(
            "trial_recall", F.lit(trial_recall)
        )
        return materialize(neighbours, "neighbours")
