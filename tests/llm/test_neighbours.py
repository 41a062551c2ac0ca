"""Tests for nearest neighbour search with a projection forest, checked against brute force."""

import math

import numpy as np
import pytest

from cohortwise.llm import queries
from cohortwise.llm.neighbours import build_index, nearest_neighbours
from cohortwise.llm.projection_trees import Forest
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import read_rows, add_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


def search(spark, rows, query_rows, index_options=None, **options):
    input_dfs = [
        add_conflicting_columns(
            create_local_df(spark, input_rows, "vec_id bigint, embedding array<double>")
        )
        for input_rows in (rows, query_rows)
    ]
    index = build_index(input_dfs[0], **(index_options or {}))
    return [
        row[:4]
        for row in collect_rows(nearest_neighbours(index, input_dfs[1], **options))
    ]


def brute_force_neighbours(rows, query_rows, k=10):
    neighbours = []
    for query_id, query in query_rows:
        candidates = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def assert_high_recall(actual, rows, query_rows):
    expected = brute_force_neighbours(rows, query_rows)
    vectors = dict(rows)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    pairs = [
        {(row[0], row[2]) for row in neighbours} for neighbours in (actual, expected)
    ]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(expected)


@pytest.mark.parametrize("spread", [0.05, 10.0], ids=["clustered", "structureless"])
def test_recall_generalises_beyond_trial_queries(spark, spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 32))[rng.integers(0, 30, 4000)]
    rows = list(enumerate((points + spread * rng.normal(size=points.shape)).tolist()))
    actual = search(spark, rows, rows[::20], trial_queries=40, cell_rows=1000)
    assert_high_recall(actual, rows, rows[::20])


def test_nearest_leaves_yields_each_leaf_once_with_containing_leaves_first():
    points = np.random.default_rng(1).normal(size=(500, 5))
    forest = Forest.grow(points, trees=3, leaf_size=8, seed=0)
    leaf_order = list(forest.nearest_leaves(points[7]))
    assert sorted(leaf_order) == list(range(forest.leaves))
    assert leaf_order[:3] == forest.leaves_of(points)[7].tolist()
    assert np.bincount(forest.leaves_of(points).ravel()).max() <= 16


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, [1.0, 2.0] if n % 3 == 0 else rng.normal(size=2).tolist())
        for n in range(900)
    ]
    query_rows = [rows[0], rows[600]]
    assert_rows_equal(
        search(spark, rows, query_rows), brute_force_neighbours(rows, query_rows)
    )


def test_no_neighbours_are_missed_when_leaves_exceed_cell_rows(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(300, 4)).tolist()))
    actual = search(spark, rows, rows[:9], {"sample_size": 4, "trees": 2}, cell_rows=16)
    assert_rows_equal(actual, brute_force_neighbours(rows, rows[:9]))


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (-2, [0.0, -1.0]), (3, [5.0, 5.0])]
    invalid_rows = [
        *enumerate(
            [None, [], [0.0, -0.0], [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]], 10
        ),
        (20, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows = [*valid_rows, valid_rows[1], (3, [50.0, 50.0]), *invalid_rows]
    actual = search(spark, rows, [valid_rows[0], valid_rows[0], *invalid_rows])
    assert_rows_equal(actual, brute_force_neighbours(valid_rows, valid_rows[:1]))


def test_empty_tables(spark):
    single_row = [(0, [1.0])]
    assert (
        search(spark, [], single_row)
        == search(spark, single_row, [])
        == search(spark, single_row, single_row)
        == []
    )


def test_query_has_high_recall_on_embeddings_table(spark, medium_dir):
    rows = [row[:2] for row in read_rows(medium_dir, "embeddings")]
    actual = [
        row[:4] for row in collect_rows(queries.forest_neighbours(spark, medium_dir))
    ]
    assert_high_recall(actual, rows, [row for row in rows if row[0] % 100 == 0])
