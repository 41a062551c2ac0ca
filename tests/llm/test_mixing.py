"""Tests for source mixing: water-filling budget allocation and seeded sampling."""

import random
from collections import Counter

import pytest

from cohortwise.llm import queries
from cohortwise.llm.mixing import mix_documents, mixture_report, water_fill
from cohortwise.llm.settings import MIXTURE
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    read_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

RNG = random.Random(0)
SOURCES = ["web"] * 6 + ["Books", "code", "é", "😀", "\uffee", "", None]
ROWS = [
    *[(n, "word " * RNG.randrange(200), RNG.choice(SOURCES)) for n in range(1500)],
    *[(*row, "odd") for row in EDGE_CASE_DOCUMENTS],
    (5000, None, "wordless"),
]


def create_corpus_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, source string")
    )


def compute_targets_by_bisection(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            source: min(2.0 * sizes[source], level * weights[source])
            for source in sizes
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, level)
        )
    return targets


def assert_valid_mixture(report, rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_targets_by_bisection(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:4] for row in report], expected)
    for _, doc_size, source_size, target, sampled_words, copies, source in report:
        assert sampled_words == doc_size * copies and copies <= 2
        assert abs(copies - target / max(source_size, 1)) < 1
        sampled_sizes[source] += sampled_words
    for source in sizes.keys() - {"odd"}:
        assert sampled_sizes[source] == pytest.approx(targets[source], rel=tolerance)


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.05, [20, 20, 10, 0]),
        (0.5, [20, 180, 300, 0]),
        (9, [20, 180, 800, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_water_fill_matches_hand_computed_targets(spark, budget, expected):
    rows = [(10, 6.0), (90, 2.0), (400, 1.0), (500, 0.0)]
    targets_df = water_fill(
        create_local_df(spark, rows, "source_size bigint, weight double"), budget, 2
    )
    assert [row[2] for row in sorted(collect_rows(targets_df))] == pytest.approx(
        expected
    )


def test_targets_are_met_regardless_of_partitioning(spark):
    report = collect_rows(mixture_report(create_corpus_df(spark, ROWS), **MIXTURE))
    assert_valid_mixture(report, ROWS, tolerance=0.005)
    repartitioned_report_df = mixture_report(
        create_corpus_df(spark, ROWS[::-1]).repartition(5), **MIXTURE
    )
    assert_rows_equal(collect_rows(repartitioned_report_df), report)
    assert set(
        collect_rows(mixture_report(create_corpus_df(spark, ROWS), **MIXTURE, seed=1))
    ) != set(report)


def test_mix_documents_replicates_rows_as_reported(spark):
    documents_df = create_corpus_df(spark, ROWS)
    expected_copies = Counter()
    for row in mixture_report(documents_df, **MIXTURE).collect():
        expected_copies[row.doc_id] += row.copies
    mixed_rows = collect_rows(mix_documents(documents_df, **MIXTURE))
    assert Counter(row[0] for row in mixed_rows) == expected_copies
    assert set(mixed_rows) <= set(collect_rows(documents_df))


def test_weights_by_source_name_with_small_budget(spark):
    rows = [(n, "a b c d e", ["web", None, "unnamed"][n % 3]) for n in range(30_000)]
    report_df = mixture_report(
        create_corpus_df(spark, rows), {"web": 1, None: 2}, budget=0.001, max_epochs=1
    )
    sampled_sizes = dict(collect_rows(report_df.groupBy("source").sum("taken")))
    assert sampled_sizes == {"web": 50, None: 100, "unnamed": 0}


@pytest.mark.parametrize("budget, copies", [(1.4, 1), (1.9, 2)])
def test_single_document_copies_round_to_nearest_integer(spark, budget, copies):
    report_df = mixture_report(
        create_corpus_df(spark, [(1, "word " * 100, "a")]), (1,), budget, max_epochs=2
    )
    assert report_df.first().copies == copies


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert collect_rows(mix_documents(create_corpus_df(spark, []), **MIXTURE)) == []
    with pytest.raises(ValueError, match="negative"):
        mix_documents(create_corpus_df(spark, []), (1, -1), 1, 1)


def test_query_meets_source_targets(spark, medium_dir):
    rows = [(row[0], row[1], row[3]) for row in read_rows(medium_dir, "documents")]
    assert_valid_mixture(
        collect_rows(queries.source_mixture(spark, medium_dir)), rows, tolerance=0.01
    )
