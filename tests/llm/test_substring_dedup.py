"""Tests for recompression and substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import queries
from cohortwise.llm.arrays import run_start_mask, mix64
from cohortwise.llm.recompression import compute_window_anchors
from cohortwise.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_statement,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def brute_force_dedup(rows, width):
    def get_windows(text):
        words = split_words(text)
        return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]

    min_doc_ids, result = {}, []
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        duplicate_positions = {
            start + offset
            for start, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for offset in range(width)
        }
        retained_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in duplicate_positions
        ]
        result.append(
            (
                doc_id,
                len(split_words(text)),
                len(duplicate_positions),
                " ".join(retained_words),
            )
        )
    return result


def assert_matches_brute_force(spark, rows, width):
    result = remove_repeated_passages(create_documents_df(spark, rows), width)
    assert_rows_equal(collect_rows(result), brute_force_dedup(rows, width))


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 6).flatmap(
        lambda max_id: st.lists(st.integers(0, max_id), min_size=60, max_size=90)
    ),
    st.sampled_from([1, 2, 7, 20, 50]),
)
def test_anchor_depends_only_on_its_window(words, width):
    codes = mix64(np.array(words, np.uint64))
    expected = [
        compute_window_anchors(codes[n : n + width], width)[0]
        for n in range(len(codes) - width + 1)
    ]
    assert compute_window_anchors(codes, width).tolist() == expected


def test_anchors_are_high_level_symbols_shared_by_adjacent_windows():
    anchors = compute_window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)
    assert run_start_mask(anchors).mean() == pytest.approx(1 / 8, abs=0.01)
    assert np.median(anchors >> 56) >= 5


def test_anchors_are_independent_of_batch_size(monkeypatch):
    codes = mix64(np.random.default_rng(0).integers(0, 9, 1000).astype(np.uint64))
    expected = compute_window_anchors(codes, 50)
    monkeypatch.setattr("cohortwise.llm.recompression.WINDOWS_AT_ONCE", 70)
    assert compute_window_anchors(codes, 50).tolist() == expected.tolist()


def test_dedup_handles_copies_edits_and_threshold_boundary(spark):
    source = generate_text("source", 400).split()
    edited = [*source[:120], "changed", *source[121:169], "changed", *source[170:]]
    rows = [
        (5, " ".join(source)),
        (6, "\n".join(source)),
        (7, " ".join(edited)),
        (
            8,
            f"{generate_text(8, 30)} {' '.join(source[10:59])} other {generate_text(80, 30)}",
        ),
        (9, f"{generate_text(9, 30)} other {' '.join(source[10:60])} other"),
        (10, " ".join(source).upper()),
        (11, f"{generate_text('twice', 70)} {generate_text('twice', 70)}"),
        (4, " ".join(source[300:360])),
        (12, "la " * 200),
        (13, "start " + "la " * 50 + "end " + "la " * 49),
        (14, "tic tac " * 100),
        (15, "tac tic " * 25),
        (None, " ".join(source)),
        (9500, generate_text("repeated id", 80)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert {row[0]: row[2] for row in brute_force_dedup(rows, 50)}.items() >= {
        8: 0,
        9: 50,
    }.items()
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width, vocabulary", [(1, 3000), (4, 12), (13, 2)])
def test_dedup_handles_frequent_random_repeats(spark, width, vocabulary):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, rng.randrange(90), vocabulary)) for n in range(80)],
        width,
    )


def test_dedup_handles_overlapping_excerpts(spark):
    source = generate_text("book", 1500, 6).split()
    rng = random.Random(0)
    starts = [rng.randrange(1400) for _ in range(60)]
    rows = [
        (n, " ".join(source[start : start + rng.randrange(45, 110)]))
        for n, start in enumerate(starts)
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_dedup_handles_high_frequency_passage(spark):
    boilerplate = generate_text("licence", 60)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {boilerplate * (n % 3 == 0)} {generate_text(n + 900, 20)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_dedup_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.repeated_passage_removal(spark, medium_dir)
    assert_matches_statement(result, medium_dir, "repeated_passage_removal")
