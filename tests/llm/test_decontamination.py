"""Tests for the positional index and decontamination, checked against a brute-force scan."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortwise.llm import decontamination, positional_index, queries
from cohortwise.llm.tables import CORPUS_TABLES
from cohortwise.operators import skew
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_statement,
    create_documents_df,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

QUESTION = generate_text("question", 25).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (20, " ".join(QUESTION[5:17])),
    (3, "Short, É item"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (7, "ha " * 12),
    (8, generate_text("repeated row", 11)),
    (None, generate_text("nameless", 10)),
]
DOCUMENTS = [
    (1, f"{generate_text(1, 30)} {'; '.join(QUESTION).upper()}_{generate_text(2, 30)}"),
    (2, " ".join(QUESTION[:9] + ["other"] + QUESTION[10:19])),
    (3, " ".join(QUESTION[15:] * 2)),
    (4, "short É ITEM, short é item"),
    (5, "ha " * 9 + "ho " + "ha " * 30),
    (6, generate_text("nameless", 10)),
    (7, " ".join(reversed(QUESTION))),
    (None, " ".join(QUESTION)),
    *EDGE_CASE_DOCUMENTS,
]


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def extract_ngrams(items, width):
    tokenized_items = [(item_id, extract_terms(text)) for item_id, text in items]
    return {
        (item_id, tuple(terms[n : n + width]))
        for item_id, terms in tokenized_items
        for n in range(max(len(terms) - width + 1, bool(terms)))
    }


def brute_force_contamination(rows, items, width=10):
    report = []
    for doc_id, text in rows:
        terms = tuple(extract_terms(text))
        matched_positions = set()
        matched_item_ids = set()
        for item_id, ngram in extract_ngrams(items, width):
            for start in range(len(terms)):
                if terms[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                bool(matched_positions),
            )
        )
    return report


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_local_df(spark, items, CORPUS_TABLES["benchmark"])
    )


def assert_matches_brute_force(spark, rows, items, width=10):
    input_dfs = create_documents_df(spark, rows), create_benchmark_df(spark, items)
    report_df = decontamination.contamination_report(*input_dfs, width)
    assert_rows_equal(
        collect_rows(report_df), brute_force_contamination(rows, items, width)
    )


def test_report_matches_brute_force(spark):
    assert [
        row[2] for row in brute_force_contamination(DOCUMENTS[:7], BENCHMARK_ITEMS)
    ] == [25, 0, 20, 3, 30, 10, 0]
    assert_matches_brute_force(spark, DOCUMENTS, BENCHMARK_ITEMS)


def test_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    assert_matches_brute_force(
        spark, [*DOCUMENTS[:8], (8, "ha " * 30_000)], BENCHMARK_ITEMS
    )


def test_texts_with_only_frequent_terms(spark):
    items = [(n, generate_text(-n - 0.5, 4 + n, 3)) for n in range(8)]
    assert_matches_brute_force(
        spark, [(n, generate_text(n, 60, 3)) for n in range(60)], items, width=6
    )


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (DOCUMENTS[:2], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, DOCUMENTS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    expected = [
        row
        for row, result in zip(
            DOCUMENTS, brute_force_contamination(DOCUMENTS, BENCHMARK_ITEMS)
        )
        if not result[4]
    ]
    assert_rows_equal(
        collect_rows(clean_df), collect_rows(create_documents_df(spark, expected))
    )


def test_finds_proximity_matches_in_persisted_index(spark, tmp_path):
    edited_text = " ".join([*QUESTION[:2], "inserted", *QUESTION[2:5]])
    rows = [(100, edited_text), (101, " ".join(QUESTION[:5]))]
    rows += [(n, generate_text(n, 80, 5)) for n in range(20)]
    items = [(1, " ".join(QUESTION[:5])), (2, "w0 w1 w2 w3 w4")]
    positional_index.write_index(create_documents_df(spark, rows), f"{tmp_path}/index")
    postings = positional_index.read_index(spark, f"{tmp_path}/index")
    matches_df = decontamination.find_benchmark_matches(
        postings, create_benchmark_df(spark, items), slop=1
    )

    term_counts = Counter(term for _, text in rows for term in extract_terms(text))
    expected = []
    for item_id, ngram in extract_ngrams(items, 10):
        rarest_offset = min(range(5), key=lambda offset: term_counts[ngram[offset]])
        for doc_id, text in rows:
            term_by_pos = dict(enumerate(extract_terms(text)))
            for start in [
                pos - rarest_offset
                for pos, term in term_by_pos.items()
                if term == ngram[rarest_offset]
            ]:
                positions = [
                    next(
                        (
                            pos
                            for pos in (exact_pos, exact_pos - 1, exact_pos + 1)
                            if term_by_pos.get(pos) == term
                        ),
                        None,
                    )
                    for exact_pos, term in enumerate(ngram, start)
                ]
                if None not in positions:
                    is_exact = positions == list(range(start, start + 5))
                    expected.append(
                        (doc_id, item_id, min(positions), max(positions), is_exact)
                    )
    assert {(100, 1, 0, 5, False), (101, 1, 0, 4, True)} < set(expected)
    assert_rows_equal(
        collect_rows(matches_df.select("document.doc_id", *matches_df.columns[1:])),
        expected,
    )


def test_large_input_partition_is_indexed_in_small_segments(
    spark, tmp_path, monkeypatch
):
    rows = [(n, generate_text(n, 50)) for n in range(400)]
    monkeypatch.setattr(
        positional_index, "SEGMENT_BYTES", sum(len(row[1]) for row in rows) // 20
    )
    create_documents_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/one-file")
    positional_index.write_index(
        spark.read.parquet(f"{tmp_path}/one-file"), f"{tmp_path}/index"
    )
    segments = [
        pq.read_table(file)["term"].to_pylist()
        for file in tmp_path.glob("index/part-*")
    ]
    assert sum(map(len, segments)) == 400 * 50
    assert max(map(len, segments)) <= 20 * 50
    assert all(terms == sorted(terms) for terms in segments)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_statement(result_df, medium_dir, "benchmark_contamination")


def test_proximity_query_finds_match_with_inserted_word(spark, tmp_path):
    item_text = " ".join(QUESTION[:10])
    edited_text = " ".join([*QUESTION[:5], "inserted", *QUESTION[5:10]])
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, item_text), (2, edited_text)],
        benchmark=[(7, item_text)],
    )
    matches_df = queries.benchmark_proximity_matches(spark, data_dir)
    assert sorted(collect_rows(matches_df)) == [(1, 7, 1, 0, 0, 9), (2, 7, 0, 1, 0, 10)]
