"""End-to-end tests for the documents-to-tokens pipeline, using injected test documents."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cohortwise.llm.__main__ import main
from cohortwise.llm.tables import read_corpus_table
from cohortwise.llm.token_files import TokenStore
from cohortwise.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    read_rows,
    add_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

JUNK, COPY, NEAR_COPY, LEAK = range(7001, 7005)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, medium_dir):
    tables = {
        name: read_rows(medium_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {row[0] for row in tables["labels"] if row[1]}
    clean_texts = sorted(
        (row[1] for row in tables["documents"] if row[0] in high_quality_ids), key=len
    )
    combined_lines = "\n".join(text.split("\n")[1] for text in clean_texts[-40:-20])
    # All four documents are synthetic; the first is deliberately corrupted.
    tables["documents"] += [
        (JUNK, clean_texts[-2].replace(" ", "### ")),
        (COPY, clean_texts[-1]),
        (NEAR_COPY, clean_texts[-1] + " The end."),
        (LEAK, f"{combined_lines}\n{tables['benchmark'][0][1]}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables)


def test_each_stage_transforms_previous_stage_output(spark, planted_dir, tmp_path):
    documents_df = add_conflicting_columns(
        read_corpus_table(spark, planted_dir, "documents")
    )
    snapshots = [collect_rows(documents_df)]
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, planted_dir), "test")
        snapshots.append(collect_rows(documents_df))
    *doc_snapshots, token_rows = snapshots
    for before, after in zip(doc_snapshots, doc_snapshots[1:]):
        assert set(after) <= set(before)
        assert len(after) > 0.8 * len(before)
    injected_ids_by_stage = [
        {row[0] for row in rows} & {JUNK, COPY, NEAR_COPY, LEAK}
        for rows in doc_snapshots[1:4]
    ]
    assert injected_ids_by_stage == [{COPY, NEAR_COPY, LEAK}, {LEAK}, set()]
    clean_word_count, mixed_word_count = (
        sum(len(split_words(row[1])) for row in rows) for rows in doc_snapshots[3:]
    )
    assert mixed_word_count == pytest.approx(1.5 * clean_word_count, rel=0.05)
    assert Counter(row[0] for row in token_rows) == Counter(
        row[0] for row in doc_snapshots[-1]
    )

    assert_rows_equal(
        collect_rows(corpus_pipeline.run(spark, planted_dir, str(tmp_path))), token_rows
    )
    store = TokenStore(str(tmp_path))
    for doc_id, _, _, checksum, copy_index in token_rows[::25]:
        assert (
            zlib.crc32(store.get(doc_id, copy_index).astype("<u4").tobytes())
            == checksum
        )


def test_empty_tables(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, "--save", f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        read_rows(small_dir, "pages")
    )
