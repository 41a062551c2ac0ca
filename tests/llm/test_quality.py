"""Tests for the line quality classifier: inference against brute force, and held-out accuracy."""

import zlib
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import quality, queries, stages
from cohortwise.llm.chain_crf import ChainCrf, forward_backward
from cohortwise.llm.line_features import extract_line_features
from cohortwise.llm.tables import read_corpus_table
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, get_data_dir, collect_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def enumerate_labellings(unary_scores, affinity):
    """Return all labellings of a chain, their counts of equal adjacent labels and their unnormalised weights."""
    labellings = np.array(list(product((0, 1), repeat=len(unary_scores))))
    agreement_counts = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    return (
        labellings,
        agreement_counts,
        np.exp(labellings @ unary_scores + affinity * agreement_counts),
    )


def create_labels_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    return stages.quality_model(spark, documents_df, medium_dir)


@pytest.mark.parametrize("affinity", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(affinity):
    unary_scores = np.random.default_rng(0).normal(0, 2, 12)
    bounds = np.array([0, 0, 1, 8, 8, 12, 12])
    marginals, agreements, log_normaliser = [], 0, 0
    for start, end in pairwise(np.unique(bounds)):
        labellings, agreement_counts, weights = enumerate_labellings(
            unary_scores[start:end], affinity
        )
        marginals += list(weights @ labellings / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_normaliser += np.log(weights.sum())
    actual = forward_backward(unary_scores, affinity, bounds)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1:] == pytest.approx((agreements, log_normaliser))


def test_fit_recovers_true_parameters_from_partial_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = []
    for chain in features.reshape(-1, 5, 2):
        labellings, _, weights = enumerate_labellings(chain @ [1.5, -0.5], 1.0)
        labels += list(2 * rng.choice(labellings, p=weights / weights.sum()) - 1)
    partial_labels = np.array(labels) * (rng.random(20_000) < 0.7)
    crf = ChainCrf(np.zeros(2), 0.0).fit(
        features, np.arange(0, 20_001, 5), partial_labels, penalty=0.01
    )
    assert [*crf.weights, crf.affinity] == pytest.approx([1.5, -0.5, 1.0], abs=0.1)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + ["a b\na b", "a b", "b a b"]
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(individual_scores)


@pytest.fixture(scope="module")
def scored(spark):
    """Return a function that collects the quality_scores rows, cached per scale factor."""
    return cache(
        lambda scale: queries.quality_scores(spark, get_data_dir(scale)).collect()
    )


XFAIL_SHORT_DOCUMENTS = pytest.mark.xfail(
    strict=True,
    reason="134 of 136: two very short bad documents consist mostly of clean lines",
)


@pytest.mark.parametrize(
    "scale, label",
    [
        ("sf0.01", 0),
        ("sf0.01", 1),
        pytest.param("sf0.1", 0, marks=XFAIL_SHORT_DOCUMENTS),
        ("sf0.1", 1),
    ],
)
def test_held_out_accuracy_per_class(scored, scale, label):
    labels = {row[0]: row[1] for row in read_rows(get_data_dir(scale), "labels")}
    held_out_rows = [row for row in scored(scale) if row.held_out]
    predictions = [
        row.predicted for row in held_out_rows if labels.get(row.doc_id) == label
    ]
    assert predictions.count(label) >= 0.99 * len(predictions) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_errors_are_rare_and_limited_to_short_documents(scored, scale):
    data_dir = get_data_dir(scale)
    labels = {row[0]: row[1] for row in read_rows(data_dir, "labels")}
    rows = scored(scale)
    lengths = {row[0]: len(row[1]) for row in read_rows(data_dir, "documents")}
    assert len(rows) == len(lengths)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == is_held_out(row.doc_id)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    misclassified_ids = [
        row.doc_id for row in held_out_rows if row.predicted != labels[row.doc_id]
    ]
    assert len(misclassified_ids) < 0.02 * sum(
        labels[row.doc_id] == 0 for row in held_out_rows
    )
    # No false negatives. False positives are limited to very short documents that are mostly clean.
    assert all(
        labels[doc_id] == 0 and lengths[doc_id] < 200 for doc_id in misclassified_ids
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, label, _ in read_rows(small_dir, "labels")
    ]
    documents = [row[:2] for row in read_rows(small_dir, "documents")]
    flipped_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    assert_rows_equal(
        *(
            collect_rows(queries.quality_scores(spark, data_dir))
            for data_dir in (small_dir, flipped_dir)
        )
    )


def test_mixed_quality_document_is_labelled_per_line(spark, model, medium_dir):
    high_quality_ids = {row[0] for row in read_rows(medium_dir, "labels") if row[1]}
    texts = [
        row[1]
        for row in read_rows(medium_dir, "documents")
        if row[0] in high_quality_ids
    ]
    clean_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 300
    ][:8]
    # Build a synthetic document with three deliberately corrupted lines.
    lines = [
        *clean_lines[:3],
        *[line.upper().replace(" ", "!! ") for line in clean_lines[3:6]],
        *clean_lines[6:],
    ]
    mixed_df = create_documents_df(spark, [(1, "\n\n".join(lines))])
    labelled_lines = sorted(quality.label_lines(mixed_df, model).collect())
    assert [row.p_good > 0.5 for row in labelled_lines] == [True] * 3 + [False] * 3 + [
        True
    ] * 2
    lengths = [row.n_bytes for row in labelled_lines]
    weighted_score = np.average([row.p_good for row in labelled_lines], weights=lengths)
    assert quality.score_quality(mixed_df, model).first().score == pytest.approx(
        weighted_score
    )


def test_scores_and_filters_edge_case_documents(spark, model):
    documents_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scores = collect_rows(quality.score_quality(documents_df, model))
    assert [row[0] for row in scores] == [row[0] for row in EDGE_CASE_DOCUMENTS]
    assert all(0 <= row[1] <= 1 for row in scores)
    assert [row[1:] for row in scores[:3]] == [(0, 0)] * 3
    expected = [
        row
        for row, score_row in zip(collect_rows(documents_df), scores)
        if score_row[2]
    ]
    assert_rows_equal(
        collect_rows(quality.drop_low_quality(documents_df, model)), expected
    )


def test_training_handles_invalid_and_conflicting_labels(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    labels = [(9001, 1), (9006, 1), (9007, 0), (9008, 0), (9008, 1)]
    labels += [(9004, None), (9005, 7), (None, 1), (1, 1)]
    actual_crf, expected_crf = (
        quality.train_quality_model(
            documents_df, create_labels_df(spark, label_rows)
        ).crf
        for label_rows in (labels, [(9006, 1), (9007, 0), (9008, 0)])
    )
    assert actual_crf.weights[1:].any()
    assert actual_crf.weights.tolist() == expected_crf.weights.tolist()


def test_untrained_model_accepts_any_text_with_at_least_one_line(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = quality.train_quality_model(empty_df, create_labels_df(spark, []))
    assert collect_rows(quality.score_quality(empty_df, untrained_model)) == []
    assert (untrained_model.scores(pa.array(["a", "", None])) >= 0.7).tolist() == [
        True,
        False,
        False,
    ]
    assert extract_line_features(pa.array([None], pa.string())).bounds.tolist() == [
        0,
        0,
    ]
