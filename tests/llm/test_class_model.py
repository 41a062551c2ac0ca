"""Tests for the class-based language model, checked against per-token reference calculations."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import class_model, exchange, queries
from cohortwise.llm.class_model import score_documents, train_class_model
from cohortwise.llm.tasks import map_batches, narrow_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    lower_ascii,
    read_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

WORD_CLASSES = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "sleeps", "hides"],
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


TRAINING_DOCUMENTS = [
    (n, generate_sentences(n, 20)) for n in range(40)
] + EDGE_CASE_DOCUMENTS
SCORING_DOCUMENTS = [
    *TRAINING_DOCUMENTS,
    (100, "The UNSEEN cat unseen runs"),
    (101, "y" * 500),
]


def tokenize_text(text):
    return [*split_words(lower_ascii(text)), None]


def get_token_classes(model, tokens):
    """Map each token to its class. The None key represents the end-of-document token."""
    words = sorted(set(tokens) - {None})
    item_ids = model.lexicon.look_up(pa.array(words, pa.string()))[0]
    return {None: model.classes[0], **dict(zip(words, model.classes[item_ids]))}


def compute_baseline_stats(counts, text):
    total = counts.total()
    tokens = tokenize_text(text)
    base_score = sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, base_score


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(create_documents_df(spark, TRAINING_DOCUMENTS), classes=8)


def test_scores_match_per_token_reference(spark, model):
    counts = Counter(
        token for _, text in TRAINING_DOCUMENTS for token in tokenize_text(text)
    )
    token_classes = get_token_classes(
        model, [token for _, text in SCORING_DOCUMENTS for token in tokenize_text(text)]
    )
    bigrams = np.zeros((8, 8))
    for _, text in TRAINING_DOCUMENTS:
        for prev_token, token in pairwise([None, *tokenize_text(text)]):
            bigrams[token_classes[prev_token], token_classes[token]] += 1
    masses = model.class_masses
    transitions = (bigrams + 8 * masses / masses.sum()) / (
        bigrams.sum(1, keepdims=True) + 8
    )

    expected = []
    for doc_id, text in SCORING_DOCUMENTS:
        score = sum(
            math.log10(transitions[token_classes[prev_token], token_classes[token]])
            + math.log10((counts[token] + 0.1) / masses[token_classes[token]])
            for prev_token, token in pairwise([None, *tokenize_text(text)])
        )
        perplexity = 10 ** (-score / len(tokenize_text(text)))
        expected.append(
            (doc_id, *compute_baseline_stats(counts, text), score, perplexity)
        )
    assert_rows_equal(
        collect_rows(
            score_documents(create_documents_df(spark, SCORING_DOCUMENTS), model)
        ),
        expected,
    )


def test_emission_probabilities_sum_to_one_per_class(model):
    counts = Counter(
        token for _, text in TRAINING_DOCUMENTS for token in tokenize_text(text)
    )
    token_classes = get_token_classes(model, counts)
    suffix_classes = model.classes[1 : model.lexicon.items - model.lexicon.frequent]
    emission_masses = 0.1 * np.bincount(suffix_classes, minlength=8)
    for token, count in counts.items():
        emission_masses[token_classes[token]] += count + 0.1
    assert emission_masses == pytest.approx(model.class_masses)


def test_classes_do_not_mix_parts_of_speech(model):
    token_classes = get_token_classes(
        model, [word for word_class in WORD_CLASSES for word in word_class]
    )
    assigned_classes = [
        {token_classes[word] for word in word_class} for word_class in WORD_CLASSES
    ]
    assert sum(map(len, assigned_classes)) == len(set().union(*assigned_classes))


def test_scores_are_independent_of_lexicon_size_and_partitioning(spark):
    scoring_df = create_documents_df(spark, SCORING_DOCUMENTS)
    results = []
    for lexicon_share, num_partitions in ((1e-9, 1), (1.0, 5)):
        training_df = create_documents_df(spark, TRAINING_DOCUMENTS).repartition(
            num_partitions
        )
        model = train_class_model(training_df, 8, sweeps=2, lexicon_share=lexicon_share)
        results.append(collect_rows(score_documents(scoring_df, model)))
    assert len(model.lexicon.words) <= 10
    assert_rows_equal(*results)


def test_words_with_ten_occurrences_are_clustered_individually_in_large_corpus(spark):
    # Synthetic words with the same suffix, each occurring ten times in 1.2 million tokens.
    nouns = ["duckling", "d" * 70 + "ing"]
    verbs = ["running", "r" * 70 + "ing"]
    texts = [generate_sentences(0, 2000)] * 200
    texts += [f"the {noun} runs" for noun in nouns] * 10
    texts += [f"the cat {verb}" for verb in verbs] * 10
    model = train_class_model(
        create_documents_df(spark, list(enumerate(texts))), lexicon_share=0.01
    )
    assert not {*nouns, *verbs} & set(model.lexicon.words.to_pylist())

    pairs = [*zip(nouns, verbs), *zip(verbs, nouns)]
    scoring_rows = [
        (n, f"the {first} {second}") for n, (first, second) in enumerate(pairs)
    ]
    rows = sorted(
        score_documents(create_documents_df(spark, scoring_rows), model).collect()
    )
    for grammatical, swapped in zip(rows[:2], rows[2:]):
        assert grammatical.score > swapped.score + 1


def test_move_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    counts = np.zeros((12, 12))
    item_ids = rng.integers(0, 12, 600)
    np.add.at(counts, (item_ids, np.roll(item_ids, -1)), 1)
    membership = np.eye(4)[rng.integers(0, 3, 12)]

    def log_likelihood(membership):
        bigrams = membership.T @ counts @ membership
        cells, totals = (n[n > 0] for n in (bigrams, bigrams.sum(1)))
        return cells @ np.log(cells) - 2 * totals @ np.log(totals)

    context_counts = counts @ membership, counts.T @ membership, counts.diagonal()
    batch_gains = exchange.compute_move_gains(
        membership.T @ counts @ membership, membership.argmax(1), *context_counts
    )
    for item in range(12):
        item_counts = (
            counts[item] @ membership,
            counts[:, item] @ membership,
            counts[item, item],
        )
        gains = exchange.compute_move_gains(
            membership.T @ counts @ membership, membership[item].argmax(), *item_counts
        )
        assert batch_gains[item] == pytest.approx(gains)
        for target in range(4):
            reassigned = membership.copy()
            reassigned[item] = np.eye(4)[target]
            assert gains[target] == pytest.approx(
                log_likelihood(reassigned) - log_likelihood(membership), abs=1e-8
            )


def test_shuffle_size_is_under_six_bytes_per_distinct_bigram():
    item_ids = np.random.default_rng(0).integers(0, 5000, 200_000)
    batches = map(
        pa.RecordBatch.from_pydict, exchange.build_successor_rows([item_ids], 5000)
    )
    assert sum(batch.nbytes for batch in batches) < 6 * len(set(pairwise(item_ids)))


def test_vocabulary_is_hash_joined_only_when_it_fits_in_memory(
    spark, model, capsys, monkeypatch
):
    def get_join_plan():
        vocabulary_df = class_model._hint_hash_join_if_small(model.vocabulary)
        spark.range(10**9).selectExpr("string(id) AS word").join(
            vocabulary_df, "word"
        ).explain()
        return capsys.readouterr().out

    assert "ShuffledHashJoin" in get_join_plan()
    monkeypatch.setattr(class_model, "_HASH_TABLE_BYTES", 1)
    assert "ShuffledHashJoin" not in get_join_plan()


def test_max_bytes_per_batch_is_restored_after_failure(spark, model):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with pytest.raises(RuntimeError), narrow_rows(spark):
        assert spark.conf.get(config_key) != original_value
        raise RuntimeError
    assert spark.conf.get(config_key) == original_value


def test_scores_are_independent_of_bundle_and_batch_boundaries(spark, monkeypatch):
    # A mix of frequent, rare and unseen synthetic words, none of which are in the lexicon.
    rng = np.random.default_rng(0)
    rows = [(n, " ".join(f"w{w}" for w in rng.zipf(1.3, n % 20))) for n in range(300)]
    model = train_class_model(
        create_documents_df(spark, rows[:200]), 8, sweeps=1, lexicon_share=1.0
    )
    expected = collect_rows(score_documents(create_documents_df(spark, rows), model))
    monkeypatch.setattr(class_model, "_BUNDLE_TOKENS", 200)
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 3)
    try:
        assert_rows_equal(
            collect_rows(score_documents(create_documents_df(spark, rows), model)),
            expected,
        )
    finally:
        spark.conf.unset(config_key)


@pytest.mark.parametrize("top_key", [9, 2**62])
def test_counts_are_summed_and_packed_losslessly(top_key):
    keys = np.array([top_key, 0, 1, 2, 3, 4, 5, 5, top_key])
    counts = np.array([2**40, 127, 128, -128, -129, 256, 7, -7, 1])
    packed = exchange._pack_cells(
        *exchange._sum_cells_by_key([(keys, counts)]), np.array([0, 2])
    )
    keys, counts, _ = exchange._unpack_cells(
        pa.RecordBatch.from_pydict(packed), np.int64
    )
    assert keys.tolist() == [0, 1, 2, 3, 4, top_key]
    assert counts.tolist() == [127, 128, -128, -129, 256, 2**40 + 1]


def test_exchange_clustering_matches_dense_matrix_reference(spark):
    num_items, num_classes = 2500, 5
    item_ids = np.r_[0, np.random.default_rng(0).zipf(1.4, 300_000) % num_items, 0]
    partial_counts_df = map_batches(
        spark.range(1, numPartitions=1),
        lambda batches: exchange.build_successor_rows(
            (item_ids for _ in batches), num_items
        ),
        exchange.PARTIAL_COUNTS_SCHEMA,
    )
    successors_df = exchange.merge_contexts(partial_counts_df, num_items)
    assignments_df, bigrams = exchange.exchange_clustering(
        successors_df, num_items, num_classes, sweeps=1
    )

    counts = np.zeros((num_items, num_items))
    classes = np.arange(num_items) % num_classes
    np.add.at(counts, (item_ids[:-1], item_ids[1:]), 1)
    buckets = np.ravel(
        spark.range(num_items).selectExpr("pmod(hash(int(id), 0), 2)").collect()
    )
    for bucket in range(2):
        membership = np.eye(num_classes)[classes]
        context_counts = counts @ membership, counts.T @ membership, counts.diagonal()
        gains = exchange.compute_move_gains(
            membership.T @ counts @ membership, classes, *context_counts
        )
        should_move = (buckets == bucket) & (gains.max(1) > 1e-12 * counts.sum())
        classes = np.where(should_move, gains.argmax(1), classes)
    membership = np.eye(num_classes)[classes]
    assert dict(assignments_df.collect()) == dict(enumerate(classes))
    assert (bigrams == membership.T @ counts @ membership).all()


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    model = train_class_model(empty_df)
    assert collect_rows(score_documents(empty_df, model)) == []
    (row,) = score_documents(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0))
    assert row.perplexity == pytest.approx(model.lexicon.items)


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    texts = {row[0]: row[1] for row in read_rows(medium_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        t
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for t in tokenize_text(text)
    )
    rows = queries.class_model_scores(spark, medium_dir).collect()
    expected = [
        (doc_id, doc_id in held_out_ids, *compute_baseline_stats(counts, text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:6] for row in rows], expected)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1
