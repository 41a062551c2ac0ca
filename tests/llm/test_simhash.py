"""Tests for SimHash deduplication, checked against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import queries, simhash
from cohortwise.llm.covering_code import replicate_to_anchors
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    create_documents_df,
    lower_ascii,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

ROWS = [
    *[(n, generate_text(n % 5, 1500) + f" ending {n}") for n in range(25)],
    (30, generate_text(0, 1500).upper().replace(" ", "\n ")),
    (31, "two words"),
    (32, "TWO  words"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def brute_force_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in fingerprints}, 3
    )

    def get_min_doc_id(fingerprint):
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if doc_id is not None and clusters[other] == clusters[fingerprint]
        ]
        return min(ids, default=None)

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=5))
def test_similar_fingerprints_collide_on_a_primary_anchor(fingerprint, flipped_bits):
    pair = np.array(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)], np.uint64
    ).view(np.int64)
    _, anchors, is_primary = replicate_to_anchors(pair[:1], len(flipped_bits))
    assert is_primary.sum() == 2
    assert set(anchors[is_primary]) & set(
        replicate_to_anchors(pair[1:], len(flipped_bits))[1]
    )


@pytest.mark.parametrize(
    "max_distance, tile_side", [(3, 256), (3, 5), (1, 5), (4, 256)]
)
def test_clusters_match_brute_force_with_skewed_anchors(spark, max_distance, tile_side):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(20, 64), rng.randrange(1, 6)) for _ in range(600)]
    unsigned = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        collect_rows(
            simhash.cluster_fingerprints(fingerprints_df, max_distance, tile_side)
        )
    )
    expected = cluster_by_hamming_distance(set(fingerprints), max_distance)
    assert {
        fingerprint: actual.get(fingerprint, fingerprint)
        for fingerprint in fingerprints
    } == expected


def test_groups_match_brute_force(spark):
    expected = brute_force_dedup(ROWS)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(
        collect_rows(simhash.near_duplicate_groups(create_documents_df(spark, ROWS))),
        expected,
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    documents_df = create_documents_df(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    # Two different texts share doc_id 9008 and form separate groups, so the ID appears twice.
    expected_ids = [(9008,), *{(row[2],) for row in brute_force_dedup(ROWS)}]
    assert_rows_equal(collect_rows(deduplicated_df.select("doc_id")), expected_ids)
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(documents_df))


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert collect_rows(simhash.near_duplicate_groups(empty_df)) == []
    assert collect_rows(simhash.drop_near_duplicates(empty_df)) == []


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_dedup(
        [row[:2] for row in read_rows(medium_dir, "documents")]
    )
    assert_rows_equal(collect_rows(queries.simhash_groups(spark, medium_dir)), expected)
