"""Tests for chunking, row numbering, sampling and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm import arrays, tasks
from cohortwise.llm.components import connected_components
from cohortwise.llm.numbering import add_global_row_number
from cohortwise.llm.sampling import bottom_k_sample
from cohortwise.sources.scratch import workspace
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import find_connected_components, split_words
from tests.support import collect_rows, setting

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aÉ😀", max_size=12), max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_word_splitting_and_byte_flattening_handle_sliced_arrays(texts, slice_start):
    sliced, texts = pa.array(texts, pa.string())[slice_start:], texts[slice_start:]
    words = arrays.split_words(sliced)
    assert [row or [] for row in words.to_pylist()] == [
        split_words(text) for text in texts
    ]
    assert words.values.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    data, offsets = arrays.flatten_text_bytes(sliced)
    decoded = [
        data[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert decoded == [text or "" for text in texts]


def test_chunking_does_not_split_texts():
    texts = ["a" * 7, None, "b" * 50, "", "c", "d" * 9, "e"]
    chunks = list(tasks.iter_text_chunks([pa.record_batch({"text": texts})], size=10))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_grouping_handles_keys_spanning_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, int)})
        for keys in ([1, 2], [], [2], [2, 5])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in tasks.rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1], [2, 2, 2], [5]]
    group_sizes = {
        key: sum(map(len, slices)) for key, slices in tasks.iter_groups(batches, "key")
    }
    assert group_sizes == {1: 1, 2: 3, 5: 1}


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).select((999 - F.col("id")).alias("value"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with workspace(spark, "test") as scratch:
            result = collect_rows(
                add_global_row_number(df, [F.col("value")], "number", scratch)
            )
    assert sorted(result) == [(n, n) for n in range(1000)]


@pytest.mark.parametrize("size", [1, 300, 10_000])
def test_bottom_k_sample_returns_rows_with_lowest_hashes(spark, size):
    df, id_hash = spark.range(5000), F.xxhash64("id")
    assert (
        collect_rows(bottom_k_sample(df, id_hash, size, 5000))
        == collect_rows(df.orderBy(id_hash))[:size]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(50_000, leaf) for leaf in range(10_000, 40_000)],
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    ]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    dirty_edges = [(7000, 7000), (None, 7001), *edges[:5]]
    actual = connected_components(
        create_local_df(spark, edges + dirty_edges, "left bigint, right bigint")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(collect_rows(actual)) == sorted(expected.items())
