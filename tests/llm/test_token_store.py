"""Round-trip tests for the token store against the tokenizer library's exact output."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortwise.llm import encoding, queries
from cohortwise.llm.perfect_hash import PerfectHash, compute_signatures
from cohortwise.llm.settings import get_tokenizer_path
from cohortwise.llm.token_store import read_token_store, write_token_store
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, collect_rows

ROWS = (
    [(n, generate_text(n, n % 7)) for n in range(300, 0, -1)]
    + [(77, "again")] * 200
    + EDGE_CASE_DOCUMENTS
)

FRAGMENTS = [*" \n\t\r.,'!1aZé×ß日😀\x00\x1c\x7f\x85\u00a0\u2029"]
FRAGMENTS += ["  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    documents_df = create_documents_df(spark, ROWS)
    return path, write_token_store(
        documents_df, str(path), get_tokenizer_path(), bucket_keys=50
    )


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_to_lists(encoder, texts) == [library(text) for text in texts]


def test_full_cache_does_not_affect_encoding(encoder, library, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert encode_to_lists(encoder, [generate_text(seed, 50)]) == [
            library(generate_text(seed, 50))
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_path = Path(get_tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Mr. Smith's  e.g., U.S.A.\nagain"
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(
        encoding.Encoder(tokenizer_path.read_text(encoding="utf-8")), [text]
    ) == [expected]


@pytest.mark.parametrize("size", [0, 1, 2, 10_000])
def test_perfect_hash_is_minimal_and_compact(size):
    signatures = compute_signatures(map(str, range(size)))
    serialized = PerfectHash.build(signatures).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(signatures)) == list(
        range(size)
    )
    assert 8 * len(serialized) <= 4 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(compute_signatures(["a", "a"]))


def test_round_trip_in_id_order(spark, stored, library):
    path, store = stored
    rows = sorted(
        read_token_store(spark, str(path)).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*library(text), 0]) for doc_id, text in ROWS]
    assert_rows_equal([(row.doc_id, row.ids) for row in rows], expected)
    keys = [(row.doc_id is not None, row.doc_id or 0, row.copy) for row in rows]
    assert keys == sorted(set(keys))
    assert [row.copy for row in rows if row.doc_id == 77] == list(range(201))
    assert [row.start for row in rows] == np.cumsum(
        [0] + [r.n_tokens for r in rows[:-1]]
    ).tolist()
    shard_tokens = np.concatenate(
        [np.fromfile(path / shard, "<u2") for shard in store.shards]
    )
    assert len(store.shards) > 1
    assert shard_tokens.tolist() == [token for row in rows for token in row.ids]


def test_lookup_matches_only_stored_keys(spark, stored, library):
    path, store = stored
    for doc_id, text in ROWS[:100]:
        assert store.get(doc_id).tolist() == [*library(text), 0]
    assert store.get(None, copy=1) is not None
    assert all(store.get(doc_id) is None for doc_id in range(1000, 2000))
    keys_df = create_local_df(
        spark, [(5, 0), (5, 0), (5, 1), (4000, 0)], "doc_id bigint, copy bigint"
    )
    matched_df = read_token_store(spark, str(path), keys_df).select("doc_id", "ids")
    assert collect_rows(matched_df) == [(5, [*library(generate_text(5, 5)), 0])] * 2


def test_ignores_files_from_failed_attempts(spark, stored):
    path, _ = stored
    for name in ("shards/0.bin", "index/0.mph"):
        (path / name).write_bytes(b"half written")
    assert read_token_store(spark, str(path)).count() == len(ROWS)


def test_existing_store_is_not_overwritten(spark, stored):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), str(stored[0]), get_tokenizer_path()
        )


def test_large_token_ids_use_32_bits(spark, tmp_path, library):
    documents_df = create_documents_df(spark, [(1, "wide")])
    store = write_token_store(
        documents_df, str(tmp_path), get_tokenizer_path(), end_id=70_000
    )
    assert store.get(1).tolist() == [*library("wide"), 70_000]


def test_empty_table(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, []), str(tmp_path), get_tokenizer_path()
    )
    assert store.get(1) is None
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []


def test_query_returns_metadata_for_every_document(spark, small_dir, library):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_rows(small_dir, "documents")):
        ids = np.array([*library(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), 0))
        start += len(ids)
    assert_rows_equal(collect_rows(queries.stored_tokens(spark, small_dir)), expected)
