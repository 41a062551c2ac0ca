"""Substring deduplication: remove long passages that also occur in an earlier document.

Recompression assigns each word window an anchor, a high-level symbol shared by identical windows.
Consecutive windows with the same anchor form a span, so only about one row per eight words is
shuffled. Spans whose anchor occurs in a single document are dropped. The rest are verified using
128-bit digests of their words: first whole spans, which resolves any number of exact duplicates,
then individual windows, only where two documents have different spans with the same anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
    hash_words,
)
from cohortwise.llm.documents import DOCUMENT_KEY_TYPE, document_key
from cohortwise.llm.recompression import compute_window_anchors
from cohortwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from cohortwise.operators.skew import lookup_join
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace

WINDOW_WORDS = 50

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_DIGEST_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, windows int, digest_high long, digest_low long"


def _hash_spans(
    chunk: pa.RecordBatch,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    width: int,
) -> dict[str, object]:
    """Hash spans into ``_SPAN_DIGEST_SCHEMA`` rows. ``starts`` are chunk-relative word offsets."""
    hash_buffer = memoryview(word_hashes)
    word_ranges = zip(starts.tolist(), (starts + window_counts + width - 1).tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(hash_buffer[start:end]) for start, end in word_ranges]
    )
    digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "document": chunk["document"].take(doc_indices),
        "start": starts - offsets[doc_indices],
        "windows": window_counts,
        **dict(zip(_DIGEST_COLUMNS, digest_halves.T)),
    }


def _hash_anchored_spans(width: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        word_hashes = hash_words(words.values)
        offsets = words.offsets.to_numpy()
        windows_per_doc = np.maximum(np.diff(offsets) - width + 1, 0)
        starts = concat_ranges(offsets[:-1], windows_per_doc)
        anchors = compute_window_anchors(word_hashes, width)[starts]
        run_starts = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(
                offsets_to_segment_ids(lengths_to_offsets(windows_per_doc))
            )
        )
        window_counts = np.diff(run_starts, append=len(starts))
        spans = _hash_spans(
            chunk, word_hashes, offsets, starts[run_starts], window_counts, width
        )
        yield {**spans, "anchor": anchors[run_starts].view(np.int64)}


def _flatten_spans(
    chunk: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``spans`` column into chunk-relative word offsets and window counts."""
    starts, window_counts = (
        field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    return (
        starts + offsets[pc.list_parent_indices(chunk["spans"]).to_numpy()],
        window_counts,
    )


def _hash_windows(width: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        word_hashes = hash_words(words.values)
        offsets = words.offsets.to_numpy()
        starts = concat_ranges(*_flatten_spans(chunk, offsets))
        yield _hash_spans(
            chunk, word_hashes, offsets, starts, np.ones_like(starts), width
        )


def _remove_spans(width: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        offsets = words.offsets.to_numpy()
        starts, window_counts = _flatten_spans(chunk, offsets)
        start_counts, end_counts = (
            np.bincount(positions, minlength=offsets[-1] + 1)[:-1]
            for positions in (starts, starts + window_counts + width - 1)
        )
        keep_mask = np.cumsum(start_counts - end_counts) == 0
        retained_offsets = lengths_to_offsets(keep_mask)[offsets]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets, words.values.filter(keep_mask)
        )
        yield {
            "doc_id": chunk["document"].field("doc_id"),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - retained_offsets),
            "text": pc.binary_join(retained_words, " "),
        }


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "windows")).alias("spans")
    )


def _flag_duplicates(digests: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if a document with a lower id has the same digest."""
    min_doc_ids = digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("document.doc_id").alias("first")
    )
    is_duplicate = F.col("document.doc_id") > F.col("first")
    joined = lookup_join(
        digests, min_doc_ids, _DIGEST_COLUMNS[0], more_keys=_DIGEST_COLUMNS[1:]
    )
    return joined.withColumn("is_repeat", is_duplicate).drop("first")


def _filter_candidate_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose anchor occurs in more than one document."""
    is_shared = F.min("document.doc_id") < F.max("document.doc_id")
    shared_anchors = (
        spans.groupBy("anchor").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return lookup_join(spans, shared_anchors.select("anchor"), "anchor")


def _find_duplicate_spans(
    texts: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    anchored_spans = map_batches(
        texts,
        partial(_hash_anchored_spans, width),
        f"{_SPAN_DIGEST_SCHEMA}, anchor long",
    )
    candidates = scratch.table(_filter_candidate_spans(scratch.table(anchored_spans)))
    spans = scratch.table(_flag_duplicates(candidates))
    # A window's first occurrence is always in a span that is not itself a duplicate.
    unresolved_spans = _filter_candidate_spans(spans.filter(~F.col("is_repeat")))
    to_verify = texts.join(_collect_spans_by_document(unresolved_spans), "document")
    window_digests = scratch.table(
        map_batches(to_verify, partial(_hash_windows, width), _SPAN_DIGEST_SCHEMA)
    )
    flagged = spans.drop("anchor").unionByName(_flag_duplicates(window_digests))
    return flagged.filter("is_repeat").select("document", "start", "windows")


def find_duplicate_spans(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Find windows of ``width`` words that also occur in a document with a lower id.

    Each row is a run of duplicate windows in ``document``: ``start`` is the zero-based word offset
    of the first window, and ``windows`` is the number of windows in the run.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        document_key(documents), "text"
    )
    with workspace(documents.sparkSession, "spans") as scratch:
        return materialize(
            _find_duplicate_spans(texts, width, scratch), "repeated-spans"
        )


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` per input row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a
    window of ``width`` words that also occurs in the original text of a document with a lower id.
    The remaining words are joined with single spaces.

    Null text has no words and becomes an empty string. Duplicates within a document are kept. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Other columns are ignored.
    """
    spans = _collect_spans_by_document(find_duplicate_spans(documents, width))
    texts = documents.select(document_key(documents), "text").join(
        spans, "document", "left"
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return map_batches(texts, partial(_remove_spans, width), schema)
