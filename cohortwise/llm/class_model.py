"""A class-based bigram language model, for scoring documents by their perplexity.

P(word | previous word) = P(class | previous class) * P(word | class). Tokens are the words of a
text, split at ASCII white space with A-Z lower-cased, followed by one end-of-sequence (EOS) token.

Every word has a class. Each frequent word is its own clustering item. A rare word has too few
contexts to be clustered alone, so it shares an item with the other rare and unseen words in its
suffix bucket. Emission probabilities use the exact count of every word, however rare.

Tasks hold an in-memory lexicon of the most frequent words. Out-of-lexicon words get their item,
class and count from a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import exchange
from cohortwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    run_start_mask,
    split_words,
    flatten_text_bytes,
    unpack_segments,
)
from cohortwise.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_batches,
    narrow_rows,
    iter_text_chunks,
)
from cohortwise.operators.skew import lookup_join, get_shuffle_partitions
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace
from cohortwise.sources.tables import create_local_df

# Words are never empty, so the empty string is a safe EOS sentinel.
_EOS_TOKEN = ""

# Item id order: the EOS token, the suffix buckets, then the frequent words.
_EOS_ITEM = 0
_SUFFIX_BUCKETS = 2039
_SUFFIX_BYTES = 3
_FIRST_WORD_ITEM = 1 + _SUFFIX_BUCKETS

_MAX_LEXICON_WORD_BYTES = 64

# Use large chunks because Arrow rebuilds its word hash table for each one.
_HASH_CHUNK_BYTES = 2**23

# A patch is the join result for an out-of-lexicon word: its row id, its index among that row's
# out-of-lexicon words, and its item or class (-1 if it has none). Scoring also needs its count.
_PATCH_DTYPE = np.dtype([("row", np.int64), ("place", np.int32), ("value", np.int32)])
_COUNTED_PATCH_DTYPE = np.dtype([*_PATCH_DTYPE.descr, ("n", np.int64)])

# Target tokens per bucket of rows (the ``bundle`` column). Patches are packed per bucket before
# being shuffled back to their rows.
_BUNDLE_TOKENS = 2**19

# A join's hash table cannot spill. These are its maximum size and its overhead per word.
_HASH_TABLE_BYTES = 2**26
_HASH_ENTRY_BYTES = 128


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. The first ``frequent`` have their own item ids."""

    words: pa.Array
    counts: np.ndarray
    frequent: int

    @property
    def items(self) -> int:
        """The number of item ids the lexicon covers. Other frequent words have higher ids."""
        return _FIRST_WORD_ITEM + self.frequent

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's item id and count. The count is 0 for out-of-lexicon words."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        items = _FIRST_WORD_ITEM + indices
        fallbacks = np.flatnonzero(indices >= self.frequent)
        items[fallbacks] = _get_suffix_items(words, fallbacks)
        return items, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``classes`` holds the class assignments of the lexicon's items only.

    ``vocabulary`` stays distributed: each ``word``, its count ``n`` and, if frequent, ``class``.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray
    smoothing: float
    documents: int
    tokens: int
    types: int


def _get_suffix_items(
    words: pa.Array, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    data, offsets = flatten_text_bytes(words)
    starts = offsets[:-1][indices]
    ends = offsets[1:][indices]
    suffixes = np.zeros(len(starts), np.int32)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(ends - i, starts)]
    return 1 + suffixes % _SUFFIX_BUCKETS


def _words(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    words = split_words(pc.ascii_lower(chunk["text"]))
    return words.values, words.offsets.to_numpy()


def _concat_with_eos(
    values: np.ndarray, offsets: np.ndarray, eos_id: int
) -> np.ndarray:
    """Insert ``eos_id`` at every text boundary. One text's EOS is the next one's start context."""
    return np.insert(values, offsets, eos_id)


_PARTIAL_ENCODING_SCHEMA = "draft binary, unlisted array<string>, n_unlisted bigint"


def _build_partial_encoding(
    words: pa.Array, offsets: np.ndarray, in_lexicon: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack each text's items or classes, bit-inverting out-of-lexicon words' suffix fallbacks."""
    miss_indices = np.flatnonzero(~in_lexicon)
    encoded = values.copy()
    encoded[miss_indices] = ~encoded[miss_indices]
    miss_offsets = np.searchsorted(miss_indices, offsets)
    return {
        "draft": pack_segments(encoded, offsets),
        "unlisted": pa.ListArray.from_arrays(miss_offsets, words.take(miss_indices)),
        "n_unlisted": np.diff(miss_offsets),
    }


def _hint_hash_join_if_small(words: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each partition's hash table fits, to avoid sorting all tokens."""
    size = words.agg(F.sum(F.octet_length("word") + _HASH_ENTRY_BYTES)).first()[0] or 0
    return (
        words.hint("shuffle_hash")
        if size <= _HASH_TABLE_BYTES * get_shuffle_partitions(words)
        else words
    )


def _choose_bucket_count(n_tokens: int) -> int:
    """Return the bucket count. It is odd because partitions start row ids at multiples of 2**33."""
    return n_tokens // _BUNDLE_TOKENS | 1


def _pack_patches(
    patch_type: np.dtype, bundles: int, batches: Batches
) -> Iterator[Columns]:
    def pack_by_bucket(matches: pa.RecordBatch) -> Columns:
        bucket_ids = matches["row"].to_numpy() % bundles
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bundles)), kind="stable"
        )
        patches = np.empty(len(matches), patch_type)
        for name in patch_type.names:
            patches[name] = matches[name].to_numpy()[order]
        starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packed = pack_segments(patches, np.append(starts, len(order)))
        return {"bundle": bucket_ids[order[starts]], "patches": packed}

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _BUNDLE_TOKENS:
            yield pack_by_bucket(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pack_by_bucket(pa.concat_batches(buffer))


def _look_up_out_of_lexicon_words(
    encodings: DataFrame, words: DataFrame, patch_type: np.dtype, bundles: int
) -> DataFrame:
    """Join out-of-lexicon words to ``words`` and pack the matches, in several rows per bucket."""
    misses = encodings.select("row", F.posexplode("unlisted").alias("place", "word"))
    matches = lookup_join(misses, _hint_hash_join_if_small(words), "word").select(
        *patch_type.names
    )
    pack_fn = partial(_pack_patches, patch_type, bundles)
    return map_batches(matches, pack_fn, "bundle bigint, patches binary")


def _partition_by_bucket(
    encodings: DataFrame, patches: DataFrame, bundles: int
) -> DataFrame:
    """Repartition by bucket, sorting its patches first and then its partial encodings by row id."""
    return (
        encodings.drop("unlisted")
        .withColumn("bundle", F.col("row") % bundles)
        .unionByName(patches, allowMissingColumns=True)
        .repartition("bundle")
        .sortWithinPartitions("bundle", F.asc_nulls_first("row"))
    )


def _iter_batches_with_patches(
    batches: Batches, patch_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of partial encodings from ``_partition_by_bucket`` with its patches.

    Each patch's ``row`` is converted to an index into the batch.
    """
    for _, bucket_batches in iter_groups(batches, "bundle"):
        patches = np.empty(0, patch_type)
        for batch in bucket_batches:
            if n_patch_rows := batch["row"].null_count:
                patches = np.append(
                    patches,
                    unpack_segments(batch["patches"][:n_patch_rows], patch_type)[0],
                )
            if len(encodings := batch[n_patch_rows:]):
                row_ids = encodings["row"].to_numpy()
                batch_patches = patches.compress(
                    (patches["row"] >= row_ids[0]) & (patches["row"] <= row_ids[-1])
                )
                batch_patches["row"] = np.searchsorted(row_ids, batch_patches["row"])
                yield encodings, batch_patches


def _apply_patches(
    encodings: pa.RecordBatch, patches: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Patch a batch of partial encodings and return the final values and each text's offsets."""
    encoded, offsets = unpack_segments(encodings["draft"], dtype)
    miss_indices = np.flatnonzero(encoded < 0)
    values = np.maximum(encoded, ~encoded)
    positions = miss_indices[
        np.searchsorted(miss_indices, offsets)[patches["row"]] + patches["place"]
    ]
    values[positions] = np.where(
        patches["value"] < 0, values[positions], patches["value"]
    )
    return values, offsets


def _count_words(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, _HASH_CHUNK_BYTES):
        word_counts = _words(chunk)[0].value_counts()
        yield {"word": word_counts.field("values"), "n": word_counts.field("counts")}
        yield {"word": [_EOS_TOKEN], "n": [len(chunk)]}


def _encode_items_with_lexicon(lexicon: Lexicon, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, _HASH_CHUNK_BYTES):
        words, offsets = _words(chunk)
        items, counts = lexicon.look_up(words)
        yield _build_partial_encoding(
            words, offsets, counts > 0, items.astype(np.int32)
        )


def _count_successors(items: int, batches: Batches) -> Iterator[Columns]:
    sequences = (
        _concat_with_eos(*_apply_patches(encodings, patches, np.int32), _EOS_ITEM)
        for encodings, patches in _iter_batches_with_patches(batches, _PATCH_DTYPE)
    )
    return exchange.build_successor_rows(sequences, items)


def _count_suffixes(batches: Batches) -> np.ndarray:
    counts = np.zeros(_FIRST_WORD_ITEM)
    for batch in batches:
        counts += np.bincount(
            _get_suffix_items(batch["word"]), minlength=_FIRST_WORD_ITEM
        )
    return counts


def _fits_lexicon() -> Column:
    return F.octet_length("word").between(1, _MAX_LEXICON_WORD_BYTES)


def _build_lexicon(
    vocabulary: DataFrame, min_count: float, frequent_count: int
) -> Lexicon:
    common = vocabulary.filter(_fits_lexicon() & (F.col("n") >= min_count))
    common = common.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    counts = common["n"].to_numpy()
    return Lexicon(
        common["word"].combine_chunks(), counts, int((counts >= frequent_count).sum())
    )


def _assign_item_ids(
    frequent_words: DataFrame, space: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign ``item`` ids, lexicon words first in lexicon order. Also return the item count."""
    ordered = frequent_words.orderBy(_fits_lexicon().desc(), F.desc("n"), "word")
    id_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = space.table(ordered.withColumns(id_columns))
    partition_stats = (
        ordered.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    id_offsets, n_items = [], _FIRST_WORD_ITEM
    for partition_id, min_serial, count in sorted(partition_stats):
        id_offsets.append((partition_id, n_items - min_serial))
        n_items += count
    id_offsets = create_local_df(
        frequent_words.sparkSession, id_offsets, "part int, shift bigint"
    )
    item_id = (F.col("serial") + F.col("shift")).cast("int").alias("item")
    return (
        ordered.join(F.broadcast(id_offsets), "part").select("word", "n", item_id),
        n_items,
    )


def _build_successor_counts(
    texts: DataFrame,
    lexicon: Lexicon,
    word_items: DataFrame,
    items: int,
    n_tokens: int,
    space: ScratchSpace,
) -> DataFrame:
    """Count item bigrams and materialize the result in ``space``."""
    with workspace(texts.sparkSession, "drafts") as temp_space:
        encodings = map_batches(
            texts,
            partial(_encode_items_with_lexicon, lexicon),
            _PARTIAL_ENCODING_SCHEMA,
        )
        encodings = temp_space.table(
            encodings.withColumn("row", F.monotonically_increasing_id())
        )
        lookup = word_items.filter(F.col("item") >= lexicon.items).withColumnRenamed(
            "item", "value"
        )
        n_buckets = _choose_bucket_count(n_tokens)
        with narrow_rows(texts.sparkSession):
            patches = temp_space.table(
                _look_up_out_of_lexicon_words(
                    encodings, lookup, _PATCH_DTYPE, n_buckets
                )
            )
        bucketed = _partition_by_bucket(encodings, patches, n_buckets)
        partial_counts = map_batches(
            bucketed, partial(_count_successors, items), exchange.PARTIAL_COUNTS_SCHEMA
        )
        return space.table(exchange.merge_contexts(partial_counts, items))


def train_class_model(
    documents: DataFrame,
    classes: int = 64,
    sweeps: int = 4,
    frequent_count: int = 10,
    smoothing: float = 0.1,
    lexicon_share: float = 1e-6,
) -> ClassModel:
    """Train a model on the full ``text`` of every row.

    A word is frequent if it occurs at least ``frequent_count`` times, regardless of its length or
    the input size. ``smoothing`` is added to every word's count and to one unseen word per suffix
    bucket; transitions are smoothed towards the class frequencies. ``lexicon_share`` does not
    affect results: tasks hold the counts and classes of words with at least that share of the
    tokens, and join the rest. At most 1 / share words qualify, which bounds the driver's collect.

    A null or empty text is a single EOS token, and duplicate rows count each time. With empty
    input, every suffix bucket and the EOS token are equally likely. Other columns are ignored.
    """
    texts = documents.select("text")
    counts = map_batches(texts, _count_words, "word string, n bigint")
    with workspace(documents.sparkSession, "contexts") as space:
        vocabulary = materialize(
            counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
        )
        eos_count = F.sum(F.when(F.col("word") == _EOS_TOKEN, F.col("n")))
        n_docs, n_tokens, n_types = (
            vocabulary.agg(eos_count, F.sum("n"), F.count("n")).fillna(0).first()
        )
        lexicon = _build_lexicon(vocabulary, n_tokens * lexicon_share, frequent_count)
        is_frequent = (F.col("word") != _EOS_TOKEN) & (F.col("n") >= frequent_count)
        word_items, n_items = _assign_item_ids(vocabulary.filter(is_frequent), space)
        successors = _build_successor_counts(
            texts, lexicon, word_items, n_items, n_tokens, space
        )
        assignments, bigrams = exchange.exchange_clustering(
            successors, n_items, classes, sweeps
        )
        frequent_words = materialize(
            word_items.join(assignments, "item").drop("item"), "word-classes"
        )

    lexicon_assignments = (
        assignments.filter(F.col("item") < lexicon.items).toArrow().sort_by("item")
    )
    item_classes = lexicon_assignments["class"].to_numpy()
    other_words = vocabulary.filter(~is_frequent)
    vocabulary = frequent_words.unionByName(other_words, allowMissingColumns=True)
    rare_words = other_words.filter(F.col("word") != _EOS_TOKEN).select("word")
    suffix_sizes = 1 + exchange.sum_partition_vectors(
        rare_words, _count_suffixes, _FIRST_WORD_ITEM
    )
    class_sizes = np.bincount(item_classes[:_FIRST_WORD_ITEM], suffix_sizes, classes)
    for word_class, count in frequent_words.groupBy("class").count().collect():
        class_sizes[word_class] += count
    masses = bigrams.sum(axis=0) + smoothing * class_sizes
    smoothed = bigrams + classes * masses / masses.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ClassModel(
        vocabulary,
        lexicon,
        item_classes,
        transitions,
        masses,
        smoothing,
        n_docs,
        n_tokens,
        n_types,
    )


_PARTIAL_SCORES_SCHEMA = f"doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, {_PARTIAL_ENCODING_SCHEMA}"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double"


def _score_with_lexicon(
    lexicon: Lexicon,
    classes: np.ndarray,
    smoothing: float,
    end_count: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Compute each text's partial log counts and classes, deferring out-of-lexicon words."""
    for chunk in iter_text_chunks(batches, _HASH_CHUNK_BYTES):
        words, offsets = _words(chunk)
        items, counts = lexicon.look_up(words)
        in_lexicon, n_words = counts > 0, np.diff(offsets)
        hit_indices = np.flatnonzero(in_lexicon)
        hit_offsets = np.searchsorted(hit_indices, offsets)
        n_hits = np.diff(hit_offsets)
        hit_rows = offsets_to_segment_ids(hit_offsets)
        log_counts = np.bincount(
            hit_rows, np.log10(counts[hit_indices] + smoothing), len(chunk)
        )
        yield {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_words + 1,
            "n_known": n_hits + (end_count > 0),
            "log_counts": log_counts + np.log10(end_count + smoothing),
            **_build_partial_encoding(words, offsets, in_lexicon, classes[items]),
        }


def _score_with_patches(
    steps: np.ndarray, end_class: np.integer, smoothing: float, batches: Batches
) -> Iterator[Columns]:
    """Add the log counts of out-of-lexicon words and score each text's class transitions."""
    for encodings, patches in _iter_batches_with_patches(batches, _COUNTED_PATCH_DTYPE):
        classes, offsets = _apply_patches(encodings, patches, end_class.dtype)
        sequence = _concat_with_eos(classes, offsets, end_class)
        starts = lengths_to_offsets(np.diff(offsets) + 1)[:-1]
        n_patched = np.bincount(patches["row"], minlength=len(encodings))
        unseen_baseline = encodings["n_unlisted"].to_numpy() * np.log10(smoothing)
        correction = np.bincount(
            patches["row"], np.log10(patches["n"] / smoothing + 1), len(encodings)
        )
        yield {
            "doc_id": encodings["doc_id"],
            "n_tokens": encodings["n_tokens"],
            "n_known": encodings["n_known"].to_numpy() + n_patched,
            "log_counts": encodings["log_counts"].to_numpy()
            + unseen_baseline
            + correction,
            "log_classes": np.add.reduceat(steps[sequence[:-1], sequence[1:]], starts),
        }


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full ``text`` of each document, returning one row per input row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies alone), ``score`` (the same
    under the model) and ``perplexity``. A null or empty text is one EOS token. Rows are scored
    independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    smoothing = model.smoothing
    # Empty classes have zero mass and never occur in a class sequence.
    non_empty = model.class_masses > 0
    transition_scores = np.zeros_like(model.transitions)
    transition_scores[:, non_empty] = np.log10(
        model.transitions[:, non_empty] / model.class_masses[non_empty]
    )
    classes = model.classes.astype(np.min_scalar_type(-len(transition_scores)))
    score_fn = partial(
        _score_with_lexicon, model.lexicon, classes, smoothing, model.documents
    )
    scored = map_batches(
        documents.select("doc_id", "text"), score_fn, _PARTIAL_SCORES_SCHEMA
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "drafts"
    )
    words = model.vocabulary.withColumn("value", F.coalesce("class", F.lit(-1)))
    n_buckets = _choose_bucket_count(scored.agg(F.sum("n_tokens")).first()[0] or 0)
    with narrow_rows(documents.sparkSession):
        patches = materialize(
            _look_up_out_of_lexicon_words(
                scored, words, _COUNTED_PATCH_DTYPE, n_buckets
            ),
            "patches",
        )
    bucketed = _partition_by_bucket(scored, patches, n_buckets)
    final_score_fn = partial(
        _score_with_patches, transition_scores, classes[_EOS_ITEM], smoothing
    )
    log_total = float(np.log10(model.tokens + smoothing * (model.types + 1)))
    log_probability = F.col("log_counts") + F.col("log_classes")
    return map_batches(bucketed, final_score_fn, _SCORES_SCHEMA).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / F.col("n_tokens")).alias("perplexity"),
    )
