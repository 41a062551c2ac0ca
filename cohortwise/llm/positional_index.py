"""A positional inverted index with phrase search, using only DataFrame operations.

The index is partitioned by document, as in a search engine: each file is a segment with the
postings of some documents, sorted by term. Building it shuffles texts but not postings, and the
posting list of a very common term is spread over all segments. Terms are stored as 64-bit hashes.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.llm.documents import document_key
from cohortwise.llm.letters import lower_ascii
from cohortwise.operators.skew import join_dimension, lookup_join, matching
from cohortwise.sources.scratch import materialize, workspace

# Target text size per segment. Sorting its postings takes about ten times as much memory.
SEGMENT_BYTES = 16 << 20

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_POSTINGS_SCHEMA = "term bigint, doc_id bigint, text_hash bigint, position int"


def extract_words(text: str) -> Column:
    """Tokenize a text column into runs of ASCII letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Hash a word to its index term. Only A-Z are lower-cased."""
    return F.xxhash64(lower_ascii(word))


def _partition_into_segments(documents: DataFrame) -> DataFrame:
    """Repartition documents so that each task can sort its postings without spilling."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_segments = max(parallelism, math.ceil(total_bytes / SEGMENT_BYTES))
    return documents.select("doc_id", "text").repartition(num_segments)


def write_index(documents: DataFrame, path: str) -> None:
    """Write one posting per word of each ``text`` to a new Parquet directory."""
    texts = _partition_into_segments(documents)
    words = texts.select(document_key(texts), "text").select("document.*", "text")
    words = words.select(
        "*", F.posexplode(extract_words("text")).alias("position", "word")
    )
    postings = words.select(
        term_of(F.col("word")).alias("term"), "doc_id", "text_hash", "position"
    )
    postings.sortWithinPartitions("term").write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings of a stored index."""
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(path)


def _document_key() -> Column:
    return F.struct("doc_id", "text_hash").alias("document")


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return ``n_words`` for each ``document`` with at least one word."""
    max_positions = postings.groupBy("doc_id", "text_hash").agg(
        F.max("position").alias("last")
    )
    return max_positions.select(
        _document_key(), (F.col("last").cast("long") + 1).alias("n_words")
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase ``term`` with its ``offset`` and ``rarity`` rank (1 is the rarest)."""
    terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequencies = matching(postings, terms, "term").groupBy("term").count()
    frequency_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    with_counts = lookup_join(terms, frequencies, "term", "left")
    return with_counts.withColumn("rarity", F.row_number().over(frequency_window)).drop(
        "count"
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find occurrences of ``terms`` within ``slop`` words of a candidate's expected positions."""
    max_shift = F.when(F.col("rarity") == 1, 0).otherwise(slop)
    expected = (
        join_dimension(candidates, terms, ["phrase"])
        .withColumn("shift", F.explode(F.sequence(-max_shift, max_shift)))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    occurrences = postings.select(_document_key(), "position", "term")
    return expected.join(occurrences, ["document", "position", "term"], "semi")


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of the phrases, each given as a unique ``phrase`` id and its ``terms``.

    Returns ``document``, ``phrase``, the ``first`` and ``last`` position of the matching words and
    ``is_exact``. With ``slop``, proximity matches are returned too: relative to the phrase's rarest
    term, every other term may be up to ``slop`` words from its expected position.

    The rarest term's posting list generates candidate start positions, and the second rarest's
    prunes nearly all false positives. Longer lists are then read only for the remaining documents.
    """
    candidate_keys = ["document", "phrase", "start"]
    with workspace(postings.sparkSession, "phrase-search") as scratch:
        terms = scratch.table(_rank_terms_by_rarity(postings, phrases))
        rarest = terms.filter(F.col("rarity") == 1)
        second_rarest = terms.filter(F.col("rarity") == F.least("length", F.lit(2)))
        rare_postings = scratch.table(
            matching(postings, terms.filter(F.col("rarity") <= 2), "term")
        )
        initial_candidates = (
            join_dimension(rare_postings, rarest, ["term"])
            .filter(F.col("phrase").isNotNull())
            .select(
                _document_key(),
                "phrase",
                (F.col("position") - F.col("offset")).alias("start"),
            )
        )
        candidates = (
            _intersect_postings(initial_candidates, second_rarest, rare_postings, slop)
            .select(*candidate_keys)
            .distinct()
        )
        candidates = scratch.table(candidates)

        term_postings = matching(postings, terms, "term")
        candidate_postings = matching(
            term_postings, candidates.select("document.text_hash"), "text_hash"
        )
        # Break ties between equidistant positions in favour of the earlier one.
        distance = F.abs(F.col("shift") + 0.25)
        matches = (
            _intersect_postings(candidates, terms, candidate_postings, slop)
            .repartition(*candidate_keys)
            .groupBy(*candidate_keys, "length", "offset")
            .agg(F.min_by("position", distance).alias("position"))
            .groupBy(*candidate_keys, "length")
            .agg(
                F.min("position").alias("first"),
                F.max("position").alias("last"),
                F.every(F.col("position") == F.col("start") + F.col("offset")).alias(
                    "is_exact"
                ),
                F.count("*").alias("found"),
            )
            .filter(F.col("found") == F.col("length"))
        )
        return materialize(matches.drop("start", "length", "found"), "phrase-matches")
