"""Detect benchmark contamination in training documents using a positional inverted index.

Benchmark items are split into n-grams of ``width`` words; a shorter item is one n-gram. Words are
runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so matching ignores
punctuation and layout. A null text has no words, and an item without words matches nothing. Rows
that share an ``item_id`` count as one item. An item with a null id still flags documents as
contaminated but is omitted from ``item_ids``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import positional_index
from cohortwise.llm.documents import document_key
from cohortwise.operators.skew import broadcast_if_small, join_dimension
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace

WINDOW_WORDS = 10


def _extract_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct n-grams of each ``item_id`` as arrays of ``terms``."""
    all_terms = F.transform(
        positional_index.extract_words("text"), positional_index.term_of
    )
    items = benchmark.select("item_id", all_terms.alias("terms")).filter(
        F.size("terms") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - width + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("terms", start, width))
    return items.select("item_id", F.explode(ngrams).alias("terms")).distinct()


def find_benchmark_matches(
    postings: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Search a stored index for all benchmark n-grams.

    Returns ``document``, ``item_id``, the 0-based ``first`` and ``last`` matched word positions,
    and ``is_exact``. With ``slop``, lightly edited quotations also match; see ``find_phrases``.
    N-grams shared by several items are deduplicated before the search.
    """
    with workspace(postings.sparkSession, "windows") as space:
        ngrams = space.table(_extract_ngrams(benchmark, width))
        phrases = ngrams.select("terms").distinct()
        phrases = space.table(
            phrases.withColumn("phrase", F.monotonically_increasing_id())
        )
        phrase_items = ngrams.join(phrases, "terms").select("phrase", "item_id")
        matches = positional_index.find_phrases(postings, phrases, slop)
        item_matches = join_dimension(matches, space.table(phrase_items), ["phrase"])
        result = item_matches.select("document", "item_id", "first", "last", "is_exact")
        return materialize(result, "benchmark-matches")


def _build_index(documents: DataFrame, space: ScratchSpace) -> DataFrame:
    path = space.new_path()
    positional_index.write_index(documents, path)
    return positional_index.read_index(documents.sparkSession, path)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run ``find_benchmark_matches`` against a temporary index of ``documents``."""
    with workspace(documents.sparkSession, "postings") as space:
        return find_benchmark_matches(
            _build_index(documents, space), benchmark, width, slop
        )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per input row.

    ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the matching items in
    sorted order. Each row is evaluated on its own text, even if its id is null or duplicated.
    Other columns are ignored. With an empty benchmark nothing is contaminated.
    """
    with workspace(documents.sparkSession, "postings") as space:
        postings = _build_index(documents, space)
        matches = find_benchmark_matches(postings, benchmark, width, slop)
        lengths = materialize(positional_index.document_lengths(postings), "lengths")
    items = matches.groupBy("document").agg(F.collect_set("item_id").alias("item_ids"))
    hit_counts = (
        matches.select(
            "document", F.explode(F.sequence("first", "last")).alias("position")
        )
        .groupBy("document")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    document_stats = lengths.join(hit_counts, "document", "left").join(
        items, "document", "left"
    )
    return (
        documents.select(document_key(documents))
        .join(document_stats, "document", "left")
        .fillna(0, ["n_words", "n_hit"])
        .select(
            "document.doc_id",
            "n_words",
            "n_hit",
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, preserving all columns."""
    matches = find_leaks(documents, benchmark, width, slop)
    leaks = broadcast_if_small(
        materialize(matches.select("document").distinct(), "leaks")
    )
    return documents.join(leaks, document_key(documents) == leaks["document"], "anti")
