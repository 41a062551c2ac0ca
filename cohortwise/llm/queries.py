"""Queries that run each corpus operator on its full table with the production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (
    class_model,
    decontamination,
    mixing,
    neighbours,
    quality,
    quotations,
    settings,
    simhash,
    stages,
    substring_dedup,
    url_filter,
)
from cohortwise.llm.documents import in_fold
from cohortwise.llm.tables import read_corpus_table


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*settings.LANGUAGE_MODEL_FOLD)
    model = class_model.train_class_model(documents.filter(~held_out))
    scores = class_model.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % settings.QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(embeddings), queries)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduped = substring_dedup.remove_repeated_passages(documents)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a chat transcript, in reply order and with quotes removed."""
    messages = read_corpus_table(spark, data_dir, "conversations")
    return quotations.format_chats(quotations.link_replies(messages))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a rule matching its URL or an alias."""
    rules = url_filter.create_rule_table(spark, settings.URL_RULES)
    return url_filter.classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.contamination_report(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_proximity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and proximity matches per document and benchmark item."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = decontamination.find_leaks(*tables, slop=settings.QUOTATION_SLOP)
    return matches.groupBy("document.doc_id", "item_id").agg(
        F.count_if("is_exact").alias("n_exact"),
        F.count_if(~F.col("is_exact")).alias("n_near"),
        F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the 25% held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_quality(
        documents, stages.quality_model(spark, documents, data_dir)
    )
    held_out = in_fold(*settings.QUALITY_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in a new token store and a checksum of the ids read back."""
    return stages.encode_tokens(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.mixture_report(documents, **settings.MIXTURE)
