"""Pipeline stages that turn raw documents into training tokens using the production settings.

Each stage takes a session, the previous stage's output, and the directory of the other tables.
All but the last return input rows with the schema unchanged. See the operators' docstrings for how
null, empty and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (
    decontamination,
    mixing,
    quality,
    settings,
    simhash,
    token_store,
)
from cohortwise.llm.documents import in_fold
from cohortwise.llm.tables import read_corpus_table
from cohortwise.sources.scratch import create_scratch_dir


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*settings.QUALITY_FOLD)
    )
    return quality.train_quality_model(docs, labels)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including empty ones."""
    return quality.drop_low_quality(docs, quality_model(spark, docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to the target source weights. Upsampled copies keep their id."""
    return mixing.mix_documents(docs, **settings.MIXTURE)


def encode_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read it back and return per-document metadata.

    Returns ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers) and ``copy``. Without ``store_dir``, the store only lasts until the application ends.
    """
    store_dir = store_dir or create_scratch_dir(spark, "tokens")
    token_store.write_token_store(
        docs, store_dir, settings.get_tokenizer_path(tokenizer_dir)
    )
    tokens = token_store.read_token_store(spark, store_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )
