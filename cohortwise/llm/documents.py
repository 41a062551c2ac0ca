"""Document keys and fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key(documents: DataFrame) -> Column:
    """Build the composite ``document`` key from the id and a hash of the text.

    Unlike the id alone, the key is never null and distinguishes different texts that share an id.
    Duplicate rows have the same key.
    """
    key = F.struct(documents["doc_id"], F.xxhash64(documents["text"]))
    # Match the stored key type exactly so joins need no cast and can reuse existing partitioning.
    return key.cast(DOCUMENT_KEY_TYPE).alias("document")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to every fold, so those rows are always held out and never used for training.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )
