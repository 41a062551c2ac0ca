"""Deterministic, bounded-size sampling for model training."""

import math

from pyspark.sql import Column, DataFrame


def bottom_k_sample(
    df: DataFrame, hash_col: Column, size: int, total_rows: int
) -> DataFrame:
    """Return at most ``size`` of the ``total_rows`` rows with the lowest 64-bit ``hash_col``.

    Rows are first filtered by a hash threshold. Otherwise, every partition would send its own
    lowest ``size`` rows to a single reducer.
    """
    fraction = (size + 6 * math.sqrt(size) + 20) / max(total_rows, 1)
    candidates = (
        df.filter(hash_col < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(hash_col).limit(size)
