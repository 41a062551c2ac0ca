"""Exact medians and rank statistics of groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numeric import search_sorted, safe_divide, integer_divide
from cohortwise.operators.skew import get_shuffle_partitions

# Band width in dollars for the median search: at most 10,000 distinct amounts in one task.
MEDIAN_BAND = 100
BANDS_PER_PARTITION = 4
MAX_BANDS = 8192

# Use decimals because the pair count for a few billion subjects would overflow a bigint.
_COUNT_TYPE = "decimal(18,0)"


def _sum_preceding(
    weight_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Return the running sum of ``weight_col`` within the partition, excluding the current row."""
    return F.sum(weight_col).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col(weight_col)


def median_amount(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per group from a frequency table of ``amount`` and ``count``.

    Per-band counts locate the band containing each middle rank; only that band is sorted.
    """
    banded = frequencies.filter(F.col("amount").isNotNull()).select(
        F.struct(*keys).alias("group"),
        F.floor(F.col("amount") / MEDIAN_BAND).cast("long").alias("band"),
        "amount",
        "count",
    )
    total = F.sum("count").over(Window.partitionBy("group"))
    contains_rank = F.col("rank").between(1, F.col("count"))
    median_bands = (
        banded.groupBy("group", "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"total": total, "before": _sum_preceding("count", ["group"], "band")}
        )
        .withColumn("middle", F.explode(F.lit([1, 2])))
        .withColumn(
            "rank",
            integer_divide(F.col("total") + F.col("middle"), 2) - F.col("before"),
        )
        .filter(contains_rank)
        .select("group", "band", "middle", "rank")
    )
    return (
        banded.join(median_bands, ["group", "band"])
        .withColumn(
            "rank",
            F.col("rank") - _sum_preceding("count", ["group", "middle"], "amount"),
        )
        .filter(contains_rank)
        .groupBy("group")
        .agg(F.avg("amount").cast("double").alias("median"))
        .select("group.*", "median")
    )


def with_score_bands(scores: DataFrame) -> DataFrame:
    """Add ``band``, an ascending quantile bucket of ``score``, to distribute rows evenly."""
    num_bands = min(MAX_BANDS, BANDS_PER_PARTITION * get_shuffle_partitions(scores))
    probabilities = [i / num_bands for i in range(1, num_bands)]
    boundaries = sorted(
        set(scores.approxQuantile("score", probabilities, 0.5 / num_bands))
    )
    return scores.withColumn("band", search_sorted(F.col("score"), boundaries))


def compute_concordance(
    scores: DataFrame, keys: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of case-control ``pairs`` and the ``concordance`` index per group.

    Each input row has a ``score``, its ``band`` and the counts of ``cases`` and ``controls`` with
    that score. Pairs share a stratum and are concordant if the case scores higher; ties count as
    half. Running sums within bands and band totals across them avoid materializing the pairs.
    """
    group_cols = [*keys, *strata]
    cases = F.col("cases").cast(_COUNT_TYPE)
    controls = F.col("controls")
    totals = [F.sum("cases").alias("cases"), F.sum("controls").alias("controls")]
    within_band_weight = cases * (2 * F.col("lower") + controls).cast(_COUNT_TYPE)
    per_band = (
        scores.groupBy(*group_cols, "band", "score")
        .agg(*totals)
        .withColumn("lower", _sum_preceding("controls", [*group_cols, "band"], "score"))
        .groupBy(*group_cols, "band")
        .agg(*totals, F.sum(within_band_weight).alias("half_wins"))
    )
    cross_band_weight = cases * (2 * F.col("lower")).cast(_COUNT_TYPE)
    pairs = F.sum(cases * controls.cast(_COUNT_TYPE))
    return (
        per_band.withColumn("lower", _sum_preceding("controls", group_cols, "band"))
        .groupBy(*group_cols)
        .agg(*totals, F.sum(F.col("half_wins") + cross_band_weight).alias("half_wins"))
        .groupBy(*keys)
        .agg(
            pairs.alias("pairs"),
            (safe_divide(F.sum("half_wins"), pairs) / 2).alias("concordance"),
        )
    )
