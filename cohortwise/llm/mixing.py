"""Mix sources to target weights using capped water-filling.

Each source gets a share of the word budget proportional to its weight, capped at ``max_epochs``
repetitions. Any excess is redistributed to the other sources by weight. Each document is included
once per full epoch of its source, and seeded sampling fills the remaining fractional epoch.

Words are split on ASCII whitespace, and null text has zero words. A null source is treated as a
regular source. Duplicate rows are counted separately but sampled together; ids may be null. Empty
input produces an empty mixture.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.numbering import add_global_row_number
from cohortwise.operators.skew import join_dimension
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace
from cohortwise.sources.tables import create_local_df

Weights = Mapping[str | None, float] | Sequence[float]

# Documents are sampled in log-spaced buckets, each about 0.1% the size of all earlier ones
# combined. This keeps the error near 0.1% of the target for both small and large sample fractions.
_BUCKET_GRANULARITY = 1024
_RANDOM_BITS = 53
_SAMPLING_STATE_TYPE = """struct<
    room: double, stop: bigint, later: array<bigint>, spare: struct<size: bigint, lot: bigint>
>"""


def _word_count() -> Column:
    num_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long").alias("size")


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("origin")


def _sampling_bucket(seed: int) -> Column:
    """Hash a document to a bucket that sets its seeded sampling order within its source."""
    hash_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    return F.floor(F.log1p(hash_value) * _BUCKET_GRANULARITY).alias("lot")


def _assign_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sources.join(
            weights_df.select(_source_key(), "weight"), "origin", "left"
        )
        return weighted.fillna(0.0, ["weight"])
    ranked = add_global_row_number(sources, [F.col("origin")], "rank", scratch)
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count for each source, based on its ``source_size`` and ``weight``.

    Targets sum to ``budget`` times the total size, unless every weighted source reaches its cap.
    Each iteration caps the sources that would exceed their limit at the current level and raises
    the level for the rest. Only three aggregates are collected to the driver per iteration.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * level
        remaining_expr = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_expr, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _select_buckets(buckets: Column, word_budget: Column) -> Column:
    """Scan the buckets in order and greedily select each one that still fits ``word_budget``.

    Returns ``stop``, the first bucket that did not fit, and ``later``, the buckets selected from
    there on. ``later`` also includes the smallest skipped bucket if overshooting with it gets
    closer to the budget.
    """

    def merge(acc: Column, bucket: Column) -> Column:
        fits = (bucket.size <= acc.room) & (acc.room > 0)
        skipped = F.when(
            ~fits, F.struct(bucket.size.alias("size"), bucket.lot.alias("lot"))
        )
        extra_buckets = F.when(
            fits & acc.stop.isNotNull(), F.array_append(acc.later, bucket.lot)
        )
        return F.struct(
            (acc.room - F.when(fits, bucket.size).otherwise(0)).alias("room"),
            F.coalesce(acc.stop, skipped.lot).alias("stop"),
            F.coalesce(extra_buckets, acc.later).alias("later"),
            F.least(acc.spare, skipped).alias("spare"),
        )

    def finish(acc: Column) -> Column:
        overshoot_bucket = F.when(acc.spare.size < 2 * acc.room, acc.spare.lot)
        extra_buckets = F.array_compact(F.array_append(acc.later, overshoot_bucket))
        return F.struct(acc.stop.alias("stop"), extra_buckets.alias("later"))

    initial_state = F.struct(word_budget, F.lit(None), F.array(), F.lit(None)).cast(
        _SAMPLING_STATE_TYPE
    )
    return F.aggregate(buckets, initial_state, merge, finish)


def _copy_count() -> Column:
    """Compute a document's copy count from its bucket (``lot``) and its source's sampling plan."""
    bucket, cutoff = F.col("lot"), F.col("draw.stop")
    is_sampled = (
        cutoff.isNull() | (bucket < cutoff) | F.array_contains("draw.later", bucket)
    )
    return F.col("epochs") + is_sampled.cast("int")


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Build a sampling plan with one row per ``origin``.

    Each row has ``source_size``, ``target``, the number of full ``epochs``, and ``draw``, the
    buckets sampled for the fractional epoch.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give weights, and no negative weight, budget or number of epochs"
        )
    with workspace(doc_sizes.sparkSession, "mixture") as scratch:
        # A source has at most 1024 * ln(2 ** 53) buckets (about 38,000), regardless of its size.
        sources = scratch.table(
            doc_sizes.groupBy("origin", "lot")
            .agg(F.sum("size").alias("size"))
            .groupBy("origin")
            .agg(
                F.sum("size").alias("source_size"),
                F.sort_array(F.collect_list(F.struct("lot", "size"))).alias("lots"),
            )
        )
        targets = water_fill(
            scratch.table(_assign_weights(sources, weights, scratch)),
            budget,
            max_epochs,
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.col("target") - epochs * F.col("source_size")
        plan = targets.withColumns(
            {"epochs": epochs, "draw": _select_buckets(F.col("lots"), remainder)}
        )
        return materialize(plan.drop("lots", "weight"), "mixture-plan")


def mixture_report(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Report each input row's contribution to the mixture.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, the number of ``copies`` and ``source``. Other columns are ignored.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. ``budget`` is the mixture size as a
    multiple of the input size. The result is deterministic for the same rows and ``seed``.
    """
    doc_sizes = documents.select(
        "doc_id", "source", _source_key(), _sampling_bucket(seed), _word_count()
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    with_plan = join_dimension(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budget, max_epochs),
        ["origin"],
    )
    report = with_plan.withColumns(
        {"copies": _copy_count(), "taken": F.col("size") * _copy_count()}
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count in ``mixture_report``, preserving all columns."""
    plan = _build_sampling_plan(
        documents.select(_source_key(), _sampling_bucket(seed), _word_count()),
        weights,
        budget,
        max_epochs,
    )
    keyed_docs = documents.select(
        _source_key(), _sampling_bucket(seed), F.struct("*").alias("row")
    )
    repeats = F.explode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
    return (
        join_dimension(keyed_docs, plan, ["origin"])
        .select("row", repeats)
        .select("row.*")
    )
