"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

A document's score is the expected fraction of its bytes that are in good lines. The score depends
only on the text.

Training labels are document-level. All lines of a good document are labelled good. In a bad
document, the longest lines up to half its bytes are labelled bad; the rest may be clean, so the CRF
marginalises over their labels. The sample is used twice: split by document, as at inference time,
and concatenated, which provides examples of transitions between good and bad text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from cohortwise.llm.chain_crf import ChainCrf
from cohortwise.llm.line_features import (
    NUM_FEATURES,
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from cohortwise.llm.sampling import bottom_k_sample
from cohortwise.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_chunks,
    make_text_udf,
)

THRESHOLD = 0.7

_CHAIN_LINES = 32

# The prior probability that a line is good is 0.88.
_PRIOR = ChainCrf(np.append(2.0, np.zeros(3 * NUM_FEATURES)), 0.0)

# Lower bound on the scale, so that standardisation does not amplify low-variance features.
_MIN_SCALE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A CRF with the centre and scale used to standardise its features."""

    crf: ChainCrf
    centre: np.ndarray
    scale: np.ndarray

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        features = add_neighbour_features(
            (lines.features - self.centre) / self.scale, lines.bounds
        )
        return self.crf.marginals(features, lines.bounds)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-weighted mean line marginal, or 0 if it has no lines."""
        lines = extract_line_features(texts)
        text_ids = offsets_to_segment_ids(lines.bounds)
        good_bytes = np.bincount(
            text_ids, lines.lengths * self.line_marginals(lines), len(texts)
        )
        return good_bytes / np.maximum(
            np.bincount(text_ids, lines.lengths, len(texts)), 1
        )


def _extract_labelled_features(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        features, lengths, bounds = extract_line_features(chunk["text"])
        yield {
            "draw": chunk["draw"],
            "quality": chunk["quality"],
            "lengths": pa.ListArray.from_arrays(bounds, lengths),
            "features": pa.ListArray.from_arrays(
                bounds * NUM_FEATURES, features.ravel()
            ),
        }


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Sample whole documents by hash and return their line features and boolean labels."""
    texts = documents.select("doc_id", "text")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bottom_k_sample(
        valid_labels, F.xxhash64("doc_id"), max_documents, valid_labels.count()
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    labelled = labelled.select(
        F.xxhash64("doc_id", "text").alias("draw"), "quality", "text"
    )
    schema = "draw bigint, quality int, lengths array<bigint>, features array<double>"
    running_window = Window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        map_batches(labelled.distinct(), _extract_labelled_features, schema)
        .filter(F.size("lengths").between(1, max_lines))
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("lines_so_far", F.sum(F.size("lengths")).over(running_window))
        .filter(F.col("lines_so_far") <= max_lines)
        .toArrow()
    )
    lines = LineFeatures(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES),
        pc.list_flatten(sample["lengths"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(sample["lengths"]).to_numpy()),
    )
    return lines, sample["quality"].to_numpy() == 1


def _derive_line_labels(lines: LineFeatures, is_good: np.ndarray) -> np.ndarray:
    """Label lines 1 in good documents, -1 for a bad one's longest up to half its bytes, else 0."""
    text_ids = offsets_to_segment_ids(lines.bounds)
    longest_first = np.lexsort((-lines.lengths, text_ids))
    byte_offsets = lengths_to_offsets(lines.lengths[longest_first])
    midpoints = (byte_offsets[lines.bounds[:-1]] + byte_offsets[lines.bounds[1:]]) / 2
    in_longest_half = np.empty(len(text_ids), int)
    in_longest_half[longest_first] = byte_offsets[:-1] < midpoints[text_ids]
    return np.where(is_good[text_ids], 1, -in_longest_half)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the CRF to ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Training uses a deterministic sample of whole labelled documents: at most ``max_documents``,
    with at most ``max_lines`` lines in total. Null ids, other label values and labels without a
    document are ignored, duplicate rows count once, and conflicting labels resolve to bad.
    With no valid labels, the model accepts every text that has at least one line.
    """
    lines, is_good = _sample_training_data(documents, labels, max_documents, max_lines)
    if not len(is_good):
        return QualityModel(_PRIOR, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    centre = lines.features.mean(0)
    scale = np.maximum(lines.features.std(0), _MIN_SCALE)
    num_lines = lines.bounds[-1]
    chunk_bounds = np.append(np.arange(0, num_lines, _CHAIN_LINES), num_lines)
    chain_bounds = np.unique(
        np.concatenate([lines.bounds, chunk_bounds, num_lines + chunk_bounds])
    )
    features = add_neighbour_features(
        np.tile((lines.features - centre) / scale, (2, 1)), chain_bounds
    )
    crf = _PRIOR.fit(
        features, chain_bounds, np.tile(_derive_line_labels(lines, is_good), 2), penalty
    )
    return QualityModel(crf, centre, scale)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    return make_text_udf(documents.sparkSession, model.scores, "double")("text")


def label_lines(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``line``, ``n_bytes`` and ``p_good`` for each non-blank line.

    ``line`` is the zero-based index among the document's non-blank lines.
    """

    def label_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            lines = extract_line_features(chunk["text"])
            text_ids = offsets_to_segment_ids(lines.bounds)
            yield {
                "doc_id": chunk["doc_id"].take(text_ids),
                "line": np.arange(len(text_ids)) - lines.bounds[text_ids],
                "n_bytes": lines.lengths,
                "p_good": model.line_marginals(lines),
            }

    schema = "doc_id bigint, line int, n_bytes bigint, p_good double"
    return map_batches(documents.select("doc_id", "text"), label_batches, schema)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if >= ``threshold``).

    A null, empty or blank text has no good lines and scores 0. Rows are scored independently and
    without a shuffle, so null and duplicate ids pass through. Other columns are ignored.
    """
    scored = documents.select("doc_id", _score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts to be good, preserving all columns."""
    return documents.filter(_score(documents, model) >= threshold)
