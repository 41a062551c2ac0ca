"""Generalized linear models that are robust to outliers such as wholesale accounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.numeric import round_double
from cohortwise.operators.skew import join_dimension
from cohortwise.sources.scratch import materialize

CLIPPED_SHARE = 0.01

# Pseudo-count used to shrink each channel's mean towards the global mean.
PRIOR_EXAMPLES = 30

# Round predictions so that they do not depend on floating-point summation order.
PREDICTION_DECIMALS = 6

_LINKS = {"binomial": lambda mean: F.log(mean / (1 - mean)), "poisson": F.log}
_INVERSE_LINKS = {"binomial": lambda score: 1 / (1 + F.exp(-score)), "poisson": F.exp}


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range [low, high]."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def coarse_percentile(value: Column, levels: float | Sequence[float]) -> Column:
    """Compute deterministic percentiles of a value on a unit or logarithmic scale.

    Rounding to two decimals caps the cardinality at a few thousand, regardless of row count.
    """
    return F.percentile(round_double(value, 2), levels)


@dataclass(frozen=True)
class GlmModel:
    """A fitted GLM, stored as a column expression over features and the joined ``channel_effect``."""

    prediction: Column
    channel_effects: DataFrame | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Null and unseen channels get a zero effect."""
        if self.channel_effects is None:
            return df.withColumn(output_col, self.prediction)
        joined = join_dimension(df, self.channel_effects, [CHANNEL_COL])
        return joined.select(*df.columns, self.prediction.alias(output_col))


def _scale_features(
    features: Sequence[str], feature_percentiles: Sequence
) -> list[Column]:
    """Impute, clip and scale features by their training percentiles, skipping constant ones."""
    scaled = []
    for name, percentiles in zip(features, feature_percentiles):
        low, median, high = percentiles or (0, 0, 0)
        if low < high:
            clipped = clip(F.coalesce(name, F.lit(median)), low, high)
            scaled.append((clipped - median) / (high - low))
    return scaled


def _compute_channel_effects(
    training: DataFrame, label: Column, global_mean: float, family: str
) -> DataFrame:
    """Target-encode each channel as its smoothed mean minus the global mean, on the link scale."""
    link = _LINKS[family]
    smoothed_mean = (F.sum(label) + PRIOR_EXAMPLES * global_mean) / (
        F.count("*") + PRIOR_EXAMPLES
    )
    effect = round_double(
        link(smoothed_mean) - link(F.lit(global_mean)), PREDICTION_DECIMALS
    )
    effects = (
        training.dropna(subset=[CHANNEL_COL])
        .groupBy(CHANNEL_COL)
        .agg(effect.alias("channel_effect"))
    )
    return materialize(effects, "channel-effects")


def fit_glm(
    training: DataFrame,
    label: Column,
    features: Sequence[str],
    family: str,
    clipped_share: float = CLIPPED_SHARE,
) -> GlmModel:
    """Fit a ``binomial`` or ``poisson`` GLM on the features and the target-encoded channel.

    Each feature is winsorized, clipping ``clipped_share`` of the training values in each tail.
    A constant label yields the training mean, and an empty training set yields a neutral constant.
    The training data is scanned once per iteration, so pass a materialized or cached DataFrame.
    """
    levels = [float(clipped_share), 0.5, 1.0 - clipped_share]
    row_count, label_mean, label_varies, *feature_percentiles = training.agg(
        F.count("*"),
        F.avg(label),
        F.min(label) < F.max(label),
        *[coarse_percentile(F.col(name), levels) for name in features],
    ).first()
    if not row_count:
        return GlmModel(F.lit(0.5 if family == "binomial" else 0.0))
    if not label_varies:
        return GlmModel(F.lit(round(label_mean, PREDICTION_DECIMALS)))
    effects = _compute_channel_effects(training, label, label_mean, family)
    encoded = [
        *_scale_features(features, feature_percentiles),
        F.zeroifnull("channel_effect"),
    ]

    # Spark initializes a Poisson fit from the log of the labels, substituting 0.1 for zero. That
    # only converges when the labels are on the order of 1, so scale them by their mean.
    label_scale = label_mean if family == "poisson" else 1.0
    examples = join_dimension(training, effects, [CHANNEL_COL]).select(
        (label / label_scale).alias("label"),
        array_to_vector(F.array(*encoded)).alias("features"),
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / row_count, tol=1e-4
    ).fit(examples)
    terms = [
        value * weight for value, weight in zip(encoded, model.coefficients.tolist())
    ]
    prediction = _INVERSE_LINKS[family](sum(terms, F.lit(model.intercept)))
    return GlmModel(
        round_double(prediction * label_scale, PREDICTION_DECIMALS), effects
    )
