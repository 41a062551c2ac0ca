"""Queries that predict customer behaviour.

Each result stores its holdout metrics in column metadata, which is preserved in Parquet. Read
them with ``get_quality_metrics``.
"""

import json
import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import INACTIVE_DAYS, STUDY_CUTOFF
from cohortwise.models import evaluation, predictions
from cohortwise.plans.layers import Layers

# Split dates are chosen so that the scored period's outcomes are observable by the study cutoff.
CHURN_SNAPSHOT = STUDY_CUTOFF - timedelta(days=INACTIVE_DAYS)
REORDER_TRAIN_CUTOFF = datetime(2025, 1, 1)
MARGIN_TRAIN_CUTOFF = datetime(2024, 7, 1)
MARGIN_OBSERVATION_CUTOFF = datetime(2025, 1, 1)

_log = logging.getLogger(__name__)


def _score_churn(layers: Layers) -> tuple[DataFrame, DataFrame]:
    examples = predictions.build_churn_examples(
        layers.customers, layers.orders, CHURN_SNAPSHOT
    )
    scored_df = predictions.predict_churn(examples)
    return scored_df, evaluation.evaluate_roc_auc(
        scored_df, "churned", "churn_probability"
    )


def _score_second_order(layers: Layers) -> tuple[DataFrame, DataFrame]:
    examples = predictions.build_new_buyer_examples(layers.histories)
    scored_df = predictions.predict_second_order(examples, REORDER_TRAIN_CUTOFF)
    return scored_df, evaluation.evaluate_mse(
        scored_df, "reordered", "reorder_probability"
    )


def _score_first_year_margin(layers: Layers) -> tuple[DataFrame, DataFrame]:
    examples = predictions.build_new_buyer_examples(layers.histories)
    scored_df = predictions.predict_first_year_margin(
        examples, MARGIN_TRAIN_CUTOFF, MARGIN_OBSERVATION_CUTOFF
    )
    return scored_df, evaluation.evaluate_mse(
        scored_df, "first_year_margin", "predicted_margin"
    )


def _attach_quality_metrics(
    target: str, scored_df: DataFrame, quality: DataFrame
) -> DataFrame:
    metrics = quality.first()
    _log.info("%s: %s on %d customers is %s, baseline %s", target, *metrics)
    result_df = scored_df.drop("baseline")
    return result_df.withMetadata(
        result_df.columns[-1], {"quality": json.dumps(metrics.asDict())}
    )


def get_quality_metrics(scored_df: DataFrame) -> dict:
    """Read the model and baseline holdout metrics from a prediction result's column metadata."""
    return json.loads(scored_df.schema.fields[-1].metadata["quality"])


def predict_churn_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each active customer places no order in the next 90 days."""
    return _attach_quality_metrics(
        "churn", *_score_churn(Layers.from_parquet(spark, data_dir))
    )


def second_order_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new buyer's 90-day reorder probability from their first order."""
    return _attach_quality_metrics(
        "second order", *_score_second_order(Layers.from_parquet(spark, data_dir))
    )


def predict_first_year_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new customer's first-year margin from their first 30 days."""
    return _attach_quality_metrics(
        "first-year margin",
        *_score_first_year_margin(Layers.from_parquet(spark, data_dir))
    )


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout metrics for the three customer models and their baselines."""
    layers = Layers.from_parquet(spark, data_dir).pinned()
    scorers = {
        "churn": _score_churn,
        "second_order": _score_second_order,
        "first_year_margin": _score_first_year_margin,
    }
    reports = [
        score_fn(layers)[1].select(F.lit(target).alias("target"), "*")
        for target, score_fn in scorers.items()
    ]
    return reduce(DataFrame.unionByName, reports)
