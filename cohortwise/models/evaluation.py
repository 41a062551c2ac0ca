"""Holdout evaluation metrics that compare model predictions with a simple baseline.

Both metrics take scored rows with a ``baseline`` column and ignore rows with a null label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.order_statistics import compute_concordance, with_score_bands


def evaluate_mse(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the mean squared error of the model and the baseline; lower is better."""
    return scored.agg(
        F.lit("mean_squared_error").alias("metric"),
        F.count(label_col).alias("customers"),
        F.avg((F.col(prediction_col) - F.col(label_col)) ** 2).alias("model"),
        F.avg((F.col("baseline") - F.col(label_col)) ** 2).alias("baseline"),
    )


def evaluate_roc_auc(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the exact ROC AUC of the model and the baseline, counting ties as 0.5; higher is better."""
    labelled = scored.filter(F.col(label_col).isNotNull())
    score_cols = ["model", "baseline"]
    scores = labelled.select(
        F.col(label_col).alias("cases"),
        (1 - F.col(label_col)).alias("controls"),
        F.col(prediction_col).alias("model"),
        "baseline",
    ).unpivot(["cases", "controls"], score_cols, "ranker", "score")
    auc_exprs = [
        F.max(F.when(F.col("ranker") == name, F.col("concordance"))).alias(name)
        for name in score_cols
    ]
    return compute_concordance(with_score_bands(scores), ["ranker"]).agg(
        F.lit("area_under_roc").alias("metric"),
        F.lit(labelled.count()).cast("long").alias("customers"),
        *auc_exprs,
    )
