"""Tests for prediction labels, holdout accuracy against baselines, and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.dates import days_interval, timestamp_literal
from cohortwise.models import predictions, regression
from cohortwise.plans import forecasts
from cohortwise.plans.layers import Layers
from tests.support import (
    assert_rows_equal,
    at,
    concurrently,
    order,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)


def index_by_customer(rows):
    return pd.DataFrame(rows).set_index("customer_id").sort_index()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def compute_mse(predicted, actual):
    return ((predicted - actual) ** 2).mean()


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    queries = [
        forecasts.prediction_quality,
        forecasts.predict_churn_90d,
        forecasts.second_order_propensity,
        forecasts.predict_first_year_margin,
    ]
    with concurrently(lambda query: query(spark, medium_dir), queries) as futures:
        return {query: future.result() for query, future in futures.items()}


@pytest.fixture(scope="module")
def reported(results):
    return {
        row[0]: row[2:] for row in collect_rows(results[forecasts.prediction_quality])
    }


@pytest.fixture(scope="module")
def buyers(medium_dir):
    return index_by_customer(fetch_sql_rows(medium_dir, "new_buyer_outcomes"))


def test_churn_model_beats_recency_baseline_and_is_calibrated(
    results, medium_dir, reported
):
    expected = index_by_customer(fetch_sql_rows(medium_dir, "churn_outcomes"))
    scored = index_by_customer(results[forecasts.predict_churn_90d].toPandas())
    assert scored.churned.to_dict() == expected.churned.to_dict()
    assert scored.churn_probability.between(0, 1).all()
    assert scored.churn_probability.mean() == pytest.approx(
        expected.churned.mean(), abs=0.05
    )

    model_auc = compute_roc_auc(scored.churn_probability, expected.churned)
    baseline_auc = compute_roc_auc(expected.idle, expected.churned)
    assert model_auc > baseline_auc
    assert reported["churn"] == pytest.approx((len(expected), model_auc, baseline_auc))


def test_second_order_model_beats_channel_reorder_rate_baseline(
    results, buyers, reported
):
    training = buyers[buyers.began < "2025-01-01"]
    holdout = buyers[buyers.began >= "2025-01-01"]
    labels = holdout.reordered.where(holdout.began <= "2025-10-02 23:59:59")
    scored = index_by_customer(results[forecasts.second_order_propensity].toPandas())
    pd.testing.assert_series_equal(scored.reordered, labels)
    assert scored.reorder_probability.between(0, 1).all()

    channel_rates = holdout[CHANNEL_COL].map(
        training.groupby(CHANNEL_COL).reordered.mean()
    )
    model_mse = compute_mse(scored.reorder_probability, labels)
    baseline_mse = compute_mse(channel_rates.fillna(training.reordered.mean()), labels)
    assert model_mse < baseline_mse
    assert reported["second_order"] == pytest.approx(
        (labels.count(), model_mse, baseline_mse)
    )


def test_margin_model_beats_constant_offset_baseline(results, buyers, reported):
    training = buyers[buyers.began < "2024-07-01"]
    holdout = buyers[buyers.began >= "2024-07-01"]
    labels = holdout.year.where(holdout.began < "2025-01-01")
    scored = index_by_customer(results[forecasts.predict_first_year_margin].toPandas())
    np.testing.assert_allclose(scored.early_margin.astype(float), holdout.early)
    np.testing.assert_allclose(scored.first_year_margin.astype(float), labels)
    assert np.isfinite(scored.predicted_margin).all()

    remaining_margin = training.year - training.early
    model_mse = compute_mse(scored.predicted_margin, labels)
    winsorized_mean = remaining_margin.clip(
        upper=remaining_margin.quantile(0.99)
    ).mean()
    baseline_mse = compute_mse(holdout.early + winsorized_mean, labels)
    assert model_mse < baseline_mse
    assert reported["first_year_margin"] == pytest.approx(
        (labels.count(), model_mse, baseline_mse), 1e-3
    )


def test_churn_predictions_ignore_orders_after_snapshot(spark, shop_dir):
    layers = Layers.from_parquet(spark, shop_dir)
    snapshot = forecasts.CHURN_SNAPSHOT

    def predict(orders):
        examples = predictions.build_churn_examples(layers.customers, orders, snapshot)
        return collect_rows(predictions.predict_churn(examples))

    full_result = predict(layers.orders)
    expected = [
        tuple(row.values())[:3] for row in fetch_sql_rows(shop_dir, "churn_outcomes")
    ]
    assert_rows_equal([row[:3] for row in full_result], expected)

    snapshot_result = predict(
        layers.orders.where(F.col("order_timestamp") <= timestamp_literal(snapshot))
    )
    assert {row[0]: row[3] for row in snapshot_result} == {
        row[0]: row[3] for row in full_result
    }


def test_new_buyer_predictions_ignore_orders_after_feature_window(spark, shop_dir):
    histories = Layers.from_parquet(spark, shop_dir).histories
    split = at("2024-09-01")
    first_order_ts = F.col("first_order_timestamp")

    def build_examples(holdout_filter):
        return predictions.build_new_buyer_examples(
            histories.where(
                (first_order_ts < timestamp_literal(split)) | holdout_filter
            )
        )

    def predict_reorders(holdout_filter):
        scored = predictions.predict_second_order(build_examples(holdout_filter), split)
        return dict(collect_rows(scored.select("customer_id", "reorder_probability")))

    def predict_margins(holdout_filter):
        scored = predictions.predict_first_year_margin(
            build_examples(holdout_filter), split, at("2025-01-01")
        )
        return dict(collect_rows(scored.select("customer_id", "predicted_margin")))

    assert predict_reorders(F.col("customer_order_sequence") == 1) == predict_reorders(
        F.lit(True)
    )
    assert predict_margins(
        F.col("order_timestamp") < first_order_ts + days_interval(30)
    ) == predict_margins(F.lit(True))


@pytest.mark.parametrize(
    "history", [[], [order("O0", "old", "2024-01-01")]], ids=["none", "one"]
)
def test_returns_predictions_with_insufficient_training_data(spark, tmp_path, history):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("old", None, None, None), ("new", None, None, None)],
        raw_orders=[*history, order("O1", "new", "2025-09-01", discount=None)],
    )
    for predict in (forecasts.predict_churn_90d, forecasts.predict_first_year_margin):
        (row,) = collect_rows(predict(spark, data_dir))
        assert row[0] == "new" and 0 <= row[-1] <= 1


def test_prediction_result_includes_quality_metrics(results, reported):
    metrics = forecasts.get_quality_metrics(results[forecasts.predict_churn_90d])
    assert tuple(metrics.values())[1:] == pytest.approx(reported["churn"])


def test_glm_fits_distinct_effects_for_sixty_channels(spark):
    df = spark.range(60 * 61).selectExpr(
        f"string(id % 60) AS {CHANNEL_COL}", "int(id div 60 <= id % 60) AS label"
    )
    model = regression.fit_glm(df, F.col("label"), [], "binomial")
    predicted = dict(
        collect_rows(model.predict(df.select(CHANNEL_COL).distinct(), "chance"))
    )
    probabilities = [predicted[str(channel)] for channel in range(60)]
    assert probabilities == sorted(set(probabilities))
    assert probabilities == pytest.approx(
        [(channel + 1) / 61 for channel in range(60)], abs=0.06
    )


def test_margin_model_can_predict_negative_remaining_margin(spark):
    examples = spark.range(400).selectExpr(
        "string(id) AS customer_id",
        f"if(id % 2 = 0, 'returning', 'refunding') AS {CHANNEL_COL}",
        "make_timestamp_ntz(if(id < 398, 2024, 2025), 1, 1, 0, 0, 0) AS first_order_timestamp",
        *[f"0d AS {name}" for name in predictions.EARLY_FEATURES],
        "50d AS early_margin",
        "if(id % 2 = 0, 90d, 20d) AS first_year_margin",
    )
    scored = predictions.predict_first_year_margin(
        examples, at("2024-07-01"), at("2026-01-01")
    )
    predicted = dict(collect_rows(scored.select(CHANNEL_COL, "predicted_margin")))
    assert predicted == pytest.approx({"returning": 90, "refunding": 20}, abs=2)
