"""Tests that estimates match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.operators import estimates
from cohortwise.plans import reports
from cohortwise.plans.layers import Layers
from tests.support import collect_rows, fetch_sql_rows


def test_active_customer_rollup(spark, shop_dir):
    exact = fetch_sql_rows(shop_dir, "exact_active_customers")
    actual = collect_rows(reports.approx_active_customer_rollup(spark, shop_dir))
    actual = {row[:3]: row[3:] for row in actual}
    assert len(actual) == len(exact)
    for *key, order_count, buyer_count in map(dict.values, exact):
        assert actual[tuple(key)] == (order_count, pytest.approx(buyer_count, rel=0.03))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    customer_months_df = spark.range(600_000).select(
        (F.col("id") % 250_000).cast("string").alias("customer_id"),
        F.make_date(F.lit(2024), (F.col("id") % 3 + 1).cast("int"), F.lit(1)).alias(
            "order_month"
        ),
        F.lit(1).alias("total_orders"),
    )
    sketches_df = estimates.monthly_buyer_sketches(customer_months_df, keys=())
    assert sketches_df.agg(F.max(F.length("buyers"))).first()[0] < 17_000
    overall = (
        estimates.active_customer_rollup(sketches_df, keys=())
        .where("grain = 'all'")
        .first()
    )
    assert overall.active_customers == pytest.approx(250_000, rel=0.03)


def test_quantiles(spark, shop_dir):
    exact = fetch_sql_rows(shop_dir, "ltv_metric_values")
    samples = {
        (row["channel"], row["metric"]): np.array(row["sample"]) for row in exact
    }
    actual = collect_rows(reports.approx_ltv_quantiles(spark, shop_dir))
    assert len(actual) == 6 * len(samples)
    for channel, metric, percentile, count, value in actual:
        sample = samples[channel, metric]
        assert count == len(sample) and value in sample
        assert (
            (sample < value).mean() - 0.001
            <= percentile / 100
            <= (sample <= value).mean() + 0.001
        )


def assert_heavy_accounts(actual, counts):
    total = counts.total()
    heavy_hitters = {
        customer_id for customer_id, count in counts.items() if count >= total / 1000
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for customer_id, estimate, row_count in actual:
        assert row_count == total and counts[customer_id] >= total / 2000
        assert abs(estimate - counts[customer_id]) <= total / 2000


def test_heavy_accounts(spark, shop_dir):
    staged_orders = fetch_sql_rows(shop_dir, "stage_orders")
    counts = Counter(
        row["customer_id"] for row in staged_orders if row["customer_id"] is not None
    )
    assert_heavy_accounts(
        collect_rows(reports.approx_heavy_accounts(spark, shop_dir)), counts
    )


def test_heavy_accounts_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    customer_id_expr = F.expr(
        """CASE WHEN id % 1000 = 1 THEN 'on the line' WHEN id % 2100 = 2 THEN 'below'
        WHEN id % 3 = 0 THEN 'marketplace' ELSE string(id) END"""
    )
    orders_df = spark.range(400_000, numPartitions=5).select(
        customer_id_expr.alias("customer_id")
    )
    counts = Counter(customer_id for (customer_id,) in collect_rows(orders_df))
    assert_heavy_accounts(collect_rows(estimates.find_heavy_hitters(orders_df)), counts)
    assert estimates.find_heavy_hitters(
        orders_df.where("customer_id = 'nobody'")
    ).isEmpty()


def test_bootstrap_intervals_match_customer_resampling(spark, medium_dir):
    subjects = pd.DataFrame(fetch_sql_rows(medium_dir, "customer_survival_input"))
    margins = dict(
        list(
            subjects.lifetime_margin_total.astype(float).groupby(subjects[CHANNEL_COL])
        )
    )
    actual = sorted(collect_rows(reports.bootstrap_ltv_intervals(spark, medium_dir)))
    assert [row[0] for row in actual] == sorted(margins)

    rng = np.random.default_rng(0)
    for channel, customer_count, mean, lower, upper in actual:
        sample = margins[channel].fillna(0).to_numpy()
        assert (customer_count, mean) == (len(sample), pytest.approx(sample.mean()))
        if customer_count < 100:
            assert lower is None and upper is None
            continue
        means = rng.choice(sample, (5000, customer_count)).mean(axis=1)
        limits = np.quantile(means, [0.005, 0.06, 0.94, 0.995])
        assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]

    repartitioned_df = Layers.from_parquet(
        spark, medium_dir
    ).survival_input.repartition(7)
    assert (
        sorted(collect_rows(estimates.bootstrap_ltv_intervals(repartitioned_df)))
        == actual
    )
