"""Test planned and measured valuations against known values and reference calculations."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS
from cohortwise.operators import portfolio, quality, stress, valuation
from cohortwise.plans import marketing, planning, survival, value
from cohortwise.sources.tables import create_local_df
from cohortwise.sql_statements import get_statement
from tests.support import assert_matches_sql, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def plans(spark):
    return valuation.standard_plans(spark)


def test_standard_curves(plans):
    assert {
        ("organic_search", 1, 0.7278, 0.7183, 0.7374),
        ("organic_search", 18, 0.0334, 0.0, 0.0672),
        ("direct", 12, 0.059, 0.0213, 0.0966),
        ("google_ads", 0, 1.0, 1.0, 1.0),
        ("meta_ads", 6, 0.0874, 0.0418, 0.133),
        ("creator_network", 24, 0.0001, 0.0, 0.0601),
    } <= set(collect_rows(valuation.survival_curves(plans)))


def test_standard_projections(plans):
    rows = collect_rows(
        valuation.round_projection(valuation.dcf_ltv_projections(plans))
    )
    assert {
        ("direct", 2, 0.5214, 14.6, 0.9813, 14.33, 77.96, 77.5, 0.0, None, 1, 1),
        ("google_ads", 0, 1.0, 42.0, 1.0, 42.0, 42.0, 42.0, 46.0, 0.91, 0, 0),
        ("google_ads", 1, 0.6362, 15.9, 0.9906, 15.75, 57.9, 57.75, 46.0, 1.26, 1, 1),
        ("meta_ads", 0, 1.0, 38.0, 1.0, 38.0, 38.0, 38.0, 38.0, 1.0, 1, 1),
    } <= set(rows)
    assert {row[0]: row[6:8] for row in rows if row[1] == 24} == {
        "organic_search": (172.59, 166.08),
        "direct": (135.33, 131.16),
        "google_ads": (103.81, 101.44),
        "meta_ads": (77.95, 76.69),
        "creator_network": (59.30, 58.62),
    }


def test_dcf_ltv_equals_undiscounted_ltv_at_zero_rate(plans):
    projection = valuation.dcf_ltv_projections(plans, horizon=36, annual_rate=0.0)
    assert (
        projection.where("cumulative_dcf_ltv = cumulative_undiscounted_ltv").count()
        == 5 * 37
    )


def test_valuation_checks_detect_injected_violations(plans):
    def count_violations(curves, projection):
        return [
            row[2]
            for row in collect_rows(
                quality.check_valuation(curves, projection, CHANNEL_KEYS)
            )
        ]

    curves = valuation.survival_curves(plans, horizon=3)
    negative_margin_projection = valuation.dcf_ltv_projections(
        plans.withColumn("aov_margin", F.lit(-1.0))
    )
    assert count_violations(curves, negative_margin_projection) == [0, 0, 0]

    increasing_curves = curves.withColumn(
        "survival_probability_s_t", F.col("tenure_month_t") / 2
    )
    negative_rate_projection = valuation.dcf_ltv_projections(
        plans, horizon=2, annual_rate=-0.1
    )
    assert count_violations(increasing_curves, negative_rate_projection) == [5, 15, 10]


def test_scenario_valuation_matches_sql_above_inline_limit(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(stress, "MAX_INLINE_SCENARIOS", 3)
    valuations = planning.scenario_valuation(spark, shop_dir)
    assert_matches_sql(valuations, shop_dir, get_statement("scenario_valuation"))


def test_discounted_margins_equal_cac_at_breakeven_rate(spark, shop_dir):
    schedules = fetch_sql_rows(shop_dir, "margin_schedules")
    results = {
        row[0]: row[2:]
        for row in collect_rows(planning.breakeven_hurdle_rate(spark, shop_dir))
    }
    assert len(results) == len(schedules)
    assert {row[0] for row in results.values()} == {
        "no_cost",
        "immediate",
        "never",
        "solved",
    }
    for schedule in schedules:
        outcome, monthly_rate, annual_rate = results[schedule["segment_id"]]
        cac, margins = schedule["cac"], schedule["margins"]
        if cac <= 0 or margins[0] >= cac or sum(margins) <= cac:
            expected = (
                "no_cost" if cac <= 0 else "immediate" if margins[0] >= cac else "never"
            )
            assert (outcome, monthly_rate, annual_rate) == (expected, None, None)
        else:
            repeat_pv = sum(
                margin / (1 + monthly_rate) ** month
                for month, margin in enumerate(margins[1:], 1)
            )
            assert repeat_pv == pytest.approx(cac - margins[0], rel=1e-12)
            assert annual_rate == pytest.approx((1 + monthly_rate) ** 12 - 1)


def test_reallocation_preserves_budget_and_maximizes_margin(spark, shop_dir):
    monthly_groups = (
        marketing.budget_reallocation(spark, shop_dir)
        .toPandas()
        .groupby("cohort_month")
    )
    for _, group in monthly_groups:
        spend = group.base_spend.astype(float)
        margin = group.base_margin.astype(float)
        assert group.optimal_spend.sum() == pytest.approx(spend.sum())
        for weight in (0.01, 1):
            perturbed_spend = (1 - weight) * group.optimal_spend + weight * spend
            assert (
                margin * (perturbed_spend / spend) ** 0.85
            ).sum() <= group.optimal_margin.sum() + 1e-9


def test_scorecard_matches_weibull_fit_and_channel_economics(spark, shop_dir):
    economics = fetch_sql_rows(shop_dir, "channel_economics")
    economics = {row["acquisition_channel_id"]: row for row in economics}
    fits = {row[0]: row for row in survival.fit_weibull(spark, shop_dir).collect()}
    scorecard_rows = value.channel_scorecard(spark, shop_dir).collect()
    assert sorted(row[0] for row in scorecard_rows) == sorted(fits)
    for row in scorecard_rows:
        fit, metrics = fits[row[0]], economics[row[0]]
        survival_probs = [
            math.exp(-((fit.channel_rate * month) ** fit.shape))
            for month in range(1, 25)
        ]
        margins = [
            metrics["m0"],
            *[prob * metrics["aov_margin"] for prob in survival_probs],
        ]
        present_values = [
            margin / 1.12 ** (month / 12) for month, margin in enumerate(margins)
        ]
        cac = metrics["cac"]
        payback_months = [
            month
            for month in range(25)
            if cac <= max(sum(present_values[: month + 1]), 0)
        ]
        assert row[1:5] == pytest.approx(
            (cac, min(payback_months, default=None), sum(margins), sum(present_values))
        )


def test_portfolio_recommendations(spark):
    # Channel -> (buyers, repeat buyers, CAC, discounted LTV).
    channels = {
        "loyal_free": (200, 160, 0.0, 100.0),
        "fickle_free": (200, 60, 0.0, 100.0),
        "strong": (200, 140, 20.0, 100.0),
        "thin": (200, 100, 80.0, 100.0),
        "fickle": (200, 40, 20.0, 100.0),
        "dear": (200, 100, 150.0, 100.0),
        "tiny": (4, 2, 20.0, 100.0),
        "wasted": (0, 0, 1.0, None),
    }
    subjects = create_local_df(
        spark,
        [
            (
                (channel, 2, 0.0, Decimal(90))
                if buyer < repeat_buyers
                else (channel, 1, 0.3, Decimal(10))
            )
            for channel, (buyers, repeat_buyers, _, _) in channels.items()
            for buyer in range(buyers)
        ],
        """acquisition_channel_id string, lifetime_orders_count bigint, m0_discount_share double,
        lifetime_margin_total decimal(18,2)""",
    )
    scorecard = create_local_df(
        spark,
        [
            (channel, cac, dcf_ltv, dcf_ltv / cac if cac else None, 0)
            for channel, (buyers, _, cac, dcf_ltv) in channels.items()
            if buyers
        ],
        """acquisition_channel_id string, blended_cac double, dcf_ltv double,
        dcf_ltv_to_cac_ratio double, payback_month int""",
    )
    spend = create_local_df(
        spark,
        [
            (channel, Decimal(cac * (buyers or 700)))
            for channel, (buyers, _, cac, _) in channels.items()
        ],
        "acquisition_channel_id string, marketing_spend decimal(12,2)",
    )
    actions = portfolio.portfolio_capital_actions(scorecard, subjects, spend).collect()
    actions = {row.acquisition_channel_id: row for row in actions}
    assert {channel: row.portfolio_role for channel, row in actions.items()} == {
        "loyal_free": "core asset",
        "fickle_free": "repeat baseline",
        "strong": "growth engine",
        "thin": "recovered",
        "fickle": "high churn",
        "dear": "unrecovered",
        "tiny": "unproven",
        "wasted": "no return",
    }
    assert actions["strong"].expected_value_change == pytest.approx(
        20000 * (1.25**0.85 - 1) - 1000
    )
    assert actions["wasted"].expected_value_change == 700
    assert actions["thin"].discount_cap == 0.15
    assert (
        actions["fickle"].second_order_payout,
        actions["dear"].second_order_payout,
    ) == (100, 200)


def test_every_channel_with_buyers_or_spend_has_recommendation(spark, shop_dir):
    actions = value.portfolio_capital_actions(spark, shop_dir).collect()
    expected = fetch_sql_rows(shop_dir, "blended_cac")
    assert sorted(row[:3] for row in actions) == sorted(
        tuple(row.values())[:3] for row in expected
    )
    assert all(row.portfolio_role and row.recommended_action for row in actions)
