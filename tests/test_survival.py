"""Test Kaplan-Meier, log-rank and Weibull estimates against worked examples and the raw likelihood."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortwise.defaults import CHANNEL_KEYS, CHANNEL_COL
from cohortwise.errors import FitError
from cohortwise.models import kaplan_meier, weibull
from cohortwise.plans import survival
from tests.support import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    create_subjects_df,
)

WORKED_EXAMPLE = [(1, 1), (2, 1), (2, 1), (3, 0), (4, 1), (4, 0), (5, 1), (6, 0)]


def build_life_table(spark, **groups):
    rows = [
        (name, *subject) for name, subjects in groups.items() for subject in subjects
    ]
    return kaplan_meier.life_table(create_subjects_df(spark, rows))


@pytest.fixture(scope="module")
def subjects(shop_dir):
    subjects_pdf = pd.DataFrame(fetch_sql_rows(shop_dir, "customer_survival_input"))
    return subjects_pdf.assign(
        time=subjects_pdf.observed_duration_t.astype(float).clip(lower=0.005)
    )


def weibull_gradient(group, rate, shape):
    """Return the log-likelihood gradient with respect to ln(rate) and ln(shape), summed over subjects."""
    log_cum_hazard = shape * np.log(rate * group.time)
    residual = group.event_churned_e - np.exp(log_cum_hazard)
    return (
        shape * residual.sum(),
        (group.event_churned_e + residual * log_cum_hazard).sum(),
    )


def test_kaplan_meier_curve_and_confidence_bounds_match_worked_example(spark):
    curves_df = kaplan_meier.kaplan_meier_curves(
        build_life_table(spark, all=WORKED_EXAMPLE), horizon=7
    )
    month_2 = (0.625, 0.2293, 0.8607)
    month_5 = (0.234375, 0.0130, 0.6158)
    expected = [
        (1, 1, 1),
        (0.875, 0.3870, 0.9814),
        month_2,
        month_2,
        (0.46875, 0.1199, 0.7629),
    ]
    actual = [row[2:] for row in sorted(collect_rows(curves_df))]
    np.testing.assert_allclose(
        actual, [*expected, month_5, month_5, month_5], atol=1e-4
    )


def test_kaplan_meier_handles_immediate_total_and_no_churn(spark):
    life_table_df = build_life_table(spark, gone=[(0, 1), (1.5, 1)], stays=[(30, 1)])
    curves = {
        row[:2]: row[2:]
        for row in collect_rows(kaplan_meier.kaplan_meier_curves(life_table_df))
    }
    assert len(curves) == 50
    assert curves["gone", 0][0] == curves["gone", 1][0] == 0.5
    assert curves["gone", 2] == curves["gone", 24] == (0, 0, 0)
    assert curves["stays", 24] == (1, 1, 1)


def test_logrank_statistic_is_null_without_comparison_group_at_risk(spark):
    life_table_df = build_life_table(spark, alone=WORKED_EXAMPLE, left_early=[(0.5, 0)])
    results = sorted(collect_rows(kaplan_meier.logrank_test(life_table_df)))
    assert results == [
        ("alone", 8, 5, pytest.approx(5), 0, None),
        ("left_early", 1, 0, 0, 0, None),
    ]


def test_weibull_fit_matches_worked_example(spark):
    shared_fits = weibull.fit_weibull(
        build_life_table(spark, all=WORKED_EXAMPLE, loyal=[(9, 0)])
    ).collect()
    (group_fit,) = weibull.fit_weibull_per_group(
        build_life_table(spark, all=WORKED_EXAMPLE), CHANNEL_KEYS
    ).collect()
    expected = ("all", 8, 5, 1.741285, 0.209631, 0.38, 0.209631 / 0.38)
    assert [tuple(row) for row in shared_fits] == [pytest.approx(expected, abs=1e-5)]
    assert (group_fit.shape, group_fit.rate) == pytest.approx(
        (1.741285, 0.209631), abs=1e-6
    )


def test_weibull_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)

    def simulate_subjects(rate_multiplier):
        lifetimes = rng.weibull(0.82, 8000) / (0.38 * rate_multiplier)
        censor_times = rng.uniform(1, 12, 8000)
        return list(
            zip(
                np.minimum(lifetimes, censor_times),
                (lifetimes <= censor_times).astype(int),
            )
        )

    fits_df = weibull.fit_weibull(
        build_life_table(
            spark, google_ads=simulate_subjects(1), fast=simulate_subjects(1.6)
        )
    )
    fast_fit = fits_df.where(f"{CHANNEL_COL} = 'fast'").first()
    assert (fast_fit.shape, fast_fit.base_rate, fast_fit.hazard_mult) == pytest.approx(
        (0.82, 0.38, 1.6), 0.05
    )


def test_weibull_fit_raises_without_finite_maximum(spark):
    with pytest.raises(FitError, match="no finite maximum"):
        weibull.fit_weibull(
            build_life_table(spark, a=[(0.99, 1), (0.5, 0)], b=[(3, 1)])
        )


def test_weibull_fit_is_empty_without_churn_events(spark):
    assert weibull.fit_weibull(build_life_table(spark, loyal=[(9, 0)])).isEmpty()


def test_shared_shape_weibull_fit_has_zero_gradient(spark, shop_dir, subjects):
    groups = dict(list(subjects.groupby(CHANNEL_COL)))
    fits = survival.fit_weibull(spark, shop_dir).collect()
    assert {fit[0] for fit in fits} == {
        key for key in groups if groups[key].event_churned_e.any()
    }
    gradients = [
        weibull_gradient(groups[fit[0]], fit.channel_rate, fit.shape) for fit in fits
    ]
    rate_gradients, shape_gradients = zip(*gradients)
    np.testing.assert_allclose([*rate_gradients, sum(shape_gradients)], 0, atol=1e-6)


def test_weibull_fit_gap_compares_fitted_curve_to_kaplan_meier(spark, shop_dir):
    fits = {fit[0]: fit for fit in survival.fit_weibull(spark, shop_dir).collect()}
    expected = []
    for point in fetch_sql_rows(shop_dir, "kaplan_meier_curves"):
        channel, month, observed, lower, upper = point.values()
        if channel in fits:
            fitted = math.exp(
                -((fits[channel].channel_rate * month) ** fits[channel].shape)
            )
            comparison = (observed, fitted, fitted - observed, lower <= fitted <= upper)
            expected.append((channel, month, *comparison))
    assert_rows_equal(collect_rows(survival.weibull_fit_gap(spark, shop_dir)), expected)


def test_per_cohort_weibull_fit_has_zero_gradient(spark, shop_dir, subjects):
    groups = dict(list(subjects.groupby(["cohort_month", CHANNEL_COL])))
    fits = survival.fit_weibull_by_cohort(spark, shop_dir).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(groups)
    for fit in fits:
        group = groups[fit[:2]]
        assert fit[2:4] == (len(group), group.event_churned_e.sum())
        if (group.time[group.event_churned_e == 1] < group.time.max()).any():
            np.testing.assert_allclose(
                weibull_gradient(group, fit.rate, fit.shape), 0, atol=1e-8
            )
            assert np.exp(
                -((fit.rate * fit.median_lifetime) ** fit.shape)
            ) == pytest.approx(0.5)
        else:
            assert fit[4:] == (None, None, None)
