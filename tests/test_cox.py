"""Tests for the Cox model against a worked example and a per-subject reference implementation."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortwise.defaults import CHANNEL_COL
from cohortwise.errors import FitError
from cohortwise.models import cox, cox_reports
from cohortwise.models.partial_likelihood import tie_fractions
from cohortwise.plans import survival
from tests.support import concurrently, collect_rows, fetch_sql_rows, create_subjects_df

WORKED_EXAMPLE = [
    (1, 1, 1),
    (2, 1, 1),
    (2, 1, 0),
    (3, 0, 1),
    (4, 1, 0),
    (4, 0, 1),
    (5, 1, 1),
    (6, 0, 0),
]


def fit(spark, rows, covariates, **options):
    design = create_subjects_df(spark, [("all", *row) for row in rows], covariates)
    return cox.fit_cox(design, covariates, **options)


class ReferenceEfronLikelihood:
    """Reference fit of Efron's partial likelihood, computed per subject and tied event."""

    def __init__(self, design, covariates=None, steps=12):
        self.design = design
        self.time = design.observed_duration_t.to_numpy(float)
        self.event = design.event_churned_e.to_numpy() == 1
        self.x = design[covariates or cox.covariate_names()].to_numpy()
        self.coef = np.zeros(self.x.shape[1])
        for _ in range(steps):
            gradient, self.information = self.derivatives(lambda _: self.x)
            self.coef += np.linalg.solve(self.information, gradient)
        self.score = (self.x * self.coef).sum(axis=1)

    def derivatives(self, covariates_at):
        gradient = information = 0
        for time in np.unique(self.time[self.event]):
            x = covariates_at(time)
            tied = self.event & (self.time == time)
            gradient += x[tied].sum(axis=0)
            for tie_index in range(tied.sum()):
                at_risk_fraction = (self.time >= time) - tied * tie_index / tied.sum()
                weights = at_risk_fraction * np.exp(self.x @ self.coef)
                gradient -= np.average(x, axis=0, weights=weights)
                information += np.cov(x.T, aweights=weights, bias=True)
        return gradient, information

    def hazard(self, month):
        event_times = self.time[self.event & (self.time <= month + 1e-9)]
        return (1 / ((self.time >= event_times[:, None]) @ np.exp(self.score))).sum()


@pytest.fixture(scope="module")
def direct(shop_dir):
    design = pd.DataFrame(fetch_sql_rows(shop_dir, "cox_design_matrix"))
    return ReferenceEfronLikelihood(
        design.merge(pd.DataFrame(fetch_sql_rows(shop_dir, "assign_cohorts")))
    )


@pytest.fixture(scope="module")
def reports(spark, shop_dir):
    queries = [
        survival.cox_hazard_summary,
        survival.cox_proportionality_check,
        survival.cox_adjusted_curves,
        survival.cox_customer_risk,
        survival.cox_concordance,
    ]
    with concurrently(lambda query: query(spark, shop_dir), queries) as futures:
        return {query: future.result() for query, future in futures.items()}


@pytest.mark.parametrize(
    ("ties", "expected"),
    [
        ("efron", (0.182468, 0.917220, -7.876553)),
        ("breslow", (0.192113, 0.917006, -8.028512)),
    ],
)
def test_worked_example(spark, ties, expected):
    model = fit(spark, WORKED_EXAMPLE, ["x"], ties=ties)
    actual = (model.coef[0], model.standard_errors()[0], model.likelihood.value)
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("events", [1, 2, 13, 1000, 3_000_001])
@pytest.mark.parametrize("share", [1e-9, 0.5, 1.0])
def test_tie_fractions_match_exact_sums(events, share):
    fractions, weights = tie_fractions(events)
    assert len(fractions) <= 300
    for power in (1, 2):
        exact_sum = ((1 - share * np.arange(events) / events) ** -power).sum()
        assert weights @ (1 - share * fractions) ** -power == pytest.approx(
            exact_sum, rel=1e-9
        )


def test_fit_excludes_constant_covariates(spark):
    model = fit(spark, [(*row, 7) for row in WORKED_EXAMPLE], ["x", "constant"])
    summary = collect_rows(cox_reports.cox_hazard_summary(spark, model))
    assert summary[0][1] == pytest.approx(0.182468, abs=1e-6)
    assert summary[1] == ("constant", None, None, None, None, None)

    null_model = fit(
        spark, [(time, event, 7) for time, event, _ in WORKED_EXAMPLE], ["constant"]
    )
    assert (
        collect_rows(cox_reports.cox_hazard_summary(spark, null_model)) == summary[1:]
    )
    proportionality_df = cox_reports.cox_proportionality_check(spark, null_model)
    assert collect_rows(proportionality_df) == [("constant", None, None)]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(*row, 1 - row[2]) for row in WORKED_EXAMPLE], id="collinear"),
        pytest.param(
            [(*row, 1 - row[1]) for row in WORKED_EXAMPLE], id="a level never churns"
        ),
        pytest.param(
            [(*row, int(row[0] == 1)) for row in WORKED_EXAMPLE],
            id="a level churns first",
        ),
        pytest.param(
            [(time, 0, x, time) for time, _, x in WORKED_EXAMPLE], id="nobody churns"
        ),
    ],
)
def test_fit_raises_without_unique_finite_maximum(spark, rows):
    with pytest.raises(FitError, match="no unique finite maximum"):
        fit(spark, rows, ["x", "y"])


def test_fit_tolerates_extreme_covariate_outlier(spark):
    model = fit(spark, [*WORKED_EXAMPLE, (7, 0, -1e9)], ["x"])
    actual = (model.coef[0], model.standard_errors()[0])
    assert actual == pytest.approx((0.182468, 0.917220), abs=1e-5)


def test_proportionality_check_is_null_for_single_event_time(spark):
    model = fit(spark, [(1, 1, 0), (1, 1, 1), (1, 1, 1), (2, 0, 0), (2, 0, 1)], ["x"])
    assert collect_rows(cox_reports.cox_proportionality_check(spark, model)) == [
        ("x", None, None)
    ]


def test_neg_log2_p_value_is_stable_for_extreme_z_scores():
    assert cox_reports.neg_log2_p_value(1.959964) == pytest.approx(math.log2(20))
    assert cox_reports.neg_log2_p_value(36) == pytest.approx(
        -math.log2(math.erfc(36 / 2**0.5)), 1e-12
    )
    assert math.isfinite(cox_reports.neg_log2_p_value(-1e6))


def test_hazard_summary(reports, direct):
    summary = reports[survival.cox_hazard_summary].toPandas()
    standard_errors = np.sqrt(np.diag(np.linalg.inv(direct.information)))
    p_values = [math.erfc(abs(z) / 2**0.5) for z in direct.coef / standard_errors]
    expected = [
        direct.coef,
        np.exp(direct.coef),
        standard_errors,
        p_values,
        -np.log2(p_values),
    ]
    assert list(summary.pop("covariate")) == cox.covariate_names()
    np.testing.assert_allclose(summary.T, expected, rtol=1e-7)


def test_proportionality_check(reports, direct):
    actual = collect_rows(reports[survival.cox_proportionality_check])
    for (_, chi_square, drift), values in zip(actual, direct.x.T, strict=True):
        gradient, information = direct.derivatives(
            lambda t, x=values: np.c_[direct.x, x * t]
        )
        expected = gradient[-1] * np.linalg.inv(information)[-1, -1]
        assert (chi_square, drift) == pytest.approx((expected * gradient[-1], expected))


def test_adjusted_curves(reports, direct):
    actual = collect_rows(reports[survival.cox_adjusted_curves])
    assert len(actual) == 5 * 25
    for channel, month, hazard, adjusted_survival in actual:
        indicators = [channel == level for level in cox.CHANNEL_LEVELS[1:]]
        risk = np.exp(np.r_[direct.x[:, :2].mean(axis=0), indicators] @ direct.coef)
        expected = direct.hazard(month)
        assert (hazard, adjusted_survival) == pytest.approx(
            (expected, np.exp(-expected * risk))
        )


def test_customer_risk(reports, direct):
    actual = {
        row[0]: row[3:] for row in collect_rows(reports[survival.cox_customer_risk])
    }
    assert len(actual) == (~direct.event).sum()
    for index in np.flatnonzero(~direct.event):
        time = direct.time[index]
        score = direct.score[index]
        hazard_increment = direct.hazard(time + 3) - direct.hazard(time)
        expected = (
            np.exp(score - direct.score.mean()),
            1 - np.exp(-hazard_increment * np.exp(score)),
        )
        assert actual[direct.design.customer_id[index]] == pytest.approx(expected)


def test_concordance_counts_every_comparable_pair(reports, direct):
    actual = collect_rows(reports[survival.cox_concordance])
    assert len(actual) == 5
    for channel, customer_count, pair_count, concordance in actual:
        in_channel = (direct.design[CHANNEL_COL] == channel).to_numpy()
        time = direct.time[in_channel]
        event = direct.event[in_channel]
        score = direct.score[in_channel]
        survives_longer = (time > time[:, None]) | ((time == time[:, None]) & ~event)
        comparable = event[:, None] & survives_longer
        pair_concordance = (1 + np.sign(score[:, None] - score)) / 2
        assert (customer_count, pair_count) == (in_channel.sum(), comparable.sum())
        assert concordance == pytest.approx(
            pair_concordance[comparable].mean(), rel=1e-12
        )


def test_discount_outlier_is_not_flagged_as_divergence(spark):
    rng = np.random.default_rng(0)
    discount_ratios = 0.2 * (rng.random(1000) < 0.1)
    times = np.round(rng.exponential(3 * np.exp(2.5 * discount_ratios)), 1)
    rows = [
        *zip(times, [1] * 1000, rng.uniform(25, 200, 1000), discount_ratios),
        (5.0, 0, 1.0, 20.0),
    ]
    model = fit(spark, rows, cox.NUMERIC_COVARIATES)

    columns = ["observed_duration_t", "event_churned_e", *cox.NUMERIC_COVARIATES]
    expected = ReferenceEfronLikelihood(
        pd.DataFrame(rows, columns=columns), columns[2:], steps=20
    )
    assert 20 * abs(expected.coef[1]) > 30
    assert model.coef == pytest.approx(expected.coef)
    variances = np.diag(np.linalg.inv(expected.information))
    assert model.standard_errors() ** 2 == pytest.approx(variances)
