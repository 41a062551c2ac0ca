"""The Cox proportional hazards model of churn, h(t, x) = h0(t) * exp(coef . x)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.errors import FitError
from cohortwise.functions.numeric import nested_literal, search_sorted
from cohortwise.models.kaplan_meier import DURATION, EVENT
from cohortwise.models.partial_likelihood import LikelihoodTerms, PartialLikelihood

NUMERIC_COVARIATES = ("m0_gross_order_value", "m0_discount_share")

# The modelled channels. The first is the reference level and has no indicator column.
CHANNEL_LEVELS = (
    "creator_network",
    "direct",
    "google_ads",
    "meta_ads",
    "organic_search",
)

MAX_STEPS = 80
STEP_TOLERANCE = 1e-9
GAIN_TOLERANCE = 1e-10
ROUNDING_TOLERANCE = 1e-10
SINGULARITY_THRESHOLD = 1e-11

# Near a maximum, step size shrinks with the likelihood gain. If a coefficient diverges, the gain
# vanishes but step size does not. Steps below this threshold only adjust for a single outlier.
SIGNIFICANT_STEP_SIZE = 1e-3


def covariate_names(
    numeric_cols: Sequence[str] = NUMERIC_COVARIATES,
    category_col: str = CHANNEL_COL,
    levels: Sequence[str] = CHANNEL_LEVELS,
) -> list[str]:
    """Return the covariate column names of the design matrix."""
    return [*numeric_cols, *[f"{category_col}_{level}" for level in levels[1:]]]


def cox_design_matrix(
    subjects: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_COVARIATES,
    category_col: str = CHANNEL_COL,
    levels: Sequence[str] = CHANNEL_LEVELS,
) -> DataFrame:
    """Build a dummy-encoded design matrix from subjects with complete covariates and a modelled level."""
    values = [
        *map(F.col, numeric_cols),
        *[F.col(category_col) == level for level in levels[1:]],
    ]
    names = covariate_names(numeric_cols, category_col, levels)
    return (
        subjects.filter(F.col(category_col).isin(list(levels)))
        .dropna(subset=list(numeric_cols))
        .select(
            "customer_id",
            category_col,
            DURATION,
            EVENT,
            *[value.cast("double").alias(name) for name, value in zip(names, values)],
        )
    )


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model. Constant covariates are listed in ``covariates`` but not in ``fitted``.

    ``likelihood`` is evaluated at the optimum, on covariates standardised by ``centres`` and ``scales``.
    """

    covariates: list[str]
    fitted: list[str]
    means: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    coef: np.ndarray
    likelihood: LikelihoodTerms

    def score(self) -> Column:
        """Return the log hazard ratio relative to a subject whose covariates equal ``centres``."""
        terms = zip(self.fitted, self.centres.tolist(), self.coef.tolist())
        return sum(
            ((F.col(name) - centre) * coef for name, centre, coef in terms), F.lit(0.0)
        )

    def score_at(self, values: np.ndarray | float) -> float:
        """Evaluate ``score`` at the given values of the fitted covariates."""
        return float((values - self.centres) @ self.coef)

    def cumulative_hazard(self, months: Column) -> Column:
        """Return the Breslow cumulative hazard estimate at the given tenure, for a score of 0."""
        cumulative_hazards = nested_literal(
            [0.0, *self.likelihood.hazards.cumsum().tolist()], "array<double>"
        )
        return cumulative_hazards[
            search_sorted(months.cast("double"), self.likelihood.times.tolist())
        ]

    def standard_errors(self) -> np.ndarray:
        """Compute the standard errors of ``coef`` from the inverse observed information matrix."""
        covariance = np.linalg.inv(self.likelihood.informations.sum(axis=0))
        return np.sqrt(np.diag(covariance)) / self.scales


def _convergence_error(reason: str) -> FitError:
    return FitError(f"the Cox likelihood has no unique finite maximum: {reason}")


def _newton_step(likelihood: LikelihoodTerms) -> np.ndarray:
    information = likelihood.informations.sum(axis=0)
    scales = np.sqrt(np.diag(likelihood.second_moments.sum(axis=0)))
    if not np.all(scales > 0):
        raise _convergence_error(
            "a covariate does not vary among those at risk when anyone churns"
        )
    if np.any(
        np.linalg.eigvalsh(information / np.outer(scales, scales))
        < SINGULARITY_THRESHOLD
    ):
        raise _convergence_error(
            "covariates are collinear, or separate the churned from the retained"
        )
    return np.linalg.solve(information, likelihood.gradients.sum(axis=0))


def _maximise_likelihood(
    likelihood_fn: Callable[[np.ndarray], LikelihoodTerms], num_covariates: int
) -> tuple:
    """Run Newton's method from zero with step halving. Coefficient magnitudes are not bounded."""
    coef = np.zeros(num_covariates)
    prev_step_size = np.inf
    current = likelihood_fn(coef)
    step = _newton_step(current)
    for _ in range(MAX_STEPS):
        step_size = np.abs(step).max(initial=0)
        if step @ current.gradients.sum(axis=0) <= GAIN_TOLERANCE:
            if np.all(np.abs(step) <= STEP_TOLERANCE * np.maximum(np.abs(coef), 1)):
                return coef, current
            if step_size > max(prev_step_size / 2, SIGNIFICANT_STEP_SIZE):
                raise _convergence_error("a coefficient grows without bound")
        trial = likelihood_fn(coef + step)
        if not np.isfinite(trial.value) or trial.value < current.value * (
            1 + ROUNDING_TOLERANCE
        ):
            step = step / 2
        else:
            coef = coef + step
            current = trial
            step = _newton_step(trial)
            prev_step_size = step_size
    raise _convergence_error(f"none was reached in {MAX_STEPS} steps")


def _compute_covariate_stats(
    design: DataFrame, covariates: Sequence[str]
) -> dict[str, tuple]:
    """Compute the mean, centre and scale of each non-constant covariate.

    The centre is the median and the scale is the IQR, so an outlier does not reduce precision for
    other values. If the IQR is zero, the scale falls back to the median absolute non-zero value.
    """
    agg_exprs = [
        F.struct(
            F.avg(name),
            F.max(name) > F.min(name),
            F.percentile_approx(name, [0.25, 0.5, 0.75], 50),
            F.percentile_approx(F.nullifzero(F.abs(name)), 0.5, 50),
        )
        for name in covariates
    ]
    stats = design.agg(*agg_exprs).first()
    return {
        name: (mean, quartiles[1], quartiles[2] - quartiles[0] or median_magnitude)
        for name, (mean, varies, quartiles, median_magnitude) in zip(covariates, stats)
        if varies
    }


def fit_cox(
    design: DataFrame, covariates: Sequence[str] | None = None, ties: str = "efron"
) -> CoxModel:
    """Fit a Cox model by maximising the unpenalised partial likelihood, or raise ``FitError``.

    ``design`` is scanned once per iteration, so pass a materialized or cached DataFrame.
    """
    covariates = covariate_names() if covariates is None else list(covariates)
    stats = _compute_covariate_stats(design, covariates)
    means, centres, scales = np.array(list(stats.values())).reshape(-1, 3).T
    standardised = [
        (F.col(name) - centre) / scale for name, (_, centre, scale) in stats.items()
    ]
    coef, likelihood = _maximise_likelihood(
        PartialLikelihood(design, standardised, ties).at, len(stats)
    )
    return CoxModel(
        covariates, list(stats), means, centres, scales, coef / scales, likelihood
    )
