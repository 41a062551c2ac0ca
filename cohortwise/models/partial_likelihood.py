"""The Cox partial likelihood and its derivatives, computed in one Spark aggregation.

The likelihood needs only per-duration sums of w, w * x and w * x * x', with w = exp(score).
Durations are rounded to two decimal places, so the aggregate has at most 200 rows per month of
follow-up, regardless of customer count.
References: Cox (1972), JRSS B 34; Efron (1977), JASA 72.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numeric import nested_literal, round_double
from cohortwise.models.kaplan_meier import DURATION, EVENT

_QUADRATURE_NODES = 12


@dataclass(frozen=True)
class LikelihoodTerms:
    """The terms of the log partial likelihood, with one entry per event time."""

    times: np.ndarray
    value: float
    gradients: np.ndarray
    informations: np.ndarray
    second_moments: np.ndarray
    hazards: np.ndarray


@cache
def _gauss_quadrature_rule(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gaussian quadrature nodes and weights for a sum over 0 .. size - 1 (Golub and Welsch, 1969)."""
    degree = np.arange(1.0, min(size, _QUADRATURE_NODES))
    off_diagonal = degree / 2 * np.sqrt((size**2 - degree**2) / (4 * degree**2 - 1))
    nodes, eigenvectors = np.linalg.eigh(np.diag(off_diagonal, -1))
    return nodes + (size - 1) / 2, size * eigenvectors[0] ** 2


@cache
def tie_fractions(events: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights for Efron's fractions 0/d, 1/d, .. of d tied events.

    All one-time buyers share one duration, so d can be in the billions. Blocks double in length
    going back from the last fraction, and each is summed to machine precision with up to 12 nodes.
    """
    block_starts = [1 << bit for bit in range(events.bit_length())]
    rules = [
        _gauss_quadrature_rule(min(start, events - start + 1)) for start in block_starts
    ]
    remaining = np.concatenate(
        [start + nodes for start, (nodes, _) in zip(block_starts, rules)]
    )
    return 1 - remaining / events, np.concatenate([weights for _, weights in rules])


def _breslow_fractions(events: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(1), np.full(1, events)


class PartialLikelihood:
    """The Cox partial likelihood of a set of subjects, with ``efron`` or ``breslow`` tie handling."""

    def __init__(
        self, subjects: DataFrame, covariates: Sequence[Column], ties: str = "efron"
    ):
        tie_methods = {"efron": tie_fractions, "breslow": _breslow_fractions}
        if ties not in tie_methods:
            raise ValueError(f"unknown treatment of ties: {ties}")
        self._fractions = tie_methods[ties]

        # Prepend a constant 1 so the products x * x' also yield the sums of w and w * x.
        terms = {
            f"x{index}": value for index, value in enumerate([F.lit(1.0), *covariates])
        }
        self._names = list(terms)
        self._pairs = np.triu_indices(len(terms))
        self._sums = [
            *[F.sum(name) for name in terms],
            *[
                F.expr(f"sum(w * x{row} * x{column})")
                for row, column in zip(*self._pairs)
            ],
        ]
        self._subjects = subjects.select(
            round_double(F.col(DURATION).cast("double"), 2).alias(DURATION),
            EVENT,
            *[value.alias(name) for name, value in terms.items()],
        )

    def at(self, coef: np.ndarray) -> LikelihoodTerms:
        """Evaluate the likelihood and its derivatives in one pass over the subjects."""
        times, event_sums, event_moments, risk_moments = self._risk_sets(coef)
        events = event_sums[:, 0]
        rules = [self._fractions(int(count)) for count in events]
        time_index = np.repeat(
            np.arange(len(times)), [len(fractions) for fractions, _ in rules]
        )
        fraction = np.concatenate([[], *[fractions for fractions, _ in rules]])
        weight = np.concatenate([[], *[weights for _, weights in rules]])

        def sum_by_time(terms: np.ndarray) -> np.ndarray:
            starts = np.searchsorted(time_index, np.arange(len(times)))
            return np.add.reduceat(np.einsum("i,i...->i...", weight, terms), starts)

        with np.errstate(all="ignore"):
            adjusted_moments = (
                risk_moments[time_index]
                - fraction[:, None, None] * event_moments[time_index]
            )
            mean = adjusted_moments[:, 0, 1:] / adjusted_moments[:, 0, :1]
            second_moments = sum_by_time(
                adjusted_moments[:, 1:, 1:] / adjusted_moments[:, :1, :1]
            )
            return LikelihoodTerms(
                times=times,
                value=event_sums[:, 1:].sum(axis=0) @ coef
                - weight @ np.log(adjusted_moments[:, 0, 0]),
                gradients=event_sums[:, 1:] - sum_by_time(mean),
                informations=second_moments
                - sum_by_time(mean[:, :, None] * mean[:, None, :]),
                second_moments=second_moments,
                hazards=events / risk_moments[:, 0, 0],
            )

    def _risk_sets(self, coef: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return event times with their unweighted event sums and weighted event and risk-set moments."""
        # A row-dependent index prevents constant folding of the coefficients into the generated
        # code, so every pass reuses the class compiled by the first.
        coef_array = nested_literal(coef.tolist(), "array<double>")
        base_index = F.col(EVENT) * 0
        products = [
            F.col(name) * coef_array[base_index + index]
            for index, name in enumerate(self._names[1:])
        ]
        table = (
            self._subjects.withColumn("w", F.exp(sum(products, F.lit(0.0))))
            .groupBy(DURATION, EVENT)
            .agg(*self._sums)
            .toArrow()
        )
        num_terms = len(self._names)
        aggregates = np.column_stack([column.to_numpy() for column in table.columns])
        times, time_index = np.unique(aggregates[:, 0], return_inverse=True)
        sums = np.zeros((len(times), 2, len(self._sums)))
        sums[time_index, aggregates[:, 1].astype(int)] = aggregates[:, 2:]

        rows, columns = self._pairs
        moments = np.zeros((len(times), 2, num_terms, num_terms))
        moments[..., rows, columns] = moments[..., columns, rows] = sums[
            ..., num_terms:
        ]
        risk_moments = moments.sum(axis=1)[::-1].cumsum(axis=0)[::-1]
        has_events = sums[:, 1, 0] > 0
        return (
            times[has_events],
            sums[has_events, 1, :num_terms],
            moments[has_events, 1],
            risk_moments[has_events],
        )
