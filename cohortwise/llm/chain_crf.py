"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

A label sequence scores the sum of ``weights . features`` over its positive elements, plus
``affinity`` for each adjacent pair with the same label. Arrays hold concatenated sequences
delimited by ``offsets``, and every message is the log odds of the positive label.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Large enough to clamp a label to its observed value, but small enough to avoid overflow.
_CLAMPED_LOG_ODDS = 1e4


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _forward_pass(
    emissions: np.ndarray, affinity: float, offsets: np.ndarray
) -> np.ndarray:
    """Compute each element's log odds given the prefix ending at it, vectorised over sequences."""
    beliefs = emissions.copy()
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        prev = beliefs[positions - 1]
        beliefs[positions] += np.logaddexp(0, prev + affinity) - np.logaddexp(
            affinity, prev
        )
        positions = positions + 1
    return beliefs


def forward_backward(
    emissions: np.ndarray, affinity: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the marginals, expected count of same-label transitions and log partition function."""
    forward = _forward_pass(emissions, affinity, offsets)
    backward = _forward_pass(emissions[::-1], affinity, len(emissions) - offsets[::-1])[
        ::-1
    ]
    is_last = np.zeros(len(emissions), bool)
    is_last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    left_indices = np.flatnonzero(~is_last)
    left = forward[left_indices]
    right = backward[left_indices + 1]
    p_same_label = _sigmoid(
        affinity + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    log_partition = (
        np.logaddexp(affinity, left).sum() + np.logaddexp(0, forward[is_last]).sum()
    )
    return _sigmoid(forward + backward - emissions), p_same_label.sum(), log_partition


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.linalg.norm(grad))
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (directional_derivative := grad @ direction) < -1e-6 * max(1.0, loss):
            next_loss, next_grad = objective(params + direction)
            if next_loss <= loss + 1e-4 * directional_derivative:
                break
            direction = direction / 2
        else:
            break
        if direction @ (next_grad - grad) > 0:
            history.append((direction, next_grad - grad))
        params = params + direction
        loss = next_loss
        grad = next_grad
    return params


@dataclass(frozen=True)
class ChainCrf:
    """Parameters of a binary linear-chain CRF."""

    weights: np.ndarray
    affinity: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each element is positive, given its whole sequence."""
        return forward_backward(features @ self.weights, self.affinity, offsets)[0]

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        max_iter: int = 200,
    ) -> "ChainCrf":
        """Maximise the likelihood of ``labels``, L2-regularised towards the current parameters.

        A label is 1, -1, or 0 where it is unknown; unknown labels are marginalised out.
        """
        prior = np.append(self.weights, self.affinity)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = features @ params[:-1]
            delta = params - prior
            free = forward_backward(emissions, params[-1], offsets)
            clamped = forward_backward(
                emissions + _CLAMPED_LOG_ODDS * labels, params[-1], offsets
            )
            loss = free[2] - clamped[2] + _CLAMPED_LOG_ODDS * (labels > 0).sum()
            grad = np.append((free[0] - clamped[0]) @ features, free[1] - clamped[1])
            return loss + penalty * (delta @ delta) / 2, grad + penalty * delta

        fitted_params = _minimise_lbfgs(objective, prior, max_iter)
        return ChainCrf(fitted_params[:-1], float(fitted_params[-1]))
