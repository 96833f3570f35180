"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated; the boolean array ``is_start`` marks the first position of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Large enough to saturate probabilities, but small enough that products of odds do not underflow.
_MAX_LOG_ODDS = 200


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF over the labels 0 and 1.

    ``weights`` maps features to the log odds of label 1, and ``transitions[a, b]`` scores the
    transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        emissions, forward, backward = self._messages(features, is_start)
        return _normalise_columns(forward * backward / emissions)[1]

    def loss(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. weights and transitions."""
        emissions, forward, backward = self._messages(features, is_start)
        potentials = np.exp(self.transitions)
        non_start = np.flatnonzero(~is_start)
        incoming = np.ones_like(emissions)
        incoming[:, non_start] = potentials.T @ forward[:, non_start - 1]
        observed_counts = np.bincount(
            2 * labels[non_start - 1] + labels[non_start], minlength=4
        )
        score = (
            np.log(np.choose(labels, emissions)).sum()
            + observed_counts @ self.transitions.ravel()
        )
        log_partition = np.log((incoming * emissions).sum(axis=0)).sum()

        residuals = _normalise_columns(forward * backward / emissions)[1] - labels
        pair_scores = (
            forward[:, None, non_start - 1]
            * potentials[:, :, None]
            * backward[None, :, non_start]
        )
        expected_counts = _normalise_columns(pair_scores.reshape(4, -1)).sum(axis=1)
        return log_partition - score, np.append(
            residuals @ features, expected_counts - observed_counts
        )

    def _messages(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        odds = np.exp(np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        emissions = np.array([1 / (1 + odds), odds / (1 + odds)])
        potentials = np.exp(self.transitions)
        is_end = np.roll(is_start, -1)
        backward = _forward_pass(emissions[:, ::-1], potentials.T, is_end[::-1])[
            :, ::-1
        ]
        return emissions, _forward_pass(emissions, potentials, is_start), backward


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximum conditional likelihood with L2 regularization."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, is_start, labels)
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    return build_model(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _forward_pass(
    emissions: np.ndarray, potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the label probabilities at each position, given the sequence up to that position.

    These are prefix products of 2 x 2 matrices. A parallel prefix scan keeps the number of array
    operations logarithmic in the length of the longest sequence.
    """
    products = np.where(is_start, 1.0, potentials[:, :, None]) * emissions
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=0)
    stride = 1
    while stride < max_length:
        merged = np.einsum(
            "abn,bcn->acn", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = merged / merged.sum(axis=(0, 1))
        stride *= 2
    return _normalise_columns(products.sum(axis=0))


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction = (
                direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )

        step = direction / max(1.0, np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        params = params + step
        if loss - trial[0] <= tolerance * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params
