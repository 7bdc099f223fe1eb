"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainField:
    """A linear-chain CRF that scores ``features @ weights`` per label 1 plus ``transitions[a, b]`` per a-to-b step.

    Sequence i occupies rows ``bounds[i]:bounds[i + 1]`` of the feature matrix.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, conditioned on the full sequence."""
        return np.exp(-np.logaddexp(0, -sum(self._log_odds(features, bounds))))

    def loss(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._log_odds(features, bounds)
        prefix_log_odds = emissions + forward
        suffix_log_odds = emissions + backward
        is_last = np.zeros(len(emissions), bool)
        is_last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        edge_starts = np.flatnonzero(~is_last)

        log_normalizers = np.logaddexp(
            self.transitions[0, 0],
            prefix_log_odds[edge_starts] + self.transitions[1, 0],
        )
        log_partition = (
            log_normalizers.sum() + np.logaddexp(0, prefix_log_odds[is_last]).sum()
        )
        observed_counts = np.bincount(
            2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
        )
        nll = (
            log_partition
            - emissions @ labels
            - observed_counts @ self.transitions.ravel()
        )

        left = prefix_log_odds[edge_starts]
        right = suffix_log_odds[edge_starts + 1]
        pair_scores = np.stack(
            [np.zeros_like(left), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        marginals = np.exp(-np.logaddexp(0, -prefix_log_odds - backward))
        return float(nll), np.concatenate(
            [(marginals - labels) @ features, expected_counts - observed_counts]
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, ridge: float
    ) -> "ChainField":
        """Fit the CRF by maximum likelihood with L2 regularization (a Gaussian prior with precision ``ridge``)."""

        def build_model(parameters: np.ndarray) -> "ChainField":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = build_model(parameters).loss(features, bounds, labels)
            return (
                nll + ridge / 2 * parameters @ parameters,
                gradient + ridge * parameters,
            )

        return build_model(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 4)))

    def _log_odds(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward contributions to the log-odds of label 1 at each position."""
        emissions = np.einsum("ij,j->i", features, self.weights)
        backward = _forward_messages(
            emissions[::-1], self.transitions.T, len(emissions) - bounds[::-1]
        )[::-1]
        return (
            emissions,
            _forward_messages(emissions, self.transitions, bounds),
            backward,
        )


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm in log-odds space, advancing all sequences one position per iteration."""
    messages = np.zeros(len(emissions))
    positions, ends = bounds[:-1], bounds[1:]
    while (has_next := positions + 1 < ends).any():
        positions = positions[has_next]
        ends = ends[has_next]
        belief = messages[positions] + emissions[positions]
        score_zero, score_one = np.logaddexp(
            transitions[0][:, None], belief + transitions[1][:, None]
        )
        positions = positions + 1
        messages[positions] = score_one - score_zero
    return messages


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function by L-BFGS with backtracking line search, until relative gain is below 1e-6."""
    value, gradient = objective(x)
    history = deque(maxlen=20)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] < 1e-6 * max(abs(value), 1):
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
