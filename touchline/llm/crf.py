"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorised across sequences."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 20
_RELATIVE_TOLERANCE = 1e-4
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores `weights @ features` per item labelled 1, plus `transitions[a, b]` per transition from a to b.

    All sequences are stacked in one feature matrix with a row per item, and `offsets` marks the sequence boundaries.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> "ChainModel":
        """Fit by maximum likelihood, regularised by `l2_penalty / 2` times the squared norm of the parameters."""

        def build_model(parameters: np.ndarray) -> "ChainModel":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, offsets, labels)
            return (
                loss + l2_penalty * parameters @ parameters / 2,
                gradient + l2_penalty * parameters,
            )

        return build_model(_minimise(objective, np.zeros(features.shape[1] + 4)))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, offsets)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, then the transitions."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, offsets)
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        pair_starts = np.delete(np.arange(len(emissions)), last_indices)

        log_partition = np.logaddexp(
            self.transitions[0, 0], forward[pair_starts] + self.transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, forward[last_indices]).sum()
        pair_counts = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )
        gold_score = emissions @ labels + self.transitions.ravel() @ pair_counts

        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        pair_scores = np.stack(
            [np.zeros(len(pair_starts)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pair_potentials = np.exp(pair_scores - pair_scores.max(axis=0))
        transition_gradient = (pair_potentials / pair_potentials.sum(axis=0)).sum(
            axis=1
        ) - pair_counts
        emission_gradient = _sigmoid(forward + backward - emissions) - labels
        return log_partition - gold_score, np.concatenate(
            [emission_gradient @ features, transition_gradient]
        )

    def _forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds for each item. Both include the item's own emission score."""
        forward = emissions.copy()
        backward = emissions.copy()
        for forward_indices, backward_indices in _iter_chain_positions(offsets):
            forward[forward_indices] += _compute_message(
                forward[forward_indices - 1], self.transitions
            )
            backward[backward_indices] += _compute_message(
                backward[backward_indices + 1], self.transitions.T
            )
        return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    label_zero_score = np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])
    return (
        np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1]) - label_zero_score
    )


def _iter_chain_positions(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the indices n steps from the first and last items of each sequence longer than n."""
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    for distance in range(1, np.diff(offsets).max(initial=0)):
        in_bounds = last_indices - first_indices >= distance
        first_indices = first_indices[in_bounds]
        last_indices = last_indices[in_bounds]
        yield first_indices + distance, last_indices - distance


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_compute_lbfgs_direction(gradient, history)
        while np.linalg.norm(step) > _MIN_STEP_SIZE:
            new_loss, new_gradient = objective(parameters + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * gradient @ step:
                break
            step /= 2
        else:
            return parameters
        history.append((step, new_gradient - gradient))
        parameters = parameters + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _RELATIVE_TOLERANCE * loss:
            break
    return parameters


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion over `history`."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
