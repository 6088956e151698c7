"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

Each item has several categorical features. Its unary log odds of state 1 sum the weights of its own feature values
and those of the previous and next items. A single transition weight rewards equal adjacent states.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillflow.llm.training import logistic_loss, minimize, sigmoid


@dataclass(frozen=True)
class ChainBatch:
    """A batch of chains. ``values[item, feature]`` is a global value index; chain ``k`` is ``offsets[k]:offsets[k + 1]``."""

    values: np.ndarray
    offsets: np.ndarray
    n_values: int

    @cached_property
    def followers(self) -> np.ndarray:
        """Indexes of the items that have a predecessor in their chain."""
        return np.delete(np.arange(len(self.values)), self.offsets[:-1])

    def steps(self, backward: bool) -> list[np.ndarray]:
        """Return the item indexes at each time step after the first, counting from the end if ``backward``."""
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = self.offsets[1:][order] - 1 if backward else self.offsets[:-1][order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(1, lengths.max(initial=1))
        )
        return [
            starts[:count] + (-step if backward else step)
            for step, count in enumerate(active_counts.tolist(), 1)
        ]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights[position, value]`` for the current, previous and next item, and a transition weight."""

    weights: np.ndarray
    stickiness: float

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Compute each item's marginal probability of state 1 with the forward-backward algorithm."""
        unary_scores = self.evidence(chains)
        forward, backward = (
            self.messages(unary_scores, chains.steps(reverse), reverse)
            for reverse in (False, True)
        )
        return sigmoid(forward + backward - unary_scores)

    def evidence(self, chains: ChainBatch) -> np.ndarray:
        """Compute each item's unary log odds from its own and its neighbours' features, ignoring transitions."""
        scores, prev_scores, next_scores = (
            weights[chains.values].sum(axis=1) for weights in self.weights
        )
        scores[chains.followers] += prev_scores[chains.followers - 1]
        scores[chains.followers - 1] += next_scores[chains.followers]
        return scores

    def messages(
        self, unary_scores: np.ndarray, steps: list[np.ndarray], backward: bool
    ) -> np.ndarray:
        """Run a forward or backward pass, returning each item's log odds given itself and the items on that side."""
        log_odds = unary_scores.copy()
        for indexes in steps:
            neighbour = log_odds[indexes + 1 if backward else indexes - 1]
            log_odds[indexes] += np.logaddexp(
                0, neighbour + self.stickiness
            ) - np.logaddexp(self.stickiness, neighbour)
        return log_odds


def fit_independent(
    chains: ChainBatch, labels: np.ndarray, penalty: float
) -> ChainModel:
    """Fit a logistic regression on each item's own features, with no neighbour or transition weights."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = logistic_loss(weights[chains.values].sum(axis=1), labels)
        return loss, _sum_by_feature_value(chains, residuals)

    weights = np.zeros((3, chains.n_values))
    weights[0] = minimize(loss_and_gradient, weights[0], penalty, iterations=60)
    return ChainModel(weights, 0.0)


def make_chain_loss(chains: ChainBatch, labels: np.ndarray):
    """Return a function mapping flattened parameters to the negative log-likelihood of ``labels`` and its gradient."""
    next_items = chains.followers
    prev_items = chains.followers - 1
    last_items = chains.offsets[1:] - 1
    n_self_transitions = int(np.sum(labels[next_items] == labels[prev_items]))
    steps = {reverse: chains.steps(reverse) for reverse in (False, True)}

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = _unflatten_model(params)
        unary_scores = model.evidence(chains)
        transition_weight = model.stickiness
        forward, backward = (
            model.messages(unary_scores, steps[reverse], reverse)
            for reverse in (False, True)
        )
        log_partition = (
            np.logaddexp(transition_weight, forward[prev_items]).sum()
            + np.logaddexp(0, forward[last_items]).sum()
        )
        residuals = sigmoid(forward + backward - unary_scores) - labels

        left = forward[prev_items]
        right = backward[next_items]
        self_transition_probs = sigmoid(
            transition_weight
            + np.logaddexp(0, left + right)
            - np.logaddexp(left, right)
        )
        next_residuals = np.zeros_like(residuals)
        prev_residuals = np.zeros_like(residuals)
        next_residuals[prev_items], prev_residuals[next_items] = (
            residuals[next_items],
            residuals[prev_items],
        )
        gradients = [
            _sum_by_feature_value(chains, errors)
            for errors in (residuals, next_residuals, prev_residuals)
        ]
        loss = (
            log_partition
            - unary_scores @ labels
            - transition_weight * n_self_transitions
        )
        return float(loss), np.concatenate(
            [*gradients, [self_transition_probs.sum() - n_self_transitions]]
        )

    return loss_and_gradient


def fit_chain(
    chains: ChainBatch, labels: np.ndarray, initial_model: ChainModel, penalty: float
) -> ChainModel:
    """Fit the CRF to ``labels`` by maximum likelihood, with regularization strength ``penalty``."""
    params = np.append(initial_model.weights.ravel(), initial_model.stickiness)
    return _unflatten_model(
        minimize(make_chain_loss(chains, labels), params, penalty, iterations=50)
    )


def _unflatten_model(params: np.ndarray) -> ChainModel:
    return ChainModel(params[:-1].reshape(3, -1), float(params[-1]))


def _sum_by_feature_value(chains: ChainBatch, residuals: np.ndarray) -> np.ndarray:
    return sum(
        np.bincount(column, residuals, chains.n_values) for column in chains.values.T
    )
