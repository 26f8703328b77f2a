"""Gradient-boosted trees for binary classification on small integer features.

Trees are grown level by level from histograms of the logistic loss's gradients and Hessians
(Chen and Guestrin, "XGBoost", KDD 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kentro.llm.linear import minimize, sigmoid

N_VALUES = 64

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    An example goes right if its value for the node's feature exceeds the threshold in ``limits``.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble to rows of integer features below ``N_VALUES``."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            grad, hess = probs - labels, probs * (1 - probs)
            nodes, levels = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                features, thresholds = _best_splits(
                    examples, nodes, 1 << level, grad, hess
                )
                levels.append((features, thresholds))
                values = examples[np.arange(len(nodes)), features[nodes]]
                nodes = 2 * nodes + (values > thresholds[nodes])
            sum_grad, sum_hess = (
                np.bincount(nodes, weights, 1 << depth) for weights in (grad, hess)
            )
            leaves = -learning_rate * sum_grad / (sum_hess + _LEAF_PENALTY)
            margins += leaves[nodes]
            trees.append((*map(np.concatenate, zip(*levels)), leaves))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), len(trees)), np.int64)
        n_internal = self.features.shape[1]
        for _ in range(n_internal.bit_length()):
            goes_right = (
                examples[rows, self.features[trees, nodes]] > self.limits[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def _best_splits(
    examples: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node."""
    shape = n_nodes, examples.shape[1], N_VALUES
    bins = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * N_VALUES + examples
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(bins, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (grad, hess)
    )
    left_gain = cum_grad**2 / (cum_hess + _LEAF_PENALTY)
    right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), N_VALUES
    )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * margins + params[1]
        errors = sigmoid(logits) - targets
        loss = np.logaddexp(0, logits).sum() - logits @ targets
        return loss, np.array([errors @ margins, errors.sum()])

    return tuple(minimize(objective, np.array([1.0, 0.0]), tolerance=1e-9))
