"""Generative label model for noisy, correlated labeling functions with a latent binary class.

Each labeling function (LF) fires or abstains with a probability conditioned on the class and on
the vote of at most one parent LF. The dependencies form a maximum spanning forest over conditional
mutual information (Chow and Liu, 1968), so correlated LFs are not double-counted. Parameters and
structure are fitted by expectation maximization (EM), using only the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kentro.llm.linear import sigmoid

_PSEUDO_COUNT = 0.1
_MAX_ITERATIONS = 200
_FEW_LABELS = 20


@dataclass(frozen=True)
class LabelModel:
    """``pairs[c, i, j, a, b]`` is the expected count of class c where LFs i and j vote a and b."""

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Fit to rows of ``votes`` that occur ``counts`` times, with NaN for missing ``labels``.

        ``initial_probs`` is a rough positive-class probability per row, which breaks the symmetry
        between the classes. Once both classes have enough labels, the total weight of unlabeled
        rows is limited to the labeled count of the minority class. Otherwise, they could dominate
        the fit and align the classes with unrelated structure in the votes (Nigam et al., 2000).
        """
        is_unlabeled = np.isnan(labels)
        n_minority = min(counts[labels == 0].sum(), counts[labels == 1].sum())
        if n_minority >= _FEW_LABELS:
            counts = np.where(is_unlabeled, counts * n_minority / counts.sum(), counts)
        label_mask = np.where([labels == 1, labels == 0], -np.inf, 0)

        def run_em(probs: np.ndarray, parents: np.ndarray | None) -> tuple:
            log_likelihood = -np.inf
            for _ in range(_MAX_ITERATIONS):
                pairs = np.stack(
                    [_pair_counts(votes, counts * p) for p in (1 - probs, probs)]
                )
                model = cls(
                    pairs,
                    _maximum_spanning_forest(pairs) if parents is None else parents,
                )
                log_joint = model.log_joint(votes) + label_mask
                probs, previous = sigmoid(log_joint[1] - log_joint[0]), log_likelihood
                if (
                    log_likelihood := counts @ np.logaddexp(*log_joint)
                ) < previous + 1e-3:
                    break
            return model, probs, log_likelihood

        model, probs, log_likelihood = run_em(
            np.where(is_unlabeled, initial_probs, labels), None
        )
        # An edge may be an artifact of poor initialization. Prune those that barely help the fit.
        for lf in np.flatnonzero(model.parents >= 0):
            parents = np.where(np.arange(len(model.parents)) == lf, -1, model.parents)
            pruned_fit = run_em(probs, parents)
            if pruned_fit[-1] >= log_likelihood - np.log1p(counts.sum()):
                model, probs, log_likelihood = pruned_fit
        return model

    @property
    def prior(self) -> float:
        """The prior probability of the positive class."""
        class_counts = self.pairs[:, 0, 0].sum(axis=(1, 2))
        return class_counts[1] / class_counts.sum()

    @property
    def accuracies(self) -> np.ndarray:
        """For each LF, the probability of the positive class given that it fires."""
        fire_counts = np.diagonal(self.pairs[..., 1, 1], axis1=1, axis2=2)
        return fire_counts[1] / fire_counts.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations after controlling for the class."""
        observed = self.pairs[..., 1, 1]
        class_counts = self.pairs.sum(axis=(3, 4))
        expected = (
            self.pairs[..., 1, :].sum(axis=3)
            * self.pairs[..., 1].sum(axis=3)
            / class_counts
        )
        covariances = (observed - expected).sum(axis=0)
        std_devs = np.sqrt(np.maximum(np.diag(covariances), _PSEUDO_COUNT))
        return covariances / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        log_joint = self.log_joint(votes)
        return sigmoid(log_joint[1] - log_joint[0])

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each class and each row of votes."""
        log_probs = np.log([[1 - self.prior], [self.prior]])
        for lf, parent in enumerate(self.parents):
            counts = self.pairs[:, lf, parent]
            counts = counts if parent >= 0 else counts.sum(axis=2, keepdims=True)
            log_rates = np.log(counts / counts.sum(axis=1, keepdims=True))
            log_probs = (
                log_probs
                + log_rates[:, votes[:, lf], votes[:, parent] if parent >= 0 else 0]
            )
        return log_probs


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    both = (votes.T * weights) @ votes
    only_i = np.diag(both)[:, None] - both
    only_j = np.diag(both)[None, :] - both
    contingency = np.array(
        [[weights.sum() - both - only_i - only_j, only_j], [only_i, both]]
    )
    return np.maximum(contingency.transpose(2, 3, 0, 1), 0) + _PSEUDO_COUNT


def _maximum_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return each LF's parent or -1 (Prim). Edges must beat a two-parameter BIC penalty."""
    class_counts = pairs.sum(axis=(3, 4), keepdims=True)
    expected = (
        pairs.sum(axis=4, keepdims=True)
        * pairs.sum(axis=3, keepdims=True)
        / class_counts
    )
    gains = (pairs * np.log(pairs / expected)).sum(axis=(0, 3, 4))
    best_gains = np.full(len(gains), np.log1p(class_counts[:, 0, 0].sum()))
    parents = np.full(len(gains), -1)
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        lf = np.flatnonzero(is_unvisited)[best_gains[is_unvisited].argmax()]
        is_unvisited[lf] = False
        is_improved = is_unvisited & (gains[lf] > best_gains)
        parents[is_improved], best_gains[is_improved] = lf, gains[lf, is_improved]
    return parents
