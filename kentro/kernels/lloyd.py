"""Lloyd iterations over a task's local points, with pre-aggregated totals for the rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kentro.kernels.sums import split_exact_parts, rounded_sum
from kentro.kernels.vectors import Vectors, estimate_distances, nearest, squared_norms

MAX_ITERATIONS = 100

# Fraction of the average movement added to each speed estimate, even for a stationary centroid.
_SPEED_MARGIN_FACTOR = 0.5
# Shrink a point's margin by this fraction of its distance so rounding error cannot break a tie.
_ROUNDING_TOLERANCE = 1e-9
_MAX_HORIZON = 1e100


class ClusterTotals(NamedTuple):
    """Per-cluster aggregates. ``lengths`` holds the maximum vector length in each cluster.

    ``sums`` is a stack of matrices whose sum is exact regardless of how points are partitioned.
    """

    sums: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    errors: np.ndarray

    def plus(self, other: ClusterTotals) -> ClusterTotals:
        return ClusterTotals(
            np.concatenate([self.sums, other.sums]),
            np.maximum(self.lengths, other.lengths),
            self.counts + other.counts,
            self.weights + other.weights,
            self.errors + other.errors,
        )

    def after_move(self, initial: np.ndarray, centroids: np.ndarray) -> ClusterTotals:
        """Return these totals with errors measured from ``centroids`` instead of ``initial``."""
        delta = centroids - initial
        cross_term = (
            (self.sums.sum(axis=0) - self.weights[:, None] * initial) * delta
        ).sum(axis=1)
        return self._replace(
            errors=self.errors - 2 * cross_term + self.weights * squared_norms(delta)
        )


class SettledPoints(NamedTuple):
    """Points whose assignments are fixed while every centroid stays within its ``leeway``."""

    totals: ClusterTotals
    leeway: np.ndarray


class Iteration(NamedTuple):
    """Updated centroids, the assignments that produced them, and the distance each one moved."""

    centroids: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    totals: ClusterTotals
    moves: np.ndarray

    @property
    def shift(self) -> float:
        return float(self.moves.sum())

    @property
    def speeds(self) -> np.ndarray:
        """Estimated centroid movement per iteration: the last move plus a radius-scaled margin."""
        radii = np.sqrt(np.abs(self.totals.errors) / np.maximum(self.totals.weights, 1))
        return self.moves + radii * (
            _SPEED_MARGIN_FACTOR * self.shift / (radii.sum() or 1)
        )


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop at a fixed point, after ``max_iterations``, or once the shift is below ``tolerance``.

    If ``min_gain`` is set, also stop once an iteration's relative error reduction falls below it.
    """

    max_iterations: int = MAX_ITERATIONS
    tolerance: float = 0.0
    min_gain: float = 0.0

    def __post_init__(self):
        if self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be at least 1, not {self.max_iterations}"
            )

    def reached(self, n_iterations: int, shift: float | np.ndarray, errors: Sequence):
        """Return whether a run should stop, elementwise if given an array of runs."""
        done = (
            (n_iterations >= self.max_iterations)
            | (shift == 0)
            | (shift < self.tolerance)
        )
        if self.min_gain and len(errors) > 1:
            return done | (errors[-1] > (1 - self.min_gain) * errors[-2])
        return done


def reduce_by_cluster(
    ufunc: np.ufunc, labels: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Reduce ``values`` by label in row order, preserving their dtype."""
    result = np.zeros(k, dtype=values.dtype)
    ufunc.at(result, labels, values)
    return result


class WeightedPoints:
    """Weighted points, flattened for single-pass aggregation by cluster."""

    def __init__(self, vectors: Vectors, weights: np.ndarray):
        self.vectors, self.weights = vectors, weights
        lengths = vectors.lengths
        offsets = np.cumsum(lengths) - lengths
        self._places = (np.arange(lengths.sum()) - offsets.repeat(lengths)).astype(
            np.int32
        )
        terms = vectors.values[vectors.starts.repeat(lengths) + self._places]
        terms *= weights.repeat(lengths)
        self._parts = split_exact_parts(terms)

    def sums(self, labels: np.ndarray, k: int, width: int) -> np.ndarray:
        flat_indices = (labels * width).repeat(self.vectors.lengths)
        flat_indices += self._places
        sums = [np.bincount(flat_indices, part, k * width) for part in self._parts]
        return np.array(sums, dtype=float).reshape(len(sums), k, width)

    def totals(
        self, labels: np.ndarray, distance: np.ndarray, k: int, width: int
    ) -> ClusterTotals:
        return ClusterTotals(
            self.sums(labels, k, width),
            reduce_by_cluster(np.maximum, labels, self.vectors.lengths, k),
            np.bincount(labels, minlength=k),
            reduce_by_cluster(np.add, labels, self.weights, k),
            reduce_by_cluster(np.add, labels, distance * distance * self.weights, k),
        )


def iterate(
    points: WeightedPoints,
    initial: np.ndarray,
    lengths: np.ndarray,
    settled: SettledPoints | None = None,
) -> Iterator[Iteration]:
    """Yield Lloyd iterations indefinitely, or until a settled point could be reassigned.

    ``initial`` holds the initial centroids, padded to the maximum vector length.
    """
    centroids = initial
    while True:
        # A centroid is as long as its longest member, so in a large model nearly all are long.
        labels, distance = nearest(points.vectors, centroids, to_the_last_bit=False)
        totals = points.totals(labels, distance, *initial.shape)
        if settled:
            totals = totals.plus(settled.totals.after_move(initial, centroids))
        non_empty = totals.counts > 0
        means = (
            rounded_sum(totals.sums) * (1.0 / np.maximum(totals.weights, 1))[:, None]
        )
        updated = np.where(non_empty[:, None], means, centroids)
        moves = np.sqrt(squared_norms(updated - centroids))
        centroids = updated
        lengths = np.where(non_empty, totals.lengths, lengths)
        yield Iteration(centroids, lengths, labels, totals, moves)
        if (
            settled
            and not (
                np.sqrt(squared_norms(centroids - initial)) <= settled.leeway
            ).all()
        ):
            return


def converge(
    points: WeightedPoints, seeds: Vectors, stopping: StoppingCriteria
) -> Iteration:
    """Run Lloyd's algorithm on fully in-memory points and return the final iteration."""
    initial = seeds.padded(max(seeds.width, points.vectors.width))
    errors = []
    for iteration in iterate(points, initial, seeds.lengths):
        errors.append(iteration.totals.errors.sum())
        if stopping.reached(len(errors), iteration.shift, errors):
            return iteration


def _stability_horizons(
    vectors: Vectors, centroids: np.ndarray, labels: np.ndarray, speeds: np.ndarray
) -> np.ndarray:
    """Return how many iterations each assignment stays valid if no centroid exceeds its speed.

    By the triangle inequality, a point can only be reassigned once the combined movement of its
    own centroid and another one reaches the difference between its distances to them.
    """
    closing_speeds = speeds[:, None] + speeds
    # Points are never reassigned between two stationary centroids, even on a tie.
    sentinels = np.where(
        (closing_speeds == 0) | np.eye(len(speeds), dtype=bool), _MAX_HORIZON, 0
    )
    horizons = np.empty(len(vectors))
    inverse_speeds = 1 / (closing_speeds + sentinels)
    for rows, _, sq_distances, error_bound in estimate_distances(vectors, centroids):
        assigned = np.arange(len(rows)), labels[rows]
        margins = np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)
        margins -= (
            margins[assigned] * (1 + _ROUNDING_TOLERANCE) + 2 * np.sqrt(error_bound)
        )[:, None]
        margins *= inverse_speeds.take(labels[rows], axis=0)
        margins += sentinels.take(labels[rows], axis=0)
        horizons[rows] = margins[assigned[0], margins.argmin(axis=1)]
    return horizons


def aggregate_settled_points(
    vectors: Vectors,
    weights: np.ndarray,
    centroids: np.ndarray,
    speeds: np.ndarray,
    max_unsettled: int,
    max_components: float = np.inf,
) -> tuple[ClusterTotals, float, np.ndarray]:
    """Aggregate all points except the ``max_unsettled`` that could be reassigned soonest.

    Fewer points are left unsettled if their total component count would exceed ``max_components``.
    Returns the totals, the number of iterations they stay valid at these ``speeds``, and the
    indices of the unsettled rows.
    """
    labels, distance = nearest(vectors, centroids, to_the_last_bit=False)
    horizon = 0.0
    is_unsettled = np.zeros(len(vectors), dtype=bool)
    if max_unsettled >= len(vectors) and vectors.lengths.sum() <= max_components:
        horizon = _MAX_HORIZON
        is_unsettled = ~is_unsettled
    elif max_unsettled:
        horizons = _stability_horizons(vectors, centroids, labels, speeds)
        cutoff = min(max_unsettled, len(vectors) - 1)
        least_stable = np.argpartition(horizons, cutoff)[: cutoff + 1]
        if vectors.lengths[least_stable].sum() > max_components:
            least_stable = least_stable[np.argsort(horizons[least_stable])]
            cutoff = np.cumsum(vectors.lengths[least_stable]).searchsorted(
                max_components, "right"
            )
        horizon = float(horizons[least_stable[cutoff]])
        is_unsettled = horizons < horizon
    is_settled = ~is_unsettled
    settled_points = WeightedPoints(vectors[is_settled], weights[is_settled])
    totals = settled_points.totals(
        labels[is_settled], distance[is_settled], *centroids.shape
    )
    return totals, horizon, np.flatnonzero(is_unsettled)
