"""Divide-and-conquer closest-pair search over a task's local points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kentro.kernels.vectors import UNDERFLOW, Vectors, squared_norms

_LEAF_ROWS = 256
# Number of leading dimensions used for spatial partitioning. Distances always use all dimensions.
_SPLIT_AXES = 16
# Relative safety margin on lower bounds, far larger than any possible rounding error.
_ROUNDING_TOLERANCE = 1e-11


def _drop_excess_duplicates(vectors: Vectors, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector."""
    retained_rows = []
    for rows, matrix in vectors.by_length():
        if len(rows) > max_copies:
            order = np.lexsort(matrix.T)
            differs = (matrix[order[max_copies:]] != matrix[order[:-max_copies]]).any(
                axis=1
            )
            rows = rows[
                np.concatenate([order[:max_copies], order[max_copies:][differs]])
            ]
        retained_rows.append(rows)
    return np.concatenate(retained_rows)


class _ClosestPairSearch:
    """Track the ``count`` closest pairs so far, using the largest distance to prune the search."""

    def __init__(self, vectors: Vectors, count: int):
        self.vectors, self.count = vectors, count
        p90_length = int(np.sort(vectors.lengths)[len(vectors) * 9 // 10])
        self.axes = vectors.padded(min(p90_length, _SPLIT_AXES)).T
        # Splitting prunes less in higher dimensions, so switch to a matrix product earlier.
        self.leaf_rows = _LEAF_ROWS * min(1 + p90_length // _SPLIT_AXES, 4)
        self.first = self.second = np.empty(0, dtype=np.int64)
        self.distance = np.empty(0)
        self.reach_squared = np.inf

    def within(self, rows: np.ndarray) -> None:
        if len(rows) <= self.leaf_rows:
            self._compare(rows, rows, rows[:, None] < rows)
            return
        low, high = self._halves(rows)
        self.within(low)
        self.within(high)
        self.across(low, high)

    def across(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left_rows = self._near(left_rows, right_rows) if len(right_rows) else right_rows
        right_rows = self._near(right_rows, left_rows) if len(left_rows) else left_rows
        smaller, larger = sorted([left_rows, right_rows], key=len)
        if len(smaller) * len(larger) > self.leaf_rows**2:
            for half in self._halves(larger):
                self.across(smaller, half)
        elif len(smaller):
            self._compare(smaller, larger, True)

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        axes = self.axes.take(rows, axis=1)
        middle = len(rows) // 2
        # Mean absolute deviation is less sensitive to outliers than the range.
        spread = np.abs(axes - axes.mean(axis=1, keepdims=True)).sum(axis=1)
        rows = rows[np.argpartition(axes[spread.argmax()], middle)]
        return rows[:middle], rows[middle:]

    def _near(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return the rows within the search radius of the bounding box of ``other_rows``."""
        axes = self.axes.take(rows, axis=1)
        box = self.axes.take(other_rows, axis=1)
        gaps = axes - axes.clip(
            box.min(axis=1, keepdims=True), box.max(axis=1, keepdims=True)
        )
        return rows[np.square(gaps).sum(axis=0) <= self.reach_squared]

    def _compare(
        self, left_rows: np.ndarray, right_rows: np.ndarray, mask: np.ndarray | bool
    ) -> None:
        """Prune pairs by matrix-product lower bounds, then compute exact distances for the rest."""
        combined = self.vectors[np.concatenate([left_rows, right_rows])].padded()
        left, right = np.split(combined, [len(left_rows)])
        shifted = combined - combined[0]
        norms = (1 - _ROUNDING_TOLERANCE) * np.einsum("ij,ij->i", shifted, shifted)
        ones = np.ones(len(combined))
        # Compute |a|^2 + |b|^2 - 2ab as a single matrix product.
        bounds = (
            np.column_stack([norms, ones, -2 * shifted])[: len(left_rows)]
            @ np.column_stack([ones, norms, shifted])[len(left_rows) :].T
        )
        candidates = np.flatnonzero(~(bounds > self.reach_squared) & mask)
        if len(candidates) > self.count:
            candidates = candidates[
                np.argpartition(bounds.ravel()[candidates], self.count)
            ]
        # Evaluate the pairs with the lowest bounds first to shrink the search radius for the rest.
        for group in np.split(candidates, [self.count]):
            group = group[~(bounds.ravel()[group] > self.reach_squared)]
            if len(group):
                i, j = np.divmod(group, len(right_rows))
                self._offer(
                    left_rows[i],
                    right_rows[j],
                    np.sqrt(squared_norms(left[i] - right[j])),
                )

    def _offer(
        self, left_rows: np.ndarray, right_rows: np.ndarray, distance: np.ndarray
    ) -> None:
        first = np.concatenate([self.first, np.minimum(left_rows, right_rows)])
        second = np.concatenate([self.second, np.maximum(left_rows, right_rows)])
        distance = np.concatenate([self.distance, distance])
        best = np.lexsort((second, first, distance))[: self.count]
        self.first, self.second, self.distance = (
            first[best],
            second[best],
            distance[best],
        )
        if len(best) == self.count:
            self.reach_squared = (
                self.distance[-1] ** 2 * (1 + _ROUNDING_TOLERANCE) + UNDERFLOW
            )


def closest(count: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the ``count`` closest pairs, breaking ties by id. Rows must be sorted by id.

    If a boolean ``side`` column is present, only pairs from opposite sides are considered.
    """
    vectors = Vectors.of(rows["features"])
    search = _ClosestPairSearch(vectors, count)
    is_large = len(vectors) > _LEAF_ROWS
    indices = (
        _drop_excess_duplicates(vectors, count + 1)
        if is_large
        else np.arange(len(rows))
    )
    if "side" in rows.schema.names:
        side = rows["side"].to_numpy(zero_copy_only=False)[indices]
        search.across(indices[side], indices[~side])
    else:
        search.within(indices)
    ids = rows["point_id"].to_numpy()
    return pa.record_batch(
        {
            "model_key": rows["model_key"].take(search.first),
            "point_a": ids[search.first],
            "point_b": ids[search.second],
            "distance": search.distance,
        }
    )
