"""Vectorized distance computations.

A matrix product quickly estimates all distances within a known error bound. Exact distances are
then computed only for nearest-center candidates, so results are exact and independent of batching.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Distances are estimated in blocks that fit in the CPU cache.
_BLOCK_CELLS = 1 << 16
# Up to this many component differences, brute force is faster than estimation. Each component also
# takes a few NumPy calls, whose overhead is roughly that of _CELLS_PER_CALL cells.
_SMALL_INPUT_COMPONENTS = 24_000
_CELLS_PER_CALL = 1000
# Upper bounds of the length buckets. Vectors are padded per bucket so that a few very long ones
# do not inflate the cost of all the others.
_LENGTH_CLASSES = np.array([16, 128, 1024])
# Inputs whose padded size exceeds this many cells are padded in chunks and not cached.
_PADDED_CELLS = 1 << 20
# A conservative bound on the relative rounding error that each component adds to an estimate.
_ROUNDING_TOLERANCE = 1e-14
# Doubles below this are subnormal and lose precision, so a relative bound no longer holds.
UNDERFLOW = np.finfo(float).tiny


class Vectors:
    """A view of an Arrow ``list<double>`` column that is cheap to index."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.starts = starts
        self.lengths = lengths
        self._classes = None

    @classmethod
    def of(cls, column: pa.ListArray) -> Vectors:
        offsets = column.offsets.to_numpy()
        values = column.values.to_numpy(zero_copy_only=False)
        return cls(values, offsets[:-1], offsets[1:] - offsets[:-1])

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.values, self.starts[rows], self.lengths[rows])

    @property
    def width(self) -> int:
        """The maximum vector length."""
        return int(self.lengths.max(initial=0))

    def padded(self, width: int | None = None) -> np.ndarray:
        """Return all vectors as one matrix, truncated or zero-padded to ``width``."""
        positions = np.arange(self.width if width is None else width)[:, None]
        components = self.values.take(self.starts + positions, mode="clip")
        return np.where(positions < self.lengths, components, 0.0).T

    def _rows_by_length(self) -> list[np.ndarray]:
        buckets = _LENGTH_CLASSES.searchsorted(self.lengths)
        return [
            (buckets == bucket).nonzero()[0]
            for bucket in np.bincount(buckets).nonzero()[0]
        ]

    def by_length(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and padded matrix of each length bucket."""
        if self._classes is None:
            self._classes = [
                (rows, self[rows].padded()) for rows in self._rows_by_length()
            ]
        return self._classes

    def in_pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`by_length`, but split large buckets into chunks of bounded size."""
        if self._classes is not None or len(self) * self.width <= _PADDED_CELLS:
            yield from self.by_length()
            return
        buckets = [
            (rows, int(self.lengths[rows].max())) for rows in self._rows_by_length()
        ]
        if sum(len(rows) * width for rows, width in buckets) <= _PADDED_CELLS:
            yield from self.by_length()
            return
        for rows, width in buckets:
            chunk_size = max(1, 2 * _BLOCK_CELLS // max(width, 1))
            for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
                yield chunk, self[chunk].padded(width)


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad ``matrix`` on the right to at least ``width`` columns."""
    padding = width - matrix.shape[1]
    return (
        np.hstack([matrix, np.zeros((len(matrix), padding))]) if padding > 0 else matrix
    )


def to_column(matrix: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert a padded matrix to an Arrow list array, truncating each row to its length."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    )


def with_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return ``rows`` with the given columns appended."""
    names = [*rows.schema.names, *columns]
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], names)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Sum the squares of each row from left to right, an order that ``sum`` does not guarantee."""
    squares = np.square(vectors)
    n_rows, width = squares.shape
    return (
        reduce(np.add, squares.T)
        if 8 * width < n_rows
        else squares.cumsum(axis=1)[:, -1]
    )


def distance_table(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise distances between two small sets of vectors padded to the same width."""
    return np.sqrt(sum(np.square(x[:, None] - y) for x, y in zip(rows.T, columns.T)))


class DistanceEstimates(NamedTuple):
    """A block's row indices, vectors, and estimated squared distances to all centers.

    The error of each estimate is at most its row's ``slack`` plus a relative rounding error.
    """

    rows: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    slack: np.ndarray


def estimate_distances(
    points: Vectors, centers: np.ndarray
) -> Iterator[DistanceEstimates]:
    """Estimate squared distances from ``points`` to all rows of ``centers``, a block at a time."""
    block_size = max(1, _BLOCK_CELLS // len(centers))
    for rows, matrix in points.in_pieces():
        width = matrix.shape[1]
        # Use one of the centers as the origin to keep the norms, and thus the error, small.
        shifted = widened(centers, width).copy()
        origin = shifted[0, :width].copy()
        shifted[:, :width] -= origin
        rhs = np.ones((width + 2, len(centers)))
        rhs[:width], rhs[width] = -2 * shifted[:, :width].T, np.square(shifted).sum(
            axis=1
        )
        for start in range(0, len(rows), block_size):
            vectors = matrix[start : start + block_size]
            lhs = np.ones((width + 2, len(vectors)))
            lhs[:width] = vectors.T - origin[:, None]
            lhs[-1] = np.square(lhs[:width]).sum(axis=0)
            slack = lhs[-1] * (_ROUNDING_TOLERANCE * shifted.shape[1]) + UNDERFLOW
            yield DistanceEstimates(
                rows[start : start + block_size], vectors, lhs.T @ rhs, slack
            )


def _distances_to_chosen_centers(
    vectors: np.ndarray,
    centers: np.ndarray,
    center_ids: np.ndarray,
    needs_exact: np.ndarray,
) -> np.ndarray:
    """Compute each vector's distance to its chosen center, bit-exact where ``needs_exact``."""
    width = vectors.shape[1]
    sq_dists = squared_norms(
        vectors - widened(centers[:, :width], width).take(center_ids, axis=0)
    )
    if centers.shape[1] > width:
        tail_squares = np.square(centers[:, width:])
        tail_sums = tail_squares.sum(axis=1)[center_ids]
        exact_rows = np.flatnonzero(needs_exact & (tail_sums != 0))
        terms = np.column_stack(
            [sq_dists[exact_rows], tail_squares[center_ids[exact_rows]]]
        )
        sq_dists += tail_sums
        sq_dists[exact_rows] = terms.cumsum(axis=1)[:, -1]
    return np.sqrt(sq_dists)


def _nearest_brute_force(
    points: np.ndarray,
    centers: np.ndarray,
    mask_fn: Callable[[np.ndarray], np.ndarray] | None,
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(points))
    distances = distance_table(points, centers)
    if mask_fn is not None:
        distances = np.where(mask_fn(rows), distances, np.nan)
    # Viewed as integers, non-negative doubles keep their order and NaN sorts last.
    index = distances.view(np.uint64).argmin(axis=1)
    return index, distances[rows, index]


def nearest(
    points: Vectors,
    centers: np.ndarray,
    mask_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    to_the_last_bit: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest center; ties go to the lowest index.

    ``mask_fn(rows)`` returns a mask of the centers eligible for those rows. A point with no
    eligible center gets a NaN distance. The index always agrees with the column function
    ``distance``. If ``to_the_last_bit`` is set, the distance also matches it bit for bit, which is
    slow when most points have far fewer dimensions than their nearest center.
    """
    index = np.zeros(len(points), dtype=np.int64)
    distance = np.full(len(points), np.nan)
    if not (len(centers) and len(points)):
        return index, distance
    width = max(points.width, centers.shape[1])
    if (
        len(points) * len(centers) + _CELLS_PER_CALL
    ) * width <= _SMALL_INPUT_COMPONENTS:
        return _nearest_brute_force(
            points.padded(width), widened(centers, width), mask_fn
        )
    tolerance = 1 + _ROUNDING_TOLERANCE * centers.shape[1]
    for rows, vectors, sq_dists, slack in estimate_distances(points, centers):
        if mask_fn is not None:
            sq_dists = np.where(is_eligible := mask_fn(rows), sq_dists, np.inf)
        # Any eligible estimate bounds the minimum, and doubles compare faster as integers.
        upper_bound = sq_dists[
            np.arange(len(rows)), sq_dists.view(np.int64).argmin(axis=1)
        ]
        is_candidate = ~(
            sq_dists > (np.abs(upper_bound) * tolerance + 2 * slack)[:, None]
        )
        if mask_fn is not None:
            is_candidate &= is_eligible
        row, center = np.divmod(is_candidate.ravel().nonzero()[0], len(centers))
        needs_exact = to_the_last_bit | (np.bincount(row)[row] > 1)
        dists = _distances_to_chosen_centers(
            vectors.take(row, axis=0), centers, center, needs_exact
        )
        if (is_duplicate := row[1:] == row[:-1]).any():
            best = np.lexsort((dists, row))[np.concatenate([[True], ~is_duplicate])]
            row = row[best]
            center = center[best]
            dists = dists[best]
        index[rows[row]], distance[rows[row]] = center, dists
    return index, distance
