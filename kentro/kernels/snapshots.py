"""Batched Lloyd's algorithm and nearest-neighbor distances for many small sets of vectors.

Sets of similar shape are padded into one array and processed in lockstep. Sums follow the order
of the vectors within each set, so each result is independent of the other sets in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kentro.kernels.lloyd import StoppingCriteria
from kentro.kernels.vectors import Vectors, to_column

_BLOCK_CELLS = 1 << 17


def _shapes(sets: pa.ListArray) -> np.ndarray:
    """Return each set's vector count and maximum vector length. Sets must be non-empty."""
    sizes = sets.value_lengths().to_numpy()
    lengths = sets.flatten().value_lengths().to_numpy()
    return np.column_stack(
        [sizes, np.maximum.reduceat(lengths, np.cumsum(sizes) - sizes)]
    )


def _iter_blocks(shapes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Bucket shapes by powers of two and yield the rows and width of each size-limited block."""
    buckets, bucket_ids = np.unique(
        np.ceil(np.log2(shapes)), axis=0, return_inverse=True
    )
    for bucket_id, (size_bits, width_bits) in enumerate(buckets.astype(int).tolist()):
        rows = np.flatnonzero(bucket_ids.ravel() == bucket_id)
        block_size = max(1, _BLOCK_CELLS >> size_bits + max(size_bits, width_bits))
        for block in np.split(rows, range(block_size, len(rows), block_size)):
            yield block, shapes[block, 1].max()


def _pad_and_stack(sets: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sets as one padded array, along with each vector's length (0 for padding)."""
    sizes = sets.value_lengths().to_numpy()
    vectors = Vectors.of(sets.flatten())
    is_valid = np.arange(sizes.max()) < sizes[:, None]
    values = np.zeros((*is_valid.shape, width))
    lengths = np.zeros(is_valid.shape, np.int64)
    values[is_valid], lengths[is_valid] = vectors.padded(width), vectors.lengths
    return values, lengths


def _pairwise_distances(
    left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Return a distance matrix for each set. Distances to padding in ``right`` are infinite."""
    sq_distances = np.where(right_lengths > 0, 0.0, np.inf)[:, None]
    for dim in range(left.shape[2]):
        sq_distances = sq_distances + np.square(
            left[:, :, None, dim] - right[:, None, :, dim]
        )
    return np.sqrt(sq_distances)


def _reduce_by_cluster(
    ufunc: np.ufunc, labels: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    result = np.zeros((len(labels), k, *values.shape[2:]), values.dtype)
    ufunc.at(result, (np.arange(len(labels))[:, None], labels), values)
    return result


def _converge(
    points: np.ndarray, lengths: np.ndarray, k: int, stopping: StoppingCriteria
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm per set and return the final centroids, their lengths, and labels."""
    counts = np.minimum(k, np.count_nonzero(lengths, axis=1))[:, None]
    k, active = counts.max(), np.arange(len(points))
    seeds = active[:, None], np.arange(k) * counts // (counts + 1)
    centroids = points[seeds]
    centroid_lengths = lengths[seeds] * (np.arange(k) < counts)
    labels = np.zeros_like(lengths)
    errors = np.full(len(points), np.inf)
    n_iterations = 0
    while len(active):
        active_points = points[active]
        previous = centroids[active]
        distances = _pairwise_distances(
            active_points, previous, centroid_lengths[active]
        )
        labels[active] = nearest = distances.argmin(axis=2)
        sizes = _reduce_by_cluster(np.add, nearest, np.sign(lengths[active]), k)[
            ..., None
        ]
        means = _reduce_by_cluster(np.add, nearest, active_points, k) * (
            1.0 / np.maximum(sizes, 1)
        )
        centroids[active] = updated = np.where(sizes > 0, means, previous)
        max_lengths = _reduce_by_cluster(np.maximum, nearest, lengths[active], k)
        centroid_lengths[active] = np.where(
            max_lengths > 0, max_lengths, centroid_lengths[active]
        )
        min_distances = np.take_along_axis(distances, nearest[..., None], 2)[..., 0] * (
            lengths[active] > 0
        )
        error_history = errors[active], np.square(min_distances).sum(axis=1)
        errors[active], n_iterations = error_history[-1], n_iterations + 1
        shifts = np.sqrt(np.square(updated - previous).sum(axis=2)).sum(axis=1)
        active = active[~stopping.reached(n_iterations, shifts, error_history)]
    return centroids, centroid_lengths, labels


def recluster(
    sets: pa.Array, weights: pa.Array, k: int, stopping: StoppingCriteria
) -> pa.ListArray:
    """Cluster each set, seeding from its first vectors. A null weight list is treated as zeros."""
    order, results = [], []
    for rows, width in _iter_blocks(_shapes(sets)):
        points, lengths = _pad_and_stack(sets.take(rows), width)
        centroids, centroid_lengths, labels = _converge(points, lengths, k, stopping)
        weight_lists, point_weights = weights.take(rows), np.zeros_like(lengths)
        point_weights[(lengths > 0) & np.asarray(weight_lists.is_valid())[:, None]] = (
            weight_lists.flatten().to_numpy()
        )
        is_valid, ones = centroid_lengths > 0, np.sign(lengths)
        totals = (
            _reduce_by_cluster(np.add, labels, x, is_valid.shape[1])
            for x in (ones, point_weights)
        )
        clusters = pa.StructArray.from_arrays(
            [
                to_column(centroids[is_valid], centroid_lengths[is_valid]),
                *(x[is_valid] for x in totals),
            ],
            ["centroid", "n_members", "weight"],
        )
        order.append(rows)
        results.append(
            pa.ListArray.from_arrays(np.cumsum([0, *is_valid.sum(axis=1)]), clusters)
        )
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(order)))


def drift(sets: pa.Array, previous_sets: pa.Array) -> pa.StructArray:
    """Return the mean and maximum nearest-neighbor distance from each set to its previous set."""
    means, maxima = np.zeros((2, len(sets)))
    for rows, width in _iter_blocks(np.maximum(_shapes(sets), _shapes(previous_sets))):
        current, lengths = _pad_and_stack(sets.take(rows), width)
        min_distances = _pairwise_distances(
            current, *_pad_and_stack(previous_sets.take(rows), width)
        ).min(axis=2)
        means[rows] = min_distances.mean(axis=1, where=lengths > 0)
        maxima[rows] = min_distances.max(axis=1, where=lengths > 0, initial=0)
    return pa.StructArray.from_arrays([means, maxima], ["mean_drift", "max_drift"])
