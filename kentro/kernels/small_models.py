"""The center-opening rule, vectorized across many models that each have only a few new points.

In a streaming micro-batch most models receive only a few points, so per-model setup dominates
the runtime. Instead, models are padded into one array and processed in lockstep, one point per
model per step. The result is bit-for-bit identical to that of ``online.cluster``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kentro.kernels.online import (
    COST_GROWTH,
    EXTRA_SEEDS,
    PointBatch,
    OnlineRule,
    first_cost,
)
from kentro.kernels.vectors import Vectors, with_columns

# Models that exceed this point count or the largest width class are faster to run individually.
_MAX_POINTS = 64
_WIDTH_CLASSES = np.array([4, 16, 128])
_BLOCK_CELLS = 1 << 20


class _SavedState(NamedTuple):
    """Per-model counters and offsets into flat arrays of all centers, stored in opening order."""

    k: np.ndarray
    costs: np.ndarray
    openings: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    ids: np.ndarray
    vectors: Vectors

    @classmethod
    def of(
        cls,
        rule: OnlineRule,
        n_models: int,
        history: pa.RecordBatch | None,
        owners: np.ndarray | None,
    ) -> _SavedState:
        k = np.full(n_models, rule.k)
        costs = np.full(n_models, np.nan)
        openings, counts, widths = np.zeros((3, n_models), dtype=np.int64)
        ids = np.empty(0, dtype=np.int64)
        vectors = Vectors(np.empty(0), ids, ids)
        if history:
            models, first_rows = np.unique(owners, return_index=True)
            model_k = history["k"].fill_null(0).to_numpy()[first_rows]
            k[models] = np.where(model_k == 0, rule.k, model_k)
            is_center = np.asarray(history["center_id"].is_valid())
            history = history.filter(is_center)
            owners = owners[is_center]
        if history:
            order = np.lexsort((history["center_id"].to_numpy(), owners))
            ids = history["center_id"].to_numpy()[order]
            vectors = Vectors.of(history["center"])[order]
            counts = np.bincount(owners, minlength=n_models)
            last_rows = order[np.cumsum(counts)[counts > 0] - 1]
            costs[counts > 0] = history["cost"].to_numpy(zero_copy_only=False)[
                last_rows
            ]
            openings[counts > 0] = history["openings"].to_numpy()[last_rows]
            np.maximum.at(widths, owners, vectors.lengths.astype(np.int64))
        return cls(
            k, costs, openings, counts, np.cumsum(counts) - counts, widths, ids, vectors
        )


class _StepResult(NamedTuple):
    """Row indices and assignments for a single step, with one point per active model."""

    row: np.ndarray
    stage: np.ndarray
    role: np.ndarray
    center_id: np.ndarray
    distance: np.ndarray
    n_known: np.ndarray
    k: np.ndarray
    model_cost: np.ndarray
    openings: np.ndarray


def _iter_steps(
    rule: OnlineRule,
    saved: _SavedState,
    points: PointBatch,
    offsets: np.ndarray,
    models: np.ndarray,
    width: int,
) -> Iterator[_StepResult]:
    """Advance ``models`` in lockstep and yield the result of each step.

    ``models`` must be sorted by descending point count. ``offsets`` delimits each model's points.
    """
    starts = offsets[models]
    n_points = np.diff(offsets)[models]
    k, cost, openings, n = (column[models] for column in saved[:4])
    phase, slots = rule.phase_length(k, np.floor), np.arange((n + n_points).max())
    occupied = slots < n[:, None]
    saved_rows = (saved.firsts[models, None] + slots)[occupied]
    centers = np.zeros((width, *occupied.shape))
    ids = np.zeros(occupied.shape, dtype=np.int64)
    centers[:, occupied], ids[occupied] = (
        saved.vectors[saved_rows].padded(width).T,
        saved.ids[saved_rows],
    )
    for step in range(n_points[0]):
        active = np.arange(np.count_nonzero(n_points > step))
        k, phase, cost, openings, n = (
            x[: len(active)] for x in (k, phase, cost, openings, n)
        )
        rows, n_slots = starts[active] + step, n.max() + 1
        vectors = points.vectors[rows].padded(width).T
        sq_distances = reduce(
            np.add, np.square(vectors[:, :, None] - centers[:, : len(active), :n_slots])
        )
        distance_matrix = np.where(
            slots[:n_slots] < n[:, None], np.sqrt(sq_distances), np.inf
        )
        nearest = distance_matrix.argmin(axis=1)
        is_seeding = np.isnan(cost)
        opens_center = rule.passes(
            points.open_draws[rows], distance_matrix[active, nearest], cost
        )
        is_center = is_seeding | opens_center
        # Write every point to the next free slot; the slot is reused unless it becomes a center.
        centers[:, active, n], ids[active, n] = (
            vectors,
            np.where(n > 0, ids[active, n - 1], 0) + 1,
        )
        center_ids = ids[active, np.where(is_center, n, nearest)]
        distance = np.where(is_center, 0.0, distance_matrix[active, nearest])
        n_known, n, ends_phase = (
            n,
            n + is_center,
            opens_center & (openings + 1 >= phase),
        )
        cost = np.where(ends_phase, cost * COST_GROWTH, cost)
        openings = np.where(is_seeding | ends_phase, 0, openings + opens_center)
        for model in np.flatnonzero(is_seeding & (n == phase + EXTRA_SEEDS)):
            cost[model] = first_cost(centers[:, model, : n[model]].T)
        stage = np.full(len(active), 2)
        role = is_center * (1 + is_seeding)
        yield _StepResult(
            rows, stage, role, center_ids, distance, n_known, k, cost, openings
        )


def cluster_in_step(
    rule: OnlineRule,
    rows: pa.RecordBatch,
    owners: np.ndarray,
    history: pa.RecordBatch | None = None,
    history_owners: np.ndarray | None = None,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Cluster the small models' next points; return assignments and a mask of processed models.

    ``owners`` holds the zero-based model index of each row. Screened rules are not supported.
    """
    points = PointBatch.of(rows)
    n_points = np.bincount(owners)
    saved = _SavedState.of(rule, len(n_points), history, history_owners)
    offsets = np.append(0, np.cumsum(n_points))
    widths = np.maximum(
        np.maximum.reduceat(points.vectors.lengths, offsets[:-1]), saved.widths
    )
    is_seeded = saved.counts >= rule.phase_length(saved.k, np.floor) + EXTRA_SEEDS
    missing_cost = is_seeded & np.isnan(saved.costs)
    is_eligible = (
        (n_points <= _MAX_POINTS) & (widths <= _WIDTH_CLASSES[-1]) & ~missing_cost
    )
    is_duplicate_id = (points.ids[1:] == points.ids[:-1]) & (owners[1:] == owners[:-1])
    is_eligible[owners[1:][is_duplicate_id]] = False
    width_classes = _WIDTH_CLASSES.searchsorted(widths)
    step_results = []
    for width_class in np.unique(width_classes[is_eligible]):
        models = np.flatnonzero(is_eligible & (width_classes == width_class))
        models, width = models[np.argsort(-n_points[models])], widths[models].max()
        block_size = max(
            1, _BLOCK_CELLS // (width * (saved.counts + n_points)[models].max())
        )
        for block in np.split(models, range(block_size, len(models), block_size)):
            step_results += _iter_steps(rule, saved, points, offsets, block, width)
    if not step_results:
        return rows.slice(0, 0), is_eligible
    columns = dict(zip(_StepResult._fields, map(np.concatenate, zip(*step_results))))
    order = np.argsort(columns.pop("row"))
    sorted_columns = {name: column[order] for name, column in columns.items()}
    return with_columns(rows.filter(is_eligible[owners]), **sorted_columns), is_eligible
