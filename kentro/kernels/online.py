"""The online k-means center-opening rule, applied to one model and one batch of its points.

A model is stored as its center history: when each center opened, and the resulting cost and
opening count. Center selection is sequential (``OnlineModel.grow``). Once the centers are known,
any task can evaluate a point against the model state at its arrival (``OnlineModel.assess``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kentro.kernels.vectors import (
    Vectors,
    distance_table,
    nearest,
    widened,
    with_columns,
)

# Algorithm constants: the number of seeds beyond k, the number of seed pairs used for the initial
# cost, the fallback cost when all seeds are identical, and the cost multiplier per phase.
EXTRA_SEEDS = 10
COST_PAIRS = 10
MIN_COST = 1e-9
COST_GROWTH = 10

ROLES = ("assigned", "opened", "seed")

# Precomputed columns for points whose model history includes only its last saved center: the
# nearest of all saved centers, its distance (NaN for other models), and the saved center count.
SAVED_MATCH_COLUMNS = ("_saved_id", "_saved_distance", "_n_saved")

# Number of points per screening chunk and per distance matrix.
_CHUNK_ROWS = 2048
_TABLE_ROWS = 96


@dataclass(frozen=True)
class OnlineRule:
    """An online k-means variant. ``kentro.operators.online`` builds the standard ones.

    ``k`` is the default for models that do not set their own. ``two_stage`` treats k as a target
    and derives a shorter phase from it. ``screened`` runs the screening test before the opening
    test. ``square_root`` uses the square root of the probability in both tests.
    """

    k: int
    seed: int
    two_stage: bool = False
    screened: bool = False
    square_root: bool = False

    def phase_length(self, k, floor=math.floor):
        """Return the openings per cost increase. Pass a matching ``floor`` if k is a column."""
        return floor((k - 11) / 5) if self.two_stage else k

    def passes(self, draw, distance, cost):
        """Return whether the random draw accepts a point at this distance from the model."""
        probability = distance * distance / cost
        return draw <= (np.sqrt(probability) if self.square_root else probability)


def _smallest_sorted(values: np.ndarray) -> np.ndarray:
    if len(values) > COST_PAIRS:
        values = np.partition(values, COST_PAIRS)[:COST_PAIRS]
    return np.sort(values)


def first_cost(seeds: np.ndarray) -> float:
    """Return the initial cost: half the sum of the smallest squared distances between seeds.

    If that is zero, fall back to the smallest positive distances, and then to ``MIN_COST``.
    """
    smallest = positive = np.empty(0)
    for start in range(0, len(seeds), _TABLE_ROWS):
        distance_matrix = distance_table(seeds[start : start + _TABLE_ROWS], seeds)
        pair_distances = distance_matrix[
            np.tri(*distance_matrix.shape, k=start - 1, dtype=bool)
        ]
        smallest = _smallest_sorted(np.concatenate([smallest, pair_distances]))
        positive = _smallest_sorted(
            np.concatenate([positive, pair_distances[pair_distances > 0]])
        )
    for distances in (smallest, positive):
        if (
            len(distances)
            and (cost := float(np.cumsum(distances * distances)[-1]) / 2) > 0
        ):
            return cost
    return MIN_COST


class PointBatch(NamedTuple):
    """The input columns used by the opening rule."""

    ids: np.ndarray
    vectors: Vectors
    epochs: np.ndarray
    screen_draws: np.ndarray
    open_draws: np.ndarray
    saved_distances: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> PointBatch:
        extras = (
            rows[name].to_numpy() for name in ("_epoch", "_screen_draw", "_open_draw")
        )
        is_matched = "_saved_distance" in rows.schema.names
        saved = (
            rows["_saved_distance"].to_numpy()
            if is_matched
            else np.full(len(rows), np.nan)
        )
        return cls(
            rows["point_id"].to_numpy(), Vectors.of(rows["features"]), *extras, saved
        )

    def take(self, rows: np.ndarray | slice) -> PointBatch:
        return PointBatch(*(column[rows] for column in self))


class AssignmentResult(NamedTuple):
    """Each point's visible center count per stage, screening result, and nearest center."""

    n_known: np.ndarray
    n_live: np.ndarray
    candidate: np.ndarray
    index: np.ndarray
    distance: np.ndarray


class OnlineModel:
    """A model's centers in opening order, restored from its history rows.

    Rows with a null ``opened_at`` come from a previous run and are visible to every point.
    ``costs[n]`` and ``openings[n]`` hold the state when the model had n centers. The cost is
    NaN until seeding completes.
    """

    def __init__(self, rule: OnlineRule, history: pa.RecordBatch | None):
        self.rule, self.k = rule, rule.k
        self.ids = self.opened_at = self.epochs = np.empty(0, dtype=np.int64)
        self.centers = np.empty((0, 0))
        self.costs, self.openings = [math.nan], [0]
        if history:
            self._restore(history)

    def _restore(self, history: pa.RecordBatch) -> None:
        self.k = history["k"][0].as_py() or self.k
        if history["center_id"].null_count:
            history = history.filter(history["center_id"].is_valid())
        if not history:
            return
        history = history.take(np.argsort(history["center_id"].to_numpy()))
        n_saved = history["opened_at"].null_count
        self.ids = history["center_id"].to_numpy()
        self.centers = Vectors.of(history["center"]).padded()
        self.opened_at = history["opened_at"][n_saved:].to_numpy()
        self.epochs = history["epoch"][n_saved:].to_numpy()
        self.costs += history["cost"].to_numpy(zero_copy_only=False).tolist()
        self.openings += history["openings"].to_numpy().tolist()
        if n_saved >= self.n_seeds and math.isnan(self.costs[n_saved]):
            self.costs[n_saved] = first_cost(self.centers[:n_saved])

    @property
    def n_seeds(self) -> int:
        return self.rule.phase_length(self.k) + EXTRA_SEEDS

    def n_centers_before(self, ids: np.ndarray, inclusive: bool = False) -> np.ndarray:
        """Return the center count just before each point, or just after it if ``inclusive``."""
        n_opened = np.searchsorted(
            self.opened_at, ids, "right" if inclusive else "left"
        )
        return len(self.ids) - len(self.opened_at) + n_opened

    def _nearest(
        self, points: PointBatch, n_centers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest center index and distance among the first ``n_centers``.

        The index is -1 if the point's precomputed saved center is at least as close.
        """
        positions = np.arange(max_centers := n_centers.max(initial=0))
        all_visible = n_centers.min(initial=max_centers) == max_centers
        visible = (
            None if all_visible else lambda rows: positions < n_centers[rows, None]
        )
        index, distance = nearest(points.vectors, self.centers[:max_centers], visible)
        use_saved = points.saved_distances <= distance
        index[use_saved], distance[use_saved] = -1, points.saved_distances[use_saved]
        return index, distance

    def assess(self, points: PointBatch) -> AssignmentResult:
        """Screen each point as of the start of its epoch, and assign candidates as of arrival."""
        n_live = self.n_centers_before(points.ids)
        if not self.rule.screened:
            all_candidates = np.ones(len(n_live), dtype=bool)
            return AssignmentResult(
                n_live, n_live, all_candidates, *self._nearest(points, n_live)
            )
        n_known = (
            len(self.ids)
            - len(self.epochs)
            + np.searchsorted(self.epochs, points.epochs)
        )
        index, distance = self._nearest(points, n_known)
        cost = np.take(self.costs, n_known)
        is_candidate = np.isnan(cost) | self.rule.passes(
            points.screen_draws, distance, cost
        )
        is_stale = is_candidate & (n_live > n_known)
        index[is_stale], distance[is_stale] = self._nearest(
            points.take(is_stale), n_live[is_stale]
        )
        return AssignmentResult(n_known, n_live, is_candidate, index, distance)

    def contenders(self, points: PointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of pending points that would open a center if run next.

        Distances never increase and the cost never decreases, so all other points can be pruned.
        """
        assignment = self.assess(points)
        is_accepted = self.rule.passes(
            points.open_draws, assignment.distance, self.costs[-1]
        )
        rows = np.flatnonzero(
            assignment.candidate & (is_accepted | math.isnan(self.costs[-1]))
        )
        return rows, assignment.distance[rows]

    def grow(self, points: PointBatch) -> None:
        """Process the next points in order and add the centers they open."""
        n_seeded = self._seed(points) if math.isnan(self.costs[-1]) else 0
        for start in range(n_seeded, len(points.ids), _CHUNK_ROWS):
            chunk = points.take(slice(start, start + _CHUNK_ROWS))
            while len(chunk.ids):
                rows, distance = self.contenders(chunk)
                if len(rows):
                    self._contest(
                        chunk.take(rows[:_TABLE_ROWS]), distance[:_TABLE_ROWS]
                    )
                chunk = chunk.take(rows[_TABLE_ROWS:])

    def _seed(self, points: PointBatch) -> int:
        seeds = points.take(slice(self.n_seeds - len(self.ids)))
        self._add(seeds)
        self.costs += [math.nan] * len(seeds.ids)
        self.openings += [0] * len(seeds.ids)
        if len(self.ids) == self.n_seeds:
            self.costs[-1] = first_cost(self.centers)
        return len(seeds.ids)

    def _contest(self, points: PointBatch, distance: np.ndarray) -> None:
        """Open centers sequentially, since each one can lower the probability of later ones."""
        rule = self.rule
        cost = self.costs[-1]
        openings = self.openings[-1]
        vectors = points.vectors.padded()
        distance_matrix = distance_table(vectors, vectors)
        is_candidate = np.ones(len(distance), dtype=bool)
        opened_rows = []
        for row, draw in enumerate(points.open_draws):
            if not (is_candidate[row] and rule.passes(draw, distance[row], cost)):
                continue
            openings += 1
            if openings >= rule.phase_length(self.k):
                cost, openings = cost * COST_GROWTH, 0
            opened_rows.append(row)
            self.costs.append(cost)
            self.openings.append(openings)
            distance = np.minimum(distance, distance_matrix[row])
            if rule.screened:
                same_epoch = points.epochs == points.epochs[row]
                is_candidate &= same_epoch | rule.passes(
                    points.screen_draws, distance, cost
                )
        self._add(points.take(np.array(opened_rows)))

    def _add(self, points: PointBatch) -> None:
        first_id = self.ids[-1] + 1 if len(self.ids) else 1
        self.ids = np.concatenate([self.ids, first_id + np.arange(len(points.ids))])
        self.opened_at = np.concatenate([self.opened_at, points.ids])
        self.epochs = np.concatenate([self.epochs, points.epochs])
        centers = widened(self.centers, points.vectors.width)
        self.centers = np.concatenate(
            [centers, points.vectors.padded(centers.shape[1])]
        )

    def label(self, rows: pa.RecordBatch, points: PointBatch) -> pa.RecordBatch:
        """Add assignment columns to ``rows``. The model must already hold any centers they open."""
        assignment = self.assess(points)
        costs = np.array(self.costs)
        n_after = self.n_centers_before(points.ids, inclusive=True)
        is_center = n_after > assignment.n_live
        index = np.where(is_center, assignment.n_live, assignment.index)
        center_ids = self.ids[index]
        n_known = assignment.n_known
        if "_saved_id" in rows.schema.names:
            center_ids = np.where(index < 0, rows["_saved_id"].to_numpy(), center_ids)
            n_known = n_known + rows["_n_saved"].to_numpy() - 1
        return with_columns(
            rows,
            stage=assignment.candidate + 1,
            role=is_center * (1 + np.isnan(costs[assignment.n_live])),
            center_id=center_ids,
            distance=np.where(is_center, 0.0, assignment.distance),
            n_known=n_known,
            k=np.full(len(n_after), self.k),
            model_cost=costs[n_after],
            openings=np.take(self.openings, n_after),
        )


def cluster(
    rule: OnlineRule, rows: pa.RecordBatch, history: pa.RecordBatch | None = None
) -> pa.RecordBatch:
    """Cluster a model's next points and return their assignments. Rows must be sorted by id."""
    model = OnlineModel(rule, history)
    points = PointBatch.of(rows)
    model.grow(points)
    return model.label(rows, points)


def new_centers(
    rule: OnlineRule, rows: pa.RecordBatch, history: pa.RecordBatch
) -> pa.RecordBatch:
    """Like :func:`cluster`, but return only the points that became centers."""
    model = OnlineModel(rule, history)
    points = PointBatch.of(rows)
    model.grow(points)
    center_rows = np.flatnonzero(np.isin(points.ids, model.opened_at))
    return model.label(rows.take(center_rows), points.take(center_rows))


def contenders(
    rule: OnlineRule, rows: pa.RecordBatch, history: pa.RecordBatch
) -> pa.RecordBatch:
    """Filter pending points to those that could still open a center."""
    eligible_rows, _ = OnlineModel(rule, history).contenders(PointBatch.of(rows))
    return rows.take(eligible_rows)


def label(
    rule: OnlineRule, rows: pa.RecordBatch, history: pa.RecordBatch
) -> pa.RecordBatch:
    """Return assignments for any subset of a model's points, given its complete history."""
    return OnlineModel(rule, history).label(rows, PointBatch.of(rows))
