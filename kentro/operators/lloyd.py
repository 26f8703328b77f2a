"""Lloyd's algorithm for any number of models of any size.

A light model runs to completion in a single task. A heavy model stays distributed as cached
blocks, and each pass over them aggregates per-cluster totals. Most points are far from a cluster
boundary and cannot be reassigned in the next few iterations. A full pass therefore also extracts
the *border*, the fraction of points closest to another cluster. The model then iterates on the
border and the totals for as long as all other assignments are guaranteed not to change. A border
too large for one task also stays distributed, and border-only passes reduce it in the same way.
The result matches one full pass per iteration but takes far fewer passes, at any model size.

Sums are exact, so the clusters do not depend on the execution path or the partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.vectors import collect_in_order
from kentro.kernels.lloyd import (
    WeightedPoints,
    SettledPoints,
    StoppingCriteria,
    ClusterTotals,
    iterate,
    aggregate_settled_points,
)
from kentro.kernels.vectors import (
    Vectors,
    squared_norms,
    to_column,
    widened,
    with_columns,
)
from kentro.operators.models import get_top_centers
from kentro.operators.nearest import centers_as_points
from kentro.operators.points import Points, by_model
from kentro.plans.lineage import materialize, materialize_and_measure
from kentro.plans.sizing import SizeLimits, estimate_row_bytes
from kentro.plans.skew import GROUP_BYTES_COL, GroupSplit
from kentro.plans.tasks import (
    Kernel,
    empty_table,
    deserialize_blocks,
    iter_block_chunks,
    map_groups,
    pack_blocks,
    serialize_block,
)

# Memory multiplier for an iterating task, which holds its points raw, padded and split for exact
# summation. Pass it as ``room`` to ``by_model`` when sizing points for :func:`lloyd`.
ITERATION_HEADROOM = 4

# One row per model: its cluster state and the metrics of each completed iteration.
_FIT_SCHEMA = (
    "centroids array<array<double>>, n_members array<bigint>, weights array<bigint>, "
    "speeds array<double>, errors array<double>, n_empty array<bigint>, shifts array<double>, "
    "finished boolean"
)
# Partial aggregate from one pass: serialized blocks of cluster totals and undecided points.
_PARTIAL_AGGREGATE_SCHEMA = (
    "point_id bigint, n_components bigint, clusters binary, undecided binary"
)

# Fraction of a model's points in a distributed border. A larger border stays valid longer.
_BORDER_SHARE = 1 / 8

# Keep fewer undecided points if their vector length exceeds this multiple of the average.
_LENGTH_ALLOWANCE = 2

# Pre-merge a model's partial aggregates when its points would fill more than this many tasks.
_MAX_UNMERGED_TASKS = 32


@dataclass(frozen=True)
class LloydFit:
    """The result of :func:`lloyd`. Call :meth:`stored` first if both views are needed."""

    models: DataFrame

    def stored(self) -> LloydFit:
        return LloydFit(materialize(self.models))

    def centroids(self) -> DataFrame:
        """Return final centroids with ``n_members`` and ``weight`` from the last assignment."""
        clusters = F.posexplode(F.arrays_zip("centroids", "n_members", "weights"))
        return self.models.select("model_key", clusters).selectExpr(
            "model_key",
            "pos AS cluster_id",
            "col.centroids AS centroid",
            "col.n_members",
            "col.weights AS weight",
        )

    def history(self) -> DataFrame:
        """Return each iteration's ``shift`` and pre-update ``squared_error`` and ``n_empty``."""
        iterations = F.posexplode(F.arrays_zip("errors", "n_empty", "shifts"))
        return self.models.select("model_key", iterations).selectExpr(
            "model_key",
            "pos + 1 AS iteration",
            "col.errors AS squared_error",
            "int(col.n_empty) AS n_empty",
            "col.shifts AS shift",
        )


def _weights(rows: pa.RecordBatch) -> np.ndarray:
    if "weight" in rows.schema.names:
        return rows["weight"].to_numpy()
    return np.ones(rows.num_rows, dtype=np.int64)


def _unpack_centroids(fit: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a model's centroids, padded to at least ``width``, and their original lengths."""
    centroids = Vectors.of(fit["centroids"][0].values)
    return centroids.padded(max(centroids.width, width)), centroids.lengths


def _advance_fit(
    stopping: StoppingCriteria,
    fit: pa.RecordBatch,
    weighted_points: WeightedPoints,
    start: tuple[np.ndarray, np.ndarray],
    settled: SettledPoints | None = None,
) -> pa.RecordBatch:
    """Run as many further iterations as these points allow and return the updated fit."""
    errors, n_empty, shifts = (
        fit[name][0].as_py() for name in ("errors", "n_empty", "shifts")
    )
    for step in iterate(weighted_points, *start, settled):
        errors.append(step.totals.errors.sum())
        n_empty.append(np.count_nonzero(step.totals.counts == 0))
        shifts.append(step.shift)
        if finished := stopping.reached(len(shifts), step.shift, errors):
            break
    arrays = {
        "centroids": to_column(step.centroids, step.lengths),
        "n_members": step.totals.counts,
        "weights": step.totals.weights,
        "speeds": step.speeds,
        "errors": np.array(errors),
        "n_empty": np.array(n_empty),
        "shifts": np.array(shifts),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in arrays.items()
    }
    return pa.record_batch({**row, "finished": pa.array([finished], pa.bool_())})


def _fit_in_memory(
    stopping: StoppingCriteria, rows: pa.RecordBatch, fit: pa.RecordBatch
) -> pa.RecordBatch:
    if not fit.num_rows:
        return fit
    vectors = Vectors.of(rows["features"])
    weighted_points = WeightedPoints(vectors, _weights(rows))
    result = _advance_fit(
        stopping, fit, weighted_points, _unpack_centroids(fit, vectors.width)
    )
    return result.append_column("model_key", rows["model_key"][:1])


class _PartialAggregate(NamedTuple):
    """A subset of a model's points: ``totals`` for the settled ones, plus the ``undecided`` rows.

    The totals are valid while each of the ``centroids`` moves no further than its ``leeway``. The
    source border is valid while each moves no further than its ``border_leeway``.
    ``n_components`` is the total number of vector components in the subset.
    """

    centroids: np.ndarray
    totals: ClusterTotals
    leeway: np.ndarray
    border_leeway: np.ndarray
    undecided: pa.RecordBatch
    n_components: int

    @classmethod
    def on(
        cls,
        rows: pa.RecordBatch,
        fit: pa.RecordBatch,
        fraction: float,
        of: _PartialAggregate | None = None,
    ) -> _PartialAggregate:
        """Aggregate ``rows``, leaving a ``fraction`` of them undecided.

        If ``of`` is given, the fraction is relative to all points in that earlier aggregate.
        """
        vectors = Vectors.of(rows["features"])
        speeds = fit["speeds"][0].values.to_numpy()
        centroids, _ = _unpack_centroids(fit, vectors.width)
        n_points = len(rows) + (of.totals.counts.sum() if of else 0)
        n_components = of.n_components if of else int(vectors.lengths.sum())
        n_undecided = int(fraction * n_points) if speeds.any() else 0
        budget = n_undecided, _LENGTH_ALLOWANCE * fraction * n_components
        totals, horizon, undecided = aggregate_settled_points(
            vectors, _weights(rows), centroids, speeds, *budget
        )
        max_shift = horizon * speeds
        return cls(
            centroids, totals, max_shift, max_shift, rows.take(undecided), n_components
        )

    @classmethod
    def added_up(cls, reports: pa.RecordBatch) -> _PartialAggregate:
        """Merge serialized partial aggregates produced by the same pass."""
        clusters = deserialize_blocks(reports["clusters"])
        k = len(clusters) // len(reports)
        parts = Vectors.of(clusters["sums"].flatten())
        cluster_ids = clusters["sums"].value_parent_indices().to_numpy() % k

        def to_matrix(name: str) -> np.ndarray:
            return clusters[name].to_numpy().reshape(-1, k)

        centroids = Vectors.of(clusters["centroid"]).padded()[:k]
        totals = ClusterTotals(
            WeightedPoints(parts, np.ones_like(cluster_ids)).sums(
                cluster_ids, *centroids.shape
            ),
            to_matrix("lengths").max(axis=0),
            *(to_matrix(name).sum(axis=0) for name in ClusterTotals._fields[2:]),
        )
        max_shifts = (
            to_matrix(name).min(axis=0) for name in ("leeway", "border_leeway")
        )
        n_components = sum(reports["n_components"].to_pylist())
        return cls(
            centroids,
            totals,
            *max_shifts,
            deserialize_blocks(reports["undecided"]),
            n_components,
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def widened(self, width: int) -> _PartialAggregate:
        """Return a copy padded to at least ``width`` components."""
        width = max(width, self.width)
        totals = self.totals._replace(
            sums=np.array([widened(x, width) for x in self.totals.sums])
        )
        return self._replace(centroids=widened(self.centroids, width), totals=totals)

    def leeway_left(self, centroids: np.ndarray) -> np.ndarray:
        """Return how much further each of ``centroids`` can move before the border is invalid."""
        return self.border_leeway - np.sqrt(squared_norms(centroids - self.centroids))

    def as_row(self, source: pa.RecordBatch) -> pa.RecordBatch:
        """Serialize to one row, keyed by the model key and first point id of ``source``."""
        (n_parts, k, width), lengths = self.totals.sums.shape, self.totals.lengths
        parts = self.totals.sums.swapaxes(0, 1).reshape(-1, width)
        sums = to_column(parts, lengths.repeat(n_parts))
        clusters = {
            **self.totals._asdict(),
            "sums": pa.ListArray.from_arrays(n_parts * np.arange(k + 1), sums),
            "centroid": to_column(self.centroids, np.full(k, width)),
            "leeway": self.leeway,
            "border_leeway": self.border_leeway,
        }
        return with_columns(
            source.select(["model_key", "point_id"]).slice(0, 1),
            n_components=pa.array([self.n_components], pa.int64()),
            clusters=serialize_block(pa.record_batch(clusters)),
            undecided=serialize_block(self.undecided),
        )


def _full_pass(
    least_share: float, blocks: pa.RecordBatch, fit: pa.RecordBatch
) -> pa.RecordBatch:
    """Aggregate a batch of blocks, leaving border points undecided. Skip finished models."""
    if not fit.num_rows:
        return fit
    fraction = max(fit["budget"][0].as_py(), least_share)
    partials = [
        _PartialAggregate.on(rows, fit, fraction).as_row(blocks)
        for rows in iter_block_chunks(blocks["block"])
    ]
    return (
        partials[0]
        if len(partials) == 1
        else _merge_partials(pa.concat_batches(partials))
    )


def _border_pass(reports: pa.RecordBatch, fit: pa.RecordBatch) -> pa.RecordBatch:
    """Refresh the aggregates from a full pass, limiting undecided points to the task budget."""
    if not fit.num_rows:
        return fit
    border = _PartialAggregate.added_up(reports)
    agg = _PartialAggregate.on(
        border.undecided, fit, fit["budget"][0].as_py(), of=border
    )
    agg, border = agg.widened(border.width), border.widened(agg.width)
    totals = agg.totals.plus(border.totals.after_move(border.centroids, agg.centroids))
    slack = border.leeway_left(agg.centroids)
    max_shift = np.minimum(agg.leeway, slack)
    return agg._replace(totals=totals, leeway=max_shift, border_leeway=slack).as_row(
        reports
    )


def _merge_partials(reports: pa.RecordBatch) -> pa.RecordBatch:
    return _PartialAggregate.added_up(reports).as_row(reports)


def _fit_from_partials(
    stopping: StoppingCriteria, reports: pa.RecordBatch, fit: pa.RecordBatch
) -> pa.RecordBatch:
    agg = _PartialAggregate.added_up(reports)
    start = _unpack_centroids(fit, agg.width)
    agg = agg.widened(start[0].shape[1])
    undecided = WeightedPoints(
        Vectors.of(agg.undecided["features"]), _weights(agg.undecided)
    )
    result = _advance_fit(
        stopping, fit, undecided, start, SettledPoints(agg.totals, agg.leeway)
    )
    slack = agg.leeway_left(_unpack_centroids(result, agg.width)[0])
    return with_columns(
        result,
        model_key=reports["model_key"][:1],
        budget=fit["budget"],
        border_holds=pa.array([bool((slack >= 0).all())]),
    )


def _premerge_partials(
    groups: GroupSplit, reports: DataFrame, fraction: float
) -> DataFrame:
    """Merge the n partial aggregates over a ``fraction`` of a large model into about sqrt(n)."""
    n_tasks = int(fraction * groups.largest_bytes) // groups.task_bytes
    if n_tasks <= _MAX_UNMERGED_TASKS:
        return reports
    sharded = reports.withColumn(
        "shard", F.pmod(F.xxhash64("point_id"), math.isqrt(n_tasks))
    )
    keys = [*groups.keys, "shard"]
    return map_groups(
        sharded, keys, "point_id", _merge_partials, reports.schema, groups.tasks
    )


def _fit_heavy(
    groups: GroupSplit, fits: DataFrame, stopping: StoppingCriteria
) -> DataFrame:
    fit_schema = groups.keyed_schema(
        f"{_FIT_SCHEMA}, budget double, border_holds boolean"
    )
    partial_schema = groups.keyed_schema(_PARTIAL_AGGREGATE_SCHEMA)
    # Fraction of a model's points that fits in one task.
    budget = groups.task_bytes / F.col(GROUP_BYTES_COL)
    fits = groups.with_sizes(fits).withColumn("budget", budget).drop(GROUP_BYTES_COL)
    active_fits, metrics = materialize_and_measure(
        fits, n_bytes=F.sum(estimate_row_bytes(fits))
    )
    update_fit = partial(_fit_from_partials, stopping)
    finished_fits = [empty_table(groups.spark, fit_schema)]
    metric_exprs = {
        "n_bytes": F.sum(
            F.when(~F.col("finished"), estimate_row_bytes(finished_fits[0]))
        ),
        "borders_hold": F.expr("bool_and(finished OR border_holds)"),
    }

    def run_pass(rows: DataFrame, kernel: Kernel) -> DataFrame:
        return groups.map_heavy(
            rows, kernel, partial_schema, active_fits, metrics["n_bytes"]
        )

    limits = SizeLimits.of(groups.spark)
    n_tasks = math.ceil(groups.heavy_bytes / groups.task_bytes)
    n_border_tasks = max(limits.cores, math.ceil(n_tasks * _BORDER_SHARE))
    blocks = pack_blocks(groups.heavy, groups.keys, "point_id")
    if groups.heavy_bytes > limits.max_task_bytes:
        # Each partition of blocks is sent to Python whole, and input partitions can be any size.
        blocks = blocks.repartition(max(limits.cores, n_tasks))
    blocks = blocks.persist()
    try:
        while metrics["n_bytes"]:
            if groups.largest_bytes * _BORDER_SHARE <= limits.max_task_bytes:
                partials = _premerge_partials(
                    groups, run_pass(blocks, partial(_full_pass, 0)), 1
                )
            else:
                if not metrics.get("borders_hold"):
                    # Caching is not enough: a recomputed border may contain different points.
                    borders = materialize(
                        run_pass(blocks, partial(_full_pass, _BORDER_SHARE))
                    )
                partials = run_pass(borders.coalesce(n_border_tasks), _border_pass)
                partials = _premerge_partials(groups, partials, _BORDER_SHARE)
            fits = groups.map_reduced(partials, update_fit, fit_schema, active_fits)
            fits, metrics = materialize_and_measure(fits, **metric_exprs)
            finished_fits.append(fits.filter("finished"))
            active_fits = fits.filter("NOT finished")
    finally:
        blocks.unpersist()
    all_fits = reduce(DataFrame.unionByName, finished_fits)
    return all_fits.drop("budget", "border_holds").coalesce(groups.tasks)


def lloyd(
    points: Points, seeds: DataFrame, stopping: StoppingCriteria = StoppingCriteria()
) -> LloydFit:
    """Run Lloyd's algorithm for each model, starting from ``seeds`` with cluster ids 0, 1, ...

    Ties go to the lowest cluster id, and an empty cluster keeps its centroid. An optional
    ``weight`` column of positive integers gives the number of times each point counts.
    """
    groups = by_model(points, room=ITERATION_HEADROOM)
    initial_centroids = collect_in_order("centroid", "cluster_id").alias("centroids")
    fits = (
        seeds.groupBy("model_key")
        .agg(initial_centroids)
        .selectExpr(
            "*",
            "array_repeat(0d, size(centroids)) AS speeds",
            "array()::array<double> AS errors",
            "array()::array<bigint> AS n_empty",
            "array()::array<double> AS shifts",
        )
    )
    if groups.heavy is not None and groups.light is not None:
        fits = materialize(fits)
    schema = groups.keyed_schema(_FIT_SCHEMA)
    return LloydFit(
        groups.combine(
            lambda: groups.map_light(partial(_fit_in_memory, stopping), schema, fits),
            lambda: _fit_heavy(groups, fits, stopping),
        )
    )


def refine_weighted(
    centers: DataFrame, k: int, stopping: StoppingCriteria = StoppingCriteria()
) -> LloydFit:
    """Reduce each model's centers to ``k`` centroids, seeded with the highest-weight centers.

    Each center is treated as a weighted point with a minimum weight of 1.
    """
    weighted = centers.withColumn("weight", F.expr("greatest(weight, 1)"))
    seeds = get_top_centers(weighted, k).selectExpr(
        "model_key", "rank - 1 AS cluster_id", "center AS centroid"
    )
    groups = by_model(
        centers_as_points(weighted, "weight"),
        drop_copies=False,
        room=ITERATION_HEADROOM,
    )
    return lloyd(groups, seeds, stopping)
