"""Approximate nearest-center search for center sets too large for brute force.

Centers are indexed in a tree of cells: each cell samples some of its centers as pivots, and each
center is assigned to the sub-cell of its nearest pivot. The first pass routes each point through
its nearest pivots to one leaf. The second pass searches every cell that, by the triangle
inequality, may contain a center closer by more than the error tolerance. Each level is one keyed
join, so the work per point is logarithmic in the number of centers, and the error bound holds for
every point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.kernels.vectors import Vectors, estimate_distances
from kentro.operators.nearest import nearest_center
from kentro.operators.points import by_model
from kentro.plans.lineage import materialize
from kentro.plans.ordering import top_n_per_group
from kentro.plans.skew import with_constant_model_key

_LEAF_CENTERS = 256
_MAX_FAN_OUT = 256
# A point may be replicated to every sub-cell, so emit about this many vector components per batch.
_SENT_COMPONENTS = 1 << 17


def _route_to_sub_cells(
    rows: pa.RecordBatch, pivots: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Route each point to its nearest pivot's cell and any that may have a center within ``reach``."""
    pivot_vectors = Vectors.of(pivots["center"])
    matrix = pivot_vectors.padded()
    radii = pivots["radius"].to_numpy()
    search_radii = rows["reach"].to_numpy()
    pivot_dists = np.empty((len(pivots), len(pivots)))
    for row_idx, _, sq_dists, tolerance in estimate_distances(pivot_vectors, matrix):
        pivot_dists[row_idx] = np.sqrt(
            np.abs(sq_dists) + tolerance[:, None] + np.finfo(float).tiny
        )
    rows, features = rows.drop_columns("model_key"), Vectors.of(rows["features"])
    for row_idx, _, sq_dists, tolerance in estimate_distances(features, matrix):
        nearest = sq_dists.argmin(axis=1)
        # Prune each cell by its radius and by the hyperplane bisecting its pivot and the nearest one.
        point, cell = np.nonzero(
            sq_dists - tolerance[:, None]
            < np.square(radii + search_radii[row_idx, None])
        )
        margin = (
            sq_dists[point, cell]
            - sq_dists[point, nearest[point]]
            - 2 * tolerance[point]
        )
        plane_dists = margin.clip(0) / (2 * pivot_dists[nearest[point], cell])
        is_extra_cell = (plane_dists < search_radii[row_idx[point]]) & (
            cell != nearest[point]
        )
        routes = np.hstack(
            [[row_idx, nearest], [row_idx[point[is_extra_cell]], cell[is_extra_cell]]]
        )
        batch_ids = np.cumsum(features.lengths[routes[0]]) // _SENT_COMPONENTS
        for points, cells in np.hsplit(routes, np.flatnonzero(np.diff(batch_ids)) + 1):
            yield rows.take(points).append_column(
                "model_key", pivots["center_id"].take(cells)
            )


def _build_tree(
    centers: DataFrame, leaf_centers: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the pivots of each level, and the centers with ``model_key`` set to their leaf ID."""
    n_leaves = max(centers.count() / leaf_centers, 1)
    depth = math.ceil(math.log(n_leaves, _MAX_FAN_OUT))
    levels = []
    for level in range(depth):
        fan_out = math.ceil(n_leaves ** (1 / depth))
        hash_order = [F.xxhash64("features", F.lit(level))]
        pivots = materialize(
            top_n_per_group(centers, ["model_key"], hash_order, fan_out).selectExpr(
                "model_key",
                f"model_key * {fan_out} + rank - 1 AS center_id",
                "features AS center",
            )
        )
        assignments = materialize(
            nearest_center(by_model(centers, drop_copies=False), pivots)
        )
        radii = assignments.groupBy("center_id").agg(F.max("distance").alias("radius"))
        levels.append(materialize(pivots.join(radii, "center_id")))
        centers = assignments.withColumn("model_key", F.col("center_id")).select(
            *centers.columns
        )
    return levels, centers


def _route_to_leaves(points: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per point and leaf within its ``reach``, with the leaf ID as ``model_key``."""
    points = with_constant_model_key(points)
    for pivots in levels:
        groups = by_model(points, drop_copies=False)
        points = materialize(
            groups.map_rows(_route_to_sub_cells, points.schema.toNullable(), pivots)
        )
    return points


def approx_nearest_center(
    points: DataFrame,
    centers: DataFrame,
    error: float = 0.1,
    leaf_centers: int = _LEAF_CENTERS,
) -> DataFrame:
    """Find an approximate nearest center for each ``point_id``, searching across all models.

    Returns the center's ``model_key``, ``center_id`` and exact ``distance``, all null if there are
    no centers. The distance is at most ``1 + error`` times the minimum, so ``error=0`` gives an
    exact search.
    """
    distinct_centers = (
        centers.selectExpr("*", "xxhash64(center) AS point_id", "center AS features")
        .groupBy("point_id", "features")
        .agg(F.min(F.struct("model_key", "center_id")).alias("source"))
    )
    levels, distinct_centers = _build_tree(
        materialize(with_constant_model_key(distinct_centers)), leaf_centers
    )
    leaves = distinct_centers.selectExpr(
        "model_key", "point_id AS center_id", "features AS center", "source"
    )

    def find_nearest_in_leaf(queries: DataFrame) -> DataFrame:
        queries = by_model(
            queries.select("model_key", "point_id", "features"), drop_copies=False
        )
        return nearest_center(queries, leaves, ["source"])

    initial_queries = points.selectExpr("point_id", "features", "0d AS reach")
    initial_matches = materialize(
        find_nearest_in_leaf(_route_to_leaves(initial_queries, levels))
    )
    backtrack_queries = initial_matches.filter("distance > 0").selectExpr(
        "point_id",
        "features",
        f"distance / {1 + error}d AS reach",
        "model_key AS visited",
    )
    backtrack_matches = find_nearest_in_leaf(
        _route_to_leaves(backtrack_queries, levels).filter("model_key != visited")
    )
    return (
        initial_matches.unionByName(backtrack_matches)
        .groupBy("point_id")
        .agg(F.min(F.struct("distance", "source")).alias("best"))
        .select(
            "point_id",
            "best.source.model_key",
            "best.source.center_id",
            "best.distance",
        )
    )
