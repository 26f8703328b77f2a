"""Evaluation metrics for clustering models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.kernels.online import OnlineRule
from kentro.operators.centroids import lloyd_seeds
from kentro.operators.lloyd import ITERATION_HEADROOM, lloyd
from kentro.operators.models import centers_with_weights, get_opened_centers
from kentro.operators.nearest import center_separation, nearest_center, nearest_centroid
from kentro.operators.online import cluster_online, online_rule
from kentro.operators.points import POINT_COLUMNS, Points, by_model
from kentro.operators.snapshots import explode_clusters, recluster, take_snapshots
from kentro.plans.lineage import materialize
from kentro.plans.ordering import top_n_per_group
from kentro.plans.parallel import run_concurrently

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _squared_error() -> Column:
    return F.expr("coalesce(sum(distance * distance), 0d)")


def cluster_quality(points: Points, centers: DataFrame) -> DataFrame:
    """Compute ``n_points``, ``squared_error``, ``radius`` and ``separation`` for each center."""
    keys = ["model_key", "center_id"]
    cluster_stats = (
        nearest_center(points, centers)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_points"),
            _squared_error().alias("squared_error"),
            F.max("distance").alias("radius"),
        )
    )
    return (
        center_separation(centers)
        .join(cluster_stats, keys, "left")
        .fillna(0, ["n_points", "squared_error"])
        .select(*keys, "n_points", "squared_error", "radius", "separation")
    )


def farthest_points(assignments: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` points per model that are farthest from their center, with a ``rank``."""
    matched = assignments.filter("distance IS NOT NULL")
    return top_n_per_group(
        matched, ["model_key"], [F.desc("distance"), "point_id"], count
    )


def distance_quantiles(assignments: DataFrame) -> DataFrame:
    """Compute ``n_points`` and the approximate p50, p90 and p99 distance for each model."""
    quantiles = F.percentile_approx("distance", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        assignments.filter("distance IS NOT NULL")
        .groupBy("model_key")
        .agg(F.count("*").alias("n_points"), quantiles.alias("q"))
        .selectExpr(
            "model_key", "n_points", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def run_summary(assignments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize online runs by ``keys``: size, stage 2 candidates, final cost and squared error."""
    return assignments.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.expr("count_if(role != 'assigned') AS n_centers"),
        F.expr("count_if(stage = 2) AS n_candidates"),
        F.max("model_cost").alias("final_cost"),
        _squared_error().alias("squared_error"),
    )


def sweep_k(points: Points, k_values: Sequence[int]) -> DataFrame:
    """Compute :func:`run_summary` for each model and value of ``k``. The runs share one shuffle."""
    groups = by_model(points).for_many_passes()
    jobs = (partial(cluster_online, groups, online_rule(k)) for k in k_values)
    runs = run_concurrently(groups.spark, *jobs)
    return run_summary(reduce(DataFrame.unionByName, runs), ["model_key", "k"]).drop(
        "n_candidates"
    )


def reassign_to_final_centers(assignments: DataFrame) -> DataFrame:
    """Recompute stored online assignments against the final model.

    Returns each point's ``old_`` and ``new_`` center ID and distance. They differ only where a
    center opened later is strictly closer.
    """
    points = assignments.selectExpr(
        *POINT_COLUMNS, "center_id AS old_center_id", "distance AS old_distance"
    )
    matched = nearest_center(
        by_model(points, drop_copies=False), get_opened_centers(assignments)
    )
    return matched.selectExpr(
        "point_id",
        "model_key",
        "old_center_id",
        "old_distance",
        "if(distance < old_distance, center_id, old_center_id) AS new_center_id",
        "least(distance, old_distance) AS new_distance",
    )


def score_held_out(
    points: DataFrame, is_held_out: Column, rule: OnlineRule
) -> DataFrame:
    """Train online models without the held-out points and report train and test mean squared error.

    Only models with held-out points are reported.
    """
    points = points.select(*POINT_COLUMNS, is_held_out.alias("held_out"))
    centers = get_opened_centers(cluster_online(points.filter("NOT held_out"), rule))
    # IDs are consecutive from 1, so the maximum ID equals the number of centers.
    centers_with_count = centers.selectExpr(
        "*", "max(center_id) OVER (PARTITION BY model_key) AS n_centers"
    )
    return (
        nearest_center(points, materialize(centers_with_count), ["n_centers"])
        .groupBy("model_key")
        .agg(
            F.expr("count_if(NOT held_out) AS n_train"),
            F.expr("count_if(held_out) AS n_test"),
            F.expr("coalesce(max(n_centers), 0) AS n_centers"),
            F.expr(
                "avg(distance * distance) FILTER (WHERE NOT held_out) AS train_error"
            ),
            F.expr("avg(distance * distance) FILTER (WHERE held_out) AS test_error"),
        )
        .filter("n_test > 0")
    )


def compare_refined_to_full(points: Points, rule: OnlineRule, k: int) -> DataFrame:
    """Compare the per-model squared error of two methods of fitting ``k`` centroids.

    ``refined_error`` comes from one online pass followed by reclustering the highest-weight
    centers. ``lloyd_error`` comes from running Lloyd's algorithm on all points.
    """
    groups = by_model(points, room=ITERATION_HEADROOM).for_many_passes()

    def fit_refined() -> DataFrame:
        snapshots = take_snapshots(centers_with_weights(cluster_online(groups, rule)))
        return materialize(explode_clusters(recluster(snapshots, k), "model_key"))

    def fit_full() -> DataFrame:
        return lloyd(groups, lloyd_seeds(groups, k, "spread")).stored().centroids()

    def compute_errors(centroids: DataFrame, error_col: str) -> DataFrame:
        by_key = nearest_centroid(groups, centroids).groupBy("model_key")
        return by_key.agg(
            F.count("*").alias("n_points"), _squared_error().alias(error_col)
        )

    refined_centroids, full_centroids = run_concurrently(
        groups.spark, fit_refined, fit_full
    )
    full_errors = compute_errors(full_centroids, "lloyd_error").drop("n_points")
    return compute_errors(refined_centroids, "refined_error").join(
        full_errors, "model_key"
    )
