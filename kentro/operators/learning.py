"""K-means clustering for an unordered table of vectors without IDs.

Initialization follows k-means|| (Bahmani et al., 2012): candidates are sampled over a few passes,
favoring points far from earlier candidates, and the weighted candidates are reduced to k
centroids. Lloyd's algorithm then runs on the full dataset.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.functions.draws import DEFAULT_SEED
from kentro.kernels.lloyd import WeightedPoints, StoppingCriteria, converge
from kentro.kernels.vectors import Vectors, distance_table, to_column
from kentro.operators.lloyd import ITERATION_HEADROOM, lloyd
from kentro.operators.nearest import centers_as_points, nearest_center, nearest_centroid
from kentro.operators.points import by_model
from kentro.plans.lineage import materialize
from kentro.plans.skew import GroupSplit, with_constant_model_key
from kentro.plans.tasks import map_groups

# By default, training stops once an iteration reduces the error by less than this fraction.
MIN_GAIN = 1e-3

_SAMPLING_PASSES = 2
_CANDIDATES_PER_CENTROID = 6
_RESTARTS = 8
_TRIALS_PER_CENTROID = 8


def _sample_candidates(
    rows: DataFrame, groups: GroupSplit, count: int, seed: int
) -> DataFrame:
    """Sample ``count`` points by weight, then ``count`` per pass by weight times squared distance."""

    def sample_weighted(points: DataFrame, weight_sql: str, pass_idx: int) -> DataFrame:
        # Taking the smallest exponential keys gives a fixed-size weighted sample without replacement.
        uniform_sql = (
            f"(pmod(xxhash64(point_id, {seed}, {pass_idx}), {2**52}) + 1) / {2**52}"
        )
        sample = points.orderBy(F.expr(f"-ln({uniform_sql}) / ({weight_sql})")).limit(
            count
        )
        return sample.selectExpr(
            "model_key", "point_id AS center_id", "features AS center"
        )

    candidates = materialize(sample_weighted(rows, "weight", 0))
    weight_sql = "weight * distance * distance"
    for pass_idx in range(1, _SAMPLING_PASSES + 1):
        eligible = nearest_center(groups, candidates).filter(f"{weight_sql} > 0")
        candidates = materialize(
            candidates.unionByName(sample_weighted(eligible, weight_sql, pass_idx))
        )
    return candidates


def _greedy_kmeans_plus_plus(
    sq_dists: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select ``k`` seed indices by greedy k-means++, keeping the lowest-error trial at each step."""
    selected = [rng.choice(len(weights), p=weights / weights.sum())]
    errors = sq_dists[selected[0]]
    while len(selected) < k:
        sampling_weights = weights * errors if errors.any() else weights
        trials = rng.choice(
            len(weights),
            _TRIALS_PER_CENTROID,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_errors = np.minimum(errors, sq_dists[trials])
        best_trial = (trial_errors @ weights).argmin()
        selected.append(trials[best_trial])
        errors = trial_errors[best_trial]
    return selected


def _reduce_candidates(k: int, seed: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    vectors = Vectors.of(rows["features"])
    weights = rows["weight"].to_numpy()
    centroids = rows["features"]
    if len(rows) > k:
        matrix = vectors.padded()
        rng = np.random.default_rng(seed)
        sq_dists = distance_table(matrix, matrix) ** 2
        points = WeightedPoints(vectors, weights)
        inits = (
            vectors[_greedy_kmeans_plus_plus(sq_dists, weights, k, rng)]
            for _ in range(_RESTARTS)
        )
        fits = (converge(points, init, StoppingCriteria()) for init in inits)
        best_fit = min(fits, key=lambda fit: fit.totals.errors.sum())
        centroids = to_column(best_fit.centroids, best_fit.lengths)
    return pa.record_batch(
        {
            "model_key": rows["model_key"][: len(centroids)],
            "cluster_id": np.arange(len(centroids)),
            "centroid": centroids,
        }
    )


def learn_centroids(
    vectors: DataFrame,
    k: int,
    stopping: StoppingCriteria = StoppingCriteria(min_gain=MIN_GAIN),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` centroids to valid ``features``, or one per distinct vector if there are fewer.

    Returns ``cluster_id``, ``centroid`` and ``n_points``, the number of rows in the cluster.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    distinct = vectors.groupBy("features").agg(F.count("*").alias("weight"))
    rows = materialize(
        with_constant_model_key(distinct.withColumn("point_id", F.xxhash64("features")))
    )
    groups = by_model(rows, drop_copies=False, room=ITERATION_HEADROOM)
    n_rows = F.sum("weight").alias("n")

    candidates = _sample_candidates(rows, groups, k * _CANDIDATES_PER_CENTROID, seed)
    weights = nearest_center(groups, candidates).groupBy("center_id").agg(n_rows)
    weighted_candidates = centers_as_points(
        candidates.join(weights, "center_id", "left"), "coalesce(n, 1) AS weight"
    )
    schema = StructType.fromDDL(
        "model_key bigint, cluster_id int, centroid array<double>"
    )
    reduce_to_k = partial(_reduce_candidates, k, seed)
    seeds = map_groups(
        weighted_candidates, ["model_key"], "point_id", reduce_to_k, schema, tasks=1
    )

    centroids = lloyd(groups, seeds, stopping).stored().centroids().drop("weight")
    cluster_sizes = (
        nearest_centroid(groups, centroids).groupBy("cluster_id").agg(n_rows)
    )
    return centroids.join(cluster_sizes, "cluster_id", "left").selectExpr(
        "cluster_id", "centroid", "coalesce(n, 0) AS n_points"
    )


def label_vectors(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and ``distance`` to rows with valid ``features``."""
    points = vectors.select(
        F.xxhash64(*vectors.columns).alias("point_id"),
        "features",
        F.struct(*vectors.columns).alias("source"),
    )
    groups = by_model(with_constant_model_key(points), drop_copies=False)
    labeled = nearest_centroid(groups, with_constant_model_key(centroids))
    return labeled.select("source.*", "cluster_id", "distance")
