"""Queries that compute centroids: single Lloyd steps, full runs, and refined online models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.jobs import centroids as jobs
from kentro.operators import centroids, evaluation
from kentro.operators.lloyd import ITERATION_HEADROOM, lloyd, refine_weighted
from kentro.operators.online import online_rule
from kentro.operators.points import by_model
from kentro.operators.transforms import explode_vector
from kentro.plans.lineage import new_scratch_path
from kentro.queries.inputs import K, load_keyed_points, load_matched_points
from kentro.queries.shared_sql import WITH_INPUTS_SQL, distance_sql
from kentro.sources.checkpoints import load_centers
from kentro.sources.tables import table_path

# A run has converged once the total centroid shift is below this threshold.
CONVERGED_SHIFT = 10.0

LINE_ITEM_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _get_io_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "vector_lines"), new_scratch_path(spark, "centroids")


def lloyd_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's initial centroids for the ``leading`` and ``spread`` strategies."""
    points = by_model(load_keyed_points(spark, data_dir)).for_many_passes()
    leading_seeds, spread_seeds = (
        centroids.lloyd_seeds(points, K, init).withColumn("init", F.lit(init))
        for init in ("leading", "spread")
    )
    return leading_seeds.union(spread_seeds).select(
        "model_key", "init", "cluster_id", "point_id", "centroid"
    )


LLOYD_SEEDS_SQL = f"""{WITH_INPUTS_SQL}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY point_id) - 1 AS place
    FROM valid_points
), clusters AS (
    SELECT model_key, count(*) AS n, least(n, 30) AS k, unnest(range(k))::INT AS cluster_id
    FROM valid_points GROUP BY model_key
), wanted AS (
    SELECT *, 'leading' AS init, cluster_id * k // (k + 1) AS place FROM clusters
    UNION ALL SELECT *, 'spread', cluster_id * n // (k + 1) FROM clusters
)
SELECT model_key, init, cluster_id, point_id, features AS centroid
FROM wanted JOIN numbered USING (model_key, place)
"""


def _run_lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = load_centers(spark, data_dir)
    return centroids.update_centroids(load_matched_points(spark, data_dir), centers)


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each saved center to the mean of its assigned points, one row per component."""
    updated = _run_lloyd_step(spark, data_dir).select(
        "model_key", "center_id", "centroid", "n_members"
    )
    return explode_vector(updated, "centroid")


_WITH_LLOYD_STEP_SQL = f"""{WITH_INPUTS_SQL}, sums AS (
    SELECT model_key, center_id, pos, sum(value) AS total, count(*) AS n
    FROM (SELECT *, generate_subscripts(features, 1) AS pos, unnest(features) AS value FROM matches)
    GROUP BY ALL
), moved AS (
    SELECT model_key, center_id, center, coalesce(n, 0) AS n_members,
           coalesce(list_transform(totals, lambda x: x * (1::DOUBLE / n)), center) AS centroid
    FROM centers LEFT JOIN (
        SELECT model_key, center_id, list(total ORDER BY pos) AS totals, max(n) AS n
        FROM sums GROUP BY ALL
    ) USING (model_key, center_id)
)"""

UPDATED_CENTROIDS_SQL = f"""{_WITH_LLOYD_STEP_SQL}
SELECT model_key, center_id, (generate_subscripts(centroid, 1) - 1)::INT AS pos,
       unnest(centroid) AS value, n_members
FROM moved
"""


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's total centroid shift after one Lloyd step."""
    return centroids.centroid_shift(_run_lloyd_step(spark, data_dir))


CENTROID_SHIFTS_SQL = f"""{_WITH_LLOYD_STEP_SQL}
SELECT model_key, count(*) AS n_centers, count(*) FILTER (n_members = 0) AS n_empty,
       sum({distance_sql("center", "centroid")}) AS shift
FROM moved GROUP BY model_key
"""


def lloyd_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids to all vector lines with Lloyd's algorithm, one row per component."""
    fit = jobs.lloyd_files(
        spark, K, *_get_io_paths(spark, data_dir), on_malformed="quarantine"
    )
    return explode_vector(
        fit.centroids().select("cluster_id", "centroid", "n_members"), "centroid"
    )


def lloyd_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and shift of each Lloyd iteration on the vector lines until convergence."""
    fit = jobs.lloyd_files(
        spark,
        K,
        *_get_io_paths(spark, data_dir),
        tolerance=CONVERGED_SHIFT,
        init="spread",
        on_malformed="quarantine",
    )
    return fit.history().drop("model_key")


def lloyd_kmeans_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids to each model's points with Lloyd's algorithm, one row per component."""
    points = by_model(
        load_keyed_points(spark, data_dir), room=ITERATION_HEADROOM
    ).for_many_passes()
    fit = lloyd(points, centroids.lloyd_seeds(points, K, "spread"))
    return explode_vector(fit.centroids().drop("weight"), "centroid")


def recluster_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each saved model's highest-weight centers to k centroids, one row per component."""
    reclustered = jobs.recluster_models(
        spark, K, data_dir, new_scratch_path(spark, "centroids")
    )
    return explode_vector(reclustered.drop("weight"), "centroid")


def weighted_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce all centers of each saved model to k centroids using weighted k-means."""
    fit = refine_weighted(load_centers(spark, data_dir), K)
    return explode_vector(fit.centroids().drop("n_members"), "centroid")


def cluster_summarize_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids to the vector lines by refining an online model, one row per component."""
    refined = jobs.summarize_and_refine(
        spark, K, *_get_io_paths(spark, data_dir), "quarantine"
    )
    return explode_vector(refined.drop("model_key"), "centroid")


def label_with_refined_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vector line with the nearest centroid refined from the online model."""
    labels = jobs.refine_and_label(
        spark, K, *_get_io_paths(spark, data_dir), "quarantine"
    )
    return labels.selectExpr("point_id AS line_id", "cluster_id", "distance")


def refine_vs_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's single-pass accuracy with that of Lloyd's algorithm on all points."""
    return evaluation.compare_refined_to_full(
        load_keyed_points(spark, data_dir), online_rule(K), K
    )


def learn_file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids to the vector lines and return them with their cluster sizes."""
    return jobs.learn_files(spark, K, *_get_io_paths(spark, data_dir), "quarantine")


def learn_table_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids to the quantity, price, discount and tax of all line items."""
    input_path = table_path(data_dir, "lineitem")
    output_path = new_scratch_path(spark, "centroids")
    return jobs.learn_table(spark, K, input_path, output_path, LINE_ITEM_FEATURES)


def learn_embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save centroids, then use them to assign each embedding to a cluster."""
    input_path = table_path(data_dir, "embeddings")
    output_path = new_scratch_path(spark, "centroids")
    jobs.learn_table(spark, K, input_path, output_path, ["embedding"])
    labels = jobs.label_table(
        spark, input_path, f"{output_path}/centroids", output_path, ["embedding"]
    )
    return labels.select("vec_id", "cluster_id")
