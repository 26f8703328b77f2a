"""Nearest-center, cluster quality and pairwise distance queries over points and saved centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.functions.vectors import is_valid
from kentro.jobs.saved_models import assign_points
from kentro.operators import approx_nearest, approx_pairs, evaluation, models, pairs
from kentro.operators.nearest import nearest_center_as_of
from kentro.plans.lineage import new_scratch_path
from kentro.queries.inputs import (
    load_embedding_points,
    load_file_points,
    load_keyed_points,
    load_matched_points,
)
from kentro.queries.shared_sql import WITH_INPUTS_SQL, distance_sql
from kentro.sources.checkpoints import load_centers
from kentro.sources.tables import read_table, table_path


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each point to the nearest center of its saved model."""
    return load_matched_points(spark, data_dir).select(
        "point_id", "model_key", "center_id", "distance"
    )


NEAREST_CENTERS_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, center_id, distance FROM matches
"""


def assign_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each point to its model's nearest saved or feed center as of the point's arrival."""
    feed = read_table(spark, data_dir, "center_feed").filter(is_valid("center"))
    versions = models.union_center_versions(load_centers(spark, data_dir), feed)
    matched = nearest_center_as_of(load_keyed_points(spark, data_dir), versions)
    return matched.select("point_id", "model_key", "center_id", "opened_at", "distance")


NEAREST_CENTERS_AS_OF_SQL = f"""{WITH_INPUTS_SQL}, in_force AS (
    SELECT point_id, p.model_key, center_id, opened_at,
           {distance_sql("features", "center")} AS distance
    FROM valid_points p
    LEFT JOIN (FROM centers UNION ALL BY NAME FROM feed) v
      ON v.model_key = p.model_key AND coalesce(opened_at <= point_id, true)
    QUALIFY row_number() OVER (PARTITION BY point_id, center_id ORDER BY opened_at DESC) = 1
)
SELECT * FROM in_force
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_id) = 1
"""


def write_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each point and its nearest saved center to text files and return the lines."""
    output_path = new_scratch_path(spark, "assignments")
    return assign_points(spark, table_path(data_dir, "points"), data_dir, output_path)


def cluster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points assigned to each saved center."""
    return models.compute_cluster_weights(load_matched_points(spark, data_dir))


CLUSTER_WEIGHTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT model_key, center_id, count(*) AS weight FROM matches WHERE center_id IS NOT NULL
GROUP BY ALL
"""


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compactness and separation metrics for each saved center."""
    return evaluation.cluster_quality(
        load_keyed_points(spark, data_dir), load_centers(spark, data_dir)
    )


CLUSTER_QUALITY_SQL = f"""{WITH_INPUTS_SQL}, separations AS (
    SELECT a.model_key, a.center_id, min({distance_sql("a.center", "b.center")}) AS separation
    FROM centers a LEFT JOIN centers b ON a.model_key = b.model_key AND a.center_id != b.center_id
    GROUP BY ALL
)
SELECT model_key, center_id, count(distance) AS n_points,
       coalesce(sum(distance * distance), 0) AS squared_error, max(distance) AS radius, separation
FROM separations LEFT JOIN matches USING (model_key, center_id) GROUP BY ALL
"""


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points per model that are farthest from their nearest saved center."""
    farthest = evaluation.farthest_points(load_matched_points(spark, data_dir))
    return farthest.select("model_key", "rank", "point_id", "center_id", "distance")


FARTHEST_POINTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT model_key,
       row_number() OVER (PARTITION BY model_key ORDER BY distance DESC, point_id)::INT AS rank,
       point_id, center_id, distance
FROM matches WHERE center_id IS NOT NULL QUALIFY rank <= 10
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the distance from points to their nearest saved center."""
    return evaluation.distance_quantiles(load_matched_points(spark, data_dir))


def approx_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vector line to a center of any saved model, within 10% of the minimum distance."""
    matched = approx_nearest.approx_nearest_center(
        load_file_points(spark, data_dir), load_centers(spark, data_dir)
    )
    return matched.withColumnRenamed("point_id", "line_id")


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the centers of each saved model."""
    return pairs.pairwise_distances(load_centers(spark, data_dir))


CENTER_DISTANCES_SQL = f"""{WITH_INPUTS_SQL}
SELECT a.model_key, a.center_id AS center_a, b.center_id AS center_b,
       {distance_sql("a.center", "b.center")} AS distance
FROM centers a JOIN centers b ON a.model_key = b.model_key AND a.center_id < b.center_id
"""


def closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest pairs of points in each model."""
    return pairs.closest_pairs(load_keyed_points(spark, data_dir))


_WITH_PAIRS_SQL = f"""{WITH_INPUTS_SQL}, pairs AS (
    SELECT a.model_key, a.point_id AS point_a, b.point_id AS point_b,
           {distance_sql("a.features", "b.features")} AS distance
    FROM valid_points a JOIN valid_points b ON a.model_key = b.model_key AND a.point_id < b.point_id
)"""

CLOSEST_PAIRS_SQL = f"""{_WITH_PAIRS_SQL}
SELECT model_key,
       row_number() OVER (PARTITION BY model_key ORDER BY distance, point_a, point_b)::INT AS rank,
       point_a, point_b, distance
FROM pairs QUALIFY rank <= 10
"""


def min_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum pairwise distance between the points of each model."""
    return pairs.min_pairwise_distance(read_table(spark, data_dir, "points"))


MIN_DISTANCES_SQL = f"""{_WITH_PAIRS_SQL}
SELECT model_key, coalesce(n, 0) AS n_points, coalesce(least_distance, -1) AS min_distance
FROM (SELECT DISTINCT model_key FROM points WHERE model_key IS NOT NULL)
LEFT JOIN (SELECT model_key, count(*) AS n FROM valid_points GROUP BY ALL) USING (model_key)
LEFT JOIN (SELECT model_key, min(distance) AS least_distance FROM pairs GROUP BY ALL)
    USING (model_key)
"""


def approx_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ten closest pairs of embeddings, within 10% of the minimum distances."""
    closest = approx_pairs.approx_closest_pairs(load_embedding_points(spark, data_dir))
    return closest.withColumnsRenamed({"point_a": "vec_a", "point_b": "vec_b"})
