"""Queries that apply row-level vector transformations to points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.formatting import format_vector
from kentro.functions.vectors import subtract
from kentro.operators import transforms
from kentro.operators.points import deduplicate_points
from kentro.queries.inputs import load_keyed_points, load_matched_points
from kentro.queries.shared_sql import (
    WITH_INPUTS_SQL,
    distance_sql,
    is_valid_sql,
    elementwise_sql,
)
from kentro.sources.tables import read_table

_ORIGIN_SQL = f"CASE WHEN {is_valid_sql('origin')} THEN origin ELSE [] END"


def _load_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_points(load_keyed_points(spark, data_dir))


def _load_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calibrations")


def format_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each point's vector as a bracketed string that round-trips losslessly."""
    vector_text = format_vector(F.col("features")).alias("vector_text")
    return _load_distinct_points(spark, data_dir).select("point_id", vector_text)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each point's vector into one row per component."""
    points = _load_distinct_points(spark, data_dir)
    points_with_dim = points.selectExpr(
        "point_id", "model_key", "size(features) AS dim", "features"
    )
    return transforms.explode_vector(points_with_dim, "features")


COMPONENTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, len(features)::INT AS dim,
       (generate_subscripts(features, 1) - 1)::INT AS pos, unnest(features) AS value
FROM valid_points
"""


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each point by its model's origin."""
    shifted = transforms.shift_by_origin(
        _load_distinct_points(spark, data_dir), _load_calibrations(spark, data_dir)
    )
    return shifted.select("point_id", "model_key", "shifted")


SHIFTED_POINTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, {elementwise_sql("features", "+", _ORIGIN_SQL)} AS shifted
FROM valid_points LEFT JOIN calibrations USING (model_key)
"""


def vector_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each point by its model's gain."""
    scaled = transforms.scale_by_gain(
        _load_distinct_points(spark, data_dir), _load_calibrations(spark, data_dir)
    )
    return scaled.select("point_id", "model_key", "scaled")


SCALED_POINTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key,
       list_transform(features, lambda x: x * if(isfinite(gain), gain, 1)) AS scaled
FROM valid_points LEFT JOIN calibrations USING (model_key)
"""


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance from its model's origin."""
    points = _load_distinct_points(spark, data_dir)
    calibrations = _load_calibrations(spark, data_dir)
    distances = transforms.distance_from_origin(points, calibrations)
    return distances.select("point_id", "model_key", "distance")


ORIGIN_DISTANCES_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, {distance_sql("features", _ORIGIN_SQL)} AS distance
FROM valid_points LEFT JOIN calibrations USING (model_key)
"""


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's residual from its nearest saved center."""
    matched = load_matched_points(spark, data_dir, "center").filter(
        "center_id IS NOT NULL"
    )
    residual = subtract("features", "center").alias("residual")
    return matched.select("point_id", "model_key", "center_id", residual)


RESIDUALS_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, center_id, {elementwise_sql("features", "-", "center")} AS residual
FROM matches WHERE center_id IS NOT NULL
"""
