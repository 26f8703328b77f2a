"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.functions.vectors import is_valid
from kentro.operators.nearest import nearest_center
from kentro.operators.points import filter_valid_points
from kentro.plans.lineage import materialize
from kentro.plans.skew import with_constant_model_key
from kentro.sources.checkpoints import load_centers
from kentro.sources.lines import read_lines
from kentro.sources.tables import read_table, table_path
from kentro.sources.vector_files import lines_to_points, with_features

K = 30


def load_keyed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``points``, including duplicates."""
    return filter_valid_points(read_table(spark, data_dir, "points"))


def load_file_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed ``vector_lines`` as one model's points, materialized to avoid reparsing."""
    lines = read_lines(spark, table_path(data_dir, "vector_lines"))
    return materialize(lines_to_points(with_features(lines)))


def load_embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ``embeddings`` as one model's points."""
    points = with_constant_model_key(
        read_table(spark, data_dir, "embeddings").filter(is_valid("embedding"))
    )
    return points.selectExpr(
        "model_key", "vec_id AS point_id", "embedding::array<double> features"
    )


def load_matched_points(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    """Load each valid point with its nearest saved center, or nulls if its model has none."""
    return nearest_center(
        load_keyed_points(spark, data_dir),
        load_centers(spark, data_dir),
        passthrough_columns,
    )
