"""Row-wise transformations of vector columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions import vectors
from kentro.plans.skew import skew_safe_left_join


def explode_vector(df: DataFrame, vector_col: str) -> DataFrame:
    """Explode ``vector_col`` into one row per component, with a 0-based ``pos`` and a ``value``."""
    exploded = F.posexplode(vector_col).alias("pos", "value")
    return df.select(*(exploded if name == vector_col else name for name in df.columns))


def _with_operand(
    points: DataFrame, calibrations: DataFrame, column: str, default: Column
) -> DataFrame:
    joined = skew_safe_left_join(
        points, calibrations.select("model_key", column), ["model_key"], "point_id"
    )
    return joined.withColumn(column, F.coalesce(column, default))


def _with_origin(points: DataFrame, calibrations: DataFrame) -> DataFrame:
    valid_calibrations = calibrations.filter(vectors.is_valid("origin"))
    return _with_operand(
        points, valid_calibrations, "origin", F.array().cast("array<double>")
    )


def shift_by_origin(points: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add ``shifted``: the features plus the model's ``origin`` (zero if missing or invalid)."""
    shifted = vectors.add("features", "origin")
    return (
        _with_origin(points, calibrations).withColumn("shifted", shifted).drop("origin")
    )


def distance_from_origin(points: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add the ``distance`` from the model's ``origin``, or from zero if it is missing or invalid."""
    distance = vectors.distance("features", "origin")
    return (
        _with_origin(points, calibrations)
        .withColumn("distance", distance)
        .drop("origin")
    )


def scale_by_gain(points: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add ``scaled``: the features times the model's ``gain`` (1 if missing or not finite)."""
    valid_calibrations = calibrations.filter(vectors.is_finite(F.col("gain")))
    with_gain = _with_operand(points, valid_calibrations, "gain", F.lit(1.0))
    return with_gain.withColumn(
        "scaled", vectors.scale("features", F.col("gain"))
    ).drop("gain")
