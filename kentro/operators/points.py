"""Build, validate, deduplicate and group points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kentro.functions.vectors import is_valid
from kentro.plans.lineage import with_column_once
from kentro.plans.ordering import with_position
from kentro.plans.skew import GroupSplit, split_groups

POINT_COLUMNS = ("model_key", "point_id", "features")

# Operators accept either a DataFrame of points or a precomputed split from by_model().
Points = DataFrame | GroupSplit


def with_features(df: DataFrame, features: Sequence[Column | str]) -> DataFrame:
    """Concatenate the given numeric and array columns, in order, into a ``features`` vector."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in features
    ]
    data_types = [field.dataType for field in df.select(*columns).schema]
    arrays = [
        (column if isinstance(data_type, ArrayType) else F.array(column)).try_cast(
            "array<double>"
        )
        for column, data_type in zip(columns, data_types)
    ]
    return with_column_once(df, "features", F.concat(*arrays))


def to_points(
    df: DataFrame, model_key: str, point_id: str, features: Sequence[Column | str]
) -> DataFrame:
    """Add the point columns to a DataFrame. The model key may be of any atomic type."""
    return with_features(df, features).withColumns(
        {"model_key": F.col(model_key), "point_id": F.col(point_id).cast("bigint")}
    )


def is_valid_point() -> Column:
    """Check that a point has a model key, an id and a non-empty vector of finite numbers."""
    return F.expr("model_key IS NOT NULL AND point_id IS NOT NULL") & is_valid(
        "features"
    )


def filter_valid_points(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid points without deduplicating them."""
    return points.filter(is_valid_point()).select(*POINT_COLUMNS, *extra_columns)


def filter_invalid_points(points: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, so they can be quarantined."""
    return points.filter(~is_valid_point())


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate by model and id. Operators that group by model do this in their own shuffle."""
    return points.dropDuplicates(["point_id", "model_key"])


def by_model(points: Points, drop_copies: bool = True, room: int = 1) -> GroupSplit:
    """Split valid points into light and heavy models by size. Operators can share the result.

    Rows are deduplicated by ``point_id`` within each model. If the ids are known to be unique,
    pass ``drop_copies=False`` to skip the extra shuffle for large models. ``room`` is a memory
    headroom factor: a model runs in a single task only if ``room`` times its size fits.
    """
    if isinstance(points, GroupSplit):
        return points
    return split_groups(points, ["model_key"], "point_id", drop_copies, room)


def reassign_point_ids(points: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Replace stored points' non-unique ids with their per-model position under ``order_by``."""
    # The temporary id is only a tiebreaker, so many identical rows can still span partitions.
    with_temp_ids = points.withColumn("point_id", F.monotonically_increasing_id())
    numbered = with_position(
        by_model(with_temp_ids, drop_copies=False), [*order_by, "point_id"]
    )
    return numbered.withColumn("point_id", F.col("position")).drop(
        "position", "group_size"
    )
