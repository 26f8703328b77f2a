"""Nearest-center join: match each point against the centers of its own model only.

The query plan never cross joins points with centers. Each model's centers are sent to the tasks
holding its points, which are then scanned in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.kernels.vectors import Vectors, nearest, with_columns
from kentro.operators.points import Points, by_model
from kentro.plans.lineage import materialize
from kentro.plans.ordering import with_previous
from kentro.plans.sizing import SizeLimits, estimate_row_bytes, estimate_table_bytes
from kentro.plans.skew import GroupSplit, skew_safe_left_join, split_groups
from kentro.plans.tasks import extend_schema

# Maps a column of point ids and a model's centers to a mask of eligible (point, center) pairs.
CenterMaskFn = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]

_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1

# Maximum cells of padded centers a task holds at once. Each chunk is padded to its longest center.
_MAX_CENTER_CHUNK_CELLS = 1 << 18


def _find_nearest_chunked(
    points: Vectors,
    centers: Vectors,
    mask_fn: Callable[[slice, np.ndarray], np.ndarray] | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``nearest`` over chunks of centers, padding only one chunk at a time."""
    chunk_size = max(1, _MAX_CENTER_CHUNK_CELLS // max(centers.width, 1))

    def search_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        chunk = slice(start, start + chunk_size)
        return nearest(
            points, centers[chunk].padded(), mask_fn and partial(mask_fn, chunk)
        )

    index, distance = search_chunk(0)
    for start in range(chunk_size, len(centers), chunk_size):
        chunk_index, chunk_distance = search_chunk(start)
        closer = (chunk_distance < distance) | np.isnan(distance)
        index[closer], distance[closer] = (
            start + chunk_index[closer],
            chunk_distance[closer],
        )
    return index, distance


def _match_batch(
    carry: Sequence[str],
    may_use: CenterMaskFn | None,
    rows: pa.RecordBatch,
    centers: pa.RecordBatch,
) -> pa.RecordBatch:
    if not centers.num_rows:
        center_cols = {name: pa.nulls(len(rows), centers[name].type) for name in carry}
        return with_columns(
            rows, **center_cols, distance=pa.nulls(len(rows), pa.float64())
        )
    sort_indices = np.argsort(centers["center_id"].to_numpy())
    point_ids = rows["point_id"].to_numpy()
    sorted_centers = may_use and centers.take(sort_indices)
    index, distance = _find_nearest_chunked(
        Vectors.of(rows["features"]),
        Vectors.of(centers["center"])[sort_indices],
        may_use
        and (lambda chunk, idx: may_use(point_ids[idx, None], sorted_centers[chunk])),
    )
    unmatched = np.isnan(distance)
    nearest_indices = pa.array(sort_indices[index], mask=unmatched)
    center_cols = {name: centers[name].take(nearest_indices) for name in carry}
    return with_columns(
        rows, **center_cols, distance=pa.array(distance, mask=unmatched)
    )


def _match_by_page(
    points: GroupSplit,
    centers: DataFrame,
    page_counts: DataFrame,
    match_fn: Callable[[GroupSplit, DataFrame], DataFrame],
) -> DataFrame:
    """Match each page of an oversized model separately and keep each point's closest match."""
    rows = points.all_rows()
    n_pages = F.coalesce("n_pages", F.lit(1))
    page_key = F.concat_ws(":", "page", F.col("model_key").cast("string"))
    paged_centers = (
        skew_safe_left_join(centers, page_counts, ["model_key"], "center_id")
        .withColumn("page", F.pmod(F.xxhash64(*centers.columns), n_pages))
        .withColumn("model_key", page_key)
        .select(*centers.columns)
    )
    paged_points = (
        skew_safe_left_join(rows, page_counts, ["model_key"], "point_id")
        .withColumn("page", F.explode(F.sequence(F.lit(0), n_pages - 1)))
        .withColumns({"own_key": F.col("model_key"), "model_key": page_key})
        .select("own_key", *rows.columns)
    )
    matches = match_fn(by_model(paged_points, drop_copies=False), paged_centers)
    matches = matches.withColumn("model_key", F.col("own_key")).drop("own_key")
    sort_key = F.struct(F.isnull("distance"), "distance", "center_id")
    best_match = F.min_by(F.struct(*matches.columns), sort_key).alias("best")
    return matches.groupBy("model_key", "point_id").agg(best_match).select("best.*")


def nearest_center(
    points: Points,
    centers: DataFrame,
    carry: Sequence[str] = (),
    may_use: CenterMaskFn | None = None,
) -> DataFrame:
    """Add the ``center_id`` of each point's nearest center and the ``distance`` to it.

    Ties go to the lowest id. ``carry`` lists extra columns to copy from the nearest center. All
    added columns are null for a point whose model has no centers.
    """
    points = by_model(points)
    center_cols = ["center_id", *carry]
    if may_use is None:
        centers = centers.select(*dict.fromkeys(["model_key", "center", *center_cols]))

    def match_groups(groups: GroupSplit, centers_df: DataFrame) -> DataFrame:
        fields = groups.schema.fields + [
            centers_df.schema[name] for name in center_cols
        ]
        schema = extend_schema(StructType(fields), "distance double")
        return groups.map_rows(
            partial(_match_batch, center_cols, may_use), schema, centers_df
        )

    page_bytes = SizeLimits.of(centers.sparkSession).max_task_bytes
    if estimate_table_bytes(centers) > page_bytes:
        n_pages = F.ceil(F.sum(estimate_row_bytes(centers)) / page_bytes).alias(
            "n_pages"
        )
        page_counts = materialize(
            centers.groupBy("model_key").agg(n_pages).filter("n_pages > 1")
        )
        if not page_counts.isEmpty():
            return _match_by_page(points, centers, page_counts, match_groups)
    return match_groups(points, centers)


def nearest_centroid(points: Points, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of each point's nearest centroid and the ``distance`` to it."""
    centers = centroids.selectExpr(
        "model_key", "cluster_id AS center_id", "centroid AS center"
    )
    return nearest_center(points, centers).withColumnRenamed("center_id", "cluster_id")


def _is_active_version(point_ids: np.ndarray, versions: pa.RecordBatch) -> np.ndarray:
    first = versions["first_point"].to_numpy()
    last = versions["last_point"].to_numpy()
    return (first <= point_ids) & (point_ids <= last)


def nearest_center_as_of(points: Points, versions: DataFrame) -> DataFrame:
    """Run :func:`nearest_center` as an as-of join against the versions active at each point id.

    A version is valid from point ``opened_at``, or from the start if that is null, until the next
    version with the same ``center_id``. Also adds the matched version's ``opened_at``.
    """
    versions = versions.select("model_key", "center_id", "center", "opened_at")
    by_center = split_groups(
        versions, ["model_key", "center_id"], "opened_at", drop_copies=True
    )
    intervals = with_previous(
        by_center, [F.desc_nulls_last("opened_at")], ["opened_at"]
    ).select(
        *versions.columns,
        F.coalesce("opened_at", F.lit(_FIRST_ID)).alias("first_point"),
        F.coalesce(F.col("previous.opened_at") - 1, F.lit(_LAST_ID)).alias(
            "last_point"
        ),
    )
    return nearest_center(
        points, materialize(intervals), ["opened_at"], _is_active_version
    )


def centers_as_points(centers: DataFrame, *other_columns: str) -> DataFrame:
    """Rename center columns to match the points schema."""
    return centers.selectExpr(
        "model_key", "center_id AS point_id", "center AS features", *other_columns
    )


def _is_other_center(point_ids: np.ndarray, centers: pa.RecordBatch) -> np.ndarray:
    return point_ids != centers["center_id"].to_numpy()


def center_separation(centers: DataFrame) -> DataFrame:
    """Return each center's ``separation``: the distance to its model's nearest other center."""
    centers = centers.select("model_key", "center_id", "center")
    center_points = by_model(centers_as_points(centers), drop_copies=False)
    return nearest_center(center_points, centers, may_use=_is_other_center).selectExpr(
        "model_key", "point_id AS center_id", "distance AS separation"
    )
