"""Pairwise distances within a model, and closest-pair search without a full self-join."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kentro.functions import vectors
from kentro.kernels.pairs import closest
from kentro.kernels.vectors import UNDERFLOW, Vectors
from kentro.operators.points import (
    POINT_COLUMNS,
    Points,
    by_model,
    is_valid_point,
    filter_valid_points,
)
from kentro.plans.lineage import materialize
from kentro.plans.ordering import top_n_per_group, with_position
from kentro.plans.sizing import SizeLimits
from kentro.plans.skew import GROUP_BYTES_COL, GroupSplit, skew_safe_left_join
from kentro.plans.tasks import map_groups

CLOSEST_PAIRS = 10

PAIR_ORDER = ("distance", "point_a", "point_b")

_PAIR_SCHEMA = "point_a bigint, point_b bigint, distance double"

# Heavy models are projected onto this many principal directions, fitted on a sample of points.
# The result is exact for any directions; better ones only prune more pairs.
_NUM_PROJECTIONS = 8
_SAMPLE_ROWS = 1024
_FITTED_COMPONENTS = 1024
# A projection's rounding error is far below this fraction of the vector's largest component.
_TOLERANCE_SQL = "1e-10 * greatest(array_max(features), -array_min(features))"

_TILE_CENTERS = 1024


def _top_closest_pairs(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs, ["model_key"], PAIR_ORDER, count)


def _project_points(points: DataFrame) -> Column:
    """Project each point onto orthonormal directions, ordered by decreasing variance."""
    sampled = points.orderBy(F.xxhash64("point_id")).limit(_SAMPLE_ROWS)
    sample_table = sampled.select(
        "model_key", F.slice("features", 1, _FITTED_COMPONENTS)
    ).toArrow()
    sampled = Vectors.of(sample_table.sort_by("model_key")[1].combine_chunks())
    dim = int(np.quantile(sampled.lengths, 0.9))
    # Normalize the differences between a model's points so outliers do not dominate the fit.
    diffs = np.diff(sampled.padded(dim) / 2, axis=0)
    diffs /= np.abs(diffs).max(axis=1, keepdims=True) + UNDERFLOW
    directions = np.linalg.eigh(diffs.T @ diffs)[1][:, : -_NUM_PROJECTIONS - 1 : -1]

    @F.arrow_udf("array<double>")
    def project(features: pa.Array) -> pa.Array:
        # Clipping prevents overflow and never increases the distance between two points.
        projections = Vectors.of(features).padded(dim).clip(-1e150, 1e150) @ directions
        offsets = np.arange(len(projections) + 1) * projections.shape[1]
        return pa.ListArray.from_arrays(offsets, projections.ravel())

    return project("features")


def _boxes_within_radius(lower_col: str, upper_col: str) -> Column:
    """Check whether a bounding box is within ``reach`` of the ``other_lows``/``other_highs`` box."""
    gap_sql = f"greatest(0d, other_lows[i] - {upper_col}[i], low - other_highs[i])"
    return vectors.norm(
        F.expr(f"transform({lower_col}, (low, i) -> {gap_sql})")
    ) <= F.col("reach")


def _neighbor_bounding_boxes(slab_bounds: DataFrame) -> DataFrame:
    """Pair each slab with the bounding box of every ``other`` slab within the search radius.

    Each slab holds a full task's worth of points, so a window over slabs is safe even for a very
    large model.
    """
    starts = slab_bounds.selectExpr("model_key", "lows[0] AS height", "slab AS begun")
    ends = slab_bounds.selectExpr("model_key", "highs[0] + reach AS height", "slab")
    last_started_slab = F.max("begun").over(
        Window.partitionBy("model_key").orderBy("height")
    )
    neighbor_bounds = slab_bounds.selectExpr(
        "model_key",
        "slab AS other",
        "lows AS other_lows",
        "highs AS other_highs",
        "reach",
    )
    return (
        starts.unionByName(ends, allowMissingColumns=True)
        .withColumn("last", last_started_slab)
        .filter("last > slab")
        .selectExpr("model_key", "slab AS a", "explode(sequence(slab + 1, last)) AS b")
        .selectExpr("model_key", "stack(2, a, b, b, a) AS (slab, other)")
        .join(
            slab_bounds.select("model_key", "slab", "lows", "highs"),
            ["model_key", "slab"],
        )
        .join(neighbor_bounds, ["model_key", "other"])
        .filter(_boxes_within_radius("lows", "highs"))
        .drop("lows", "highs")
    )


def _find_candidate_pairs(groups: GroupSplit, count: int) -> DataFrame:
    """Return a superset of the closest pairs of each heavy model.

    Each model is range-partitioned into task-sized slabs along the first principal direction. The
    closest pairs within slabs set a search radius (``reach``). A point is compared with another
    slab's points only if it lies within that radius of the slab's bounding box.
    """
    find_closest = partial(closest, count)
    schema = groups.keyed_schema(_PAIR_SCHEMA)
    slab_size_sql = (
        f"greatest(bigint(group_size * ({groups.task_bytes} / {GROUP_BYTES_COL})), 1)"
    )
    projected = groups.heavy.withColumn("heights", _project_points(groups.heavy))
    heavy_groups = replace(groups, light=None, heavy=projected)
    points = groups.with_sizes(
        with_position(heavy_groups, [F.col("heights")[0], "point_id"])
    )
    points = points.selectExpr(
        *POINT_COLUMNS, "heights", f"position div {slab_size_sql} AS slab"
    )
    keys = ["model_key", "slab"]
    local_pairs = map_groups(
        points.drop("heights"), keys, "point_id", find_closest, schema, groups.tasks
    )
    local_pairs = materialize(_top_closest_pairs(local_pairs, count))

    distance_bounds = local_pairs.filter(F.col("rank") == count).select(
        "model_key", "distance"
    )
    radius_sql = "coalesce(distance, double('Infinity')) * (1 + 1e-9) + slack + 1e-150"
    slab_bounds = materialize(
        points.select(
            *keys, F.expr(_TOLERANCE_SQL).alias("slack"), F.posexplode("heights")
        )
        .groupBy(*keys, "pos")
        .agg(
            *map(F.expr, ["min(col) AS low", "max(col) AS high", "max(slack) AS slack"])
        )
        .groupBy(*keys)
        .agg(
            vectors.collect_in_order("low", "pos").alias("lows"),
            vectors.collect_in_order("high", "pos").alias("highs"),
            F.max("slack").alias("slack"),
        )
        .join(distance_bounds, "model_key", "left")
        .withColumn("reach", F.expr(radius_sql))
    )
    boundary_points = (
        skew_safe_left_join(
            points, materialize(_neighbor_bounding_boxes(slab_bounds)), keys, "point_id"
        )
        .filter("heights[0] BETWEEN other_lows[0] - reach AND other_highs[0] + reach")
        .filter(_boxes_within_radius("heights", "heights"))
        .selectExpr(
            *POINT_COLUMNS,
            "least(slab, other) AS lower_slab",
            "greatest(slab, other) AS upper_slab",
            "slab < other AS side",
        )
    )
    keys = ["model_key", "lower_slab", "upper_slab"]
    cross_pairs = map_groups(
        boundary_points, keys, "point_id", find_closest, schema, groups.tasks
    )
    return local_pairs.drop("rank").unionByName(cross_pairs).distinct()


def closest_pairs(points: Points, count: int = CLOSEST_PAIRS) -> DataFrame:
    """Return the exact ``count`` closest pairs per model, ranked by distance, then point ids."""

    def search_light(groups: GroupSplit) -> DataFrame:
        return groups.map_light(
            partial(closest, count), groups.keyed_schema(_PAIR_SCHEMA)
        )

    def search_heavy() -> DataFrame:
        # Among duplicate vectors, only the first count+1 can appear in the top count pairs.
        pruned = top_n_per_group(
            models.heavy, ["model_key", "features"], ["point_id"], count + 1
        )
        split = by_model(materialize(pruned.select(*POINT_COLUMNS)), drop_copies=False)
        return split.combine(
            lambda: search_light(split), lambda: _find_candidate_pairs(split, count)
        )

    models = by_model(points)
    pairs = models.combine(lambda: search_light(models), search_heavy)
    return _top_closest_pairs(pairs, count).select(
        "model_key", "rank", "point_a", "point_b", "distance"
    )


def min_pairwise_distance(points: DataFrame) -> DataFrame:
    """Return each model's valid point count and ``min_distance`` (-1 if fewer than two points).

    ``points`` may contain invalid rows. Models with only invalid rows are still reported.
    """
    n_points = F.count_distinct(F.when(is_valid_point(), F.col("point_id"))).alias(
        "n_points"
    )
    counts = points.filter("model_key IS NOT NULL").groupBy("model_key").agg(n_points)
    return counts.join(
        closest_pairs(filter_valid_points(points), 1), "model_key", "left"
    ).selectExpr("model_key", "n_points", "coalesce(distance, -1d) AS min_distance")


def pairwise_distances(centers: DataFrame) -> DataFrame:
    """Compute the pairwise distances between each model's centers, with ``center_a < center_b``.

    The output is quadratic in the model size, so use this for centers, not for points. Each
    distance matrix is computed in tiles of bounded size, distributed across the cluster.
    """
    centers = centers.select("model_key", "center_id", "center")
    band_counts = centers.groupBy("model_key").agg(
        F.ceil(F.count("*") / _TILE_CENTERS).alias("n_bands")
    )
    bucketed = skew_safe_left_join(
        centers, materialize(band_counts), ["model_key"], "center_id"
    ).selectExpr("*", "pmod(xxhash64(center_id), n_bands) AS band")
    # Generate only the upper-triangular tiles (row_band <= column_band).
    base_columns = "model_key", "center_id", "center", "band"
    left = bucketed.selectExpr(*base_columns, "explode(sequence(band, n_bands - 1))")
    right = bucketed.selectExpr(*base_columns, "explode(sequence(0, band))")
    left = left.toDF("model_key", "id_a", "a", "row_band", "column_band")
    right = right.toDF("model_key", "id_b", "b", "column_band", "row_band")
    join_keys = ["model_key", "row_band", "column_band"]
    return (
        left.repartition(
            SizeLimits.of(centers.sparkSession).shuffle_partitions, *join_keys
        )
        .join(right.hint("merge"), join_keys)
        .filter("row_band < column_band OR id_a < id_b")
        .select(
            "model_key",
            F.least("id_a", "id_b").alias("center_a"),
            F.greatest("id_a", "id_b").alias("center_b"),
            vectors.distance("a", "b").alias("distance"),
        )
    )
