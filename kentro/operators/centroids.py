"""Individual steps of Lloyd's algorithm: initialization, centroid update and centroid shift."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions import vectors
from kentro.operators.points import Points, by_model
from kentro.plans.ordering import top_n_with_position, with_position

Init = Literal["leading", "spread"]


def lloyd_seeds(points: Points, k: int, init: Init) -> DataFrame:
    """Select each model's initial centroids by position in ``point_id`` order.

    A model with n points gets c = min(k, n) centroids. With ``spread``, centroid i is the point at
    position ``i * n // (c + 1)``. ``leading`` applies the same formula to the first c points only,
    giving positions 0, 0, 1, ..., c-2.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if init == "spread":
        numbered = with_position(by_model(points), ["point_id"])
    elif init == "leading":
        numbered = top_n_with_position(by_model(points), ["point_id"], k)
    else:
        raise ValueError(f"init must be 'leading' or 'spread', not {init!r}")

    def count_seeds_before(position: str) -> str:
        n_clusters = f"least({k}, group_size)"
        rounded_up = (
            f"(({position}) * ({n_clusters} + 1) + group_size - 1) div group_size"
        )
        return f"int(least({rounded_up}, {n_clusters}))"

    start_id = count_seeds_before("position")
    end_id = count_seeds_before("position + 1")
    return numbered.filter(f"{start_id} < {end_id}").selectExpr(
        "model_key",
        f"explode(sequence({start_id}, {end_id} - 1)) AS cluster_id",
        "point_id",
        "features AS centroid",
    )


def sum_vectors(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Return each group's element-wise vector sum as ``total`` and its vector count as ``n``.

    The sum has the length of the longest vector. Components are summed separately, so groups of
    any size are partially aggregated before the shuffle.
    """
    return (
        df.select(*keys, F.posexplode(vector_col).alias("pos", "value"))
        .groupBy(*keys, "pos")
        .agg(F.sum("value").alias("value"), F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            vectors.collect_in_order("value", "pos").alias("total"),
            F.max("n").alias("n"),
        )
    )


def update_centroids(assignments: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``centroid`` and ``n_members`` to each center. An empty cluster's centroid is its center."""
    keys = ["model_key", "center_id"]
    sums = sum_vectors(assignments.filter("center_id IS NOT NULL"), keys, "features")
    return centers.join(sums, keys, "left").select(
        *keys,
        "center",
        F.coalesce(vectors.scale("total", 1.0 / F.col("n")), "center").alias(
            "centroid"
        ),
        F.coalesce("n", F.lit(0)).alias("n_members"),
    )


def centroid_shift(updated_centers: DataFrame) -> DataFrame:
    """Summarize :func:`update_centroids` per model: center count, empty count and total shift."""
    return updated_centers.groupBy("model_key").agg(
        F.count("*").alias("n_centers"),
        F.count_if(F.col("n_members") == 0).alias("n_empty"),
        F.sum(vectors.distance("center", "centroid")).alias("shift"),
    )
