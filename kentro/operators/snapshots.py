"""Build, recluster and compare snapshots, which hold a model's top-weighted centers in one row."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.vectors import collect_in_order
from kentro.kernels import snapshots as kernels
from kentro.kernels.lloyd import StoppingCriteria
from kentro.operators.models import TOP_CENTERS, get_top_centers
from kentro.plans.lineage import materialize
from kentro.plans.ordering import with_previous
from kentro.plans.sizing import SizeLimits
from kentro.plans.skew import split_groups

_CLUSTERS_TYPE = (
    "array<struct<centroid: array<double>, n_members: bigint, weight: bigint>>"
)


def take_snapshots(centers: DataFrame, count: int = TOP_CENTERS) -> DataFrame:
    """Return one row per model: its top ``count`` ``centers`` and ``weights``, ascending by weight."""
    sorted_centers = collect_in_order(
        F.struct("center", "weight"), -F.col("rank")
    ).alias("listed")
    return (
        get_top_centers(centers, count)
        .groupBy("model_key")
        .agg(sorted_centers)
        .selectExpr("model_key", "listed.center AS centers", "listed.weight AS weights")
        # Snapshots are small but expensive to process, so keep Spark from coalescing partitions.
        .repartition(SizeLimits.of(centers.sparkSession).shuffle_partitions)
    )


def recluster(
    snapshots: DataFrame, k: int, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Add ``clusters`` by reducing each snapshot's centers to at most ``k`` centroids.

    Lloyd's algorithm is initialized from the first centers and runs unweighted. Weights are only
    summed into each cluster's ``weight``, which is 0 if the snapshot has none. Each snapshot is a
    single row, so no shuffle is needed and ``snapshots`` may be a streaming DataFrame.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    @F.arrow_udf(_CLUSTERS_TYPE)
    def recluster_udf(centers: pa.Array, weights: pa.Array) -> pa.Array:
        return kernels.recluster(centers, weights, k, stopping)

    # Mark the UDF nondeterministic so the optimizer never re-evaluates it in a downstream filter.
    return snapshots.withColumn(
        "clusters", recluster_udf.asNondeterministic()("centers", "weights")
    )


def explode_clusters(reclustered: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``centroid``, ``n_members`` and ``weight`` for each ``cluster_id``."""
    clusters = F.posexplode("clusters").alias("cluster_id", "cluster")
    return reclustered.select(*columns, clusters).select(
        *columns, "cluster_id", "cluster.*"
    )


def _with_previous_snapshot(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``previous`` logged snapshot of the same gauge, dropping rows that have none."""
    lag_columns = ["line_id", "snapshot_ts", *columns]
    by_gauge = split_groups(
        materialize(snapshots.select("gauge", *lag_columns)), ["gauge"], "line_id"
    )
    paired = with_previous(by_gauge, ["snapshot_ts", "line_id"], lag_columns)
    return paired.filter("previous IS NOT NULL").withColumn(
        "previous_line_id", F.col("previous.line_id")
    )


def _drop_null_series_keys(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropna(subset=["gauge", "snapshot_ts"])


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Diff consecutive logged snapshots: elapsed time, centers added and removed, weight gained."""
    # Adding zero normalizes -0.0 to 0.0, so set operations treat them as equal.
    normalized = _drop_null_series_keys(snapshots).withColumns(
        {
            "centers": F.expr(
                "transform(centers, center -> transform(center, x -> x + 0d))"
            ),
            "weight": F.expr(
                "aggregate(weights, 0L, (total, weight) -> try_add(total, weight))"
            ),
        }
    )
    return _with_previous_snapshot(normalized, ["centers", "weight"]).selectExpr(
        "line_id",
        "gauge",
        "previous_line_id",
        "timestampdiff(MILLISECOND, previous.snapshot_ts, snapshot_ts) AS elapsed_ms",
        "size(array_except(centers, previous.centers)) AS n_entered",
        "size(array_except(previous.centers, centers)) AS n_left",
        "try_subtract(weight, previous.weight) AS weight_gain",
    )


def centroid_drift(
    snapshots: DataFrame, k: int, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Compute the mean and max distance from centroids to the nearest in the previous snapshot."""

    @F.arrow_udf("mean_drift double, max_drift double")
    def drift_udf(current: pa.Array, previous: pa.Array) -> pa.Array:
        return kernels.drift(current, previous)

    reclustered = recluster(_drop_null_series_keys(snapshots), k, stopping)
    centroids = reclustered.withColumn("centroids", F.col("clusters.centroid"))
    return (
        _with_previous_snapshot(centroids, ["centroids"])
        .withColumn("drift", drift_udf("centroids", "previous.centroids"))
        .select("line_id", "gauge", "previous_line_id", "drift.*")
    )
