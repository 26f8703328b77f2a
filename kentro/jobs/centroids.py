"""Jobs that compute k centroids from points or from the centers that summarize them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.vectors import is_valid
from kentro.kernels.lloyd import MAX_ITERATIONS, StoppingCriteria
from kentro.operators.centroids import Init, lloyd_seeds
from kentro.operators.learning import MIN_GAIN, label_vectors, learn_centroids
from kentro.operators.lloyd import ITERATION_HEADROOM, LloydFit, lloyd
from kentro.operators.models import centers_with_weights
from kentro.operators.nearest import nearest_centroid
from kentro.operators.online import STAGE_COLUMNS, cluster_online, online_rule
from kentro.operators.points import by_model, with_features
from kentro.operators.snapshots import explode_clusters, recluster, take_snapshots
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.skew import GroupSplit
from kentro.sources import snapshot_log
from kentro.sources.checkpoints import load_centers
from kentro.sources.lines import write_lines
from kentro.sources.tables import write_table
from kentro.sources.vector_files import OnMalformed, load_points


def _write_report(reclustered: DataFrame, title_col: str, output_path: str) -> None:
    block = snapshot_log.format_report_block(
        F.col("clusters.centroid"), F.lit(title_col), title_col
    )
    write_lines(reclustered.select(block), f"{output_path}/report")


def recluster_log(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Recluster each snapshot in the worker logs into k ``centroids`` and write a ``report``."""
    parsed = materialize(snapshot_log.read_log(spark, input_path))
    snapshots = snapshot_log.get_valid_snapshots(parsed)
    reclustered = materialize(
        recluster(snapshots, k, StoppingCriteria(max_iterations)).drop(
            "centers", "weights"
        )
    )
    exploded = explode_clusters(reclustered, "line_id", "gauge", "snapshot_ts")
    centroids, _, _ = run_concurrently(
        spark,
        lambda: write_table(exploded, f"{output_path}/centroids"),
        lambda: _write_report(reclustered, "line_id", output_path),
        lambda: write_table(
            snapshot_log.filter_malformed_snapshots(parsed), f"{output_path}/quarantine"
        ),
    )
    return centroids


def recluster_models(
    spark: SparkSession,
    k: int,
    checkpoint_path: str,
    output_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Recluster the highest-weight centers of each saved model into k ``centroids``."""
    snapshots = take_snapshots(load_centers(spark, checkpoint_path))
    reclustered = recluster(snapshots, k, StoppingCriteria(max_iterations))
    return write_table(
        explode_clusters(reclustered, "model_key"), f"{output_path}/centroids"
    )


def _refine_and_write(
    points: GroupSplit, k: int, seed: int, output_path: str
) -> DataFrame:
    assignments = cluster_online(points, online_rule(k, seed)).drop(*STAGE_COLUMNS)
    assignments = write_table(assignments, f"{output_path}/assignments")
    reclustered = materialize(
        recluster(take_snapshots(centers_with_weights(assignments)), k)
    )
    centroids, _, _ = run_concurrently(
        points.spark,
        lambda: write_table(
            explode_clusters(reclustered, "model_key"), f"{output_path}/centroids"
        ),
        lambda: write_table(reclustered.drop("clusters"), f"{output_path}/snapshot"),
        lambda: _write_report(reclustered, "model_key", output_path),
    )
    return centroids


def summarize_and_refine(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster vector files online, then recluster the highest-weight centers into k centroids.

    Writes the online ``assignments``, the ``snapshot``, the ``centroids`` and their ``report``.
    """
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    return _refine_and_write(by_model(points, drop_copies=False), k, seed, output_path)


def refine_and_label(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarize and refine vector files, then write each point's nearest centroid to ``labels``."""
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    groups = by_model(points, drop_copies=False)
    centroids = _refine_and_write(groups, k, seed, output_path)
    return write_table(nearest_centroid(groups, centroids), f"{output_path}/labels")


def lloyd_files(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 0.0,
    init: Init = "leading",
    on_malformed: OnMalformed = "fail",
) -> LloydFit:
    """Run Lloyd's algorithm on all points in vector files; write ``centroids`` and ``history``."""
    criteria = StoppingCriteria(max_iterations, tolerance)
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    groups = by_model(points, drop_copies=False, room=ITERATION_HEADROOM)
    fit = lloyd(groups, lloyd_seeds(groups, k, init), criteria).stored()
    run_concurrently(
        spark,
        lambda: write_table(fit.centroids(), f"{output_path}/centroids"),
        lambda: write_table(fit.history(), f"{output_path}/history"),
    )
    return fit


def learn_files(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
    seed: int = DEFAULT_SEED,
    min_gain: float = MIN_GAIN,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit k ``centroids`` on vector files using random initialization.

    Training stops when an iteration's relative reduction in squared error is below ``min_gain``,
    or after ``max_iterations``.
    """
    criteria = StoppingCriteria(max_iterations, min_gain=min_gain)
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    return write_table(
        learn_centroids(points, k, criteria, seed), f"{output_path}/centroids"
    )


def _read_valid_vectors(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    return with_features(spark.read.parquet(path), features).filter(
        is_valid("features")
    )


def learn_table(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
    min_gain: float = MIN_GAIN,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit k ``centroids`` on a table's feature columns, skipping rows with non-finite features.

    Training stops when an iteration's relative reduction in squared error is below ``min_gain``,
    or after ``max_iterations``.
    """
    criteria = StoppingCriteria(max_iterations, min_gain=min_gain)
    centroids = learn_centroids(
        _read_valid_vectors(spark, input_path, features), k, criteria, seed
    )
    return write_table(centroids, f"{output_path}/centroids")


def label_table(
    spark: SparkSession,
    input_path: str,
    centroids_path: str,
    output_path: str,
    features: Sequence[str],
) -> DataFrame:
    """Write ``labels`` for a table using previously saved centroids, without training."""
    vectors = _read_valid_vectors(spark, input_path, features)
    labelled = label_vectors(vectors, spark.read.parquet(centroids_path))
    return write_table(labelled, f"{output_path}/labels")
