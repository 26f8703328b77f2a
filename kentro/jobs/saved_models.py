"""Jobs that start from a checkpoint of saved models. The input checkpoint is never modified."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.formatting import format_assignment
from kentro.functions.vectors import is_valid
from kentro.operators import screening
from kentro.operators.models import merge_center_feed, update_models
from kentro.operators.nearest import nearest_center
from kentro.operators.online import (
    STAGE_COLUMNS,
    cluster_in_order,
    cluster_online,
    online_rule,
    two_stage_rule,
)
from kentro.operators.points import (
    deduplicate_points,
    filter_invalid_points,
    filter_valid_points,
)
from kentro.operators.snapshots import take_snapshots
from kentro.plans.lineage import materialize, new_scratch_path
from kentro.plans.parallel import run_concurrently
from kentro.sources import snapshot_log
from kentro.sources.checkpoints import load_centers, load_models, save_models
from kentro.sources.folders import FileSystemClient, publishing
from kentro.sources.lines import write_lines
from kentro.sources.tables import read_with_schema, write_table
from kentro.streaming.deliveries import format_delivery_name
from kentro.streaming.online_run import (
    OnlineRun,
    assignments_table,
    load_current_models,
)
from kentro.streaming.replay import write_deliveries


def assign_points(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    replace: bool = False,
) -> DataFrame:
    """Write each point with its nearest saved center as text ``lines`` like ``(3,[1.0, 2.0])``.

    Existing lines are an error unless ``replace`` is set.
    """
    points = filter_valid_points(read_with_schema(spark, input_path, "points"))
    assignments = nearest_center(points, load_centers(spark, checkpoint_path))
    lines = assignments.filter("center_id IS NOT NULL").select(
        format_assignment(F.col("center_id"), F.col("features"))
    )
    return write_lines(lines, f"{output_path}/lines", replace)


def publish_snapshots(
    spark: SparkSession, checkpoint_path: str, output_path: str
) -> DataFrame:
    """Write a ``log`` with one line per saved model, listing its highest-weight centers."""
    snapshots = take_snapshots(load_centers(spark, checkpoint_path))
    messages = materialize(snapshot_log.format_snapshot_messages(snapshots))
    line = snapshot_log.format_log_line(F.current_timestamp(), F.col("message"))
    write_lines(messages.select(line), f"{output_path}/log")
    return messages


def _resume_from_checkpoint(
    points: DataFrame,
    checkpoint_path: str,
    output_path: str,
    cluster_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = points.sparkSession
    models = load_models(spark, checkpoint_path)
    with publishing(spark, output_path) as staging_path:
        saved_assignments, _ = run_concurrently(
            spark,
            lambda: write_table(
                cluster_fn(models).drop(*STAGE_COLUMNS), f"{staging_path}/assignments"
            ),
            lambda: write_table(
                filter_invalid_points(points), f"{staging_path}/quarantine"
            ),
        )
        save_models(
            materialize(update_models(models, saved_assignments)),
            f"{staging_path}/checkpoint",
        )
    return spark.read.schema(saved_assignments.schema).parquet(
        f"{output_path}/assignments"
    )


def resume_clustering(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resume saved online models on new points, with the same results as an uninterrupted run.

    The ``assignments``, ``quarantine`` and new ``checkpoint`` are committed in one atomic step,
    so a failed run can be retried without double-counting points.
    """
    points = read_with_schema(spark, input_path, "points")
    rule = online_rule(seed=seed)
    cluster_fn = partial(cluster_online, filter_valid_points(points), rule)
    return _resume_from_checkpoint(points, checkpoint_path, output_path, cluster_fn)


def backfill_clustering(
    spark: SparkSession,
    input_path: str,
    last_batch_no: int,
    checkpoint_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backfill saved models with all input batches through ``last_batch_no`` in a single run.

    Points are ordered by batch number and then id, matching the streaming order, so a stream can
    resume from the new ``checkpoint``. Writes the same outputs as ``resume_clustering``.
    """
    points = read_with_schema(spark, input_path, "points").filter(
        F.col("batch_no") <= last_batch_no
    )
    valid_points = materialize(
        deduplicate_points(filter_valid_points(points, "batch_no"))
    )
    cluster_fn = partial(
        cluster_in_order, valid_points, ["batch_no", "point_id"], online_rule(seed=seed)
    )
    return _resume_from_checkpoint(points, checkpoint_path, output_path, cluster_fn)


def resume_two_stage(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resume two-stage clustering from saved models, refreshing stage 1 after each input batch.

    ``assignments`` and ``centers`` are saved after each batch. Rerunning with the same output path
    resumes after the last saved batch. A ``checkpoint`` is written on completion.
    """
    points = filter_valid_points(
        read_with_schema(spark, input_path, "points"), "batch_no"
    )
    initial_models = materialize(load_models(spark, checkpoint_path))
    run = OnlineRun(spark, two_stage_rule(seed=seed), output_path, initial_models)
    staging_path = new_scratch_path(spark, "deliveries")
    for batch_no, path in write_deliveries(
        points, F.col("batch_no"), staging_path
    ).items():
        run.advance(
            format_delivery_name(batch_no),
            spark.read.schema(points.schema).parquet(path),
        )
    FileSystemClient(spark).remove(staging_path)
    if not FileSystemClient(spark).exists(f"{output_path}/checkpoint"):
        final_models = materialize(
            load_current_models(spark, output_path, initial_models)
        )
        save_models(final_models, f"{output_path}/checkpoint")
    return assignments_table(spark, output_path).read()


def route_candidates(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Screen points for candidate centers and route each to ``new_centers`` or ``results``."""
    points = filter_valid_points(read_with_schema(spark, input_path, "points"))
    models = materialize(load_models(spark, checkpoint_path))
    rule = two_stage_rule(seed=seed)
    screened = screening.screen_candidates(points, models, rule)
    candidates = materialize(screened.filter("is_candidate"))
    decisions = materialize(screening.route_decisions(candidates, models, rule))
    new_centers, results = run_concurrently(
        spark,
        lambda: write_table(
            decisions.filter("route = 'feedback'"), f"{output_path}/new_centers"
        ),
        lambda: write_table(
            decisions.filter("route = 'result'"), f"{output_path}/results"
        ),
    )
    return new_centers.unionByName(results)


def upsert_centers(
    spark: SparkSession, centers_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Upsert a center feed into a centers table and write the result as a new ``centers`` table."""
    centers = spark.read.parquet(centers_path).filter(is_valid("center"))
    feed = read_with_schema(spark, feed_path, "center_feed").filter(is_valid("center"))
    merged = merge_center_feed(centers, feed)
    with publishing(spark, f"{output_path}/centers") as staging_path:
        merged.write.parquet(staging_path)
    return spark.read.schema(merged.schema).parquet(f"{output_path}/centers")
