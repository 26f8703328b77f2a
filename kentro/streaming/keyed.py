"""Streaming jobs that maintain one online model per key and publish its results."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.functions.draws import DEFAULT_SEED
from kentro.kernels.online import OnlineRule
from kentro.operators.models import get_top_centers
from kentro.operators.online import online_rule
from kentro.operators.points import filter_invalid_points, filter_valid_points
from kentro.operators.snapshots import explode_clusters, recluster, take_snapshots
from kentro.plans.parallel import run_concurrently
from kentro.sources import snapshot_log
from kentro.sources.steps import StepTable, UpsertTable, format_step_name
from kentro.sources.tables import SCHEMAS
from kentro.streaming.deliveries import (
    start_delivery_query,
    drop_processed_points,
    read_parquet_stream,
)
from kentro.streaming.online_run import OnlineRun, load_initial_models

# Callback invoked after each step with the step name, delivery number and updated run.
Publisher = Callable[[str, int, OnlineRun], None]


def snapshots_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the history table of each model's top centers by weight."""
    schema = (
        "batch_no int, model_key bigint, rank int, center_id bigint, center array<double>, "
        "weight bigint, snapshot_ts timestamp"
    )
    return StepTable(spark, f"{output_path}/snapshots", schema)


def centroids_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table of centroids for all models."""
    schema = "model_key bigint, cluster_id int, centroid array<double>, n_members bigint, batch_no int"
    return UpsertTable(spark, f"{output_path}/centroids", schema)


def messages_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table of snapshot messages for all models."""
    # stream_timed_snapshots reads the full table after every change, so compact at every step.
    schema = "model_key bigint, message string"
    return UpsertTable(spark, f"{output_path}/messages", schema, compact_every=1)


def log_table(spark: SparkSession, output_path: str) -> snapshot_log.SnapshotLog:
    """Return a job's snapshot log, stored as text files."""
    return snapshot_log.SnapshotLog(spark, f"{output_path}/log")


def _start_keyed_query(
    spark: SparkSession,
    rule: OnlineRule,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    models_path: str,
    publish: Publisher | None = None,
) -> StreamingQuery:
    run = OnlineRun(spark, rule, output_path, load_initial_models(spark, models_path))
    quarantine = StepTable(spark, f"{output_path}/quarantine", SCHEMAS["points"])

    def process_batch(step: str, batch_no: int, points: DataFrame) -> None:
        def cluster_and_publish() -> None:
            run.advance(
                step,
                drop_processed_points(
                    filter_valid_points(points, "batch_no"), step, run.assignments
                ),
            )
            if publish:
                publish(step, batch_no, run)

        invalid_points = filter_invalid_points(points)
        run_concurrently(
            spark,
            cluster_and_publish,
            lambda: quarantine.commit(step, lambda: invalid_points),
        )

    return start_delivery_query(
        read_parquet_stream(spark, input_path, "points"), checkpoint_path, process_batch
    )


def stream_cluster_points(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    seed: int = DEFAULT_SEED,
    models_path: str = "",
) -> StreamingQuery:
    """Cluster incoming points with one persistent model per key and append to ``assignments``.

    Models are initialized from the checkpoint in ``models_path`` if given, or start empty.
    """
    rule = online_rule(k, seed)
    return _start_keyed_query(
        spark, rule, input_path, output_path, checkpoint_path, models_path
    )


def stream_snapshots(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    seed: int = DEFAULT_SEED,
    models_path: str = "",
) -> StreamingQuery:
    """Cluster incoming points and append ``snapshots`` of the models changed by each delivery."""
    rule = online_rule(k, seed)
    history = snapshots_table(spark, output_path)

    def publish(step: str, batch_no: int, run: OnlineRun) -> None:
        metadata_cols = {
            "batch_no": F.lit(batch_no),
            "snapshot_ts": F.current_timestamp(),
        }
        history.commit(
            step,
            lambda: get_top_centers(run.changed_centers(step)).withColumns(
                metadata_cols
            ),
        )

    return _start_keyed_query(
        spark, rule, input_path, output_path, checkpoint_path, models_path, publish
    )


def stream_centroids(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    seed: int = DEFAULT_SEED,
    models_path: str = "",
) -> StreamingQuery:
    """Cluster incoming points and upsert the k ``centroids`` of each changed model."""
    rule = online_rule(k, seed)
    centroids = centroids_table(spark, output_path)

    def publish(step: str, batch_no: int, run: OnlineRun) -> None:
        def compute_centroids() -> DataFrame:
            reclustered = recluster(take_snapshots(run.changed_centers(step)), k)
            return explode_clusters(reclustered, "model_key").withColumn(
                "batch_no", F.lit(batch_no)
            )

        centroids.upsert(step, compute_centroids)

    return _start_keyed_query(
        spark, rule, input_path, output_path, checkpoint_path, models_path, publish
    )


def stream_messages(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    seed: int = DEFAULT_SEED,
    models_path: str = "",
) -> StreamingQuery:
    """Cluster incoming points and upsert the ``messages`` that list each model's top centers."""
    rule = online_rule(k, seed)
    messages = messages_table(spark, output_path)

    def publish(step: str, _batch_no: int, run: OnlineRun) -> None:
        messages.upsert(
            step,
            lambda: snapshot_log.format_snapshot_messages(
                take_snapshots(run.changed_centers(step))
            ),
        )

    return _start_keyed_query(
        spark, rule, input_path, output_path, checkpoint_path, models_path, publish
    )


def stream_timed_snapshots(
    spark: SparkSession,
    run_path: str,
    output_path: str,
    checkpoint_path: str,
    interval_seconds: int = 1,
    in_full: bool = False,
) -> StreamingQuery:
    """Write the top centers of a running job's models to a ``log`` on a processing-time trigger.

    ``run_path`` is the output path of ``stream_messages``. Its current messages are logged at
    every tick, whether or not points have arrived. If writing takes longer than the interval,
    or the job was stopped, the next tick adds a warning with the number of missed ticks.

    If no model has changed, a tick is stored as a single line referencing the last full snapshot.
    ``log_table`` expands it to one line per model on read. For consumers of the raw files,
    ``in_full`` writes a full snapshot at every tick, at a corresponding cost in disk space.
    """
    messages, log = messages_table(spark, run_path), log_table(spark, output_path)
    now, last_tick = F.current_timestamp(), int(max(log.steps(), default=0))
    last_full_version = last_full_step = ""

    def build_log_lines(n_missed: int, is_repeat: bool) -> DataFrame:
        if is_repeat:
            repeat_line = snapshot_log.format_log_line(
                now, F.lit(snapshot_log.REPEAT_MESSAGE + last_full_step)
            )
            lines = spark.range(1, numPartitions=1).select(repeat_line)
        else:
            lines = messages.current().select(
                snapshot_log.format_log_line(now, F.col("message"))
            )
        if n_missed > 0:
            warning_line = snapshot_log.format_log_line(
                now, F.lit(f"missed ticks: {n_missed}"), "WARN"
            )
            lines = spark.range(1, numPartitions=1).select(warning_line).union(lines)
        return lines.toDF("line")

    def process_tick(_batch: DataFrame, _batch_id: int) -> None:
        nonlocal last_tick, last_full_version, last_full_step
        current_tick = int(time.time() // interval_seconds)
        if not log.has(step := format_step_name(current_tick)):
            # Read the version before the rows, so a concurrent update is logged again next tick.
            version = messages.last_step()
            is_repeat = bool(version) and version == last_full_version and not in_full
            log.commit(
                step,
                lambda: build_log_lines(
                    current_tick - 1 - (last_tick or current_tick), is_repeat
                ),
            )
            if not is_repeat:
                last_full_version, last_full_step = version, step
        last_tick = current_tick

    return (
        spark.readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1, numPartitions=1)
        .writeStream.trigger(processingTime=f"{interval_seconds} seconds")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_tick)
        .start()
    )
