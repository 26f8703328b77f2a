"""Queries that replay a table through a streaming job and return the job's output."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.functions.parsing import json_number
from kentro.jobs.saved_models import backfill_clustering
from kentro.operators.points import POINT_COLUMNS, to_points
from kentro.operators.transforms import explode_vector
from kentro.plans.lineage import new_scratch_path
from kentro.queries.inputs import K
from kentro.queries.online import TARGET_K
from kentro.queries.shared_sql import WITH_INPUTS_SQL, distance_sql, screened_sql
from kentro.sources.folders import FileSystemClient
from kentro.sources.snapshot_log import read_report
from kentro.sources.tables import read_table, table_path
from kentro.streaming import files, keyed, logs, scoring
from kentro.streaming.clustering import cluster_stream
from kentro.streaming.deliveries import WATCH_OPTIONS, drain
from kentro.streaming.online_run import assignments_table
from kentro.streaming.replay import replay

LAST_BACKFILLED_DELIVERY = 4

# Number of batches used to replay a table that has no ``batch_no`` column.
_NUM_PARTS = 4

_OUTCOME_COLUMNS = ("role", "center_id", "distance")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., StreamingQuery],
    output_path: str | None = None,
    still_due: str = "true",
    **job_kwargs: Any,
) -> str:
    """Stream table rows matching the ``still_due`` filter through ``job``; return its output path."""
    df = read_table(spark, data_dir, table_name).filter(still_due)
    work_dir = new_scratch_path(spark, job.__name__)
    paths = {
        "input_path": f"{work_dir}/input",
        "output_path": output_path or f"{work_dir}/output",
        "checkpoint_path": f"{work_dir}/checkpoint",
    }
    if "line" in df.columns:
        job_kwargs["file_format"] = "parquet"
    batch_no = F.expr(
        "batch_no" if "batch_no" in df.columns else f"pmod(hash(*), {_NUM_PARTS})"
    )
    replay(
        {paths["input_path"]: df}, batch_no, lambda: job(spark, **paths, **job_kwargs)
    )
    return paths["output_path"]


def stream_vector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed vector lines, returning features if accepted or raw text if quarantined."""
    output_path = replay_table(spark, data_dir, "vector_lines", files.stream_ingest)
    points = files.points_table(spark, output_path)
    quarantine = files.quarantine_table(spark, output_path)
    lines = points.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return lines.selectExpr(
        "line_id",
        "file_name",
        "features IS NOT NULL AS accepted",
        "features",
        "line AS bad_line",
    )


INGESTED_LINES_SQL = f"""{WITH_INPUTS_SQL}
SELECT line_id, file_name, features IS NOT NULL AS accepted, features,
       if(accepted, NULL, line) AS bad_line
FROM parsed_lines
"""


def stream_cluster_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamed vector lines with one online model that is updated on each batch."""
    output_path = replay_table(
        spark, data_dir, "vector_lines", files.stream_cluster_files, k=K
    )
    assignments = assignments_table(spark, output_path).read()
    return assignments.selectExpr(
        "point_id AS line_id", "batch_no", *_OUTCOME_COLUMNS, "cost"
    )


def stream_two_stage_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamed vector lines in two stages, reporting the center count visible to stage 1."""
    job = files.stream_two_stage
    output_path = replay_table(
        spark, data_dir, "vector_lines", job, target_k=TARGET_K["sqrt"]
    )
    assignments = assignments_table(spark, output_path).read()
    return assignments.selectExpr(
        "point_id AS line_id", "batch_no", "n_known", "stage", *_OUTCOME_COLUMNS
    )


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamed points with one stateful online model per key and return the assignments."""
    output_path = replay_table(
        spark, data_dir, "points", keyed.stream_cluster_points, k=K
    )
    assignments = assignments_table(spark, output_path).read()
    return assignments.select(
        "point_id", "model_key", "batch_no", *_OUTCOME_COLUMNS, "cost"
    )


def stream_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the saved models in batch mode, resume as a stream and return all assignments."""
    backfill_path = new_scratch_path(spark, "backfill")
    last_batch_no = LAST_BACKFILLED_DELIVERY
    backfilled = backfill_clustering(
        spark, table_path(data_dir, "points"), last_batch_no, data_dir, backfill_path
    )
    resume_kwargs = {
        "still_due": f"batch_no > {last_batch_no}",
        "models_path": f"{backfill_path}/checkpoint",
    }
    stream_path = replay_table(
        spark, data_dir, "points", keyed.stream_cluster_points, k=K, **resume_kwargs
    )

    def add_run_label(assignments: DataFrame, run_label: str) -> DataFrame:
        key_columns = "point_id", "model_key", "batch_no"
        return assignments.select(
            *key_columns, F.lit(run_label).alias("run"), *_OUTCOME_COLUMNS, "cost"
        )

    streamed = assignments_table(spark, stream_path).read()
    return add_run_label(backfilled, "backfill").union(
        add_run_label(streamed, "stream")
    )


def stream_cluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events using a custom streaming source and sink, and return the assignments."""
    events = read_table(spark, data_dir, "events")
    work_dir = new_scratch_path(spark, "event-stream")
    input_path = f"{work_dir}/input"
    sink_path = f"{work_dir}/sink"
    boundaries = events.approxQuantile(
        "event_id", [n / _NUM_PARTS for n in range(1, _NUM_PARTS)], 0.01
    )
    batch_no = sum(
        ((F.col("event_id") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    FileSystemClient(spark).create(input_path)

    event_stream = spark.readStream.load(
        input_path, "parquet", events.schema, **WATCH_OPTIONS
    )
    features = ["value", json_number(F.col("props"), "k")]
    points = to_points(event_stream, "event_type", "event_id", features).select(
        *POINT_COLUMNS
    )
    clustered = cluster_stream(K, points, f"{work_dir}/run", f"{work_dir}/checkpoint")
    try:
        replay({input_path: events}, batch_no, lambda: clustered.query)
    finally:
        clustered.query.stop()
    assignments = clustered.assignments.selectExpr(
        "model_key AS event_type",
        "point_id AS event_id",
        "features",
        *_OUTCOME_COLUMNS,
        "cost",
    )
    writer = assignments.writeStream.trigger(availableNow=True)
    writer.start(
        sink_path, "parquet", checkpointLocation=f"{sink_path}-progress"
    ).awaitTermination()
    return spark.read.schema(assignments.schema).parquet(sink_path)


def stream_centroid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamed vector lines, recluster from the job's log and return the parsed report."""
    work_dir = new_scratch_path(spark, "centroid-report")
    log = keyed.log_table(spark, f"{work_dir}/run")
    report = logs.report_table(spark, work_dir)
    FileSystemClient(spark).create(report.path)
    recluster_query = logs.stream_recluster(
        spark, K, log.path, work_dir, f"{work_dir}/state", write_report=True
    )
    try:
        job = files.stream_cluster_files
        replay_table(
            spark, data_dir, "vector_lines", job, f"{work_dir}/run", k=K, write_log=True
        )
        drain(recluster_query)
    finally:
        recluster_query.stop()
    return explode_vector(read_report(spark, report.path), "centroid")


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming model's top centers by weight after every batch that updated it."""
    output_path = replay_table(spark, data_dir, "points", keyed.stream_snapshots, k=K)
    return keyed.snapshots_table(spark, output_path).read().drop("snapshot_ts")


def stream_current_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all points and return each model's final k centroids, one row per component."""
    output_path = replay_table(spark, data_dir, "points", keyed.stream_centroids, k=K)
    return explode_vector(
        keyed.centroids_table(spark, output_path).current(), "centroid"
    )


def stream_timed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all points and return the snapshots logged every second, including the final models."""
    work_dir = new_scratch_path(spark, "timed-snapshots")
    log = keyed.log_table(spark, work_dir)
    snapshot_query = keyed.stream_timed_snapshots(
        spark, f"{work_dir}/run", work_dir, f"{work_dir}/checkpoint"
    )
    try:
        replay_table(
            spark, data_dir, "points", keyed.stream_messages, f"{work_dir}/run", k=K
        )
        # Wait for two triggers: the in-flight one may log stale models, but the next one cannot.
        target_step_count = len(log.steps()) + 2
        while len(
            log.steps()
        ) < target_step_count and not snapshot_query.awaitTermination(0.05):
            pass
    finally:
        snapshot_query.stop()
    return log.snapshots()


def stream_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroids for each snapshot in the streamed worker logs, one row per component."""
    output_path = replay_table(
        spark, data_dir, "report_log", logs.stream_recluster, k=K
    )
    return explode_vector(logs.history_table(spark, output_path).read(), "centroid")


def stream_cluster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all points and return the final weight of each saved center."""
    output_path = replay_table(
        spark, data_dir, "points", scoring.stream_weights, models_path=data_dir
    )
    return scoring.weights_table(spark, data_dir, output_path).current()


RUNNING_WEIGHTS_SQL = f"""{WITH_INPUTS_SQL}
SELECT model_key, center_id, coalesce(any_value(weight), 1) + count(point_id) AS weight,
       max(batch_no) AS last_batch_no
FROM centers LEFT JOIN matches USING (model_key, center_id) GROUP BY model_key, center_id
"""


def stream_screen_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each streamed point against its saved model and feed centers from earlier batches."""
    work_dir = new_scratch_path(spark, "screening")
    points_path = f"{work_dir}/points"
    feed_path = f"{work_dir}/feed"
    output_path = f"{work_dir}/output"
    replay(
        {
            feed_path: read_table(spark, data_dir, "center_feed"),
            points_path: read_table(spark, data_dir, "points"),
        },
        F.col("batch_no"),
        lambda: scoring.stream_screen(
            spark,
            points_path,
            feed_path,
            data_dir,
            output_path,
            f"{work_dir}/checkpoint",
        ),
    )
    candidates = scoring.candidates_table(spark, output_path).read()
    return candidates.unionByName(
        scoring.assigned_table(spark, output_path).read()
    ).drop("features")


SCREENED_WITH_FEEDBACK_SQL = f"""{WITH_INPUTS_SQL}, versions AS (
    FROM centers LEFT JOIN saved_models USING (model_key) UNION ALL BY NAME FROM feed
), in_force AS (
    SELECT point_id, p.model_key, center_id, {distance_sql("features", "center")} AS distance,
           first_value(v.cost) OVER (PARTITION BY point_id ORDER BY opened_at DESC) AS cost
    FROM valid_points p
    LEFT JOIN versions v ON v.model_key = p.model_key AND coalesce(v.batch_no < p.batch_no, true)
    QUALIFY row_number() OVER (PARTITION BY point_id, center_id ORDER BY opened_at DESC) = 1
), nearest AS (
    SELECT * FROM in_force
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_id) = 1
)
{screened_sql("nearest")}
"""
