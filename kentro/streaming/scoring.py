"""Streaming jobs that score incoming points against saved models without opening centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.vectors import is_valid
from kentro.operators.models import get_latest_versions, apply_center_updates
from kentro.operators.nearest import nearest_center
from kentro.operators.online import two_stage_rule
from kentro.operators.points import filter_valid_points
from kentro.operators.screening import screen_candidates
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.skew import only_models_of
from kentro.sources.checkpoints import load_centers, load_models
from kentro.sources.steps import StepTable, UpsertTable
from kentro.sources.tables import SCHEMAS
from kentro.streaming.deliveries import (
    start_delivery_query,
    drop_processed_points,
    read_parquet_stream,
)

_CENTER_KEYS = ["model_key", "center_id"]
_MATCHED_SCHEMA = "model_key bigint, point_id bigint, center_id bigint"
_SCREENED_SCHEMA = (
    "point_id bigint, model_key bigint, features array<double>, is_candidate boolean, "
    "center_id bigint, distance double"
)


def weights_table(
    spark: SparkSession, models_path: str, output_path: str
) -> UpsertTable:
    """Return the table of weights for all saved centers. Null saved weights default to 1."""
    schema = "model_key bigint, center_id bigint, weight bigint, last_batch_no int"
    initial_weights = load_centers(spark, models_path).selectExpr(
        *_CENTER_KEYS, "coalesce(weight, 1) AS weight", "int(NULL) AS last_batch_no"
    )
    return UpsertTable(
        spark, f"{output_path}/weights", schema, _CENTER_KEYS, initial_weights
    )


def candidates_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of points selected as candidate centers during screening."""
    return StepTable(spark, f"{output_path}/candidates", _SCREENED_SCHEMA)


def assigned_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of points assigned to existing centers during screening."""
    return StepTable(spark, f"{output_path}/assigned", _SCREENED_SCHEMA)


def stream_weights(
    spark: SparkSession,
    input_path: str,
    models_path: str,
    output_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Increment the ``weights`` of the saved centers nearest to incoming points."""
    centers = load_centers(spark, models_path)
    weights = weights_table(spark, models_path, output_path)
    matches = StepTable(spark, f"{output_path}/matches", _MATCHED_SCHEMA)

    def process_batch(step: str, batch_no: int, batch_df: DataFrame) -> None:
        def compute_updated_weights() -> DataFrame:
            points = drop_processed_points(filter_valid_points(batch_df), step, matches)
            filter_to_batch_keys = only_models_of(points)
            matched = matches.commit(
                step, lambda: nearest_center(points, filter_to_batch_keys(centers))
            )
            weight_deltas = matched.groupBy(_CENTER_KEYS).agg(
                F.count("*").alias("gain")
            )
            return weight_deltas.join(
                weights.current(step, filter_to_batch_keys), _CENTER_KEYS
            ).selectExpr(
                *_CENTER_KEYS,
                "weight + gain AS weight",
                f"greatest(last_batch_no, {batch_no}) AS last_batch_no",
            )

        weights.upsert(step, compute_updated_weights)

    return start_delivery_query(
        read_parquet_stream(spark, input_path, "points"), checkpoint_path, process_batch
    )


def stream_screen(
    spark: SparkSession,
    input_path: str,
    feed_path: str,
    models_path: str,
    output_path: str,
    checkpoint_path: str,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Screen incoming points against saved models kept current by a feed of center updates.

    A point sees only updates from earlier deliveries, so the feed may run ahead of the points but
    must not lag by more than one delivery. The latest record for each center is stored in
    ``announced`` and applied on top of the checkpoint. Points are appended to the ``candidates``
    and ``assigned`` tables.
    """
    rule = two_stage_rule(seed=seed)
    saved_models = materialize(load_models(spark, models_path))
    center_updates = UpsertTable(
        spark, f"{output_path}/announced", SCHEMAS["center_feed"]
    )
    candidates = candidates_table(spark, output_path)
    assigned = assigned_table(spark, output_path)

    def process_batch(step: str, batch_no: int, batch_df: DataFrame) -> None:
        if candidates.has(step) and assigned.has(step):
            return
        filter_to_batch_keys = only_models_of(batch_df)
        is_effective = F.col("batch_no") < batch_no
        stored_updates = materialize(center_updates.current(step, filter_to_batch_keys))
        effective_updates = get_latest_versions(stored_updates.filter(is_effective))
        new_updates = batch_df.filter(is_valid("center")).select(stored_updates.columns)
        retained_updates = effective_updates.union(
            stored_updates.filter(~is_effective)
        ).join(new_updates, "model_key", "left_semi")
        center_updates.upsert(step, lambda: new_updates.unionByName(retained_updates))
        models = materialize(
            apply_center_updates(filter_to_batch_keys(saved_models), effective_updates)
        )
        points = drop_processed_points(
            filter_valid_points(batch_df), step, candidates, assigned
        )
        screened = materialize(screen_candidates(points, models, rule))
        run_concurrently(
            spark,
            lambda: candidates.commit(step, lambda: screened.filter("is_candidate")),
            lambda: assigned.commit(step, lambda: screened.filter("NOT is_candidate")),
        )

    points = read_parquet_stream(spark, input_path, "points")
    feed = read_parquet_stream(spark, feed_path, "center_feed")
    combined_stream = points.unionByName(feed, allowMissingColumns=True)
    return start_delivery_query(combined_stream, checkpoint_path, process_batch)
