"""Queries that inspect, resume or update the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.jobs import saved_models as jobs
from kentro.operators import models, screening, seeding
from kentro.operators.online import two_stage_rule
from kentro.plans.lineage import materialize, new_scratch_path
from kentro.queries.inputs import load_keyed_points
from kentro.queries.shared_sql import (
    INITIAL_COST_CTES_SQL,
    WITH_INPUTS_SQL,
    random_draw_sql,
    screened_sql,
)
from kentro.sources.checkpoints import load_centers, load_models
from kentro.sources.tables import read_table, table_path


def top_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 centers by weight for each saved model."""
    top = models.get_top_centers(load_centers(spark, data_dir))
    return top.select("model_key", "rank", "center_no", "center_id", "center", "weight")


TOP_CENTERS_SQL = f"""{WITH_INPUTS_SQL}, ranked AS (
    SELECT *, row_number() OVER (model ORDER BY coalesce(weight, 1) DESC, center_id)::INT AS rank,
           count(*) OVER model AS n
    FROM centers WINDOW model AS (PARTITION BY model_key)
)
SELECT model_key, rank, (least(n, 50) - rank)::INT AS center_no, center_id, center,
       coalesce(weight, 1) AS weight
FROM ranked WHERE rank <= 50
"""


def write_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each saved model's top centers by weight and return the log messages."""
    return jobs.publish_snapshots(
        spark, data_dir, new_scratch_path(spark, "snapshot-log")
    )


def cost_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the phase, counter and cost at each center opening of each saved model."""
    counters = read_table(spark, data_dir, "saved_models")
    return seeding.cost_schedule(load_centers(spark, data_dir), counters)


COST_SCHEDULE_SQL = f"""{WITH_INPUTS_SQL}, numbered AS (
    SELECT model_key, center_id, center, greatest(coalesce(k, 30), 16) AS length,
           row_number() OVER (PARTITION BY model_key ORDER BY center_id) - length - 10 AS opening_no
    FROM centers LEFT JOIN saved_models USING (model_key)
), seeds AS (
    SELECT * FROM numbered WHERE opening_no <= 0
), {INITIAL_COST_CTES_SQL}
SELECT model_key, center_id, opening_no, opening_no // length AS phase, opening_no % length AS q,
       first_cost * pow(10, phase) AS cost
FROM numbered JOIN first_costs USING (model_key) WHERE opening_no > 0
"""


def merge_center_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the center feed into the saved centers, keeping the latest version of each center."""
    return jobs.upsert_centers(
        spark,
        table_path(data_dir, "saved_centers"),
        table_path(data_dir, "center_feed"),
        new_scratch_path(spark, "merged-centers"),
    )


MERGED_CENTERS_SQL = f"""{WITH_INPUTS_SQL}, newest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY model_key, center_id ORDER BY opened_at DESC) = 1
)
SELECT model_key, center_id, coalesce(n.center, c.center) AS center, opened_at,
       if(opened_at IS NULL, weight, NULL) AS weight,
       CASE WHEN opened_at IS NULL THEN 'kept' WHEN c.center IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM centers c FULL JOIN newest n USING (model_key, center_id)
"""


def opening_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample points deterministically, weighted by squared distance to the nearest saved center."""
    sample = screening.sample_openings(
        load_keyed_points(spark, data_dir), load_models(spark, data_dir)
    )
    return sample.select("point_id", "model_key", "distance", "probability")


OPENING_SAMPLE_SQL = f"""{WITH_INPUTS_SQL}
SELECT point_id, model_key, distance, least(distance * distance / cost, 1) AS probability
FROM matches JOIN saved_models USING (model_key)
WHERE distance IS NOT NULL AND isfinite(cost) AND cost > 0 AND {random_draw_sql("point_id")} <= probability
"""


def screen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point using its frozen model, or flag it as a candidate for a new center."""
    screened = screening.screen_candidates(
        load_keyed_points(spark, data_dir),
        load_models(spark, data_dir),
        two_stage_rule(),
    )
    return screened.select(
        "point_id", "model_key", "is_candidate", "center_id", "distance"
    )


SCREENED_POINTS_SQL = f"""{WITH_INPUTS_SQL}
{screened_sql("matches LEFT JOIN saved_models USING (model_key)")}
"""


def route_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each candidate as either a new center to feed back or a regular assignment."""
    output_path = new_scratch_path(spark, "decisions")
    return jobs.route_candidates(
        spark, table_path(data_dir, "points"), data_dir, output_path
    )


def merge_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the assignments from the screening and decision stages into one table."""
    saved_models = materialize(load_models(spark, data_dir))
    rule = two_stage_rule()
    screened = materialize(
        screening.screen_candidates(
            load_keyed_points(spark, data_dir), saved_models, rule
        )
    )
    return screening.merge_assignments(
        screened, screening.route_decisions(screened, saved_models, rule)
    )


def resume_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume online k-means from the saved models and return the assignments."""
    output_path = new_scratch_path(spark, "resumed")
    assignments = jobs.resume_clustering(
        spark, table_path(data_dir, "points"), data_dir, output_path
    )
    return assignments.select(
        "point_id", "model_key", "role", "center_id", "distance", "cost"
    )


def resume_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume two-stage clustering from the saved models, processing one batch at a time."""
    output_path = new_scratch_path(spark, "resumed")
    assignments = jobs.resume_two_stage(
        spark, table_path(data_dir, "points"), data_dir, output_path
    )
    return assignments.select(
        "point_id", "model_key", "stage", "role", "center_id", "distance"
    )


def save_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume clustering and summarize each checkpointed model, marked inserted, updated or kept."""
    output_path = new_scratch_path(spark, "resumed")
    assignments = jobs.resume_clustering(
        spark, table_path(data_dir, "points"), data_dir, output_path
    )

    def flag_model_keys(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("model_key", F.lit(True).alias(flag_column)).distinct()

    action = F.expr("if(had_points, if(was_saved, 'updated', 'inserted'), 'kept')")
    return (
        load_models(spark, f"{output_path}/checkpoint")
        .groupBy("model_key", "k", "cost", "openings")
        .agg(
            F.count("center_id").alias("n_centers"),
            F.expr(
                "sum(if(center_id IS NULL, 0, coalesce(weight, 1))) AS total_weight"
            ),
        )
        .join(flag_model_keys(assignments, "had_points"), "model_key", "left")
        .join(
            flag_model_keys(load_models(spark, data_dir), "was_saved"),
            "model_key",
            "left",
        )
        .withColumn("action", action)
        .select(
            "model_key", "action", "k", "cost", "openings", "n_centers", "total_weight"
        )
    )
