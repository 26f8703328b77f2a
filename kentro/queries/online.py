"""Queries that run online k-means from empty models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.jobs import clustering
from kentro.kernels.online import OnlineRule
from kentro.operators import evaluation, models, seeding
from kentro.operators.online import (
    Gate,
    cluster_in_order,
    cluster_online,
    doubling_epochs,
    online_rule,
    two_stage_rule,
    with_doubling_epochs,
)
from kentro.operators.points import by_model, filter_valid_points
from kentro.plans.lineage import materialize, new_scratch_path
from kentro.plans.parallel import run_concurrently
from kentro.queries.ingest import to_points
from kentro.queries.inputs import (
    K,
    load_embedding_points,
    load_file_points,
    load_keyed_points,
)
from kentro.queries.shared_sql import INITIAL_COST_CTES_SQL, WITH_INPUTS_SQL
from kentro.sources.tables import read_table, table_path

TARGET_K = {"sqrt": 50, "linear": 30}

_OUTCOME_COLUMNS = ("role", "center_id", "distance")


def online_kmeans_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points with an independent online model per key and return the assignments."""
    assignments = clustering.cluster_points(
        spark, K, table_path(data_dir, "points"), new_scratch_path(spark, "online")
    )
    return assignments.select("point_id", "model_key", *_OUTCOME_COLUMNS, "cost")


def cluster_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vector lines of all files with one online model and return the assignments."""
    assignments = clustering.cluster_files(
        spark,
        K,
        table_path(data_dir, "vector_lines"),
        new_scratch_path(spark, "online"),
        "quarantine",
    )
    return assignments.selectExpr("point_id AS line_id", *_OUTCOME_COLUMNS, "cost")


def online_kmeans_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings with one global online model and return the assignments."""
    points = by_model(load_embedding_points(spark, data_dir), drop_copies=False)
    assignments = cluster_online(points, online_rule(K))
    return assignments.selectExpr("point_id AS vec_id", *_OUTCOME_COLUMNS, "cost")


def _run_two_stage(spark: SparkSession, data_dir: str, gate: Gate) -> DataFrame:
    input_path = table_path(data_dir, "vector_lines")
    output_path = new_scratch_path(spark, "two-stage")
    assignments = clustering.two_stage_cluster_files(
        spark, TARGET_K[gate], input_path, output_path, gate, "quarantine"
    )
    return assignments.selectExpr("point_id AS line_id", "stage", *_OUTCOME_COLUMNS)


def two_stage_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vector lines in two stages: screen all lines, then re-evaluate only the candidates."""
    return _run_two_stage(spark, data_dir, "sqrt")


def two_stage_linear_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vector lines in two stages with the linear gate, which opens fewer centers."""
    return _run_two_stage(spark, data_dir, "linear")


def _run_two_stage_keyed(spark: SparkSession, data_dir: str, gate: Gate) -> DataFrame:
    points = materialize(with_doubling_epochs(load_keyed_points(spark, data_dir)))
    rule = two_stage_rule(TARGET_K[gate], gate)
    assignments = cluster_online(
        by_model(points, drop_copies=False), rule, epoch=F.col("epoch")
    )
    return assignments.select("point_id", "model_key", "stage", *_OUTCOME_COLUMNS)


def two_stage_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points with an independent two-stage model per key and return the assignments."""
    return _run_two_stage_keyed(spark, data_dir, "sqrt")


def two_stage_kmeans_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points with an independent two-stage model per key, using the linear gate."""
    return _run_two_stage_keyed(spark, data_dir, "linear")


def compare_online_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three online algorithms on vector lines by center count, error and stage 2 load."""
    points = by_model(load_file_points(spark, data_dir), drop_copies=False)
    epoch = doubling_epochs(points)
    rules = {
        "online": online_rule(K),
        "two_stage": two_stage_rule(TARGET_K["sqrt"], "sqrt"),
        "two_stage_linear": two_stage_rule(TARGET_K["linear"], "linear"),
    }

    def evaluate_variant(variant: str, rule: OnlineRule) -> DataFrame:
        totals = evaluation.run_summary(cluster_online(points, rule, epoch=epoch))
        n_candidates = F.when(F.lit(rule.screened), F.col("n_candidates"))
        return totals.select(F.lit(variant).alias("variant"), "*").withColumn(
            "n_candidates", n_candidates
        )

    runs = (partial(evaluate_variant, variant, rule) for variant, rule in rules.items())
    return reduce(DataFrame.unionByName, run_concurrently(spark, *runs))


def centers_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center vectors and weights of each key's final online model."""
    assignments = cluster_online(load_keyed_points(spark, data_dir), online_rule(K))
    return models.centers_with_weights(assignments)


def save_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint an initial online run and return each saved center with its model's counters."""
    output_path = new_scratch_path(spark, "first-run")
    clustering.cluster_points(spark, K, table_path(data_dir, "points"), output_path)
    saved_models = clustering.save_checkpoint(
        spark, K, f"{output_path}/assignments", output_path
    )
    return saved_models.filter("center_id IS NOT NULL").select(
        "model_key", "center_id", "center", "weight", "k", "cost", "openings"
    )


def heaviest_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten online clusters by event count for each event type."""
    events = to_points(spark, data_dir)
    assignments = cluster_in_order(events, ["point_id", "features"], online_rule(K))
    return models.get_top_centers(
        models.centers_with_weights(assignments), 10
    ).selectExpr(
        "model_key AS event_type",
        "rank",
        "center_id",
        "weight",
        "center[0] AS center_value",
        "center[1] AS center_k",
    )


def bootstrap_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first k+10 points of each model as its seed centers."""
    return seeding.bootstrap_centers(load_keyed_points(spark, data_dir), K)


_WITH_SEEDS_SQL = f"""{WITH_INPUTS_SQL}, seeds AS (
    SELECT model_key, row_number() OVER (PARTITION BY model_key ORDER BY point_id) AS center_id,
           point_id AS opened_at, features AS center
    FROM valid_points QUALIFY center_id <= 40
)"""

SEEDS_SQL = f"{_WITH_SEEDS_SQL} SELECT * FROM seeds"


def initial_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's initial opening cost from the closest pairs among its seeds."""
    return seeding.initial_cost(bootstrap_centers(spark, data_dir), K)


INITIAL_COSTS_SQL = f"""{_WITH_SEEDS_SQL}, {INITIAL_COST_CTES_SQL}
SELECT model_key, n_seeds, CASE WHEN n_seeds = 40 THEN first_cost END AS cost,
       CASE WHEN n_seeds < 40 THEN 'seeding' WHEN smallest > 0 THEN 'smallest'
            WHEN positive > 0 THEN 'positive' ELSE 'floor' END AS basis
FROM (SELECT model_key, count(*)::INT AS n_seeds FROM seeds GROUP BY model_key)
LEFT JOIN first_costs USING (model_key)
"""


def online_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each online model's size and error for k = 16, 30 and 50, to help choose k."""
    return evaluation.sweep_k(load_keyed_points(spark, data_dir), (16, 30, 50))


def reassign_to_final_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that are reassigned to a closer center opened after their arrival."""
    reassigned = clustering.cluster_and_reassign(
        spark, K, table_path(data_dir, "points"), new_scratch_path(spark, "reassigned")
    )
    return reassigned.filter("new_center_id != old_center_id")


def score_last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest batch against models trained on earlier batches, as a drift indicator."""
    points = read_table(spark, data_dir, "points")
    is_latest_batch = F.col("batch_no") == points.agg(F.max("batch_no")).first()[0]
    return evaluation.score_held_out(
        filter_valid_points(points, "batch_no"), is_latest_batch, online_rule(K)
    )
