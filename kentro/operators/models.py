"""Build and update the DataFrames that hold online models' centers, weights and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kentro.plans.ordering import top_n_per_group

TOP_CENTERS = 50


def compute_cluster_weights(assignments: DataFrame) -> DataFrame:
    """Count each center's assigned points as ``weight``. Centers with no points are omitted."""
    assigned = assignments.filter("center_id IS NOT NULL")
    return assigned.groupBy("model_key", "center_id").agg(F.count("*").alias("weight"))


def get_opened_centers(assignments: DataFrame) -> DataFrame:
    """Return an online run's centers, each with its model's counters just after it opened."""
    return assignments.filter("role != 'assigned'").selectExpr(
        "model_key",
        "k",
        "model_cost AS cost",
        "openings",
        "center_id",
        "features AS center",
    )


def centers_with_weights(assignments: DataFrame) -> DataFrame:
    """Return an online run's centers: ``center_id``, ``opened_at``, ``center`` and ``weight``."""
    return assignments.groupBy("model_key", "center_id").agg(
        F.expr("min(if(role != 'assigned', point_id, NULL)) AS opened_at"),
        F.expr("min(if(role != 'assigned', features, NULL)) AS center"),
        F.count("*").alias("weight"),
    )


def update_models(models: DataFrame, assignments: DataFrame) -> DataFrame:
    """Update ``models`` with the ``assignments`` of an online run that started from them.

    A null saved weight counts as 1.
    """
    run_centers = assignments.groupBy("model_key", "center_id").agg(
        F.expr("min(if(role != 'assigned', features, NULL)) AS new_center"),
        F.expr("count(*) AS n_points"),
    )
    # Cost never decreases and openings only increases at a given cost, so the max is the latest.
    final_states = (
        assignments.groupBy("model_key", "model_cost", "k")
        .agg(F.expr("max(openings) AS openings"))
        .groupBy("model_key")
        .agg(F.expr("max(struct(model_cost AS cost, openings, k)) AS state"))
    )
    return (
        models.join(run_centers, ["model_key", "center_id"], "full")
        .join(final_states, "model_key", "left")
        .filter("center_id IS NOT NULL OR state IS NULL")
        .selectExpr(
            "model_key",
            "if(state IS NULL, k, state.k) AS k",
            "if(state IS NULL, cost, state.cost) AS cost",
            "if(state IS NULL, openings, state.openings) AS openings",
            "center_id",
            "coalesce(center, new_center) AS center",
            "coalesce(n_points + if(center IS NULL, 0, coalesce(weight, 1)), weight) AS weight",
        )
    )


def get_top_centers(centers: DataFrame, count: int = TOP_CENTERS) -> DataFrame:
    """Return each model's top ``count`` centers by weight. A null weight counts as 1.

    ``rank`` starts at 1 for the highest weight, with ties broken by lowest id. ``center_no`` is
    the 0-based index in reverse rank order, which is the order used in snapshots.
    """
    weighted = centers.filter("center_id IS NOT NULL").fillna({"weight": 1})
    ranked = top_n_per_group(
        weighted, ["model_key"], [F.desc("weight"), "center_id"], count
    )
    max_rank = F.max("rank").over(Window.partitionBy("model_key"))
    return ranked.withColumn("center_no", max_rank - F.col("rank"))


def union_center_versions(centers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union saved centers with center updates. Saved centers have a null ``opened_at``."""
    return centers.unionByName(updates, allowMissingColumns=True)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each center's latest version by ``opened_at``. Saved versions count as oldest."""
    newest_first = [F.desc_nulls_last("opened_at")]
    return top_n_per_group(versions, ["model_key", "center_id"], newest_first, 1).drop(
        "rank"
    )


def apply_center_updates(models: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, at most one per center, into the centers of ``models``.

    All centers of a model take the ``cost`` of its latest update, if there is one.
    """
    columns = ["model_key", "center_id", "center", "cost"]
    costs = updates.groupBy("model_key").agg(
        F.max_by("cost", "opened_at").alias("new_cost")
    )
    return (
        models.filter("center_id IS NOT NULL")
        .join(updates, ["model_key", "center_id"], "left_anti")
        .select(*columns)
        .union(updates.select(*columns))
        .join(costs, "model_key", "left")
        .selectExpr(
            "model_key", "center_id", "center", "coalesce(new_cost, cost) AS cost"
        )
    )


def merge_center_feed(centers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert center updates, setting ``action`` to ``kept``, ``replaced`` or ``inserted``.

    ``centers`` may be the result of an earlier merge. Its ``opened_at`` then prevents an older,
    late-arriving record from overwriting a newer one.
    """
    action = "CASE WHEN NOT announced THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END"
    versions = union_center_versions(
        centers.withColumn("announced", F.lit(False)),
        updates.withColumn("announced", F.lit(True)),
    )
    latest_version = F.expr(
        "max_by(struct(center, opened_at, weight, announced), struct(opened_at, NOT announced))"
    )
    return (
        versions.groupBy("model_key", "center_id")
        .agg(
            latest_version.alias("newest"), F.expr("bool_or(NOT announced) AS existed")
        )
        .select("model_key", "center_id", "newest.*", "existed")
        .withColumn("action", F.expr(action))
        .drop("announced", "existed")
    )
