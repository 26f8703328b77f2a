"""Resume saved models whose centers do not fit in a single task.

The opening rule keeps models small, but an external checkpoint may contain any number of centers.
Saved centers are immutable, so each point is matched against them up front, one page of centers at
a time. The model then resumes from a single row that represents all of its saved centers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.kernels.online import (
    COST_PAIRS,
    EXTRA_SEEDS,
    MIN_COST,
    SAVED_MATCH_COLUMNS,
    OnlineRule,
)
from kentro.operators.nearest import nearest_center
from kentro.operators.pairs import closest_pairs
from kentro.operators.points import by_model
from kentro.plans.lineage import materialize
from kentro.plans.sizing import SizeLimits, estimate_row_bytes, estimate_table_bytes
from kentro.plans.skew import GroupSplit, skew_safe_left_join

# Strip trailing zeros and normalize negative zeros so that vectors at distance 0 compare equal.
_CANONICAL_CENTER_SQL = """slice(
    transform(center, x -> x + 0d), 1, array_max(transform(center, (x, i) -> if(x = 0, 1, i + 1)))
)"""


def prematch_large_models(
    points: GroupSplit, history: DataFrame, rule: OnlineRule
) -> tuple[GroupSplit, DataFrame]:
    """Truncate each large model's history to its last center and precompute its points' matches.

    Adds ``SAVED_MATCH_COLUMNS`` to the points. If there are no large models, the points and
    history are returned unchanged.
    """
    max_bytes = SizeLimits.of(points.spark).max_task_bytes
    centers = history.filter("center_id IS NOT NULL")
    if estimate_table_bytes(centers) <= max_bytes:
        return points, history
    model_sizes = centers.groupBy("model_key").agg(
        F.sum(estimate_row_bytes(centers)).alias("n_bytes"),
        F.count("*").alias("n_saved"),
        F.max_by(F.struct(*centers.columns), "center_id").alias("last"),
    )
    n_seeds = (
        rule.phase_length(F.coalesce("last.k", F.lit(rule.k)), F.floor) + EXTRA_SEEDS
    )
    large_models = materialize(
        model_sizes.filter(
            (F.col("n_bytes") > max_bytes) & (F.col("n_saved") >= n_seeds)
        )
    )
    if large_models.isEmpty():
        return points, history

    flagged_history = skew_safe_left_join(
        history, large_models.select("model_key", "n_saved"), ["model_key"], "center_id"
    )
    saved_centers = materialize(
        flagged_history.filter("n_saved IS NOT NULL AND center_id IS NOT NULL")
    )
    matched = nearest_center(points, saved_centers, ["n_saved"]).withColumnsRenamed(
        dict(zip(["center_id", "distance", "n_saved"], SAVED_MATCH_COLUMNS))
    )
    last_centers = large_models.select("last.*")
    if not (
        missing_cost := last_centers.filter("cost IS NULL").selectExpr(
            "model_key", "1 AS new"
        )
    ).isEmpty():
        costs = _initial_costs(
            skew_safe_left_join(
                saved_centers, missing_cost, ["model_key"], "center_id"
            ).filter("new = 1")
        )
        last_centers = last_centers.join(costs, "model_key", "left").withColumn(
            "cost", F.nvl("cost", "derived")
        )
    truncated_history = flagged_history.filter("n_saved IS NULL").unionByName(
        last_centers, allowMissingColumns=True
    )
    match_defaults = dict(zip(SAVED_MATCH_COLUMNS, [0, float("nan"), 1]))
    points = by_model(materialize(matched.fillna(match_defaults)), drop_copies=False)
    return points, materialize(truncated_history.select(history.columns))


def _initial_costs(centers: DataFrame) -> DataFrame:
    """Compute each model's initial cost as ``derived``, treating all of its centers as seeds."""
    distinct_centers = materialize(
        centers.groupBy(
            "model_key", F.expr(_CANONICAL_CENTER_SQL).alias("features")
        ).agg(
            F.min("center_id").alias("point_id"),
            F.expr(f"int(least(count(*), {COST_PAIRS})) AS n"),
        )
    )
    pairs = closest_pairs(
        by_model(distinct_centers.drop("n"), drop_copies=False), COST_PAIRS
    )
    for side in "ab":
        duplicate_counts = distinct_centers.selectExpr(
            "model_key", f"point_id AS point_{side}", f"n AS n_{side}"
        )
        pairs = pairs.join(duplicate_counts, ["model_key", f"point_{side}"])
    positive_distances = pairs.groupBy("model_key").agg(
        F.expr(
            "sort_array(flatten(collect_list(array_repeat(distance, n_a * n_b)))) AS gaps"
        )
    )
    zero_distance_counts = distinct_centers.groupBy("model_key").agg(
        F.expr("sum(n * (n - 1) div 2) AS n_zeros")
    )
    smallest_distances_sql = (
        f"slice(gaps, 1, int({COST_PAIRS} - if(n_zeros < {COST_PAIRS}, n_zeros, 0)))"
    )
    cost_sql = f"aggregate({smallest_distances_sql}, 0d, (total, gap) -> total + gap * gap) / 2"
    return zero_distance_counts.join(
        positive_distances, "model_key", "left"
    ).selectExpr("model_key", f"coalesce(nullif({cost_sql}, 0), {MIN_COST}) AS derived")
