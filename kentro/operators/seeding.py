"""Compute the seeds, initial cost and cost schedule of online models as standalone tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.vectors import distance
from kentro.kernels.online import COST_GROWTH, COST_PAIRS, EXTRA_SEEDS, MIN_COST
from kentro.operators.online import DEFAULT_K, MIN_K
from kentro.operators.points import deduplicate_points
from kentro.plans.lineage import materialize
from kentro.plans.ordering import top_n_per_group, with_position
from kentro.plans.skew import skew_safe_left_join, split_groups


def _initial_cost_expr(seeds: Column) -> Column:
    """Build a struct of the initial ``cost`` and its ``basis`` from an array of seeds."""

    def distances_to_earlier_seeds(seed: Column, index: Column) -> Column:
        return F.transform(
            F.slice(seeds, 1, index), lambda other: distance(seed, other)
        )

    def make_result(cost: Column, basis: str) -> Column:
        return F.struct(cost.alias("cost"), F.lit(basis).alias("basis"))

    def compute_cost(distances: Column) -> Column:
        smallest = F.slice(distances, 1, COST_PAIRS)
        return F.aggregate(smallest, F.lit(0.0), lambda acc, x: acc + x * x) / 2

    def select_first_positive_cost(distances: Column) -> Column:
        candidates = F.array(
            make_result(compute_cost(distances), "smallest"),
            make_result(compute_cost(F.array_remove(distances, 0.0)), "positive"),
            make_result(F.lit(MIN_COST), "floor"),
        )
        return F.filter(candidates, lambda candidate: candidate["cost"] > 0)[0]

    sorted_distances = F.sort_array(
        F.flatten(F.transform(seeds, distances_to_earlier_seeds))
    )
    # Wrap the distances in a single-element array so they are evaluated once for all candidates.
    result = F.transform(F.array(sorted_distances), select_first_positive_cost)[0]
    return F.when(
        seeds.isNull(), make_result(F.lit(None).cast("double"), "seeding")
    ).otherwise(result)


def bootstrap_centers(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each model's first k+10 points as seed centers, numbered from 1."""
    seeds = top_n_per_group(
        deduplicate_points(points), ["model_key"], ["point_id"], k + EXTRA_SEEDS
    )
    return seeds.selectExpr(
        "model_key",
        "bigint(rank) AS center_id",
        "point_id AS opened_at",
        "features AS center",
    )


def initial_cost(seeds: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compute each model's initial opening ``cost`` from the output of :func:`bootstrap_centers`.

    ``basis`` records how it was derived: from the ten ``smallest`` distances between seeds, the
    ten smallest ``positive`` distances if those were all zero, or the ``floor`` if all seeds are
    equal. The cost is null for a model that is still ``seeding``.
    """
    models = seeds.groupBy("model_key").agg(F.collect_list("center").alias("seeds"))
    complete_seeds = F.when(F.size("seeds") == k + EXTRA_SEEDS, F.col("seeds"))
    cost_columns = F.inline(F.array(_initial_cost_expr(F.col("complete"))))
    return models.withColumn("complete", complete_seeds).select(
        "model_key", F.size("seeds").alias("n_seeds"), cost_columns
    )


def cost_schedule(centers: DataFrame, counters: DataFrame) -> DataFrame:
    """Reconstruct the ``phase``, counter ``q`` and ``cost`` after each opening in saved models.

    ``counters`` provides each model's ``k``. Costs are recomputed from the model's seeds.
    """
    groups = split_groups(
        centers.select("model_key", "center_id", "center"), ["model_key"], "center_id"
    )
    numbered = with_position(groups, ["center_id"])
    numbered = materialize(
        skew_safe_left_join(
            numbered, counters.select("model_key", "k"), ["model_key"], "center_id"
        )
        .withColumn("k", F.expr(f"bigint(greatest(coalesce(k, {DEFAULT_K}), {MIN_K}))"))
        .filter(f"group_size > k + {EXTRA_SEEDS}")
        .withColumn("opening_no", F.expr(f"position + 1 - (k + {EXTRA_SEEDS})"))
    )
    initial_costs = (
        numbered.filter("opening_no <= 0")
        .groupBy("model_key")
        .agg(F.collect_list("center").alias("seeds"))
        .select(
            "model_key", _initial_cost_expr(F.col("seeds"))["cost"].alias("first_cost")
        )
    )
    openings = numbered.filter("opening_no > 0").drop("center")
    return skew_safe_left_join(
        openings, materialize(initial_costs), ["model_key"], "center_id"
    ).selectExpr(
        "model_key",
        "center_id",
        "opening_no",
        "opening_no div k AS phase",
        "opening_no % k AS q",
        f"first_cost * pow({COST_GROWTH}, opening_no div k) AS cost",
    )
