"""Run the two clustering stages as separate steps against saved models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.draws import DEFAULT_SEED, uniform_draw
from kentro.kernels.online import OnlineRule
from kentro.operators.nearest import nearest_center
from kentro.operators.online import HAS_COST, cluster_online
from kentro.operators.points import POINT_COLUMNS, Points, by_model


def _with_probability(points: Points, models: DataFrame) -> DataFrame:
    """Add the nearest center and the opening ``probability`` (null without centers or a cost)."""
    matched = nearest_center(points, models.filter("center_id IS NOT NULL"), ["cost"])
    probability_sql = f"if({HAS_COST}, least(distance * distance / cost, 1), NULL)"
    return matched.withColumn("probability", F.expr(probability_sql)).drop("cost")


def sample_openings(
    points: Points, models: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample points by their ``probability`` of opening a center, without updating the models."""
    is_sampled = uniform_draw("point_id", 1, seed) <= F.col("probability")
    return _with_probability(points, models).filter(is_sampled)


def screen_candidates(points: Points, models: DataFrame, rule: OnlineRule) -> DataFrame:
    """Stage 1: flag potential new centers as ``is_candidate`` and assign the rest a ``center_id``.

    If a model has no centers or no valid cost, all of its points are candidates.
    """
    threshold = F.sqrt("probability") if rule.square_root else F.col("probability")
    is_candidate = F.coalesce(
        uniform_draw("point_id", 1, rule.seed) <= threshold, F.lit(True)
    )
    return (
        _with_probability(points, models)
        .withColumn("is_candidate", is_candidate)
        .withColumn("center_id", F.expr("if(is_candidate, NULL, center_id)"))
    )


def route_decisions(
    screened: DataFrame, models: DataFrame, rule: OnlineRule
) -> DataFrame:
    """Stage 2: evaluate candidates against the model as it updates, and assign each a ``route``.

    New centers are routed to ``feedback`` with the updated ``cost``. Seeds and rejected
    candidates are routed to ``result``.
    """
    candidates = by_model(
        screened.filter("is_candidate").select(*POINT_COLUMNS), drop_copies=False
    )
    return cluster_online(candidates, replace(rule, screened=False), models).selectExpr(
        "point_id",
        "model_key",
        "if(role = 'opened', 'feedback', 'result') AS route",
        "center_id",
        "features",
        "cost",
    )


def merge_assignments(screened: DataFrame, decisions: DataFrame) -> DataFrame:
    """Union the assignments from each ``stage``, excluding new centers routed to ``feedback``."""

    def select_assignments(df: DataFrame, stage: int) -> DataFrame:
        return df.select(
            "point_id",
            "model_key",
            F.lit(stage).alias("stage"),
            "center_id",
            "features",
        )

    first_stage = select_assignments(screened.filter("NOT is_candidate"), 1)
    return first_stage.unionByName(
        select_assignments(decisions.filter("route = 'result'"), 2)
    )
