"""One-pass online k-means and its two-stage variants, with one model per key.

Each model processes its points in ``point_id`` order. The first k+10 become centers, the *seeds*,
and their closest pairs set the cost f of opening another. A later point at distance d from its
nearest center opens a new one with probability d^2/f, and every k-th opening multiplies f by 10.

The two-stage variants split the points into *epochs*. Stage 1 screens each point against the model
state at the start of its epoch and assigns most points immediately. Stage 2 tests the remaining
*candidates* against the current model.

The algorithm is sequential, but a large model does not have to run in a single task. Random draws
are determined by the point id, distances never increase and f never decreases. A point that cannot
open a center against an earlier model state therefore cannot open one later, and can be filtered
out in parallel. Only the few remaining points are processed in order, and a final parallel pass
labels all points from the center history. The result is identical to sequential processing.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.draws import DEFAULT_SEED, uniform_draw
from kentro.kernels import online as kernels
from kentro.kernels.online import ROLES, SAVED_MATCH_COLUMNS, OnlineRule
from kentro.kernels.small_models import cluster_in_step
from kentro.operators.large_models import prematch_large_models
from kentro.operators.points import Points, by_model, reassign_point_ids
from kentro.plans.lineage import materialize
from kentro.plans.ordering import get_values_at_positions, with_position
from kentro.plans.sizing import collect_if_small, estimate_row_bytes
from kentro.plans.skew import GroupSplit
from kentro.plans.tasks import empty_table, extend_schema

MIN_K = 16
DEFAULT_K = 30
DEFAULT_TARGET_K = 50

Gate = Literal["sqrt", "linear"]

# Assignment columns that only apply to two-stage rules.
STAGE_COLUMNS = ("stage", "n_known")

# Predicate for a valid saved cost. NaN fails the second check, as Spark orders it above infinity.
HAS_COST = "cost > 0 AND cost < double('Infinity')"

_OUTCOME_SCHEMA = (
    "stage int, role int, center_id bigint, distance double, n_known bigint, "
    "k int, model_cost double, openings bigint"
)
_HISTORY_SCHEMA = (
    "k int, center_id bigint, center array<double>, opened_at bigint, epoch bigint, "
    "cost double, openings bigint"
)

# Leading fraction of a segment to process before screening the rest. Many candidates indicate data
# drift, which quickly makes the model stale, so candidates are split more evenly.
_POINT_PREFIX_FRACTION = 1 / 32
_CANDIDATE_PREFIX_FRACTION = 1 / 4


def _clamp_k(k: int) -> int:
    if k < MIN_K:
        warnings.warn(f"k={k} is below the minimum; using k={MIN_K}", stacklevel=3)
    return max(k, MIN_K)


def online_rule(k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> OnlineRule:
    """Build a standard online k-means rule. ``k`` is the phase length, not the center count."""
    return OnlineRule(_clamp_k(k), seed)


def two_stage_rule(
    target_k: int = DEFAULT_TARGET_K, gate: Gate = "sqrt", seed: int = DEFAULT_SEED
) -> OnlineRule:
    """Build a two-stage online k-means rule with ``(target_k - 11) // 5`` openings per phase.

    With the ``sqrt`` gate, each stage accepts a point with the square root of the standard
    probability, so together they open about as many centers as the standard rule. The ``linear``
    gate opens fewer.
    """
    if gate not in ("sqrt", "linear"):
        raise ValueError(f"gate must be 'sqrt' or 'linear', not {gate!r}")
    k = _clamp_k(target_k)
    return OnlineRule(
        k, seed, two_stage=True, screened=True, square_root=gate == "sqrt"
    )


def doubling_epochs(points: Points) -> Column:
    """Return a single model's epoch column. Epochs end after the 1st, 2nd, 4th, 8th, ... point."""
    ids = by_model(points).select("model_key", "point_id")
    distinct_ids = ids.for_many_passes().all_rows()
    # One boundary per power of two. Check the latest first, as it covers half of the points.
    ends = get_values_at_positions(
        distinct_ids, "point_id", [2**power - 1 for power in reversed(range(63))]
    )
    cases = [
        f"WHEN point_id > {end}L THEN {len(ends) - i}" for i, end in enumerate(ends)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 0 END") if ends else F.lit(0)


def with_doubling_epochs(points: Points) -> DataFrame:
    """Add ``epoch`` as in :func:`doubling_epochs`, computed separately for each model."""
    numbered = with_position(by_model(points), ["point_id"])
    epoch = F.expr("if(position = 0, 0, length(bin(position)))")
    return numbered.withColumn("epoch", epoch).drop("position", "group_size")


def _models_to_history(models: DataFrame) -> DataFrame:
    """Convert saved models to history rows. A model without a valid cost reverts to seeding.

    A model's counters are read from the row of its last center.
    """
    return models.selectExpr(
        "model_key",
        f"if(k < {MIN_K}, {MIN_K}, k) AS k",
        "center_id",
        "center",
        "bigint(NULL) AS opened_at",
        "bigint(NULL) AS epoch",
        f"if({HAS_COST}, cost, NULL) AS cost",
        f"if({HAS_COST}, openings, 0) AS openings",
    )


def _openings_to_history(new_centers: DataFrame) -> DataFrame:
    """Convert the outcomes of points that became centers to history rows."""
    return new_centers.selectExpr(
        "model_key",
        "k",
        "center_id",
        "features AS center",
        "point_id AS opened_at",
        "_epoch AS epoch",
        "model_cost AS cost",
        "openings",
    )


def _split_prefix(
    groups: GroupSplit, segment: DataFrame, fraction: float
) -> tuple[DataFrame, DataFrame] | None:
    """Split oversized models into a prefix and a remainder. Return None if each fits in a task."""
    cutoffs = (
        segment.groupBy("model_key")
        .agg(
            F.expr(f"percentile_approx(point_id, {fraction}, 1000) AS _cut"),
            F.sum(estimate_row_bytes(segment)).alias("n_bytes"),
            F.expr("count(*) AS n_rows"),
        )
        .filter(f"n_bytes > {groups.task_bytes} AND n_rows > 1")
        .select("model_key", "_cut")
    )
    if (cutoff_rows := collect_if_small(cutoffs)) is None:
        joined = groups.join_heavy(segment, materialize(cutoffs))
    elif cutoff_rows:
        broadcast_cutoffs = F.broadcast(groups.spark.createDataFrame(cutoff_rows))
        joined = segment.join(broadcast_cutoffs, "model_key", "left")
    else:
        return None
    return (
        joined.filter("_cut IS NULL OR point_id <= _cut").select(*segment.columns),
        joined.filter("point_id > _cut").select(*segment.columns),
    )


def _complete_history(
    groups: GroupSplit,
    points: DataFrame,
    rule_inputs: dict[str, Column],
    rule: OnlineRule,
    initial_history: DataFrame | None,
) -> DataFrame:
    """Find all centers of the heavy models, processing their points in id order."""
    n_partitions = min(groups.tasks, groups.n_heavy)

    def find_candidates(later_points: DataFrame, history: DataFrame) -> DataFrame:
        kernel = partial(kernels.contenders, rule)
        rows = later_points.withColumns(rule_inputs)
        return materialize(groups.map_heavy(rows, kernel, points.schema, history))

    def extend_history(history: DataFrame, segment: DataFrame) -> DataFrame:
        schema = extend_schema(points.schema, f"_epoch bigint, {_OUTCOME_SCHEMA}")
        new_centers = groups.map_reduced(
            segment, partial(kernels.new_centers, rule), schema, history, rule_inputs
        )
        return materialize(
            history.unionByName(_openings_to_history(new_centers)).coalesce(
                n_partitions
            )
        )

    history = empty_table(groups.spark, groups.keyed_schema(_HISTORY_SCHEMA))
    segment, fraction, pending = points, _POINT_PREFIX_FRACTION, []
    if initial_history is not None:
        history = materialize(
            groups.of_heavy(initial_history).repartition(n_partitions, "model_key")
        )
        # If every model has finished seeding, points can be screened immediately.
        if (
            history.dropna(subset="cost").select("model_key").distinct().count()
            == groups.n_heavy
        ):
            segment, fraction = (
                find_candidates(points, history),
                _CANDIDATE_PREFIX_FRACTION,
            )
    while True:
        while parts := _split_prefix(groups, segment, fraction):
            prefix, remainder = parts
            segment = materialize(prefix)
            pending.append(remainder)
        history = extend_history(history, segment)
        if not pending:
            return history
        segment, fraction = (
            find_candidates(pending.pop(), history),
            _CANDIDATE_PREFIX_FRACTION,
        )


def cluster_online(
    points: Points,
    rule: OnlineRule,
    models: DataFrame | None = None,
    epoch: Column | None = None,
    draw_on: str = "point_id",
    models_are_small: bool = False,
) -> DataFrame:
    """Cluster valid points, from scratch or from saved ``models``, and return their assignments.

    ``epoch`` numbers the epochs of a two-stage rule and must be non-decreasing in ``point_id``.
    Without it, all points form one epoch. ``draw_on`` is the id column that seeds random draws.
    ``models_are_small`` skips the model size check, for models that this rule built itself.

    The output has all input columns, plus:

    * ``role`` (``seed``, ``opened`` or ``assigned``), ``center_id`` and ``distance``;
    * ``cost``: f just after the point opened a center, otherwise null;
    * ``stage``, 1 or 2, and ``n_known``, the number of centers visible to stage 1;
    * ``k``, ``model_cost`` and ``openings``: the model state after processing the point.
    """
    groups = by_model(points)
    history = None if models is None else _models_to_history(models)
    if history is not None and not models_are_small:
        groups, history = prematch_large_models(groups, history, rule)
    schema = extend_schema(groups.schema, _OUTCOME_SCHEMA)
    rule_inputs = {
        "_epoch": (F.lit(0) if epoch is None else epoch).cast("bigint"),
        "_screen_draw": (
            uniform_draw(draw_on, 1, rule.seed) if rule.screened else F.lit(0.0)
        ),
        "_open_draw": uniform_draw(draw_on, 2 if rule.two_stage else 1, rule.seed),
    }

    def cluster_light() -> DataFrame:
        can_batch = (
            not rule.screened and SAVED_MATCH_COLUMNS[0] not in groups.schema.names
        )
        kernel = partial(kernels.cluster, rule)
        batch_kernel = partial(cluster_in_step, rule)
        return groups.map_light(
            kernel, schema, history, rule_inputs, batch_kernel if can_batch else None
        )

    def cluster_heavy() -> DataFrame:
        rows = groups.for_many_passes().heavy
        full_history = _complete_history(groups, rows, rule_inputs, rule, history)
        label_kernel = partial(kernels.label, rule)
        return groups.map_heavy(
            rows.withColumns(rule_inputs), label_kernel, schema, full_history
        )

    outcomes = groups.combine(cluster_light, cluster_heavy).drop(*SAVED_MATCH_COLUMNS)
    return outcomes.withColumns(
        {
            "role": F.lit(list(ROLES))[F.col("role")],
            "model_cost": F.expr("nanvl(model_cost, NULL)"),
            "cost": F.expr(f"if(role = {ROLES.index('opened')}, model_cost, NULL)"),
        }
    )


def cluster_in_order(
    points: DataFrame,
    order: Sequence[str],
    rule: OnlineRule,
    models: DataFrame | None = None,
    models_are_small: bool = False,
) -> DataFrame:
    """Run :func:`cluster_online` on materialized points, sorted by the ``order`` columns.

    Rows are not deduplicated by id. The original id still determines each point's random draws.
    """
    order = ["_own_id" if name == "point_id" else name for name in order]
    numbered = materialize(
        reassign_point_ids(points.withColumn("_own_id", F.col("point_id")), order)
    )
    groups = by_model(numbered, drop_copies=False)
    assignments = cluster_online(
        groups, rule, models, None, "_own_id", models_are_small
    )
    return assignments.withColumn("point_id", F.col("_own_id")).drop("_own_id")
