"""Online models that are updated incrementally and persisted after each step.

Models are stored in a table rather than Spark's state store. A stateful operator would send all
of a key's points to one task, whereas each step here is a regular batch job that distributes hot
keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.kernels.online import OnlineRule
from kentro.operators.models import (
    compute_cluster_weights,
    get_opened_centers,
    update_models,
)
from kentro.operators.online import cluster_in_order, cluster_online
from kentro.operators.points import by_model
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.skew import only_models_of
from kentro.sources.checkpoints import load_models
from kentro.sources.steps import STEPS_PER_VERSION, RETAINED_VERSIONS, StepTable

_POINTS_SCHEMA = (
    "model_key bigint, point_id bigint, features array<double>, batch_no int"
)
_OUTCOME_SCHEMA = (
    "stage int, role string, center_id bigint, distance double, cost double, n_known bigint, "
    "k int, model_cost double, openings bigint"
)
_CENTER_SCHEMA = (
    "k int, cost double, openings bigint, center_id bigint, center array<double>"
)


def assignments_table(
    spark: SparkSession, output_path: str, points_schema: str = _POINTS_SCHEMA
) -> StepTable:
    """Return the table of all point assignments; see ``cluster_online`` for the columns."""
    return StepTable(
        spark, f"{output_path}/assignments", f"{points_schema}, {_OUTCOME_SCHEMA}"
    )


def _schema_with_model_key(assignments: StepTable, columns: str) -> str:
    return f"model_key {assignments.schema['model_key'].dataType.simpleString()}, {columns}"


def _models_table(assignments: StepTable, output_path: str) -> StepTable:
    schema = _schema_with_model_key(assignments, f"{_CENTER_SCHEMA}, weight bigint")
    return StepTable(
        assignments.spark, f"{output_path}/models", schema, keep=RETAINED_VERSIONS
    )


def load_initial_models(spark: SparkSession, models_path: str) -> DataFrame | None:
    """Load the initial checkpoint, materialized so its join runs once; None for an empty path."""
    return materialize(load_models(spark, models_path)) if models_path else None


def load_current_models(
    spark: SparkSession,
    output_path: str,
    initial: DataFrame | None = None,
    points_schema: str = _POINTS_SCHEMA,
) -> DataFrame:
    """Load a run's current models, including weights. The run may still be active."""
    assignments = assignments_table(spark, output_path, points_schema)
    step, models = _models_table(assignments, output_path).latest_step(default=initial)
    return update_models(models, assignments.read(after=step))


class OnlineRun:
    """An online clustering run whose state is persisted in its output directory.

    Each step appends its ``assignments`` and its new ``centers``, with the updated cost and
    openings counter. A step therefore shuffles only the models that received points and writes
    only new rows. Every ``consolidate_every`` steps, these deltas are compacted into a new full
    version of ``models``, which bounds how much later steps must read.
    """

    def __init__(
        self,
        spark: SparkSession,
        rule: OnlineRule,
        output_path: str,
        initial: DataFrame | None = None,
        consolidate_every: int = STEPS_PER_VERSION,
        points_schema: str = _POINTS_SCHEMA,
    ):
        self.assignments = table = assignments_table(spark, output_path, points_schema)
        gains_schema = _schema_with_model_key(table, "center_id bigint, weight bigint")
        self._centers = StepTable(
            spark,
            f"{output_path}/centers",
            _schema_with_model_key(table, _CENTER_SCHEMA),
        )
        self._gains = StepTable(spark, f"{output_path}/gains", gains_schema)
        self._models = _models_table(table, output_path)
        self._rule = rule
        self._initial = initial
        self._consolidate_every = consolidate_every

    def advance(
        self,
        step: str,
        points: DataFrame,
        drop_copies: bool = True,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Cluster the valid points of a step as one epoch and return their assignments.

        If ``order`` is given, stored points are processed with ``cluster_in_order``. Retrying a
        step is idempotent: only missing outputs are written.
        """
        base_step, base_models = self._models.latest_step(
            before=step, default=self._initial
        )

        def compute_assignments() -> DataFrame:
            recent_centers = self._centers.read(base_step, step)
            models_are_small = self._initial is None
            models = recent_centers.unionByName(
                base_models.select(*recent_centers.columns)
            )
            if order:
                models = only_models_of(points)(models)
                return cluster_in_order(
                    points, order, self._rule, models, models_are_small
                )
            filter_to_batch_keys, grouped_points = run_concurrently(
                points.sparkSession,
                partial(only_models_of, points),
                partial(by_model, points, drop_copies),
            )
            return cluster_online(
                grouped_points,
                self._rule,
                filter_to_batch_keys(models),
                models_are_small=models_are_small,
            )

        assignments = self.assignments.commit(step, compute_assignments)
        self._centers.commit(step, lambda: get_opened_centers(assignments))
        steps = self.assignments.steps(after=base_step)
        if steps[-1] == step and len(steps) >= self._consolidate_every:
            self._models.commit(
                step, lambda: update_models(base_models, self.assignments.load(steps))
            )
        return assignments

    def changed_centers(self, step: str) -> DataFrame:
        """Return each ``center`` and ``weight`` as of the given step, for the models it changed."""
        base_step, base_models = self._models.latest_step(
            before=step, default=self._initial
        )
        steps = [*self.assignments.steps(base_step, step), step]
        for missing_step in sorted(
            set(steps) - set(self._gains.steps(after=base_step))
        ):
            self._gains.commit(
                missing_step,
                lambda: compute_cluster_weights(self.assignments.load([missing_step])),
            )
        center_rows = base_models.filter("center_id IS NOT NULL").fillna({"weight": 1})
        for table in (self._centers, self._gains):
            center_rows = center_rows.unionByName(
                table.load(steps), allowMissingColumns=True
            )
        changed_models = only_models_of(self._gains.load([step]))(center_rows)
        if self._initial is None:
            # Models trained from scratch stay small, so aggregation and ranking share one shuffle.
            changed_models = changed_models.repartition("model_key")
        return changed_models.groupBy("model_key", "center_id").agg(
            F.first("center", ignorenulls=True).alias("center"),
            F.sum("weight").alias("weight"),
        )
