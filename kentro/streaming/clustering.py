"""Online clustering of a caller-provided streaming DataFrame from any source."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kentro.functions.draws import DEFAULT_SEED
from kentro.kernels.online import OnlineRule
from kentro.operators.online import Gate, online_rule, two_stage_rule
from kentro.operators.points import filter_invalid_points, is_valid_point
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.sources.steps import StepTable
from kentro.streaming.deliveries import read_step_stream, start_step_query
from kentro.streaming.online_run import OnlineRun


class ClusteredStream(NamedTuple):
    """The running ``query`` and a stream of its committed ``assignments``."""

    query: StreamingQuery
    assignments: DataFrame


def _start_clustering(
    rule: OnlineRule,
    points: DataFrame,
    output_path: str,
    checkpoint_path: str,
    models: DataFrame | None,
) -> ClusteredStream:
    spark = points.sparkSession
    schema = points.schema.toNullable().toDDL()
    run = OnlineRun(spark, rule, output_path, models, points_schema=schema)
    quarantine = StepTable(spark, f"{output_path}/quarantine", schema)

    def process_batch(step: str, batch: DataFrame) -> None:
        # Execute the caller's plan once, even for a replayed step, as stateful queries require.
        batch_points = materialize(batch)
        run_concurrently(
            spark,
            lambda: run.advance(
                step,
                batch_points.filter(is_valid_point()),
                order=["point_id", "features"],
            ),
            lambda: quarantine.commit(
                step, lambda: filter_invalid_points(batch_points)
            ),
        )

    return ClusteredStream(
        start_step_query(points, checkpoint_path, process_batch),
        read_step_stream(run.assignments),
    )


def cluster_stream(
    k: int,
    points: DataFrame,
    output_path: str,
    checkpoint_path: str,
    models: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> ClusteredStream:
    """Cluster a stream of points with one persistent model per key, from scratch or from ``models``.

    The key can be any atomic type, and extra columns are passed through. Every valid row is a point,
    including duplicates. Points are processed by micro-batch, then id, then vector, so a stream
    ordered by id gives the same result for any batch boundaries between ids. Model state is stored
    in ``output_path``. Restart with the same paths to resume.
    """
    return _start_clustering(
        online_rule(k, seed), points, output_path, checkpoint_path, models
    )


def two_stage_cluster_stream(
    target_k: int,
    points: DataFrame,
    output_path: str,
    checkpoint_path: str,
    models: DataFrame | None = None,
    gate: Gate = "sqrt",
    seed: int = DEFAULT_SEED,
) -> ClusteredStream:
    """Like :func:`cluster_stream`, in two stages; stage 1 receives new centers once per micro-batch."""
    rule = two_stage_rule(target_k, gate, seed)
    return _start_clustering(rule, points, output_path, checkpoint_path, models)
