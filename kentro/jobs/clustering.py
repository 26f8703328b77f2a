"""Jobs that cluster vector files or keyed points online, starting from empty models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.formatting import format_assignment
from kentro.operators.evaluation import reassign_to_final_centers
from kentro.operators.models import update_models
from kentro.operators.online import (
    STAGE_COLUMNS,
    Gate,
    cluster_online,
    doubling_epochs,
    online_rule,
    two_stage_rule,
)
from kentro.operators.points import by_model, filter_invalid_points, filter_valid_points
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.tasks import empty_table
from kentro.sources.checkpoints import MODELS_SCHEMA, load_models, save_models
from kentro.sources.lines import write_lines
from kentro.sources.tables import read_with_schema, write_table
from kentro.sources.vector_files import OnMalformed, load_points


def _write_table_and_lines(
    assignments: DataFrame, output_path: str, vector_first: bool = False
) -> DataFrame:
    saved_assignments = write_table(assignments, f"{output_path}/assignments")
    line = format_assignment(F.col("center_id"), F.col("features"), vector_first)
    write_lines(saved_assignments.select(line), f"{output_path}/lines")
    return saved_assignments


def cluster_files(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster vector files, or a table of their lines, with a single online model.

    Writes ``assignments`` both as a table and as text ``lines`` such as ``(3,[1.0, 2.0])``.
    """
    rule = online_rule(k, seed)
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    assignments = cluster_online(by_model(points, drop_copies=False), rule)
    return _write_table_and_lines(assignments.drop(*STAGE_COLUMNS), output_path)


def two_stage_cluster_files(
    spark: SparkSession,
    target_k: int,
    input_path: str,
    output_path: str,
    gate: Gate = "sqrt",
    on_malformed: OnMalformed = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster vector files in two stages, refreshing stage 1 each time the point count doubles.

    Writes the ``assignments`` of both stages as a table and as text ``lines``, formatted as
    ``(3,[1.0, 2.0])`` for the ``sqrt`` gate and ``([1.0, 2.0],3)`` for the ``linear`` gate.
    """
    rule = two_stage_rule(target_k, gate, seed)
    points = load_points(spark, input_path, on_malformed, f"{output_path}/quarantine")
    groups = by_model(points, drop_copies=False)
    assignments = cluster_online(groups, rule, epoch=doubling_epochs(groups))
    return _write_table_and_lines(
        assignments, output_path, vector_first=gate == "linear"
    )


def cluster_points(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster a table of points with one online model per key, and write the ``assignments``."""
    rule = online_rule(k, seed)
    points = read_with_schema(spark, input_path, "points")

    def cluster_and_write() -> DataFrame:
        assignments = cluster_online(filter_valid_points(points), rule).drop(
            *STAGE_COLUMNS
        )
        return write_table(assignments, f"{output_path}/assignments")

    saved_assignments, _ = run_concurrently(
        spark,
        cluster_and_write,
        lambda: write_table(filter_invalid_points(points), f"{output_path}/quarantine"),
    )
    return saved_assignments


def cluster_and_reassign(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster keyed points online, reassign them to the final centers, and write ``corrected``."""
    assignments = cluster_points(spark, k, input_path, output_path, seed)
    return write_table(
        reassign_to_final_centers(assignments), f"{output_path}/corrected"
    )


def save_checkpoint(
    spark: SparkSession, k: int, assignments_path: str, output_path: str
) -> DataFrame:
    """Build a resumable ``checkpoint`` from the assignments of an initial run with the same ``k``.

    Supports batch and streaming runs. Both checkpoint tables are committed in one atomic step.
    """
    k = online_rule(k).k
    assignments = spark.read.parquet(assignments_path)
    validated_k = F.when(F.col("k") == k, k).otherwise(
        F.raise_error(f"The run did not use k={k}")
    )
    empty_models = empty_table(spark, StructType.fromDDL(MODELS_SCHEMA))
    models = materialize(
        update_models(empty_models, assignments.withColumn("k", validated_k))
    )
    save_models(models, f"{output_path}/checkpoint")
    return load_models(spark, f"{output_path}/checkpoint")
