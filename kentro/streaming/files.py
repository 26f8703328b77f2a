"""Streaming jobs over incoming vector files: plain text, or Parquet files of numbered lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.formatting import format_assignment
from kentro.kernels.online import OnlineRule
from kentro.operators.online import Gate, online_rule, two_stage_rule
from kentro.operators.snapshots import take_snapshots
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.sources.snapshot_log import format_log_line, format_snapshot_messages
from kentro.sources.steps import StepTable
from kentro.sources.tables import SCHEMAS
from kentro.sources.vector_files import (
    filter_malformed_lines,
    lines_to_points,
    with_features,
)
from kentro.streaming.deliveries import (
    LineFormat,
    start_delivery_query,
    start_text_delivery_query,
    read_parquet_stream,
)
from kentro.streaming.keyed import log_table
from kentro.streaming.online_run import OnlineRun, load_initial_models

# Called with a step name and its valid lines.
LineHandler = Callable[[str, DataFrame], object]


def lines_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of all ingested lines and their ids."""
    return StepTable(spark, f"{output_path}/lines", SCHEMAS["vector_lines"])


def points_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of vectors parsed from valid lines."""
    schema = "line_id bigint, file_name string, batch_no int, features array<double>"
    return StepTable(spark, f"{output_path}/points", schema)


def quarantine_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of malformed lines, stored unchanged."""
    return StepTable(spark, f"{output_path}/quarantine", SCHEMAS["vector_lines"])


def assignment_lines_table(spark: SparkSession, output_path: str) -> StepTable:
    """Text files with one line like ``(3,[1.0, 2.0])`` for every point so far."""
    return StepTable(spark, f"{output_path}/lines", "line string", file_format="text")


def _start_parsing(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat,
    handler: LineHandler,
) -> StreamingQuery:
    """Quarantine each step's malformed lines and pass valid ones to ``handler`` with a ``point_no``.

    ``point_no`` is the ``line_id`` for Parquet input, or the running count of valid lines for text.
    """
    quarantine = quarantine_table(spark, output_path)

    def route_lines(step: str, _batch_no: int, parsed: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: handler(step, parsed.filter("features IS NOT NULL")),
            lambda: quarantine.commit(step, lambda: filter_malformed_lines(parsed)),
        )

    def parse_and_route_lines(step: str, batch_no: int, lines: DataFrame) -> None:
        parsed = materialize(with_features(lines))
        route_lines(step, batch_no, parsed.withColumn("point_no", F.col("line_id")))

    if file_format == "parquet":
        lines = read_parquet_stream(spark, input_path, "vector_lines")
        return start_delivery_query(lines, checkpoint_path, parse_and_route_lines)
    return start_text_delivery_query(
        spark,
        input_path,
        checkpoint_path,
        route_lines,
        with_features,
        point_no=F.isnotnull("features"),
    )


def _make_clustering_handler(
    spark: SparkSession,
    rule: OnlineRule,
    output_path: str,
    models_path: str,
    write_lines: bool,
    write_log: bool,
) -> LineHandler:
    run = OnlineRun(spark, rule, output_path, load_initial_models(spark, models_path))
    lines = assignment_lines_table(spark, output_path)
    log = log_table(spark, output_path)
    vector_first = rule.two_stage and not rule.square_root
    line = format_assignment(F.col("center_id"), F.col("features"), vector_first).alias(
        "line"
    )

    def build_log_lines(step: str) -> DataFrame:
        messages = format_snapshot_messages(take_snapshots(run.changed_centers(step)))
        return messages.select(
            format_log_line(F.current_timestamp(), F.col("message")).alias("line")
        )

    def cluster_lines(step: str, parsed: DataFrame) -> None:
        points = lines_to_points(
            parsed.withColumn("line_id", F.col("point_no")), "batch_no"
        )
        assignments = run.advance(step, points, drop_copies=False)
        if write_lines:
            lines.commit(step, lambda: assignments.select(line))
        if write_log:
            log.commit(step, lambda: build_log_lines(step))

    return cluster_lines


def stream_lines(
    spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Number the lines of incoming text files and append them to the ``lines`` table."""
    table = lines_table(spark, output_path)

    def append_lines(step: str, _batch_no: int, lines: DataFrame) -> None:
        table.commit(step, lambda: lines)

    return start_text_delivery_query(spark, input_path, checkpoint_path, append_lines)


def stream_ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
) -> StreamingQuery:
    """Append incoming lines to the ``points`` table, or to ``quarantine`` if malformed."""
    points = points_table(spark, output_path)

    def append_points(step: str, parsed: DataFrame) -> None:
        points.commit(step, lambda: parsed)

    return _start_parsing(
        spark, input_path, output_path, checkpoint_path, file_format, append_points
    )


def stream_cluster_files(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
    seed: int = DEFAULT_SEED,
    models_path: str = "",
    write_lines: bool = False,
    write_log: bool = False,
) -> StreamingQuery:
    """Update a single online model from incoming vector files and append its ``assignments``.

    The model starts from scratch, or from key 0 of the checkpoint in ``models_path``. ``write_lines``
    also appends text ``lines`` like ``(3,[1.0, 2.0])``. After each delivery with at least one point,
    ``write_log`` appends the highest-weight centers to a ``log`` that ``stream_recluster`` can read.
    """
    rule = online_rule(k, seed)
    handler = _make_clustering_handler(
        spark, rule, output_path, models_path, write_lines, write_log
    )
    return _start_parsing(
        spark, input_path, output_path, checkpoint_path, file_format, handler
    )


def stream_two_stage(
    spark: SparkSession,
    target_k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
    gate: Gate = "sqrt",
    seed: int = DEFAULT_SEED,
    models_path: str = "",
    write_lines: bool = False,
    write_log: bool = False,
) -> StreamingQuery:
    """Cluster incoming vector files in two stages; stage 1 receives new centers once per delivery.

    Takes the same options as ``stream_cluster_files``. With the ``linear`` gate, text lines are
    formatted as ``([1.0, 2.0],3)``.
    """
    rule = two_stage_rule(target_k, gate, seed)
    handler = _make_clustering_handler(
        spark, rule, output_path, models_path, write_lines, write_log
    )
    return _start_parsing(
        spark, input_path, output_path, checkpoint_path, file_format, handler
    )
