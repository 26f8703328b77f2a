"""Jobs that ingest raw input into typed tables and report data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators import validation
from kentro.operators.points import (
    POINT_COLUMNS,
    deduplicate_points,
    filter_invalid_points,
    is_valid_point,
    to_points,
    filter_valid_points,
)
from kentro.operators.words import word_count
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.sizing import ensure_parallelism
from kentro.sources import snapshot_log
from kentro.sources.lines import read_lines
from kentro.sources.tables import read_with_schema, read_table, write_table
from kentro.sources.vector_files import (
    OnMalformed,
    filter_malformed_lines,
    read_vector_files,
    handle_malformed_lines,
    with_features,
)


def ingest_vector_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
    merge_parts: bool = False,
) -> DataFrame:
    """Ingest a directory of vector files into a table of numbered ``points``.

    If ``merge_parts`` is set, a subdirectory of ``part-`` files is treated as a single file.
    """
    lines = read_vector_files(spark, input_path, merge_parts)
    handle_malformed_lines(
        filter_malformed_lines(lines).drop("point_no"),
        on_malformed,
        f"{output_path}/quarantine",
    )
    points = lines.filter("features IS NOT NULL")
    return write_table(
        points.select("point_no", "file_name", "line_no", "features"),
        f"{output_path}/points",
    )


def table_to_points(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_key: str,
    point_id: str,
    features: Sequence[Column | str],
) -> DataFrame:
    """Convert a table's columns to ``points`` and write invalid source rows to ``quarantine``."""
    source = spark.read.parquet(input_path)
    with_source_struct = ensure_parallelism(source).withColumn(
        "_source", F.struct(*source.columns)
    )
    converted = to_points(with_source_struct, model_key, point_id, features)
    source_if_invalid = F.when(~is_valid_point(), F.col("_source")).alias("_source")
    converted = materialize(converted.select(*POINT_COLUMNS, source_if_invalid))
    points, _ = run_concurrently(
        spark,
        lambda: write_table(filter_valid_points(converted), f"{output_path}/points"),
        lambda: write_table(
            filter_invalid_points(converted).select("_source.*"),
            f"{output_path}/quarantine",
        ),
    )
    return points


def extract_snapshots(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse worker logs into a ``snapshots`` table with one row per logged center."""
    parsed = materialize(snapshot_log.read_log(spark, input_path))
    centers = snapshot_log.get_valid_snapshots(parsed).select(
        "*", F.posexplode("centers").alias("center_no", "center")
    )
    weighted_centers = centers.selectExpr(
        "line_id",
        "center_no",
        "snapshot_ts",
        "gauge",
        "center",
        "weights[center_no] AS weight",
    )
    snapshots, _ = run_concurrently(
        spark,
        lambda: write_table(weighted_centers, f"{output_path}/snapshots"),
        lambda: write_table(
            snapshot_log.filter_malformed_snapshots(parsed), f"{output_path}/quarantine"
        ),
    )
    return snapshots


def count_words(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words in a directory of text files and write ``word_counts``."""
    counts = word_count(spark.read.text(input_path, recursiveFileLookup=True), "value")
    return write_table(counts, f"{output_path}/word_counts")


def validate_vector_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a validation ``report`` per vector file and all malformed lines to ``quarantine``."""
    parsed = with_features(read_lines(spark, input_path))
    report, _ = run_concurrently(
        spark,
        lambda: write_table(
            validation.vector_file_report(parsed), f"{output_path}/report"
        ),
        lambda: write_table(
            filter_malformed_lines(parsed), f"{output_path}/quarantine"
        ),
    )
    return report


def validate_points(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Validate points and write a ``report`` per model.

    Valid points are deduplicated and written to ``clean``; invalid points go to ``quarantine``.
    """
    points = read_with_schema(spark, input_path, "points")
    clean_points = deduplicate_points(points.filter(is_valid_point()))
    report, _, _ = run_concurrently(
        spark,
        lambda: write_table(validation.point_report(points), f"{output_path}/report"),
        lambda: write_table(clean_points, f"{output_path}/clean"),
        lambda: write_table(filter_invalid_points(points), f"{output_path}/quarantine"),
    )
    return report


def validate_checkpoint(
    spark: SparkSession, checkpoint_path: str, output_path: str
) -> DataFrame:
    """Check saved models for completeness and consistency, and write a ``report``."""
    report = validation.checkpoint_report(
        read_table(spark, checkpoint_path, "saved_models"),
        read_table(spark, checkpoint_path, "saved_centers"),
    )
    return write_table(report, f"{output_path}/report")
