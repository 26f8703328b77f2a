"""Vector files: one point of any dimension per line, as comma-separated decimal numbers."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.parsing import parse_numbers
from kentro.functions.vectors import is_valid
from kentro.plans.lineage import materialize, with_column_once
from kentro.plans.skew import with_constant_model_key
from kentro.sources.lines import with_line_numbers, read_lines, scan_text

OnMalformed = Literal["fail", "quarantine"]


class MalformedInputError(ValueError):
    """Raised when a line in a vector file cannot be parsed as a vector."""


def with_features(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into a ``features`` array of finite numbers, or null if it is malformed."""
    parsed = with_column_once(lines, "features", parse_numbers(F.col("line")))
    return parsed.withColumn(
        "features", F.when(is_valid("features"), F.col("features"))
    )


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text."""
    return parsed.filter("features IS NULL").drop("features")


def lines_to_points(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid lines to the points of a single model, using ``line_id`` as ``point_id``."""
    points = with_constant_model_key(parsed.filter("features IS NOT NULL"))
    return points.selectExpr(
        "model_key", "line_id AS point_id", "features", *extra_columns
    )


def handle_malformed_lines(
    malformed: DataFrame, on_malformed: OnMalformed, quarantine_path: str
) -> None:
    """Fail on the first malformed line, or write all malformed lines to ``quarantine_path``."""
    if on_malformed == "quarantine":
        malformed.write.parquet(quarantine_path)
    elif on_malformed != "fail":
        raise ValueError(
            f"on_malformed must be 'fail' or 'quarantine', not {on_malformed!r}"
        )
    elif example := malformed.first():
        raise MalformedInputError(
            f"Malformed line {example.asDict()}. Use on_malformed='quarantine' to set it aside."
        )


def load_points(
    spark: SparkSession, path: str, on_malformed: OnMalformed, quarantine_path: str
) -> DataFrame:
    """Load points from a line table or a directory of vector files, materialized for reuse."""
    parsed = with_features(read_lines(spark, path))
    quarantine_exprs = (
        f"if(features IS NULL, {name}, NULL) AS {name}"
        for name in ("file_name", "line")
    )
    parsed = materialize(parsed.selectExpr("line_id", *quarantine_exprs, "features"))
    handle_malformed_lines(
        filter_malformed_lines(parsed), on_malformed, quarantine_path
    )
    return lines_to_points(parsed)


def read_vector_files(
    spark: SparkSession, path: str, merge_parts: bool = False
) -> DataFrame:
    """Read all vector file lines under ``path``, adding ``features``, ``line_no`` and ``point_no``.

    ``point_no`` numbers the valid lines from 1, ordered by file name and then by line. With
    ``merge_parts``, a subdirectory of ``part-`` files is treated as one file.
    """
    parsed = with_features(scan_text(spark, path))
    return with_line_numbers(
        parsed, path, {"point_no": F.isnotnull("features")}, merge_parts
    )
