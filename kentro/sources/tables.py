"""Parquet tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "points": (
        "point_id bigint, model_key bigint, features array<double>, batch_no int, "
        "sent_at timestamp_ntz"
    ),
    "vector_lines": "line_id bigint, file_name string, line string, batch_no int",
    "report_log": "line_id bigint, file_name string, line string",
    "text_lines": "sender_id bigint, sent_at timestamp_ntz, line string",
    "saved_models": "model_key bigint, k int, cost double, openings bigint",
    "saved_centers": "model_key bigint, center_id bigint, center array<double>, weight bigint",
    "center_feed": (
        "opened_at bigint, model_key bigint, center_id bigint, center array<double>, "
        "cost double, batch_no int"
    ),
    "calibrations": "model_key bigint, origin array<double>, gain double",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the schema declared for ``name``, or infer it if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return read_with_schema(spark, table_path(base_dir, name), name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back to avoid recomputing it downstream."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sequence(spark: SparkSession, low: int, high: int) -> DataFrame:
    """Return the integers from ``low`` to ``high`` inclusive as the column ``id``."""
    return spark.range(low, high + 1)
