"""Read text files as numbered lines, and write lines back to text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro.plans.lineage import materialize
from kentro.plans.ordering import with_exclusive_prefix_sums
from kentro.plans.sizing import ensure_parallelism
from kentro.plans.skew import skew_safe_left_join
from kentro.sources.folders import FileSystemClient, publishing

LINE_SCHEMA = "line_id bigint, file_name string, line string"


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Select ``line`` and file metadata from batch or streaming text, for :func:`with_line_numbers`."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
        "_metadata.file_modification_time AS _written",
    )


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under ``path`` and apply :func:`with_file_position`."""
    return with_file_position(spark.read.text(path, recursiveFileLookup=True))


def _relative_file_name(spark: SparkSession, path: str, url_col: str) -> Column:
    segments = F.split(F.parse_url(url_col, F.lit("PATH")), "/")
    start = F.least(F.lit(FileSystemClient(spark).depth(path) + 2), F.size(segments))
    encoded = F.array_join(F.slice(segments, start, F.size(segments)), "/")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def with_line_numbers(
    scan: DataFrame,
    path: str,
    counters: Mapping[str, Column],
    merge_parts: bool = False,
    oldest_first: bool = False,
) -> DataFrame:
    """Add ``file_name``, a 1-based ``line_no``, and running counts across files in name order.

    File names are relative to ``path``. With ``merge_parts``, a subdirectory of Spark or Hadoop
    ``part-`` files is treated as one file. With ``oldest_first``, files are ordered by
    modification time, then by name.

    ``counters`` maps each output column to a predicate selecting the lines to count; other lines
    get null. The scan is materialized once. Lines are numbered within each input split and only
    per-split totals are shuffled, so a large file is never processed by a single task.
    """
    split_keys = ["_file", "_start"]
    predicates = {"line_no": F.lit(True), **counters}
    # The id increments only when evaluated, so it counts only lines that match the predicate.
    ids = {
        name: F.when(predicate, F.monotonically_increasing_id())
        for name, predicate in predicates.items()
    }
    lines = materialize(scan.withColumns(ids))

    file_name = _relative_file_name(scan.sparkSession, path, "_file")
    if merge_parts:
        file_name = F.regexp_replace(file_name, r"/part-[0-9][^/]*\z", "")
    min_ids = F.struct(*(F.min(name).alias(name) for name in predicates)).alias(
        "_first"
    )
    totals = lines.groupBy(*split_keys, "_written").agg(
        min_ids, *(F.count(n).alias(n) for n in predicates)
    )
    sort_keys = [*["_written"] * oldest_first, "file_name", *split_keys]
    file_window = Window.partitionBy("file_name").orderBy(*split_keys)
    offset_cols = [
        (F.col(name) + 1 - F.col("_first")[name]).alias(name) for name in predicates
    ]
    offsets = materialize(
        with_exclusive_prefix_sums(
            totals.withColumn("file_name", file_name), sort_keys, list(counters)
        )
        .withColumn("line_no", F.sum("line_no").over(file_window) - F.col("line_no"))
        .select(*split_keys, "file_name", F.struct(*offset_cols).alias("_shift"))
    )
    running_counts = {name: F.col(name) + F.col("_shift")[name] for name in predicates}
    numbered = skew_safe_left_join(lines, offsets, split_keys, "line_no").withColumns(
        running_counts
    )
    return numbered.drop(*split_keys, "_written", "_shift")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a directory of Parquet files."""
    has_parquet_suffix = path.rstrip("/").endswith(".parquet")
    return has_parquet_suffix or FileSystemClient(spark).first_file(path).endswith(
        ".parquet"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` from a Parquet line table or text files.

    Text lines get consecutive ids starting at 1, ordered by file name and position in the file.
    """
    if is_parquet(spark, path):
        lines = ensure_parallelism(
            spark.read.schema(LINE_SCHEMA).parquet(path), "line_id"
        )
    else:
        lines = with_line_numbers(
            scan_text(spark, path), path, {"line_id": F.lit(True)}
        )
    return lines.select("line_id", "file_name", "line")


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Atomically write a single string column as text files and read it back as ``line``."""
    spark = lines.sparkSession
    with publishing(spark, path, replace) as staging_path:
        lines.write.text(staging_path)
    return spark.read.text(path).toDF("line")
