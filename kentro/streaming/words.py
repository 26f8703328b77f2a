"""Streaming word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.operators.words import SUMMARY_SCHEMA, update_summary, word_count
from kentro.sources.steps import RETAINED_VERSIONS, StepTable
from kentro.streaming.deliveries import (
    LineFormat,
    open_file_stream,
    start_step_query,
    get_step_bytes,
)


def _read_line_stream(
    spark: SparkSession, path: str, file_format: LineFormat
) -> DataFrame:
    options = {"maxBytesPerTrigger": get_step_bytes(spark)}
    return open_file_stream(
        spark, lambda reader: reader.load(path, file_format, "line string", **options)
    )


def updates_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of running totals for the words that occurred in each step."""
    return StepTable(spark, f"{output_path}/updates", "word string, occurrences bigint")


def read_current_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the latest total for each word. Totals never decrease, so this is the maximum."""
    updates = updates_table(spark, output_path).read()
    return updates.groupBy("word").agg(F.max("occurrences").alias("occurrences"))


def summary_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the versioned summary table read by ``kentro.operators.words.frequent_words``."""
    return StepTable(
        spark, f"{output_path}/summary", SUMMARY_SCHEMA, keep=RETAINED_VERSIONS
    )


def stream_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
) -> StreamingQuery:
    """Count the words in incoming lines and append the changed totals to ``updates``."""
    updates = updates_table(spark, output_path)

    def process_batch(step: str, totals: DataFrame) -> None:
        if updates.has(step):
            # Force evaluation on retry: the state store is updated only if the micro-batch runs.
            totals.write.format("noop").mode("append").save()
        updates.commit(step, lambda: totals)

    counts = word_count(_read_line_stream(spark, input_path, file_format), "line")
    return start_step_query(counts, checkpoint_path, process_batch, "update")


def stream_frequent_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
    capacity: int = 10_000,
) -> StreamingQuery:
    """Maintain a ``summary`` of the frequent words in incoming lines, bounded by ``capacity``."""
    summaries = summary_table(spark, output_path)

    def process_batch(step: str, lines: DataFrame) -> None:
        previous_summary = summaries.latest(before=step)
        summaries.commit(
            step, lambda: update_summary(previous_summary, lines, "line", capacity)
        )

    return start_step_query(
        _read_line_stream(spark, input_path, file_format),
        checkpoint_path,
        process_batch,
    )
