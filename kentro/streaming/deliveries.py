"""Watch a directory for new files and process them incrementally in steps."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kentro.sources.folders import FileSystemClient
from kentro.sources.lines import with_file_position, with_line_numbers
from kentro.sources.steps import RETAINED_VERSIONS, StepTable, format_step_name
from kentro.sources.tables import SCHEMAS

# Called with a step name and its rows. Retried with the same arguments after a failure.
StepHandler = Callable[[str, DataFrame], None]
# Like StepHandler, with the delivery number as the second argument.
DeliveryHandler = Callable[[str, int, DataFrame], None]

LineFormat = Literal["text", "parquet"]

STEP_BYTES = "spark.kentro.stepBytes"
_DEFAULT_STEP_BYTES = 16 << 30

# Delivery numbers are signed 32-bit integers; the offset makes them non-negative for step names.
_DELIVERY_OFFSET = 2**31

# By default Spark skips files a week older than the newest one, but late files must be processed.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650d"}

_WATCH_SETTINGS = {
    # A file stream lists its entire directory on every poll. Above this threshold Spark runs one
    # task per subdirectory, repeatedly reporting already processed files to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    # With Spark's 4 MiB default, every scan of a step of small files needs one task per 32 files.
    "spark.sql.files.openCostInBytes": str(256 << 10),
}


def get_step_bytes(spark: SparkSession) -> int:
    """Return the target step size in bytes for splitting a backlog that has no delivery numbers."""
    return int(spark.conf.get(STEP_BYTES, str(_DEFAULT_STEP_BYTES)))


def open_file_stream(
    spark: SparkSession, read: Callable[[DataStreamReader], DataFrame]
) -> DataFrame:
    """Open a file stream with ``read`` such that polling runs no tasks, regardless of file count.

    The source uses a separate session, so the caller's configuration is unchanged and other scans
    still list files in parallel. The caller's explicit settings also apply to the source.
    """
    source_session = spark.newSession()
    view = f"arriving_{uuid.uuid4().hex}"
    for name, value in {
        **_WATCH_SETTINGS,
        **spark.conf.getAll,
    }.items() - source_session.conf.getAll.items():
        # The session builder may have set application-level configs, which no session can modify.
        with suppress(AnalysisException):
            source_session.conf.set(name, value)
    read(source_session.readStream.options(**WATCH_OPTIONS)).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def read_parquet_stream(
    spark: SparkSession, input_path: str, table: str, **options: int
) -> DataFrame:
    """Stream Parquet files from ``input_path`` with the schema declared for ``table``."""
    return open_file_stream(
        spark,
        lambda reader: reader.load(input_path, "parquet", SCHEMAS[table], **options),
    )


def read_step_stream(table: StepTable) -> DataFrame:
    """Stream the rows of a Parquet step table as each step is committed."""
    FileSystemClient(table.spark).create(table.path)
    return open_file_stream(
        table.spark, lambda reader: reader.load(table.path, "parquet", table.schema)
    )


def start_step_query(
    stream: DataFrame,
    checkpoint_path: str,
    handler: StepHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes each micro-batch as one step."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch, batch_id: handler(format_step_name(batch_id), batch)
        )
        .start()
    )


def format_delivery_name(batch_no: int) -> str:
    """Format a delivery number as a name that sorts in numeric order."""
    return format_step_name(batch_no + _DELIVERY_OFFSET)


def start_delivery_query(
    stream: DataFrame, checkpoint_path: str, handler: DeliveryHandler
) -> StreamingQuery:
    """Start a query that runs one step per delivery, so a backlog is processed in order."""

    def process_batch(batch_step: str, batch: DataFrame) -> None:
        for (batch_no,) in sorted(batch.select("batch_no").distinct().collect()):
            delivery = batch.filter(f"batch_no = {batch_no}")
            handler(
                f"{batch_step}_{format_delivery_name(batch_no)}", batch_no, delivery
            )

    return start_step_query(stream, checkpoint_path, process_batch)


def drop_processed_points(
    points: DataFrame, step: str, *result_tables: StepTable
) -> DataFrame:
    """Drop points that an earlier step of the same delivery already wrote to ``result_tables``."""
    for table in result_tables:
        if earlier_steps := table.steps(before=step, ending=step[step.rindex("_") :]):
            points = points.join(
                table.load(earlier_steps), ["model_key", "point_id"], "left_anti"
            )
    return points


def start_text_delivery_query(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    handler: DeliveryHandler,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    **counters: Column,
) -> StreamingQuery:
    """Like :func:`start_delivery_query`, for text files, which have no ids or delivery numbers.

    Lines get a consecutive ``line_id`` starting at 1, ordered by file modification time, then
    ``file_name``, then position in the file. Ids therefore do not depend on micro-batch boundaries;
    only ``batch_no`` does. ``counters`` number matching lines in the same way and can use columns
    added by ``parse``. A backlog is split into steps of bounded size.
    """
    counters = {"line_id": F.lit(True), **counters}
    schema = ", ".join(f"{name} bigint" for name in [*counters, "n_bytes"])
    progress = StepTable(
        spark, f"{checkpoint_path}/counts", schema, keep=RETAINED_VERSIONS
    )

    def process_batch(step: str, batch: DataFrame) -> None:
        prev_counts = progress.latest(before=step).first() or dict.fromkeys(counters, 0)
        lines = with_line_numbers(parse(batch), input_path, counters, oldest_first=True)
        totals = [(F.count(name) + prev_counts[name]).alias(name) for name in counters]
        n_bytes = F.sum(F.octet_length("line") + 1).alias("n_bytes")
        counts = progress.commit(step, lambda: lines.agg(*totals, n_bytes)).first()
        lines = lines.withColumns(
            {name: F.col(name) + prev_counts[name] for name in counters}
        )
        n_chunks = math.ceil((counts.n_bytes or 0) / get_step_bytes(spark))
        first_id = prev_counts["line_id"] + 1
        n_lines = counts.line_id - prev_counts["line_id"]
        for chunk_no in range(n_chunks):
            start, end = (
                first_id + n_lines * i // n_chunks for i in (chunk_no, chunk_no + 1)
            )
            chunk = lines.filter(F.col("line_id").between(start, end - 1))
            chunk = chunk.withColumn("batch_no", F.lit(int(step)))
            handler(f"{step}_{format_step_name(chunk_no)}", int(step), chunk)

    text_stream = open_file_stream(
        spark, lambda reader: with_file_position(reader.text(input_path))
    )
    return start_step_query(text_stream, checkpoint_path, process_batch)


def drain(query: StreamingQuery) -> None:
    """Block until the query has processed all files currently in its input directory."""
    # The first call may return based on a file listing that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()
