"""A streaming job that tails worker logs and reclusters their snapshots."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kentro.kernels.lloyd import MAX_ITERATIONS, StoppingCriteria
from kentro.operators.snapshots import explode_clusters, recluster
from kentro.plans.lineage import materialize
from kentro.plans.parallel import run_concurrently
from kentro.plans.tasks import deduplicate_batch
from kentro.sources import snapshot_log
from kentro.sources.folders import FileSystemClient
from kentro.sources.steps import StepTable
from kentro.sources.tables import SCHEMAS
from kentro.streaming.deliveries import (
    LineFormat,
    start_step_query,
    start_text_delivery_query,
    get_step_bytes,
    read_parquet_stream,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def history_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the table of centroids for all processed snapshots."""
    schema = (
        "line_id bigint, gauge string, snapshot_ts timestamp_ntz, cluster_id int, "
        "centroid array<double>, n_members bigint"
    )
    return StepTable(spark, f"{output_path}/centroids", schema)


def report_table(spark: SparkSession, output_path: str) -> StepTable:
    """Return the text report table, with a header and one line per centroid for each snapshot."""
    return StepTable(spark, f"{output_path}/report", "line string", file_format="text")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the off-heap RocksDB state store for queries started in this context."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. With no watermark, state never expires and late data is kept."""
    # Streaming dropDuplicates has no map-side combine, so deduplicate batches before the shuffle.
    partially_deduplicated = lines.mapInArrow(
        lambda batches: (deduplicate_batch(batch, "line_id") for batch in batches),
        lines.schema,
    )
    return partially_deduplicated.dropDuplicates(["line_id"])


def stream_recluster(
    spark: SparkSession,
    k: int,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    file_format: LineFormat = "text",
    max_iterations: int = MAX_ITERATIONS,
    write_report: bool = False,
) -> StreamingQuery:
    """Append k ``centroids`` for each snapshot in incoming text or Parquet logs.

    ``write_report`` also appends them to a text ``report``, one block per snapshot in log order.
    """
    stopping_criteria = StoppingCriteria(max_iterations)
    history = history_table(spark, output_path)
    quarantine = StepTable(spark, f"{output_path}/quarantine", SCHEMAS["report_log"])
    report = report_table(spark, output_path)
    report_block = snapshot_log.format_report_block(F.col("clusters.centroid")).alias(
        "line"
    )

    def process_batch(step: str, lines: DataFrame) -> None:
        parsed = materialize(snapshot_log.parse_snapshots(lines))
        reclustered = recluster(
            snapshot_log.get_valid_snapshots(parsed), k, stopping_criteria
        )
        if write_report:
            reclustered = materialize(reclustered.drop("centers", "weights"))
            report.commit(
                step, lambda: reclustered.orderBy("line_id").select(report_block)
            )
        centroids = explode_clusters(reclustered, "line_id", "gauge", "snapshot_ts")
        run_concurrently(
            spark,
            lambda: history.commit(step, lambda: centroids),
            lambda: quarantine.commit(
                step, lambda: snapshot_log.filter_malformed_snapshots(parsed)
            ),
        )

    def process_text_batch(step: str, _batch_no: int, lines: DataFrame) -> None:
        process_batch(step, snapshot_log.filter_snapshot_lines(lines))

    # The input directory may not exist yet if the upstream job has not logged anything.
    FileSystemClient(spark).create(input_path)
    if file_format == "text":
        return start_text_delivery_query(
            spark, input_path, checkpoint_path, process_text_batch
        )
    log = read_parquet_stream(
        spark, input_path, "report_log", maxBytesPerTrigger=get_step_bytes(spark)
    )
    lines = _deduplicate_lines(snapshot_log.filter_snapshot_lines(log))
    with _use_rocksdb_state_store(spark):
        return start_step_query(lines, checkpoint_path, process_batch)
