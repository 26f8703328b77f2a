"""Backfills: replay stored tables through a streaming job, one delivery at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kentro.sources.folders import FileSystemClient
from kentro.streaming.deliveries import drain

_PARTITION_PREFIX = "delivery="


def list_deliveries(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the ``delivery=...`` partition paths, keyed by delivery number in ascending order."""
    names = FileSystemClient(spark).names(path, f"{_PARTITION_PREFIX}*")
    return dict(
        sorted(
            (int(name.removeprefix(_PARTITION_PREFIX)), f"{path}/{name}")
            for name in names
        )
    )


def write_deliveries(df: DataFrame, delivery_col: Column, path: str) -> dict[int, str]:
    """Write ``df`` partitioned by delivery and return the partition paths in ascending order."""
    df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(path)
    return list_deliveries(df.sparkSession, path)


def replay(
    inputs: Mapping[str, DataFrame],
    delivery_col: Column,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Start a job, replay tables in arrival order, and stop the job once they are processed.

    ``inputs`` maps each of the job's input directories to a DataFrame. ``delivery_col`` is an
    integer expression that gives each row's delivery number.
    """
    pending_deliveries = {
        input_path: write_deliveries(df, delivery_col, f"{input_path}-pending")
        for input_path, df in inputs.items()
    }
    feed_deliveries(
        next(iter(inputs.values())).sparkSession, pending_deliveries, start_query
    )


def feed_deliveries(
    spark: SparkSession,
    pending_deliveries: Mapping[str, Mapping[int, str]],
    start_query: Callable[[], StreamingQuery],
    touch_glob: str = "",
) -> None:
    """Move deliveries into a job's input directories in order, draining the query after each.

    Files that match ``touch_glob`` have their modification time set to the time of delivery.
    """
    fs = FileSystemClient(spark)
    for input_path in pending_deliveries:
        fs.create(input_path)
    query = None
    try:
        for delivery_no in sorted(set().union(*pending_deliveries.values())):
            for input_path, deliveries in pending_deliveries.items():
                if delivery_no in deliveries:
                    if touch_glob:
                        fs.stamp(deliveries[delivery_no], touch_glob)
                    fs.move(
                        deliveries[delivery_no], f"{input_path}/delivery-{delivery_no}"
                    )
            query = query if query and query.isActive else start_query()
            drain(query)
            if len(pending_deliveries) > 1:
                # Moves into multiple directories are not atomic, so stop the query during them.
                query.stop()
    finally:
        if query:
            query.stop()
