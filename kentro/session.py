"""SparkSession helpers with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint at every step, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local tasks are short: zeroing Spark's large default memory pages takes longer than the task.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one using the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("kentro")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, driver_memory: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": driver_memory,
    }
    return get_or_create_session(
        {**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )
