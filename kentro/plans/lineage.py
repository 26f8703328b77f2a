"""Checkpoint intermediate results so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kentro-")
    if urlparse(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression IDs. Without them, a join back to the source may not resolve.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same action."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    checkpointed = materialize(rows.observe(observation, *metric_exprs))
    # Spark reports no observed metrics if the optimizer can prove that the result is empty.
    return (
        checkpointed,
        observation.get or checkpointed.agg(*metric_exprs).first().asDict(),
    )


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Catalyst inlines a regular column's expression into every filter on it, but does not push
    filters below the generator that produces the column.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
