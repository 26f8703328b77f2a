"""Data size estimation, and size limits for tasks and broadcasts."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MIN_TASK_BYTES_KEY = "spark.kentro.minTaskBytes"
MAX_TASK_BYTES_KEY = "spark.kentro.maxTaskBytes"
BROADCAST_BYTES_KEY = "spark.kentro.broadcastBytes"

_DEFAULTS = {
    MIN_TASK_BYTES_KEY: 2 << 20,
    MAX_TASK_BYTES_KEY: 64 << 20,
    BROADCAST_BYTES_KEY: 16 << 20,
}

# Below this size, task startup overhead exceeds the processing time.
_MIN_PARALLEL_TASK_BYTES = 64 << 10

# Row limit for collecting keys and numbers to the driver, and a conservative size per row.
_MAX_COLLECT_ROWS = 10_000
_KEY_ROW_BYTES = 256

_SCALAR_BYTES = 8
_HEADER_BYTES = 16


@dataclass(frozen=True)
class SizeLimits:
    """A session's size limits, in bytes, and its parallelism settings."""

    min_task_bytes: int
    max_task_bytes: int
    broadcast_bytes: int
    cores: int
    shuffle_partitions: int

    @classmethod
    def of(cls, spark: SparkSession) -> SizeLimits:
        sizes = (
            int(spark.conf.get(key, str(default))) for key, default in _DEFAULTS.items()
        )
        cores = spark.sparkContext.defaultParallelism
        return cls(
            *sizes,
            cores,
            max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )

    def with_room_for(self, n_copies: int) -> SizeLimits:
        """Return reduced limits for tasks that hold ``n_copies`` of their input in memory."""
        max_bytes = min(
            max(self.max_task_bytes // n_copies, self.min_task_bytes),
            self.max_task_bytes,
        )
        return replace(self, max_task_bytes=max_bytes)

    def task_bytes(self, total_bytes: int) -> int:
        """Return the maximum group size for one task: bytes per core, clamped to the limits."""
        return min(
            max(total_bytes // self.cores, self.min_task_bytes), self.max_task_bytes
        )

    def tasks(self, total_bytes: int) -> int:
        """Return the number of shuffle partitions for a table of this size."""
        usable_cores = min(
            self.cores, math.ceil(total_bytes / _MIN_PARALLEL_TASK_BYTES)
        )
        min_partitions = math.ceil(total_bytes / self.max_task_bytes)
        return min(max(1, usable_cores, min_partitions), self.shuffle_partitions)


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"({_SCALAR_BYTES}L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return f"{_SCALAR_BYTES}L"
    if isinstance(
        data_type.elementType, (ArrayType, BinaryType, StringType, StructType)
    ):
        element_sql = _bytes_sql("element", data_type.elementType)
        payload_sql = (
            f"aggregate({expr}, 0L, (total, element) -> total + {element_sql})"
        )
    else:
        payload_sql = f"{_SCALAR_BYTES}L * array_size({expr})"
    return f"({_HEADER_BYTES}L + coalesce({payload_sql}, 0))"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, accounting for array and string lengths."""
    return F.expr(" + ".join(_bytes_sql(f"`{f.name}`", f.dataType) for f in df.schema))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total size in bytes. Triggers a Spark job."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast. Triggers a Spark job."""
    return estimate_table_bytes(df) <= SizeLimits.of(df.sparkSession).broadcast_bytes


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a table of keys and numbers in one action, or return None if too big to broadcast."""
    max_rows = min(
        _MAX_COLLECT_ROWS,
        max(0, SizeLimits.of(df.sparkSession).broadcast_bytes // _KEY_ROW_BYTES),
    )
    # Without orderBy, limit would scan the partitions incrementally over several jobs.
    rows = df.orderBy(*df.columns).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return pa.Table.from_pylist(
        [row.asDict() for row in rows], to_arrow_schema(df.schema)
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan if it has fewer partitions than cores. Use before expensive row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df
