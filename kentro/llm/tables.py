"""Materialized intermediate tables with size statistics, and skew-resistant joins and running sums.

Only the DataFrame API is used. ``estimated_rows`` is an approximate size, in rows of
``NARROW_ROW_BYTES`` bytes. It affects only how work is partitioned, never the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro.plans.lineage import materialize_and_measure
from kentro.plans.sizing import SizeLimits, estimate_row_bytes

NARROW_ROW_BYTES = 64

# A key is hot if it has at least this many sampled rows, the expected count for a key that fills a task.
_HOT_SAMPLE_ROWS = 100
# Any key ranked below this many more frequent keys accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class StoredTable:
    """A DataFrame materialized to shared storage, with its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def select(self, *expressions: str) -> StoredTable:
        """Select and optionally rename columns, keeping the original size as an upper bound."""
        return StoredTable(
            self.rows.selectExpr(*expressions), self.n_rows, self.n_bytes
        )


def _coalesce_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce a small table so it does not use as many files and tasks as the full corpus."""
    limits = SizeLimits.of(df.sparkSession)
    return (
        df.coalesce(limits.tasks(n_bytes)) if n_bytes <= limits.max_task_bytes else df
    )


def store(df: DataFrame, estimated_rows: int | None = None) -> StoredTable:
    """Materialize ``df`` to shared storage and collect its size statistics in a single action."""
    if estimated_rows is not None:
        df = _coalesce_by_size(df, estimated_rows * NARROW_ROW_BYTES)
    n_bytes = F.nvl(F.sum(estimate_row_bytes(df)), F.lit(0))
    materialized_df, stats = materialize_and_measure(
        df, n_rows=F.count("*"), n_bytes=n_bytes
    )
    return StoredTable(_coalesce_by_size(materialized_df, stats["n_bytes"]), **stats)


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the lower of the session's and the library's broadcast thresholds, in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    session_threshold = int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
    return min(session_threshold, SizeLimits.of(spark).broadcast_bytes)


def _find_hot_key_hashes(
    df: DataFrame, on: Sequence[str], estimated_rows: int
) -> list[int]:
    """Sample ``df`` and return the hashes of join keys with too many rows for a single task."""
    max_task_rows = SizeLimits.of(df.sparkSession).max_task_bytes // NARROW_ROW_BYTES
    if estimated_rows <= max_task_rows:
        return []
    sample_df = df.select(*on).sample(
        min(1.0, _HOT_SAMPLE_ROWS / max(max_task_rows, 1)), seed=0
    )
    key_counts_df = sample_df.groupBy(F.xxhash64(*on).alias("hash")).count()
    hot_keys_df = key_counts_df.filter(F.col("count") >= _HOT_SAMPLE_ROWS).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_keys_df.limit(_MAX_HOT_KEYS).collect()]


def lookup_join(
    df: DataFrame,
    lookup: StoredTable,
    on: Sequence[str],
    estimated_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted
    with one salt value per shuffle partition, and their lookup rows are replicated for each value.
    """
    spark = df.sparkSession
    if lookup.n_bytes <= _broadcast_threshold(spark):
        return df.join(F.broadcast(lookup.rows), list(on), how)
    hot_key_hashes = _find_hot_key_hashes(df, on, estimated_rows)
    if not hot_key_hashes:
        return df.join(lookup.rows.hint("merge"), list(on), how)
    n_salts = F.when(
        F.xxhash64(*on).isin(hot_key_hashes), SizeLimits.of(spark).shuffle_partitions
    ).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated_df = lookup.rows.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def with_rank(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Assign increasing, non-consecutive ranks to distinct rows by a distributed sort on ``order_cols``.

    Ranks depend on sampled range partition boundaries, so materialize the result before reusing it.
    """
    return df.orderBy(*order_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def with_preceding_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    weight: Column,
    estimated_rows: int,
    priority: Column | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` within each ``group_cols`` group.

    Rows are ordered by descending ``priority``, which should have low cardinality, then by a
    deterministic hash of the first of ``id_cols``. A group of n rows is summed in about sqrt(n)
    blocks, so that neither a single block nor the block totals overload one task.
    """
    block_bits = estimated_rows.bit_length() // 2 + 1
    sort_hash = F.xxhash64(id_cols[0])
    df = df.withColumns(
        {
            "_priority": F.lit(0) if priority is None else priority,
            "_block": F.shiftright(sort_hash, 64 - block_bits),
            "_weight": weight.cast("bigint"),
        }
    )
    block_keys = [*group_cols, "_priority", "_block"]
    group_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("_priority"), "_block"
    )
    totals_df = df.groupBy(*block_keys).agg(F.sum("_weight").alias("total"))
    offsets_df = totals_df.select(
        *block_keys,
        (F.sum("total").over(group_window) - F.col("total")).alias("before"),
    )
    block_window = Window.partitionBy(*block_keys).orderBy(sort_hash, *id_cols)
    offset_in_block = F.sum("_weight").over(block_window) - F.col("_weight")
    result_df = df.join(offsets_df.hint("merge"), block_keys).withColumn(
        "before", F.col("before") + offset_in_block
    )
    return result_df.drop("_priority", "_block", "_weight")


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length() or 1))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
