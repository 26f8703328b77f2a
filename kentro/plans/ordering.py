"""Per-group ranks, positions and lags that avoid sorting a skewed group in a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kentro.plans.lineage import materialize
from kentro.plans.skew import GroupSplit, skew_safe_left_join

SortOrder = Sequence[Column | str]

# Approximate number of ranges counted, and so rows collected, per `get_values_at_positions` pass.
_RANGES_PER_PASS = 16_384


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every partition before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _with_heavy_group_positions(groups: GroupSplit, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, then offset row numbers by the group's rows in prior partitions."""
    keys = groups.keys
    # Range boundaries are sampled, so checkpoint to keep them stable across both reads.
    partitioned = materialize(
        groups.heavy.repartitionByRange(groups.tasks, *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("n"), F.min("_row").alias("first_row")
    )
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("n").over(group_window.orderBy("_range")) - F.col("n")
    offsets = partition_stats.select(
        *keys,
        "_range",
        (rows_before - F.col("first_row")).alias("_shift"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    return (
        skew_safe_left_join(
            partitioned, materialize(offsets), [*keys, "_range"], "_row"
        )
        .withColumn("position", F.col("_row") + F.col("_shift"))
        .drop("_range", "_row", "_shift")
    )


def with_position(groups: GroupSplit, order_by: SortOrder) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``."""
    group_window = Window.partitionBy(*groups.keys)
    columns = {
        "position": F.row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        - 1,
        "group_size": F.count("*").over(group_window),
    }
    return groups.combine(
        lambda: groups.light_rows().withColumns(columns),
        lambda: _with_heavy_group_positions(groups, order_by),
    )


def with_previous(
    groups: GroupSplit, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null for a group's first row."""
    values = F.struct(*columns)

    def lag_with_window() -> DataFrame:
        window = Window.partitionBy(*groups.keys).orderBy(*order_by)
        return groups.light_rows().withColumn("previous", F.lag(values).over(window))

    def lag_with_self_join() -> DataFrame:
        numbered = _with_heavy_group_positions(groups, order_by).drop("group_size")
        shifted = numbered.select(
            *groups.keys,
            (F.col("position") + 1).alias("position"),
            values.alias("previous"),
        )
        return numbered.join(shifted, [*groups.keys, "position"], "left").drop(
            "position"
        )

    return groups.combine(lag_with_window, lag_with_self_join)


def top_n_with_position(groups: GroupSplit, order_by: SortOrder, n: int) -> DataFrame:
    """Limit each group to its first ``n`` rows and add the columns of :func:`with_position`."""
    df = groups.all_rows()
    columns = {
        "position": F.col("rank").cast("bigint") - 1,
        "group_size": F.count("*").over(Window.partitionBy(*groups.keys)),
    }
    return (
        top_n_per_group(df, groups.keys, order_by, n).withColumns(columns).drop("rank")
    )


class _Range(NamedTuple):
    """A range of ``n`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    before: int
    low: int
    high: int
    n: int


def _subdivide_ranges(values: DataFrame, ranges: Sequence[_Range]) -> list[_Range]:
    """Split ranges into equal-width buckets and return the non-empty ones. Runs one action."""
    value = F.col("value")
    n_buckets = max(4, _RANGES_PER_PASS // len(ranges))

    def assign_bucket(parent: _Range) -> Column:
        bucket_id = F.shiftright(
            value, ((parent.high - parent.low) // n_buckets).bit_length()
        )
        return F.when(
            value.between(parent.low, parent.high),
            F.array(F.lit(parent.before), bucket_id),
        )

    bucketed = values.withColumn(
        "part", F.coalesce(*map(assign_bucket, ranges))
    ).filter("part IS NOT NULL")
    by_bucket = bucketed.groupBy(F.col("part")[0], F.col("part")[1])
    subranges, next_offsets = [], {}
    for start, _, low, high, n in sorted(
        by_bucket.agg(*_range_aggregates(value)).collect()
    ):
        subranges.append(_Range(next_offsets.get(start, start), low, high, n))
        next_offsets[start] = subranges[-1].before + n
    return subranges


def _range_aggregates(value: Column) -> list[Column]:
    return [F.min(value), F.max(value), F.count(value)]


def get_values_at_positions(
    df: DataFrame, column: str, positions: Sequence[int]
) -> list[int]:
    """Return the values at a few 0-based positions, in ascending order, of a unique integer column.

    The data is never sorted and only counts are shuffled: each pass builds a finer histogram of the
    ranges that contain a requested position. Positions past the last value are skipped.
    """
    values = df.select(F.col(column).cast("bigint").alias("value"))
    full_range = _Range(0, *values.agg(*_range_aggregates(F.col("value"))).first())
    range_by_pos = {pos: full_range for pos in positions if pos < full_range.n}
    # Only ranges with gaps need another pass; values in a contiguous range follow from its bounds.
    while sparse_ranges := {r for r in range_by_pos.values() if r.high - r.low >= r.n}:
        ranges = sorted(
            {*range_by_pos.values(), *_subdivide_ranges(values, list(sparse_ranges))}
            - sparse_ranges
        )
        starts = [r.before for r in ranges]
        range_by_pos = {
            pos: ranges[bisect_right(starts, pos) - 1] for pos in range_by_pos
        }
    return [
        range_by_pos[p].low + p - range_by_pos[p].before
        for p in positions
        if p in range_by_pos
    ]


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its sum over all preceding rows."""

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))

    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    # The totals have only one row per partition, so an unpartitioned window is safe.
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offset_exprs = [
        sum_preceding(name, Window.orderBy("_range")).alias(name) for name in columns
    ]
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    sums = {
        name: F.col("_carried")[name] + sum_preceding(name, range_window)
        for name in columns
    }
    offsets = totals.select("_range", F.struct(*offset_exprs).alias("_carried"))
    return (
        partitioned.join(offsets, "_range").withColumns(sums).drop("_range", "_carried")
    )
