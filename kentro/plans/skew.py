"""Data skew handling. Every keyed operator measures its groups first and routes them by size.

A *light* group fits in one task: it is shuffled once and processed as a whole. A *heavy* group
(a hot key) is never shuffled to a single task: its rows stay distributed, and the side data they
need is broadcast if its measured size is small enough, or replicated by salting otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.plans.lineage import materialize, with_column_once
from kentro.plans.sizing import (
    SizeLimits,
    collect_if_small,
    fits_broadcast,
    estimate_row_bytes,
    estimate_table_bytes,
)
from kentro.plans.tasks import (
    MultiGroupKernel,
    Kernel,
    SliceKernel,
    extend_schema,
    map_groups,
    map_slices,
    map_with_broadcast,
    deduplicate_batch,
)

GROUP_BYTES_COL = "_group_bytes"
_SALT_COL = "_salt"


def _join_sizes(
    rows: DataFrame, sizes: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with a table of group sizes, using null-safe equality on the join keys."""
    conditions = [F.col(key).eqNullSafe(F.col(f"_sized_{key}")) for key in keys]
    return rows.join(sizes, conditions, how).drop(*(f"_sized_{key}" for key in keys))


@dataclass(frozen=True)
class GroupSplit:
    """A DataFrame split into light and heavy groups; see :func:`split_groups`.

    ``light`` or ``heavy`` is None if there are no such groups, which avoids running empty jobs.
    With ``drop_copies``, ``heavy`` is already deduplicated by ``row_id``, while ``light`` is only
    deduplicated when it is shuffled by key.

    A group is heavy if it exceeds ``task_bytes``. ``heavy_sizes`` lists the ``n_heavy`` heavy
    groups, ``largest_bytes`` is their maximum size and ``heavy_bytes`` is their total size.
    ``tasks`` is the number of shuffle partitions.
    """

    spark: SparkSession
    keys: tuple[str, ...]
    row_id: str
    drop_copies: bool
    schema: StructType
    task_bytes: int
    largest_bytes: int
    heavy_bytes: int
    n_heavy: int
    tasks: int
    light: DataFrame | None
    heavy: DataFrame | None
    heavy_sizes: DataFrame | None
    heavy_is_sifted: bool

    def combine(
        self, light_fn: Callable[[], DataFrame], heavy_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Union the results of the light and heavy branches, skipping a branch with no groups."""
        branches = [(self.light, light_fn), (self.heavy, heavy_fn)]
        return reduce(
            DataFrame.unionByName, [fn() for rows, fn in branches if rows is not None]
        )

    def select(self, *columns: str) -> GroupSplit:
        """Project the split to ``columns``, which must include the keys and the row id."""
        parts = {"light": self.light, "heavy": self.heavy}
        projected = {
            name: rows.select(*columns)
            for name, rows in parts.items()
            if rows is not None
        }
        return replace(
            self,
            **projected,
            schema=StructType([self.schema[name] for name in columns]),
        )

    def keyed_schema(self, columns: str) -> StructType:
        """Return a schema of the key columns followed by ``columns``, given as a DDL string."""
        return extend_schema(
            StructType([self.schema[key] for key in self.keys]), columns
        )

    def light_rows(self) -> DataFrame:
        """Return the light groups repartitioned by key, deduplicated if ``drop_copies`` is set."""
        rows = self.light.repartition(self.tasks, *self.keys)
        return (
            rows.dropDuplicates([*self.keys, self.row_id]) if self.drop_copies else rows
        )

    def all_rows(self) -> DataFrame:
        """Return the union of the light and heavy groups."""
        return self.combine(self.light_rows, lambda: self.heavy)

    def for_many_passes(self) -> GroupSplit:
        """Return the split with its heavy rows materialized if each pass would refilter them."""
        if not self.heavy_is_sifted:
            return self
        return replace(self, heavy=materialize(self.heavy), heavy_is_sifted=False)

    def of_heavy(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the rows whose key belongs to a heavy group."""
        return _join_sizes(table, self.heavy_sizes, self.keys, "left_semi")

    def with_sizes(self, table: DataFrame) -> DataFrame:
        """Filter like :meth:`of_heavy` and add the group size as ``GROUP_BYTES_COL``."""
        return _join_sizes(table, self.heavy_sizes, self.keys, "inner")

    def salted(self, rows: DataFrame, side: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt heavy groups into task-sized buckets and replicate their side rows to each one."""
        n_buckets = F.ceil(F.col(GROUP_BYTES_COL) / self.task_bytes)
        row_salt = F.pmod(F.xxhash64(self.row_id), n_buckets)
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        return (
            self.with_sizes(rows).select(*rows.columns, row_salt.alias(_SALT_COL)),
            self.with_sizes(side).select(*side.columns, all_salts.alias(_SALT_COL)),
        )

    def join_heavy(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Left-join heavy rows to ``table``, broadcasting it if small and salting otherwise."""
        if fits_broadcast(table):
            return rows.join(F.broadcast(table), list(self.keys), "left")
        rows, table = self.salted(rows, table)
        return rows.join(table, [*self.keys, _SALT_COL], "left").drop(_SALT_COL)

    def map_light(
        self,
        kernel: Kernel,
        schema: StructType,
        side: DataFrame | None = None,
        derived_columns: Mapping[str, Column] | None = None,
        multi_group_kernel: MultiGroupKernel | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each whole light group, sorted by ``row_id``; see ``map_groups``."""
        row_id = self.row_id

        def apply_deduplicated(rows, *side_args):
            return kernel(deduplicate_batch(rows, row_id), *side_args)

        def apply_multi_deduplicated(rows, group_ids, *side_args):
            ids = rows[row_id].to_numpy()
            is_first = np.append(
                True, (ids[1:] != ids[:-1]) | (group_ids[1:] != group_ids[:-1])
            )
            return multi_group_kernel(
                rows.filter(is_first), group_ids[is_first], *side_args
            )

        group_fn = apply_deduplicated if self.drop_copies else kernel
        multi_group_fn = (
            apply_multi_deduplicated
            if multi_group_kernel and self.drop_copies
            else multi_group_kernel
        )
        return map_groups(
            self.light,
            self.keys,
            row_id,
            group_fn,
            schema,
            self.tasks,
            side,
            derived_columns,
            multi_group_fn,
        )

    def map_heavy(
        self,
        rows: DataFrame,
        kernel: SliceKernel,
        schema: StructType,
        side: DataFrame,
        side_bytes: int | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to arbitrary slices of heavy groups, with all side rows for the key.

        ``side_bytes`` is the size of ``side``, if the caller has already measured it.
        """
        if side_bytes is None:
            side_bytes = estimate_table_bytes(side)
        if side_bytes <= SizeLimits.of(self.spark).broadcast_bytes:
            return map_with_broadcast(rows, self.keys, kernel, schema, side)
        rows, side = self.salted(rows, side)
        return map_slices(
            rows, [*self.keys, _SALT_COL], self.row_id, kernel, schema, self.tasks, side
        )

    def map_reduced(
        self,
        rows: DataFrame,
        kernel: Kernel,
        schema: StructType,
        side: DataFrame,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` once per heavy group, to rows already reduced to fit in one task."""
        n_partitions = min(self.tasks, self.n_heavy)
        return map_groups(
            rows,
            self.keys,
            self.row_id,
            kernel,
            schema,
            n_partitions,
            side,
            derived_columns,
        )

    def map_rows(
        self, kernel: SliceKernel, schema: StructType, side: DataFrame
    ) -> DataFrame:
        """Apply a row-wise kernel to all groups, one slice at a time."""
        shuffle_kwargs = {
            "tasks": self.tasks,
            "side": side,
            "drop_copies": self.drop_copies,
        }
        return self.combine(
            lambda: map_slices(
                self.light, self.keys, self.row_id, kernel, schema, **shuffle_kwargs
            ),
            lambda: self.map_heavy(self.heavy, kernel, schema, self.of_heavy(side)),
        )


class _SizeStats(NamedTuple):
    total_bytes: int
    heavy_bytes: int
    largest_bytes: int
    n_heavy: int
    heavy_groups: DataFrame | None


def _compute_size_stats(
    rows: DataFrame, keys: Sequence[str], limits: SizeLimits
) -> _SizeStats:
    """Estimate the per-group and total sizes in a single scan with partial aggregation."""
    sizes = (
        rows.select(*keys, estimate_row_bytes(rows).alias(GROUP_BYTES_COL))
        .groupingSets([keys, []], *keys)
        .agg(
            F.expr(f"sum({GROUP_BYTES_COL}) AS {GROUP_BYTES_COL}"),
            F.expr("grouping_id() > 0 AS _all"),
        )
        .filter(f"_all OR {GROUP_BYTES_COL} > {limits.task_bytes(0)}")
        .toDF(*(f"_sized_{key}" for key in keys), GROUP_BYTES_COL, "_all")
    )
    if (collected := collect_if_small(sizes)) is not None:
        total_bytes = max(collected[GROUP_BYTES_COL].to_pylist(), default=0)
        is_heavy = ~pc.field("_all") & (
            pc.field(GROUP_BYTES_COL) > limits.task_bytes(total_bytes)
        )
        heavy = collected.filter(is_heavy).drop_columns("_all")
        heavy_sizes = heavy[GROUP_BYTES_COL].to_pylist()
        heavy_df = (
            F.broadcast(rows.sparkSession.createDataFrame(heavy))
            if heavy_sizes
            else None
        )
        return _SizeStats(
            total_bytes,
            sum(heavy_sizes),
            max(heavy_sizes, default=0),
            len(heavy_sizes),
            heavy_df,
        )

    sizes = materialize(sizes)
    total_bytes = sizes.agg(F.max(GROUP_BYTES_COL)).first()[0]
    heavy_df = sizes.filter(
        f"NOT _all AND {GROUP_BYTES_COL} > {limits.task_bytes(total_bytes)}"
    ).drop("_all")
    heavy_bytes, largest_bytes, n_heavy = heavy_df.agg(
        F.sum(GROUP_BYTES_COL), F.max(GROUP_BYTES_COL), F.count("*")
    ).first()
    heavy_df = F.broadcast(heavy_df) if fits_broadcast(heavy_df) else heavy_df
    return _SizeStats(
        total_bytes, heavy_bytes or 0, largest_bytes or 0, n_heavy, heavy_df
    )


def split_groups(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    drop_copies: bool = False,
    headroom: int = 1,
) -> GroupSplit:
    """Measure the groups in ``rows`` and split them into light and heavy groups.

    ``row_id`` identifies a row within its group. With ``drop_copies``, each group is deduplicated
    by it. Duplicates count toward the measured size, so a large number of them makes the group
    heavy and is combined map-side before the shuffle. A group is light if ``headroom`` times its
    size fits in one task.
    """
    limits = SizeLimits.of(rows.sparkSession).with_room_for(headroom)
    stats = _compute_size_stats(rows, keys, limits)
    if not stats.heavy_bytes:
        light, heavy = rows, None
    elif stats.heavy_bytes == stats.total_bytes:
        light, heavy = None, rows
    else:
        light = _join_sizes(rows, stats.heavy_groups, keys, "left_anti")
        heavy = _join_sizes(rows, stats.heavy_groups, keys, "left_semi")
    if heavy is not None and drop_copies:
        heavy = heavy.dropDuplicates([row_id, *keys])
    return GroupSplit(
        spark=rows.sparkSession,
        keys=tuple(keys),
        row_id=row_id,
        drop_copies=drop_copies,
        schema=rows.schema,
        task_bytes=limits.task_bytes(stats.total_bytes),
        largest_bytes=stats.largest_bytes,
        heavy_bytes=stats.heavy_bytes,
        n_heavy=stats.n_heavy,
        tasks=limits.tasks(stats.total_bytes),
        light=light,
        heavy=heavy,
        heavy_sizes=stats.heavy_groups,
        heavy_is_sifted=heavy is not None and heavy is not rows,
    )


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join with skew handling: broadcast ``table`` if it is small, otherwise salt hot keys."""
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, "left")
    groups = split_groups(rows, keys, row_id)
    return groups.combine(
        lambda: groups.light.join(table, keys, "left"),
        lambda: groups.join_heavy(groups.heavy, groups.of_heavy(table)),
    )


def only_models_of(points: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the model keys present in ``points``.

    If the keys are small enough to broadcast, unmatched rows are dropped before any shuffle.
    """
    keys = points.select("model_key").distinct()
    if (collected := collect_if_small(keys)) is not None:
        keys = F.broadcast(points.sparkSession.createDataFrame(collected, keys.schema))
    elif fits_broadcast(keys := materialize(keys)):
        keys = F.broadcast(keys)
    return lambda table: table.join(keys, "model_key", "left_semi").select(
        table.columns
    )


def with_constant_model_key(rows: DataFrame) -> DataFrame:
    """Set ``model_key`` to 0 for all rows.

    The constant is hidden from the optimizer, which would otherwise plan nested loop joins on it.
    """
    return with_column_once(rows, "model_key", F.expr("0L"))
