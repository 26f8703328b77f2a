"""Apply an Arrow kernel to each key's rows, together with the matching rows of a side table.

``cogroup().applyInArrow()`` does the same, but it opens an Arrow stream for every group. Most
models have only a few dozen points, so that overhead would exceed the computation itself. Groups
are instead read as slices of regular ``mapInArrow`` batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegralType, StructType

# Takes a group's rows, followed by its side rows if there is a side table.
Kernel = Callable[..., pa.RecordBatch]
# Like Kernel, but for any slice of a group. A kernel that fans out rows yields multiple batches.
SliceKernel = Callable[..., pa.RecordBatch | Iterator[pa.RecordBatch]]
# Takes the rows of several groups and each row's zero-based group index, followed by the same for
# their side rows. Returns the output for the groups it processed and a mask of those groups.
MultiGroupKernel = Callable[..., tuple[pa.RecordBatch, np.ndarray]]

_SIDE_COL = "_side"
# Groups with at most this many rows, including side rows, are eligible for a multi-group kernel.
_SMALL_GROUP_ROWS = 512
_OUTPUT_BATCH_ROWS = 4096
# Approximate number of bytes that a task deserializes, or buffers as output, at a time.
_UNPACK_CHUNK_BYTES = 4 << 20


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start index of each run of consecutive rows with equal keys."""
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist()]


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a batch at key boundaries, yielding ``(key, slice)`` pairs."""
    if not batch.num_rows:
        return
    starts = _find_group_starts(batch, keys)
    group_keys = zip(*(batch[key].take(starts).to_pylist() for key in keys))
    for group_key, (start, end) in zip(group_keys, pairwise([*starts, batch.num_rows])):
        yield group_key, batch.slice(start, end - start)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        last_start = _find_group_starts(batch, keys)[-1]
        if (
            last_start
            or buffer
            and not buffer[-1].select(keys)[:1].equals(batch.select(keys)[:1])
        ):
            aligned = pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
            yield aligned
        buffer.append(batch[last_start:])
    if buffer:
        aligned, buffer = pa.concat_batches(buffer), []
        yield aligned


def _apply_multi_group_kernel(
    kernel: MultiGroupKernel, batch: pa.RecordBatch, sizes: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Apply ``kernel`` to a batch's small groups; return its output and a pending-group mask."""
    has_side = _SIDE_COL in batch.schema.names
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_side = (
        batch[_SIDE_COL].value_lengths().to_numpy() > 0 if has_side else group_ids < 0
    )
    is_pending = np.bincount(group_ids[~is_side], minlength=len(sizes)) > 0
    if not (is_eligible := is_pending & (sizes <= _SMALL_GROUP_ROWS)).any():
        return batch.slice(0, 0), is_pending
    dense_ids = (np.cumsum(is_eligible) - 1)[group_ids]
    is_selected = is_eligible[group_ids]
    main_mask = is_selected & ~is_side
    args = [
        (batch.drop_columns(_SIDE_COL) if has_side else batch).filter(main_mask),
        dense_ids[main_mask],
    ]
    if (is_selected & is_side).any():
        side_rows = pa.RecordBatch.from_struct_array(batch[_SIDE_COL].flatten())
        args += [
            side_rows.filter(is_selected[is_side]),
            dense_ids[is_selected & is_side],
        ]
    result, is_processed = kernel(*args)
    is_pending[is_eligible] = ~is_processed
    return result, is_pending


def _gathered(
    results: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce small results into larger batches and cast them to ``schema``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for result in filter(len, results):
        buffer.append(result)
        n_rows = n_rows + result.num_rows
        n_bytes = n_bytes + result.nbytes
        if n_rows >= _OUTPUT_BATCH_ROWS or n_bytes >= _UNPACK_CHUNK_BYTES:
            yield pa.concat_batches(buffer).select(schema.names).cast(schema)
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer).select(schema.names).cast(schema)


def _union_side_rows(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Union ``rows`` with ``side``, packing each side row into a single-element array column.

    The array is empty for all other rows. Empty arrays are used instead of nulls because Spark's
    Arrow writer takes quadratic time on consecutive null arrays.
    """
    packed = F.array(
        F.struct(*(name for name in side.columns if name not in keys))
    ).alias(_SIDE_COL)
    empty_arrays = [
        f"array() AS `{f.name}`"
        for f in rows.schema
        if isinstance(f.dataType, ArrayType)
    ]
    return rows.selectExpr("*", f"array() AS {_SIDE_COL}").unionByName(
        side.select(*keys, packed, *map(F.expr, empty_arrays)), allowMissingColumns=True
    )


def _repartition_for_tasks(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    *base_keys, salt_key = keys
    if not (base_keys and isinstance(rows.schema[salt_key].dataType, IntegralType)):
        return rows.repartition(tasks, *keys)
    # Assign a hot key's salt buckets to partitions round-robin to avoid hash collisions.
    partition_id = F.pmod(F.hash(*base_keys), tasks) + F.pmod(salt_key, tasks)
    return rows.repartitionById(tasks, partition_id.cast("int"))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    kernel: Kernel,
    schema: StructType,
    tasks: int,
    side: DataFrame | None = None,
    derived_columns: Mapping[str, Column] | None = None,
    multi_group_kernel: MultiGroupKernel | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each whole group, sorted by ``order``, using a single shuffle.

    The caller must ensure that every group fits in one task and that no key is null.
    ``derived_columns`` are added after the shuffle to reduce its size. An optional
    ``multi_group_kernel`` may process the small groups instead, many per call.
    """
    keys, arrow_schema, has_side = list(keys), to_arrow_schema(schema), side is not None

    def process_group(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not has_side:
            yield kernel(group)
            return
        side_rows = pa.RecordBatch.from_struct_array(group[_SIDE_COL].flatten())
        if n_rows := group.num_rows - side_rows.num_rows:
            yield kernel(group.slice(0, n_rows).drop_columns(_SIDE_COL), side_rows)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, keys):
            starts = np.array(_find_group_starts(batch, keys))
            sizes = np.diff(starts, append=batch.num_rows)
            if multi_group_kernel:
                result, is_pending = _apply_multi_group_kernel(
                    multi_group_kernel, batch, sizes
                )
                starts = starts[is_pending]
                sizes = sizes[is_pending]
                yield result
            for start, size in zip(starts.tolist(), sizes.tolist()):
                yield from process_group(batch.slice(start, size))

    sort_order = [*keys, order]
    if has_side:
        rows = _union_side_rows(rows, side, keys)
        sort_order = [*keys, F.size(_SIDE_COL), order]
    return (
        _repartition_for_tasks(rows, keys, tasks)
        .sortWithinPartitions(*sort_order)
        .withColumns(dict(derived_columns or {}))
        .mapInArrow(
            lambda batches: _gathered(process_batches(batches), arrow_schema), schema
        )
    )


def _as_batches(
    result: pa.RecordBatch | Iterator[pa.RecordBatch],
) -> Iterable[pa.RecordBatch]:
    return [result] if isinstance(result, pa.RecordBatch) else result


def map_slices(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    kernel: SliceKernel,
    schema: StructType,
    tasks: int,
    side: DataFrame,
    drop_copies: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to slices of each group, with all of its side rows, using a single shuffle.

    Side rows are sorted first and buffered, and the remaining rows are streamed, so a whole group
    never has to fit in memory. With ``drop_copies``, each group is deduplicated by ``row_id``.
    """
    keys, arrow_schema = list(keys), to_arrow_schema(schema)

    def process_group(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_batches, last_id = [], None
        for part in parts:
            side_rows = pa.RecordBatch.from_struct_array(part[_SIDE_COL].flatten())
            if side_rows or not side_batches:
                side_batches.append(side_rows)
            part = part.slice(len(side_rows)).drop_columns(_SIDE_COL)
            if part and drop_copies:
                part = deduplicate_batch(part, row_id)
                part, last_id = (
                    part.slice(int(part[row_id][0] == last_id)),
                    part[row_id][-1],
                )
            if part:
                side_batches = (
                    [pa.concat_batches(side_batches)]
                    if len(side_batches) > 1
                    else side_batches
                )
                yield from _as_batches(kernel(part, side_batches[0]))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_parts = (pair for batch in batches for pair in _split_by_key(batch, keys))
        for _, group_parts in groupby(keyed_parts, itemgetter(0)):
            yield from process_group(part for _, part in group_parts)

    return (
        _repartition_for_tasks(_union_side_rows(rows, side, keys), keys, tasks)
        .sortWithinPartitions(*keys, F.size(_SIDE_COL).desc(), row_id)
        .mapInArrow(
            lambda batches: _gathered(process_batches(batches), arrow_schema), schema
        )
    )


def map_with_broadcast(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: SliceKernel,
    schema: StructType,
    side: DataFrame,
) -> DataFrame:
    """Apply ``kernel`` to slices of each group, broadcasting ``side`` to avoid a shuffle.

    The caller must ensure that ``side`` is small enough to broadcast.
    """
    keys, arrow_schema = list(keys), to_arrow_schema(schema)
    side_table = side.toArrow().sort_by([(key, "ascending") for key in keys])
    columns = [column.combine_chunks() for column in side_table.columns]
    side_broadcast = rows.sparkSession.sparkContext.broadcast(
        pa.record_batch(columns, side_table.schema)
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_by_key = dict(_split_by_key(side_broadcast.value, keys))
        empty_side = side_broadcast.value.slice(0, 0)
        for batch in batches:
            for key, part in _split_by_key(batch, keys):
                yield from _as_batches(kernel(part, side_by_key.get(key, empty_side)))

    return rows.sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _gathered(process_batches(batches), arrow_schema), schema
    )


def pack_blocks(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Serialize rows into one block per key and Arrow batch, identified by its first ``row_id``.

    Iterative jobs cache the blocks to avoid row-by-row conversion on every pass.
    """
    keys, id_columns = list(keys), [*keys, row_id]
    schema = extend_schema(
        StructType([rows.schema[name] for name in id_columns]), "block binary"
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in _split_by_key(batch, keys):
                yield part.select(id_columns).slice(0, 1).append_column(
                    "block", serialize_block(part)
                )

    return rows.sortWithinPartitions(*keys).mapInArrow(pack_batches, schema)


def serialize_block(rows: pa.RecordBatch) -> pa.BinaryArray:
    """Serialize a batch to a single-element binary array in Arrow IPC format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def deserialize_blocks(blocks: pa.BinaryArray) -> pa.RecordBatch:
    """Deserialize a column of blocks into a single batch."""
    streams = (pa.ipc.open_stream(block.as_buffer()) for block in blocks)
    return pa.concat_batches([stream.read_next_batch() for stream in streams])


def iter_block_chunks(blocks: pa.BinaryArray) -> Iterator[pa.RecordBatch]:
    """Deserialize a column of blocks in chunks of a few megabytes."""
    n_chunks = min(len(blocks), 1 + blocks.nbytes // _UNPACK_CHUNK_BYTES)
    for offset in range(n_chunks):
        yield deserialize_blocks(blocks[offset::n_chunks])


def deduplicate_batch(batch: pa.RecordBatch, row_id: str) -> pa.RecordBatch:
    """Keep the first row for each ``row_id`` in a batch, preserving row order."""
    _, first_indices = np.unique(batch[row_id].to_numpy(), return_index=True)
    return (
        batch
        if len(first_indices) == batch.num_rows
        else batch.take(np.sort(first_indices))
    )


def extend_schema(schema: StructType, columns: str) -> StructType:
    """Return ``schema`` with ``columns`` (a DDL string) appended and all fields made nullable."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields).toNullable()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
