"""Utilities for running NumPy kernels on bounded chunks of texts and splitting texts into words."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kentro.llm.documents import text_or_empty

SPACE = 0x20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def valid_utf8_text() -> Column:
    """Return ``text`` sanitized for Python: never null, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def apply_arrow_kernel(
    kernel: Callable[..., dict], schema: str, *inputs: Column, **limits: int
) -> Column:
    """Compute a struct column by calling ``kernel`` with one Arrow array per input.

    The kernel returns an array for each field of ``schema``. Batches are split by calling
    :func:`iter_chunks` on the first input with the given ``limits``.
    """

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.field(0), **limits):
                fields = kernel(*batch[chunk].flatten())
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(run_kernel, schema).asNondeterministic()
    return udf(
        F.struct(*(column.alias(f"input{n}") for n, column in enumerate(inputs)))
    )


def iter_chunks(
    texts: pa.Array, most_bytes: int = 1 << 20, most_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive row slices within the limits. An oversized text or list gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    offsets = lengths_to_bounds(length_fn(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + most_rows)
        yield slice(start, end)
        start = end


def lengths_to_bounds(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values.dtype, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap byte segments in an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def make_translation_table(is_separator: Callable[[int], bool]) -> bytes:
    """Build a table for :meth:`Words.of` that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if is_separator(byte) else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = make_translation_table(lambda byte: bytes([byte]).isspace())
ALPHANUMERIC_TABLE = make_translation_table(
    lambda byte: byte < 0x80 and not bytes([byte]).isalnum()
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as ranges of the translated bytes.

    Text ``n`` begins at byte ``text_starts[n]`` and contains the words ``bounds[n]:bounds[n + 1]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Translate every byte using ``table``, then split on spaces."""
        raw, text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = raw.tobytes().translate(table) + b" " * 8
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = edges[::2].copy()
        lengths = edges[1::2] - edges[::2]
        return cls(data, starts, lengths, starts.searchsorted(text_starts), text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.lengths)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = heads + lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_ids = np.flatnonzero(lengths > 8)
        if len(long_ids):
            counts = (lengths[long_ids] - 1) // 8
            offsets = 8 * concat_ranges(np.ones_like(counts), counts)
            range_ids = np.repeat(long_ids, counts)
            tails = (
                blocks[starts[range_ids] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
            )
            mixed = mix64(tails + offsets.astype(np.uint64) * GOLDEN_GAMMA)
            hashes[long_ids] += np.add.reduceat(mixed, lengths_to_bounds(counts)[:-1])
        return mix64(hashes)
