"""Remove benchmark passages from training texts using a suffix automaton of the benchmark items.

The automaton is shipped to the executors, so documents are scanned once and never shuffled. A
benchmark too large for one automaton is split into pages, with one scan of the documents per page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    to_list_array,
    apply_arrow_kernel,
    valid_utf8_text,
    segment_sums,
)
from kentro.llm.documents import unique_column_name, with_fields
from kentro.llm.suffix_automaton import SuffixAutomaton
from kentro.llm.tables import store, with_preceding_weight
from kentro.plans.lineage import materialize
from kentro.plans.sizing import ensure_parallelism

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SCAN_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {_SPANS_SCHEMA}, "
    "item_ids array<string>, text string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    page_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every text span that matches a benchmark item (``item_id``, ``text``).

    A match needs ``min_words`` consecutive words, or ``min_coverage`` of the item's words, so a
    short item matches when it occurs in full. Words are runs of ASCII letters (case-insensitive),
    ASCII digits and non-ASCII characters. Each automaton indexes about ``page_bytes`` of items.

    Returns every row with its ``text`` cleaned, and adds ``n_words``, ``n_hit`` (words removed),
    ``longest_match`` (in words, even if below the thresholds), ``hit_spans`` (half-open ranges of
    0-based word indices) and ``item_ids`` (matched ids, as sorted distinct strings).
    Each row's result depends only on its text, so ids, ties and duplicates have no effect. Null
    text has no words and stays null. Items without words match nothing, and matches of an item with
    a null id are removed but not listed. An empty benchmark leaves all texts unchanged.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    result_col = unique_column_name(docs, "findings")
    empty_result = F.expr(
        f"CAST(struct(0, 0, 0, array(), array(), NULL) AS struct<{_SCAN_RESULT_SCHEMA}>)"
    )
    df = ensure_parallelism(docs).withColumn(result_col, empty_result)
    for page_no, items in enumerate(_iter_pages(benchmark, page_bytes)):
        # Materialize the previous pass so that a task never holds two automata.
        df = materialize(df) if page_no else df
        scanner = _BenchmarkScanner.of(items, min_words, min_coverage)
        previous = (
            F.col(result_col)[field]
            for field in ("longest_match", "hit_spans", "item_ids")
        )
        df = df.withColumn(
            result_col,
            apply_arrow_kernel(
                scanner.scan, _SCAN_RESULT_SCHEMA, valid_utf8_text(), *previous
            ),
        )
    return with_fields(df, F.col(result_col), unless_null="text").drop(result_col)


def _iter_pages(benchmark: DataFrame, page_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more pages, each exceeding ``page_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), valid_utf8_text().alias("text")
    )
    items = store(items.distinct())
    size = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    with_offsets = with_preceding_weight(
        items.rows, [], ["text", "item_id"], size, items.n_rows
    )
    paged = materialize(
        with_offsets.withColumn("page", F.floor(F.col("before") / page_bytes))
    )
    for page in range((paged.agg(F.max("page")).first()[0] or 0) + 1):
        yield paged.filter(F.col("page") == page).select("item_id", "text").toArrow()


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Matches texts against one page of benchmark items."""

    automaton: SuffixAutomaton
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, items: pa.Table, min_words: int, min_coverage: float
    ) -> _BenchmarkScanner:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        counts = np.diff(words.bounds).tolist()
        window_sizes = [
            min(min_words, max(1, math.ceil(min_coverage * n - 1e-9))) for n in counts
        ]
        automaton = SuffixAutomaton.of(words.hashes(), words.bounds, window_sizes)
        return cls(automaton, items["item_id"].to_pylist())

    def scan(
        self,
        texts: pa.Array,
        longest_match: pa.Array,
        spans: pa.Array,
        item_ids: pa.Array,
    ) -> dict:
        """Merge this page's matches with earlier ones. ``text`` is null if nothing is removed."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        states, lengths = self.automaton.read(words.hashes(), words.bounds)
        last_words, windows = self.automaton.occurrences(states, lengths)
        order = np.argsort(last_words)
        ends = last_words[order] + 1
        windows = windows[order]

        hit_ids = item_ids.to_pylist()
        hit_bounds = ends.searchsorted(words.bounds, side="right")
        for row in np.flatnonzero(np.diff(hit_bounds)):
            items = self.automaton.items_of(
                windows[hit_bounds[row] : hit_bounds[row + 1]]
            )
            hit_ids[row] = sorted(
                {*hit_ids[row], *(self.item_ids[item] for item in items)} - {None}
            )

        offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        old_starts, old_ends = (
            field.to_numpy() + offsets for field in spans.flatten().flatten()
        )
        starts = np.append(ends - self.automaton.window_words[windows], old_starts)
        starts, ends = _merge_ranges(starts, np.append(ends, old_ends))
        span_bounds = starts.searchsorted(words.bounds)

        cleaned = [None] * len(texts)
        for row in np.flatnonzero(np.diff(span_bounds)):
            row_spans = slice(span_bounds[row], span_bounds[row + 1])
            cleaned[row] = _remove_word_ranges(
                texts[row].as_py(), words, row, starts[row_spans], ends[row_spans]
            )
        offsets = np.repeat(words.bounds[:-1], np.diff(span_bounds))
        hit_spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )
        n_words = np.diff(words.bounds)
        page_longest = np.maximum.reduceat(np.append(lengths, 0), words.bounds[:-1]) * (
            n_words > 0
        )
        return {
            "n_words": n_words,
            "n_hit": segment_sums(ends - starts, span_bounds),
            "longest_match": np.maximum(longest_match.to_numpy(), page_longest),
            "hit_spans": to_list_array(hit_spans, span_bounds),
            "item_ids": pa.array(hit_ids, pa.list_(pa.string())),
            "text": pa.array(cleaned, pa.string()),
        }


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlapping = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlapping + 1), np.delete(ends, overlapping)


def _remove_word_ranges(
    text: str, words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> str:
    """Remove word ranges from a text, keeping the surrounding separators so words do not merge."""
    data = text.encode()
    text_start = words.text_starts[row]
    keep_from = [0, *(words.starts[ends - 1] + words.lengths[ends - 1] - text_start)]
    keep_to = [*(words.starts[starts] - text_start), len(data)]
    return b"".join(data[start:end] for start, end in zip(keep_from, keep_to)).decode()
