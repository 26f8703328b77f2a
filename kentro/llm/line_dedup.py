"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence.

A repeated run cannot contain a unique line, so only the sequences between unique lines are indexed.
Only DataFrame operations are used, and the texts are shuffled once, for the final removal step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kentro.llm.documents import digest, document_key, join_results, let, text_or_empty
from kentro.llm.suffix_array import later_occurrences, suffix_array
from kentro.llm.tables import StoredTable, lookup_join, store, with_rank

_TRIM_CHARS = " \t\r\f\v"
_EMPTY_RUNS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, long_line: int = 40, min_copies: int = 5
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that duplicates an earlier run.

    A single line counts as a run if it has at least ``long_line`` characters or occurs at least
    ``min_copies`` times across all documents. This removes short headers and footers but keeps
    short lines that a few texts share by chance. Occurrences are ordered by document id, then by
    line number, and the first occurrence of any line is always kept.
    Lines are trimmed before comparison. Blank lines neither count toward a run nor interrupt it,
    and are removed only when they fall inside one.

    Returns every row with its ``text`` deduplicated, and adds ``removed_runs`` (half-open ranges of
    0-based line numbers) and ``n_removed_lines``. A null text stays null, and a fully removed text
    becomes empty. Rows with the same id and text are treated as one document and get the same
    result. Null ids sort last, and ties are broken by a hash of the text.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    runs = _repeated_runs(
        _find_candidate_sequences(docs, min_lines, long_line, min_copies), min_lines
    )
    runs_by_doc = runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_runs")
    )
    removed = F.coalesce("removed_runs", F.expr(_EMPTY_RUNS_SQL))
    deduped = F.when(F.col("removed_runs").isNull(), F.col("text")).otherwise(
        _remove_line_ranges(removed)
    )
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return join_results(docs, runs_by_doc, "left").withColumns(
        {"text": deduped, "removed_runs": removed, "n_removed_lines": n_removed}
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _is_standalone_line(line_id: Column) -> Column:
    return line_id % 2 == 1


def _find_candidate_sequences(
    docs: DataFrame, min_lines: int, long_line: int, min_copies: int
) -> StoredTable:
    """Find maximal sequences of non-unique lines, numbered in document and line order.

    Returns ``sequence``, the document's ``key``, and the ``line_numbers`` and ids (``symbols``) of
    the lines. Odd ids mark long or frequent lines, which count as standalone runs.
    """

    def fingerprint_line(line: Column) -> Column:
        is_long = (F.length(line["text"]) >= long_line).alias("is_long")
        return F.struct(line["line_no"], digest(line["text"]).alias("digest"), is_long)

    def trim_line(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("text")
        )

    non_blank = F.filter(
        F.transform(_split_lines(), trim_line), lambda line: line["text"] != ""
    )
    fingerprints = F.transform(non_blank, fingerprint_line).cast(
        "array<struct<line_no: int, digest: binary, is_long: boolean>>"
    )
    keyed_docs = docs.select(document_key().alias("key"), fingerprints.alias("lines"))
    # Deduplicate by document key so that duplicate rows do not inflate line frequencies.
    unique_docs = store(keyed_docs.dropDuplicates(["key"]))
    estimated_lines = unique_docs.n_bytes // 40
    lines = unique_docs.rows.select("key", F.posexplode("lines").alias("place", "line"))
    lines = lines.select("key", "place", "line.*")

    repeated_lines = lines.groupBy("digest", "is_long").count().filter("count > 1")
    is_standalone = F.col("is_long") | (F.col("count") >= min_copies)
    line_id = 2 * F.monotonically_increasing_id() + is_standalone.cast("int")
    line_ids = store(
        repeated_lines.select("digest", line_id.alias("line_id")), estimated_lines
    )
    matched_lines = lookup_join(
        lines.drop("is_long"), line_ids, ["digest"], estimated_lines
    )

    island_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy("key").orderBy("place")
    )
    sequences = (
        matched_lines.withColumn("stretch", island_id)
        .groupBy("key", "stretch")
        .agg(F.sort_array(F.collect_set(F.struct("line_no", "line_id"))).alias("lines"))
        .selectExpr(
            "key",
            "stretch",
            "lines.line_no AS line_numbers",
            "lines.line_id AS symbols",
        )
        .filter(
            (F.size("symbols") >= min_lines) | F.exists("symbols", _is_standalone_line)
        )
    )
    ranked_sequences = with_rank(sequences, ["key", "stretch"], "sequence").drop(
        "stretch"
    )
    return store(ranked_sequences, estimated_lines)


def _repeated_runs(sequences: StoredTable, min_lines: int) -> DataFrame:
    """Return the maximal line ranges to remove, as ``key``, ``start`` and ``end``."""
    suffixes = suffix_array(sequences.select("sequence", "symbols"))
    depths = F.array(
        F.when(_is_standalone_line(F.col("symbol")), 1),
        F.when(F.col("length") >= min_lines, min_lines),
    )
    exploded = suffixes.rows.withColumn(
        "depth", F.explode(F.array_distinct(F.array_compact(depths)))
    )
    duplicates = later_occurrences(exploded, suffixes.n_rows)

    # Every suffix of a repeated run is also a repeat. Merge overlapping or adjacent intervals.
    duplicates = duplicates.withColumn("reach", F.col("offset") + F.col("shared"))
    window = Window.partitionBy("sequence").orderBy("offset")
    prev_max_end = F.max("reach").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        prev_max_end.isNull() | (F.col("offset") > prev_max_end), F.col("offset")
    )
    runs = (
        duplicates.withColumn("opening", run_start)
        .withColumn("first", F.max("opening").over(window))
        .groupBy("sequence", "first")
        .agg((F.max("reach") - 1).alias("last"))
    )
    joined = runs.join(sequences.rows.hint("merge"), "sequence")
    return joined.selectExpr(
        "key", "line_numbers[first] AS start", "line_numbers[last] + 1 AS end"
    )


def _remove_line_ranges(runs: Column) -> Column:
    """Return the text without the line ranges in ``runs``, which must be in ascending order."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(gaps), "\n")

    return let(_split_lines(), join_remaining_lines)
