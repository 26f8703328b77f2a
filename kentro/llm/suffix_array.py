"""Distributed suffix array, LCP array and LCP intervals over multiple integer sequences.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993) and discarded from later iterations
once their order is resolved (Dementiev et al., 2008). Only the DataFrame API is used. No step needs
more than one sequence, or one partition of the sorted suffixes, in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kentro.llm.tables import StoredTable, lookup_join, store, with_rank


def suffix_array(sequences: StoredTable) -> StoredTable:
    """Build the suffix array for a table of ``sequence`` (unique numeric id) and ``symbols`` (bigints).

    Returns one row per suffix with its ``sequence``, ``offset``, ``length`` and first ``symbol``;
    ``index``, which increases in lexicographic order but is not consecutive; ``part``, its
    partition id; and ``lcp``, the length of its longest common prefix with the previous suffix.
    Ties between equal suffixes are broken by ``sequence``.
    """
    ranked_df, n_suffixes = _rank_by_doubling(sequences)
    sorted_df = with_rank(ranked_df, ["ranks", "sequence"], "index")
    sorted_table = store(
        sorted_df.withColumn("part", F.spark_partition_id()), n_suffixes
    )
    return store(
        _with_lcp(_with_previous(sorted_table.rows), sequences, n_suffixes), n_suffixes
    )


def later_occurrences(suffixes_df: DataFrame, estimated_rows: int) -> DataFrame:
    """Find the LCP intervals of a suffix array, and return all but the earliest suffix of each.

    An interval is a maximal range of the array whose suffixes share at least ``depth`` symbols.
    ``depth`` is a column, so the input may list a suffix at several depths and may omit entire
    intervals. Returns ``sequence``, ``offset`` and ``shared``, the length of the prefix common to
    all suffixes in the interval.
    """
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("index"))
    # An interval may start in an earlier partition. This table has one row per depth and partition.
    last_starts_df = suffixes_df.groupBy("depth", "part").agg(
        F.max(interval_start).alias("opening")
    )
    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = last_starts_df.select(
        "depth", "part", F.max("opening").over(preceding_window).alias("carried")
    )
    partition_window = Window.partitionBy("depth", "part").orderBy("index")
    members = store(
        suffixes_df.join(F.broadcast(carryover_df), ["depth", "part"]).select(
            "depth",
            F.coalesce(F.max(interval_start).over(partition_window), "carried").alias(
                "interval"
            ),
            F.struct("sequence", "offset").alias("place"),
            F.when(interval_start.isNull(), F.col("lcp")).alias("lcp"),
        ),
        estimated_rows,
    )
    intervals_df = members.rows.groupBy("depth", "interval").agg(
        F.min("place").alias("earliest"), F.min("lcp").alias("shared")
    )
    repeats = store(intervals_df.filter("shared IS NOT NULL"), members.n_rows)
    joined_df = lookup_join(
        members.rows.drop("lcp"), repeats, ["depth", "interval"], members.n_rows
    )
    return joined_df.filter("place != earliest").select("place.*", "shared")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _rank_by_doubling(sequences: StoredTable) -> tuple[DataFrame, int]:
    """Return all suffixes with the ``ranks`` of their first 1, 2, 4, ... symbols, and the suffix count.

    A ``ranks`` array ends once it covers the whole suffix or has no ties left. These arrays sort in
    the same order as the suffixes, so a resolved suffix never needs to be ranked again.
    """
    symbols_df = sequences.rows.select(
        "sequence",
        F.size("symbols").alias("n"),
        F.posexplode("symbols").alias("offset", "symbol"),
    )
    length = F.col("n") - F.col("offset")
    suffixes_df = symbols_df.select(
        "sequence",
        "offset",
        length.alias("length"),
        F.array("symbol").alias("ranks"),
        (length > 1).alias("is_tied"),
    )
    columns = suffixes_df.columns
    depth = 1
    round_tables = []
    estimated_rows = sequences.n_bytes // 8
    while True:
        round_columns = {
            "head": F.element_at("ranks", -1),
            "tail": F.when(
                F.col("is_tied"), F.lead("ranks", depth).over(_sequence_window())
            ),
            "is_needed": F.bool_or("is_tied").over(_sequence_window()),
        }
        current = store(suffixes_df.withColumns(round_columns), estimated_rows)
        round_tables.append(current)
        estimated_rows = current.n_rows
        tied_df = current.rows.filter("is_tied")
        pair_counts_df = tied_df.groupBy("head", "tail").count()
        pair_ranks = store(
            with_rank(pair_counts_df, ["head", "tail"], "rank"), estimated_rows
        )
        if not pair_ranks.n_rows:
            break
        depth *= 2
        reranked_df = lookup_join(
            tied_df, pair_ranks, ["head", "tail"], estimated_rows
        ).withColumns(
            {
                "ranks": F.array_append("ranks", F.col("rank")),
                "is_tied": (F.col("count") > 1) & (F.col("length") > depth),
            }
        )
        tails_df = current.rows.filter("is_needed AND NOT is_tied")
        suffixes_df = reranked_df.select(columns).unionByName(tails_df.select(columns))
    resolved_dfs = [
        table.rows.filter("NOT is_needed").select(columns[:-1])
        for table in round_tables
    ]
    return reduce(DataFrame.unionByName, resolved_dfs), round_tables[0].n_rows


def _with_previous(sorted_df: DataFrame) -> DataFrame:
    """Add a ``previous`` column holding each suffix's predecessor in the suffix array."""
    suffix = F.struct("index", "sequence", "offset", "length", "ranks")
    # This table has one row per partition.
    last_suffixes_df = sorted_df.groupBy("part").agg(
        F.max_by(suffix, "index").alias("last")
    )
    carryover_df = last_suffixes_df.select(
        "part", F.lag("last").over(Window.orderBy("part")).alias("carried")
    )
    previous_in_partition = F.lag(suffix).over(
        Window.partitionBy("part").orderBy("index")
    )
    paired_df = sorted_df.withColumn("previous", previous_in_partition).join(
        F.broadcast(carryover_df), "part"
    )
    return paired_df.withColumn("previous", F.coalesce("previous", "carried")).drop(
        "carried"
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _with_lcp(
    suffixes_df: DataFrame, sequences: StoredTable, estimated_rows: int
) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each suffix and its predecessor.

    Their ranks bound the LCP within a factor of two. If both stay adjacent after dropping their first
    symbol, their LCP is one more than that of the shorter suffixes. Only the remaining, irreducible
    pairs are compared, for O(n log n) symbol comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    matching_levels = F.coalesce(
        _common_prefix_length(F.col("ranks"), F.col("previous.ranks")), F.lit(0)
    )
    lcp_limit = F.pow(2, matching_levels).cast("bigint")
    min_length = F.least("length", "previous.length")
    pairs_df = suffixes_df.select(
        *("sequence", "offset", "length", "index", "part"),
        F.col("ranks")[0].alias("symbol"),
        F.col("previous.sequence").alias("other"),
        F.col("previous.offset").alias("other_offset"),
        F.least(F.shiftright(lcp_limit, 1), min_length).cast("int").alias("lcp"),
        F.least(lcp_limit - 1, min_length).cast("int").alias("at_most"),
    )
    alignment = F.struct(
        "other", (F.col("other_offset") - F.col("offset")).alias("shift")
    )
    is_reducible = (F.col("lcp") > 0) & alignment.eqNullSafe(
        F.lead(alignment).over(_sequence_window())
    )
    pairs_df = store(
        pairs_df.withColumn("lcp", F.when(~is_reducible, F.col("lcp"))), estimated_rows
    ).rows

    def with_prefix(
        df: DataFrame, join_key: str, offset_col: str, output_col: str
    ) -> DataFrame:
        joined_df = lookup_join(
            df,
            sequences.select(f"sequence AS {join_key}", "symbols"),
            [join_key],
            estimated_rows,
        )
        prefix = F.slice("symbols", F.col(offset_col) + 1, F.col("at_most"))
        return joined_df.withColumn(output_col, prefix).drop("symbols")

    needs_comparison = F.coalesce(F.col("lcp") < F.col("at_most"), F.lit(False))
    own_prefix_df = with_prefix(
        pairs_df.filter(needs_comparison), "sequence", "offset", "own"
    )
    both_prefixes_df = with_prefix(own_prefix_df, "other", "other_offset", "theirs")
    compared_df = both_prefixes_df.withColumn(
        "lcp", _common_prefix_length(F.col("own"), F.col("theirs"))
    )
    combined_df = pairs_df.filter(~needs_comparison).unionByName(
        compared_df.drop("own", "theirs")
    )
    reverse_window = Window.partitionBy("sequence").orderBy(F.desc("offset"))
    mismatch_offset = F.last(F.col("offset") + F.col("lcp"), ignorenulls=True).over(
        reverse_window
    )
    lcp = (mismatch_offset - F.col("offset")).alias("lcp")
    return combined_df.select(
        "sequence", "offset", "length", "symbol", "index", "part", lcp
    )
