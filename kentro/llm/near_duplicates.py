"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Candidate pairs within a bucket are never materialized:

1. Identical texts are deduplicated into one *node*, so exact duplicates add no further cost.
2. The lowest node in a bucket is its *pivot*, and buckets with the same pivot form a *pool*. Any
   two nodes that share a band therefore share a pool.
3. Each pool is partitioned into blocks of bounded size. A task compares the full shingle sets of
   two blocks and emits only the edges needed to connect the matching nodes.
4. The first pass compares every block with the first block of its pool. This takes linear time and
   connects most of any large group. The second pass compares nodes outside the largest component
   with the whole pool, so no connection is missed.
5. If many nodes remain, as with pages generated from one template, shingle frequencies are counted
   first. Most such nodes have enough unique shingles to be pruned without a comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    apply_arrow_kernel,
    valid_utf8_text,
)
from kentro.llm.components import connected_components, relabel
from kentro.llm.documents import digest, document_key, text_or_empty, unique_column_name
from kentro.llm.similarity_sketch import (
    band_keys,
    merge_similar,
    shingle_sets,
    compute_sketches,
)
from kentro.llm.tables import NARROW_ROW_BYTES, StoredTable, lookup_join, store
from kentro.plans.sizing import ensure_parallelism

# Approximate maximum number of nodes per block, however short the texts are.
_BLOCK_NODES = 512
# Above this many blocks outside the largest component, counting shingles is cheaper than comparing.
_LARGE_POOL_BLOCKS = 8

# Comparisons a node still needs: all (_ROVING), other kinds only (_BULK, _DISTANT), none (_ALONE).
_ROVING, _BULK, _DISTANT, _ALONE = range(4)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at
    least ``threshold``. They are candidates if they agree in any of ``n_bands`` bands of
    ``band_rows`` coordinates. With the defaults, the false negative rate is about 5 in a million at
    the threshold and about 6 in a billion at 0.85. Each task compares twice ``block_bytes`` of text
    at a time; this setting does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_rows: int = 6
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_bands, self.band_rows, self.block_bytes) < 1:
            raise ValueError(
                "Shingles, bands and blocks must have a size of at least 1"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a group: its connected component in the near-duplicate graph.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle. A null or wordless text has no shingles and forms a singleton group.

    Returns, for every row, ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    lowest id; null if it has only null ids) and ``kept``, which marks the group's first document.
    Ties between equal ids are broken by a hash of the text. Rows with the same id and text are
    treated as one document and get the same result.
    """
    sketches = store(_sketch(docs, config))
    nodes = store(_distinct_texts(sketches.rows), sketches.n_bytes // NARROW_ROW_BYTES)
    labeled = nodes.rows.select("digest", "key", F.col("node").alias("label"))
    for label_mapping in _compute_relabelings(docs, nodes, config):
        labeled = relabel(labeled, "label", label_mapping, nodes.n_rows)
    labeled = store(labeled, nodes.n_rows).rows
    min_keys = store(
        labeled.groupBy("label").agg(F.min("key").alias("first")), nodes.n_rows
    )
    canonical_keys = lookup_join(labeled, min_keys, ["label"], nodes.n_rows).select(
        "digest", "first"
    )
    doc_rows = sketches.rows.select("key", "digest", "n_shingles")
    joined = lookup_join(
        doc_rows,
        store(canonical_keys, nodes.n_rows),
        ["digest"],
        sketches.n_rows,
        "left",
    )
    canonical_key = F.coalesce("first", "key")
    return joined.select(
        "key",
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`near_duplicate_groups`."""
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        near_duplicate_groups(docs, config)
        .filter("kept")
        .select(F.col("key").alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical_keys.hint("merge"), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def _sketch(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def kernel(texts: pa.Array) -> dict:
        shingles, bounds = shingle_sets(texts, config.shingle_words)
        sketches = compute_sketches(shingles, bounds, config.n_bands * config.band_rows)
        keys = band_keys(sketches, config.n_bands).ravel()
        bands = to_list_array(
            keys, lengths_to_bounds(np.full(len(texts), config.n_bands))
        )
        return {"n_shingles": np.diff(bounds), "bands": bands}

    schema = "n_shingles bigint, bands array<bigint>"
    weight = F.greatest(
        F.octet_length("text"), F.lit(config.block_bytes // _BLOCK_NODES)
    )
    sketched = ensure_parallelism(docs.select("doc_id", "text")).select(
        document_key().alias("key"),
        digest(text_or_empty()).alias("digest"),
        F.least(weight, F.lit(config.block_bytes)).alias("weight"),
        apply_arrow_kernel(kernel, schema, valid_utf8_text(), most_rows=1024).alias(
            "sketch"
        ),
    )
    return sketched.select("key", "digest", "weight", "sketch.*")


def _distinct_texts(rows: DataFrame) -> DataFrame:
    texts = rows.filter("n_shingles > 0").groupBy("digest", "weight", "bands")
    return texts.agg(F.min("key").alias("key")).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _compute_relabelings(
    docs: DataFrame, nodes: StoredTable, config: SimilarityConfig
) -> list[StoredTable]:
    """Return label mappings that, applied in order, give connected nodes the same label."""
    members = _pool_members(nodes, config.n_bands)
    texts = _fetch_node_texts(
        docs, nodes.rows.join(members.rows.hint("merge"), "node", "left_semi")
    )
    n_members = members.n_rows

    def find_components(candidates: DataFrame) -> StoredTable:
        tiles = _tiles(candidates, texts, config.block_bytes, n_members)
        return connected_components(store(_find_links_in_tiles(tiles, config)))

    pool_sizes = store(
        members.rows.groupBy("pivot").agg(F.sum("weight").alias("total")), n_members
    )
    pooled = lookup_join(members.rows, pool_sizes, ["pivot"], n_members).withColumn(
        "label", F.col("node")
    )
    pooled = store(pooled, n_members).rows
    n_blocks = F.ceil(F.col("total") / config.block_bytes)
    in_first_block = F.pmod(F.hash("node"), n_blocks) == 0
    first_pass = find_components(
        pooled.withColumn("kind", F.when(in_first_block, _ROVING).otherwise(_BULK))
    )

    large_pools = store(
        relabel(pooled.filter(n_blocks > 1), "label", first_pass, n_members), n_members
    ).rows
    component_sizes = large_pools.groupBy("pivot", "label").agg(
        F.sum("weight").alias("weight")
    )
    remaining_weight = (F.sum("weight") - F.max("weight")).alias("outside")
    split_pools = component_sizes.groupBy("pivot").agg(
        F.max_by("label", "weight").alias("bulk"), remaining_weight
    )
    split_pools = store(split_pools.filter("outside > 0"), n_members)
    if not split_pools.n_rows:
        return [first_pass]
    pending = lookup_join(large_pools, split_pools, ["pivot"], n_members)
    kind = F.lit(_ROVING)
    needs_pruning = F.col("outside") > _LARGE_POOL_BLOCKS * config.block_bytes
    if not split_pools.rows.filter(needs_pruning).isEmpty():
        candidate_texts = texts.join(
            pending.filter(needs_pruning).hint("merge"), "node", "left_semi"
        )
        pending = lookup_join(
            pending,
            store(_find_outliers(candidate_texts, config)),
            ["node"],
            n_members,
            "left",
        )
        kind = F.coalesce(F.when(needs_pruning, F.col("kind")), kind)
    kind = F.when(F.col("label") == F.col("bulk"), _BULK).otherwise(kind)
    return [
        first_pass,
        find_components(
            pending.withColumn("kind", kind).filter(F.col("kind") != _ALONE)
        ),
    ]


def _find_outliers(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``kind`` of each ``node`` with too many shingles that no other candidate has.

    Two sets reach Jaccard similarity t only if their symmetric difference is at most (1 - t) / t
    times their intersection. A node whose unique shingles alone exceed that budget cannot match any
    candidate, and two nodes that each exceed half of it cannot match each other.
    """

    def kernel(texts: pa.Array) -> dict:
        shingles, bounds = shingle_sets(texts, config.shingle_words)
        return {"all": to_list_array(shingles.view(np.int64), bounds)}

    shingled = candidates.select(
        "node",
        apply_arrow_kernel(kernel, "all array<bigint>", F.col("text")).alias("set"),
    )
    unique_counts = (
        shingled.select(
            "node",
            F.size("set.all").alias("size"),
            F.explode("set.all").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    cost = numerator * F.col("count")
    budget = (denominator - numerator) * (F.col("size") - F.col("count"))
    kind = F.when(cost > budget, _ALONE).otherwise(_DISTANT)
    return unique_counts.filter(2 * cost > budget).select("node", kind.alias("kind"))


def _pool_members(nodes: StoredTable, n_bands: int) -> StoredTable:
    """Return one row per ``node`` and ``pivot`` of its buckets, skipping singleton buckets."""
    n_entries = nodes.n_rows * n_bands
    entries = nodes.rows.select("node", "weight", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = store(buckets.filter("n > 1").drop("n"), n_entries)
    return store(
        lookup_join(entries, pivots, ["bucket"], n_entries).drop("bucket").distinct(),
        n_entries,
    )


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``text`` and ``bands`` of each ``node``."""
    texts = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))
    joined = texts.join(nodes.select("key", "node", "bands").hint("merge"), "key")
    return store(joined.dropDuplicates(["key"]).drop("key")).rows


def _tiles(
    members: DataFrame, texts: DataFrame, block_bytes: int, about: int
) -> DataFrame:
    """Partition each pool into blocks by ``kind``, and replicate each text to its block's tiles.

    A tile is a pair of blocks to compare, ``low`` and ``high``.
    """
    weights = (
        F.sum(F.when(F.col("kind") == kind, F.col("weight"))) for kind in range(_ALONE)
    )
    block_counts = [F.ceil(F.nvl(weight, F.lit(0)) / block_bytes) for weight in weights]
    bounds = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("bounds")
    with_bounds = lookup_join(
        members, store(members.groupBy("pivot").agg(bounds), about), ["pivot"], about
    )

    def block_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    start, end = (F.col("bounds")[F.col("kind") + offset] for offset in (0, 1))
    block = start + F.pmod(F.xxhash64("node"), end - start)
    n_blocks = F.col("bounds")[_ALONE]
    # Pair a single-block pool with an empty second block so that it still gets a tile.
    all_other_blocks = F.array_remove(
        block_range(F.lit(0), F.greatest(n_blocks, F.lit(2))), block
    )
    other_kind_blocks = F.concat(
        block_range(F.lit(0), start), block_range(end, n_blocks)
    )
    paired_blocks = F.when(F.col("kind") == _ROVING, all_other_blocks).otherwise(
        other_kind_blocks
    )
    replicated = with_bounds.join(texts.hint("merge"), "node").withColumn(
        "other", F.explode(paired_blocks)
    )
    tile_cols = F.least(block, "other").alias("low"), F.greatest(block, "other").alias(
        "high"
    )
    return replicated.select("pivot", *tile_cols, "label", "bands", "text")


def _find_links_in_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the labels of all near duplicates in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingles, bounds = shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        old_labels = tile["label"].to_numpy()
        new_labels = merge_similar(
            shingles, bounds, bands, old_labels, config.exact_threshold
        )
        indices = np.unique(old_labels, return_index=True)[1]
        indices = indices[old_labels[indices] != new_labels[indices]]
        return pa.table({"a": new_labels[indices], "b": old_labels[indices]})

    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        find_edges, "a bigint, b bigint"
    )
