"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (WSDM 2013). It uses only the DataFrame API and collects just one total per shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kentro.llm.documents import (
    digest,
    document_key,
    join_results,
    text_or_empty,
    unique_column_name,
)
from kentro.llm.tables import (
    StoredTable,
    count_at_most,
    lookup_join,
    array_literal,
    store,
    with_preceding_weight,
)


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest ``doc_id`` with the same text: n - 1 links for n copies."""
    digests = store(docs.select("doc_id", digest(text_or_empty()).alias("digest")))
    groups = digests.rows.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("n")
    )
    canonical_ids = store(groups.filter("n > 1").drop("n"), digests.n_rows)
    links = lookup_join(digests.rows, canonical_ids, ["digest"], digests.n_rows)
    return links.select(F.col("doc_id").alias("src"), "dst").filter("src != dst")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    size: Column | None = None,
    max_rounds: int = 12,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``links`` holds undirected edges between ids, ``src`` and ``dst``. Linked documents start out
    hash-partitioned. In each round they move to the shard with the most neighbors, subject to
    quotas. Unlinked documents then fill the remaining capacity.

    No shard differs from the mean shard size by more than the largest ``size``, which defaults to
    the text's UTF-8 byte length plus 1. With a size of 1, row counts differ by at most one. Balance
    takes priority over locality: a connected component that exceeds a shard's capacity is split.

    Returns ``key``, ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.
    Duplicate rows each get a slot, and rows with the same id share its links. A null text has size
    1, a null or negative size counts as 0, and a null id has no links. Self-loops and links to
    unknown ids are ignored, and links are deduplicated. Ties go to the lowest shard number.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = F.octet_length(text_or_empty()) + 1 if size is None else size
    metadata = store(
        docs.select(
            document_key().alias("key"),
            F.col("doc_id").alias("node"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total_size = metadata.rows.agg(F.sum("size")).first()[0] or 0
    capacities = [(total_size + shard) // n_shards for shard in range(n_shards)]
    labels = _propagate_labels(
        *_build_graph(metadata, links, n_shards), capacities, max_rounds
    )
    assigned = store(
        _fill(_enforce_capacity(metadata, labels, capacities), capacities),
        metadata.n_rows,
    )
    with_slots = with_preceding_weight(
        assigned.rows, ["shard"], ["key", "row"], F.lit(1), metadata.n_rows
    )
    return with_slots.select(
        "key",
        "key.doc_id",
        "size",
        "text_crc32",
        "shard",
        F.col("before").alias("slot"),
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    ``assignments`` comes from :func:`assign_shards`. A large shard is written by several tasks.
    """
    key_col = unique_column_name(docs, "key")
    deduplicated = (
        docs.withColumn(key_col, document_key()).dropDuplicates([key_col]).drop(key_col)
    )
    assigned = join_results(
        deduplicated, assignments.select("key", "shard", "slot"), "inner"
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _build_graph(
    metadata: StoredTable, links: DataFrame, n_shards: int
) -> tuple[StoredTable, StoredTable]:
    """Return bidirectional edges, and the linked nodes with their size and hash-assigned shard."""
    endpoints = F.explode(F.array(F.array("src", "dst"), F.array("dst", "src"))).alias(
        "ends"
    )
    bidirectional = links.filter("src != dst").select(endpoints)
    edges = store(
        bidirectional.selectExpr("ends[0] AS node", "ends[1] AS neighbor").distinct()
    )
    sizes = metadata.rows.groupBy("node").agg(F.sum("size").alias("size"))
    linked_nodes = sizes.join(
        edges.rows.select("node").distinct().hint("merge"), "node"
    )
    shard = F.pmod(F.hash("node"), F.lit(n_shards))
    return edges, store(linked_nodes.withColumn("shard", shard), metadata.n_rows)


def _remaining_capacity(df: DataFrame, capacities: list[int]) -> list[int]:
    """Return each shard's remaining capacity, which is negative if it is over capacity."""
    loads = dict(df.groupBy("shard").agg(F.sum("size")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _log_bucket(count_col: str) -> Column:
    return F.floor(2 * F.log2(F.col(count_col) + 1))


def _propagate_labels(
    edges: StoredTable, nodes: StoredTable, capacities: list[int], max_rounds: int
) -> StoredTable:
    """Return each linked node's final ``shard`` and same-shard neighbor count (``inside``)."""
    proposals = store(_propose_moves(edges, nodes), edges.n_rows)
    idle_rounds = 0
    for round_no in range(max_rounds):
        if idle_rounds == 2 or proposals.rows.filter("gain > 0").isEmpty():
            break
        # Two neighbors moving toward each other would just swap shards. To avoid oscillation,
        # alternate rounds between moves toward lower-id and higher-id neighbors.
        is_eligible = F.col("follows_higher" if round_no % 2 else "follows_lower")
        updated = store(
            _apply_moves(proposals, (F.col("gain") > 0) & is_eligible, capacities),
            proposals.n_rows,
        )
        if updated.rows.filter("has_moved").isEmpty():
            idle_rounds += 1
            continue
        idle_rounds = 0
        proposals = store(
            _propose_moves(edges, updated.select("node", "size", "shard")), edges.n_rows
        )
    return proposals.select("node", "shard", "inside")


def _propose_moves(edges: StoredTable, nodes: StoredTable) -> DataFrame:
    """Find each node's ``target`` shard with the most neighbors and its ``gain`` in local edges."""
    neighbors = nodes.select("node AS neighbor", "shard AS target")
    votes = (
        lookup_join(edges.rows, neighbors, ["neighbor"], edges.n_rows)
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(F.col("neighbor") < F.col("node")).alias("follows_lower"),
            F.bool_or(F.col("neighbor") > F.col("node")).alias("follows_higher"),
        )
    )
    # After aggregation, each node's window partition has at most one row per shard.
    node_window = Window.partitionBy("node")
    local_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    rank = F.row_number().over(node_window.orderBy(F.desc("votes"), "target"))
    return (
        votes.join(nodes.rows.hint("merge"), "node")
        .withColumns({"inside": local_votes.over(node_window), "place": rank})
        .filter("place = 1")
        .withColumn("gain", F.col("votes") - F.col("inside"))
        .drop("votes", "place")
    )


def _compute_move_quotas(candidates: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Compute the size quota per (shard, target) pair from the reverse flow plus free capacity."""
    flows = candidates.groupBy("shard", "target").agg(F.sum("size").alias("wanted"))
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swapped = F.when(
        F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
    ).otherwise(0)
    net_flow = F.col("wanted") - F.col("swapped")
    reserved = (
        F.sum(net_flow).over(Window.partitionBy("target").orderBy("shard")) - net_flow
    )
    available = F.greatest(
        array_literal(free_capacity)[F.col("target")] - reserved, F.lit(0)
    )
    quota = (F.col("swapped") + F.least(net_flow, available)).alias("quota")
    return flows.withColumn("swapped", swapped).select("shard", "target", quota)


def _apply_moves(
    proposals: StoredTable, is_candidate: Column, capacities: list[int]
) -> DataFrame:
    """Apply one round of moves within quotas, prioritized by gain, and return all nodes."""
    candidates = proposals.rows.filter(is_candidate)
    flow_keys = ["shard", "target"]
    quotas = store(
        _compute_move_quotas(
            candidates, _remaining_capacity(proposals.rows, capacities)
        ),
        len(capacities) ** 2,
    )
    size = F.col("size")
    with_offsets = with_preceding_weight(
        candidates, flow_keys, ["node"], size, proposals.n_rows, _log_bucket("gain")
    )
    within_quota = F.col("before") + size / 2 <= F.col("quota")
    decisions = lookup_join(
        with_offsets, quotas, flow_keys, proposals.n_rows
    ).withColumn("has_moved", within_quota)
    unchanged = proposals.rows.filter(~is_candidate).withColumn(
        "has_moved", F.lit(False)
    )
    shard = F.when(F.col("has_moved"), F.col("target")).otherwise(F.col("shard"))
    all_nodes = unchanged.unionByName(decisions.drop("before", "quota"))
    return all_nodes.select("node", "size", shard.alias("shard"), "has_moved")


def _enforce_capacity(
    metadata: StoredTable, labels: StoredTable, capacities: list[int]
) -> StoredTable:
    """Add ``shard`` to linked rows, evicting the least connected rows from over-capacity shards."""
    joined = lookup_join(
        metadata.rows.filter("node IS NOT NULL"),
        labels,
        ["node"],
        metadata.n_rows,
        "left",
    )
    all_rows = joined.unionByName(
        metadata.rows.filter("node IS NULL"), allowMissingColumns=True
    )
    labeled = store(all_rows, metadata.n_rows)
    if min(_remaining_capacity(labeled.rows, capacities)) >= 0:
        return labeled
    assigned = labeled.rows.filter("shard IS NOT NULL")
    unassigned = labeled.rows.filter("shard IS NULL")
    size = F.col("size")
    priority = _log_bucket("inside")
    with_offsets = with_preceding_weight(
        assigned, ["shard"], ["key", "row"], size, metadata.n_rows, priority
    )
    within_capacity = (
        F.col("before") + size <= array_literal(capacities)[F.col("shard")]
    )
    trimmed = with_offsets.withColumn(
        "shard", F.when(within_capacity, F.col("shard"))
    ).drop("before")
    return store(unassigned.unionByName(trimmed), metadata.n_rows)


def _fill(table: StoredTable, capacities: list[int]) -> DataFrame:
    """Range-partition unassigned rows by cumulative size to fill each shard's free capacity."""
    boundaries = list(accumulate(_remaining_capacity(table.rows, capacities)))[:-1]
    assigned = table.rows.filter("shard IS NOT NULL")
    unassigned = table.rows.filter("shard IS NULL")
    with_offsets = with_preceding_weight(
        unassigned, [], ["key", "row"], F.col("size"), table.n_rows
    )
    midpoint = F.col("before") + F.shiftright("size", 1)
    newly_assigned = with_offsets.withColumn(
        "shard", count_at_most(boundaries, midpoint)
    ).drop("before")
    return assigned.unionByName(newly_assigned).drop("node", "inside")
