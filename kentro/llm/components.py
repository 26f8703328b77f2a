"""Connected components by iterative graph contraction, using joins and partial min aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.tables import StoredTable, lookup_join, store


def relabel(
    df: DataFrame, column: str, labels: StoredTable, estimated_rows: int
) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``labels`` with its ``label``."""
    mapping = labels.select(f"node AS {column}", "label AS new_label")
    joined = lookup_join(df, mapping, [column], estimated_rows, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def connected_components(edges: StoredTable) -> StoredTable:
    """Map each ``node`` of the edges (``a``, ``b``) to a ``label``, its component's representative.

    In each round, every node merges into the lowest-ranked of itself and its neighbors. The first
    round ranks nodes by id, which fully contracts a star centered on its lowest node. Each later
    round uses a new pseudorandom order, eliminating a constant fraction of the nodes regardless of
    the graph's topology.
    """
    mappings = []
    while edges.n_rows:
        pairs = F.array(
            *(F.array(node, neighbor) for node in "ab" for neighbor in "ab")
        )
        adjacency = edges.rows.select(F.explode(pairs).alias("pair"))
        neighbor = F.col("pair")[1]
        rank = F.xxhash64(neighbor, F.lit(len(mappings))) if mappings else neighbor
        min_neighbors = adjacency.groupBy(F.col("pair")[0].alias("node")).agg(
            F.min_by(neighbor, rank).alias("label")
        )
        mappings.append(store(min_neighbors, edges.n_rows))
        relabeled = relabel(edges.rows, "a", mappings[-1], edges.n_rows)
        relabeled = relabel(relabeled, "b", mappings[-1], edges.n_rows).filter("a != b")
        remaining = relabeled.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = store(remaining.distinct(), edges.n_rows)
    labels = mappings.pop() if mappings else edges.select("a AS node", "b AS label")
    for mapping in reversed(mappings):
        labels = store(
            relabel(mapping.rows, "label", labels, mapping.n_rows), mapping.n_rows
        )
    return labels.select("node", "label")
