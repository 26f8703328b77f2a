"""Approximate closest pairs of high-dimensional vectors using locality-sensitive hashing (LSH).

Spatial partitioning prunes poorly in high dimensions. Instead, vectors are hashed by their
quantized random projections (Datar, Immorlica, Indyk and Mirrokni, 2004), and only vectors in the
same bucket are compared. The number of hash tables is derived from the probability that a pair
needed to meet the error bound does not collide in any table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.draws import DEFAULT_SEED
from kentro.kernels.vectors import Vectors, distance_table
from kentro.operators.pairs import CLOSEST_PAIRS, PAIR_ORDER, closest_pairs
from kentro.operators.points import by_model
from kentro.plans.lineage import materialize
from kentro.plans.ordering import top_n_per_group
from kentro.plans.skew import with_constant_model_key

# LSH is tuned on the pairwise distances in a sample of this many vectors. The cell width is twice
# a low quantile of those distances, which is robust to outliers and distant clusters.
_SAMPLE_ROWS = 256
_NEAR_QUANTILE = 0.02
_CELL_WIDTH = 2.0
_MAX_PROJECTIONS = 64
# Search tables in batches to bound the shuffle size and stop early once close pairs are found.
_FIRST_TABLES, _TABLES_AT_ONCE = 4, 32
_BUCKET_ROWS = 256


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide in one random projection."""
    if distance == 0:
        return 1.0
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@dataclass(frozen=True)
class _HashFamily:
    n_projections: int
    width: float
    seed: int

    def tables_needed(self, distance: float, miss_probability: float) -> int:
        """Return the table count that misses a pair at ``distance`` with at most ``miss_probability``."""
        p_collision = _collision_probability(distance, self.width) ** self.n_projections
        return (
            1
            if p_collision >= 1
            else math.ceil(math.log(miss_probability) / math.log1p(-p_collision))
        )

    def buckets(self, vectors: Vectors, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        offsets = rng.random(self.n_projections)
        hash_coeffs = rng.integers(1, 2**62, self.n_projections + 1)
        # Sampled last and row by row, so adding dimensions leaves the existing components unchanged.
        directions = rng.standard_normal((vectors.width, self.n_projections))
        cells = np.empty((len(vectors), self.n_projections), dtype=np.int64)
        for rows, matrix in vectors.by_length():
            cells[rows] = np.floor(
                matrix @ directions[: matrix.shape[1]] / self.width + offsets
            )
        return cells @ hash_coeffs[1:] + hash_coeffs[0]

    def hashed(self, points: DataFrame, tables: range) -> DataFrame:
        """Return one row per point and hash table, with the bucket as ``model_key``."""

        @F.arrow_udf("array<bigint>")
        def buckets(features: pa.Array) -> pa.Array:
            vectors = Vectors.of(features)
            keys = np.column_stack([self.buckets(vectors, table) for table in tables])
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * len(tables), keys.ravel()
            )

        return points.withColumn("model_key", F.explode(buckets("features")))


def _tune_hash_family(
    points: DataFrame, bucket_fraction: float, seed: int
) -> _HashFamily:
    """Tune a hash family so that a point collides with about ``bucket_fraction`` of the others."""
    distinct = points.select("features").distinct()
    sample = distinct.orderBy(F.xxhash64("features")).limit(_SAMPLE_ROWS).toArrow()
    matrix = Vectors.of(sample["features"].combine_chunks()).padded()
    distance_matrix = np.triu(np.atleast_2d(distance_table(matrix, matrix)))
    distances = distance_matrix[distance_matrix > 0]
    if not len(distances):
        return _HashFamily(0, 1.0, seed)
    width = _CELL_WIDTH * float(np.quantile(distances, _NEAR_QUANTILE))
    p_collision = np.array(
        [_collision_probability(distance, width) for distance in distances]
    )
    projection_counts = (
        n for n in range(_MAX_PROJECTIONS) if (p_collision**n).mean() <= bucket_fraction
    )
    return _HashFamily(next(projection_counts, _MAX_PROJECTIONS), width, seed)


def approx_closest_pairs(
    points: DataFrame,
    count: int = CLOSEST_PAIRS,
    error: float = 0.1,
    miss_probability: float = 1e-3,
    bucket_rows: int = _BUCKET_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``count`` approximate closest pairs across all models, with ``rank`` and ``distance``.

    With probability at least ``1 - miss_probability``, the distance at each rank is at most
    ``1 + error`` times the exact one. Each point is compared with about ``bucket_rows`` others per
    hash table.
    """
    points = with_constant_model_key(points.select("point_id", "features"))

    def search_buckets(bucketed: DataFrame) -> DataFrame:
        return closest_pairs(by_model(bucketed, drop_copies=False), count).select(
            *PAIR_ORDER
        )

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        ranked = top_n_per_group(pairs.distinct(), [], PAIR_ORDER, count)
        return ranked.select("rank", "point_a", "point_b", "distance")

    family = _tune_hash_family(points, bucket_rows / max(points.count(), 1), seed)
    top_pairs = None
    n_searched = 0
    n_needed = _FIRST_TABLES
    while n_searched < n_needed:
        tables = range(n_searched, min(n_needed, n_searched + _TABLES_AT_ONCE))
        pairs = search_buckets(family.hashed(points, tables))
        pairs = (
            pairs if top_pairs is None else pairs.unionByName(top_pairs.drop("rank"))
        )
        top_pairs = materialize(select_top_pairs(pairs))
        n_searched = tables.stop
        n_found, max_distance = top_pairs.selectExpr(
            "count(*)", "max(distance)"
        ).first()
        if n_found == count:
            n_needed = family.tables_needed(
                max_distance / (1 + error), miss_probability / count
            )
        elif family.n_projections:
            # Too few collisions. Restart with coarser buckets.
            family = replace(family, n_projections=family.n_projections // 2)
            n_searched = 0
    return top_pairs
