"""Tests comparing exact and approximate nearest-center and closest-pair search with brute force."""

import random

import pytest

from kentro.operators import approx_pairs, pairs
from kentro.operators.approx_nearest import approx_nearest_center
from kentro.operators.nearest import nearest_center, nearest_center_as_of
from kentro.plans.sizing import MAX_TASK_BYTES_KEY
from kentro.plans.tasks import map_groups
from tests import brute_force as brute
from tests.helpers import CENTERS_SCHEMA, POINTS_SCHEMA, settings, collect_sorted_tuples


def random_vectors(seed, count, width, value_range=1000):
    rng = random.Random(seed)
    widths = (rng.choice([width] * 20 + [1, width + 5]) for _ in range(count))
    return {
        i: [float(rng.randrange(value_range)) for _ in range(w)]
        for i, w in enumerate(widths)
    }


def table(spark, schema, vectors_by_model):
    rows = [
        (key, i, vector)
        for key, vectors in vectors_by_model.items()
        for i, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, schema)


def test_nearest_center_with_hot_key_on_both_sides(spark, layout):
    points = {0: random_vectors(1, 400, 2, 30), 1: {400: [5.0]}, 2: {401: [1.0]}}
    centers = {
        0: random_vectors(2, 700, 2, 30),
        1: {8: [10.0], 3: [0.0]},
        3: {1: [1.0]},
    }
    nearest_df = nearest_center(
        table(spark, POINTS_SCHEMA, points), table(spark, CENTERS_SCHEMA, centers)
    )
    assert collect_sorted_tuples(nearest_df, "point_id", "distance", "center_id") == [
        *((i, *brute.nearest(vector, centers[0])) for i, vector in points[0].items()),
        (400, 5.0, 3),
        (401, None, None),
    ]


def test_as_of_lookup_ignores_superseded_center_versions(spark):
    versions_df = spark.createDataFrame(
        [(0, 1, [0.0], 10), (0, 1, [50.0], 20), (0, 2, [9.0], 15)],
        f"{CENTERS_SCHEMA}, opened_at bigint",
    )
    points_df = table(spark, POINTS_SCHEMA, {0: dict.fromkeys([9, 10, 19, 20], [0.0])})
    nearest_df = nearest_center_as_of(points_df, versions_df)
    actual_rows = collect_sorted_tuples(
        nearest_df, "point_id", "center_id", "opened_at"
    )
    assert actual_rows == [(9, None, None), (10, 1, 10), (19, 1, 10), (20, 2, 15)]


def test_closest_pairs_are_exact_for_edge_case_distributions(spark, layout):
    vectors_by_model = {
        0: random_vectors(1, 900, 2, 10**6),
        1: random_vectors(2, 200, 40),
        2: {i: [float(i % 25), float(i // 25)] for i in range(625)},
        3: {i: [0.0] * 9 + [float(i * i)] for i in range(300)},
        4: dict.fromkeys(range(500), [3.0]),
        5: {1: [0.0, 0.0], 2: [3.0, 4.0], 3: [6.0, 8.0]},
        6: {1: [1.0]},
    }
    pairs_df = pairs.closest_pairs(table(spark, POINTS_SCHEMA, vectors_by_model))
    assert collect_sorted_tuples(
        pairs_df, "model_key", "rank", "distance", "point_a", "point_b"
    ) == [
        (key, rank, *pair)
        for key, vectors in vectors_by_model.items()
        for rank, pair in enumerate(brute.closest_pairs(vectors), start=1)
    ]


def test_closest_pairs_limits_replication_for_high_dimensional_clusters(
    spark, monkeypatch
):
    rng, shuffle_row_counts = random.Random(5), []
    cluster_means = [[rng.gauss(0, 10) for _ in range(56)] for _ in range(20)]
    vectors = {
        i: [7.0] * 8 + [rng.gauss(x, 1) for x in cluster_means[i % 20]]
        for i in range(2000)
    }

    def map_groups_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(pairs, "map_groups", map_groups_spy)
    with settings(spark, {MAX_TASK_BYTES_KEY: 55_000}):
        pairs_df = pairs.closest_pairs(table(spark, POINTS_SCHEMA, {0: vectors}))
        assert collect_sorted_tuples(
            pairs_df, "distance", "point_a", "point_b"
        ) == brute.closest_pairs(vectors)
    # Of the 19 other spatial partitions, a point only needs comparing with the two or so that share its cluster.
    assert shuffle_row_counts[0] == len(vectors) and shuffle_row_counts[1] < 2.5 * len(
        vectors
    )


def test_lsh_candidate_pairs_grow_subquadratically(spark, monkeypatch):
    rng, candidate_counts = random.Random(6), []

    def closest_pairs_spy(groups, count):
        bucket_sizes_df = groups.all_rows().groupBy("model_key").count()
        candidate_counts[-1] += bucket_sizes_df.selectExpr(
            "sum(count * (count - 1) div 2)"
        ).first()[0]
        return pairs.closest_pairs(groups, count)

    monkeypatch.setattr(approx_pairs, "closest_pairs", closest_pairs_spy)
    for n_points in (1_000, 8_000):
        vectors = {i: [rng.gauss(0, 1) for _ in range(16)] for i in range(n_points)}
        candidate_counts.append(0)
        assert (
            approx_pairs.approx_closest_pairs(
                table(spark, POINTS_SCHEMA, {0: vectors})
            ).count()
            == 10
        )
    assert candidate_counts[1] / candidate_counts[0] < 8**1.5


def test_lsh_returns_all_pairs_when_fewer_than_requested(spark):
    vectors = {1: [0.0], 2: [3.0], 3: [3.0, 4.0]}
    pairs_df = approx_pairs.approx_closest_pairs(
        table(spark, POINTS_SCHEMA, {0: vectors}), bucket_rows=1
    )
    assert collect_sorted_tuples(
        pairs_df, "distance", "point_a", "point_b"
    ) == brute.closest_pairs(vectors)
    assert approx_pairs.approx_closest_pairs(table(spark, POINTS_SCHEMA, {})).isEmpty()


def test_pairwise_distances_returns_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_TILE_CENTERS", 8)
    centers = random_vectors(1, 30, 2, 5)
    pairs_df = pairs.pairwise_distances(
        table(spark, CENTERS_SCHEMA, {0: centers, 1: {1: [1.0]}})
    )
    assert collect_sorted_tuples(
        pairs_df, "distance", "center_a", "center_b"
    ) == brute.closest_pairs(centers, 435)


def test_lsh_finds_close_pairs_without_exhaustive_search(spark, monkeypatch):
    vectors = random_vectors(3, 1500, 32)
    vectors = {i: vector for i, vector in vectors.items() if len(vector) > 1}
    for shift, i in enumerate(list(vectors)[:12]):
        vectors[2000 + i] = [x + 4 * shift for x in vectors[i]]
    max_bucket_sizes = []

    def closest_pairs_spy(groups, count):
        bucket_sizes_df = groups.light.groupBy("model_key").count()
        max_bucket_sizes.append(bucket_sizes_df.agg({"count": "max"}).first()[0])
        return pairs.closest_pairs(groups, count)

    monkeypatch.setattr(approx_pairs, "closest_pairs", closest_pairs_spy)
    actual = approx_pairs.approx_closest_pairs(
        table(spark, POINTS_SCHEMA, {0: vectors}), bucket_rows=16
    )
    actual = collect_sorted_tuples(actual, "rank", "distance", "point_a", "point_b")
    assert max(max_bucket_sizes) < len(vectors) / 4
    assert len({pair[2:] for pair in actual}) == 10
    for (_, distance, a, b), (exact_distance, _, _) in zip(
        actual, brute.closest_pairs(vectors)
    ):
        assert (
            brute.distance(vectors[a], vectors[b]) == distance <= 1.1 * exact_distance
        )


@pytest.mark.parametrize("width, error", [(2, 0.0), (12, 0.1)])
def test_approx_nearest_center_respects_error_bound_with_deep_tree(spark, width, error):
    points = {**random_vectors(1, 200, width), 200: [1e7, -1e7]}
    centers = random_vectors(2, 1500, width)
    actual_rows = approx_nearest_center(
        table(spark, POINTS_SCHEMA, {0: points}),
        table(spark, CENTERS_SCHEMA, {4: centers, 5: centers}),
        error,
        leaf_centers=4,
    ).collect()
    assert sorted(row.point_id for row in actual_rows) == sorted(points)
    for row in actual_rows:
        exact_distance, _ = brute.nearest(points[row.point_id], centers)
        assert row.distance == brute.distance(
            points[row.point_id], centers[row.center_id]
        )
        assert row.distance <= (1 + error) * exact_distance


def test_approx_nearest_center_returns_null_without_centers(spark):
    nearest_df = approx_nearest_center(
        table(spark, POINTS_SCHEMA, {0: {7: [1.0]}}), table(spark, CENTERS_SCHEMA, {})
    )
    assert collect_sorted_tuples(nearest_df) == [(7, None, None, None)]
