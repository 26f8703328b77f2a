"""Check that approximate queries meet their accuracy guarantees."""

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from kentro.plans.lineage import materialize
from kentro.queries import centroids, neighbors, streams, words
from tests import brute_force as brute
from tests import expected
from tests.expected import column_values, group_by_key
from tests.helpers import collect_rows

QUERIES = [
    neighbors.approx_closest_pairs,
    neighbors.approx_nearest_center,
    neighbors.approx_distance_quantiles,
    words.approx_frequent_words,
    centroids.learn_file_clusters,
    centroids.learn_table_centroids,
    centroids.learn_embedding_clusters,
]


@pytest.fixture(scope="module")
def result_of(spark, tables):
    """Look up a query's materialized result. Queries run concurrently, as each leaves cores idle."""

    def run_query(query):
        return materialize(query(spark, tables.folder))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query: futures[query].result()


def test_approx_closest_pairs_are_within_10_percent_at_every_rank(result_of, tables):
    points = {
        row["vec_id"]: row["features"] for row in expected.load_embedding_points(tables)
    }
    actual = collect_rows(result_of(neighbors.approx_closest_pairs).orderBy("rank"))
    assert column_values(actual, "rank") == list(range(1, 11))
    pairs = [(row["distance"], row["vec_a"], row["vec_b"]) for row in actual]
    assert pairs == sorted(set(pairs))
    for (distance, a, b), (exact_distance, _, _) in zip(
        pairs, brute.closest_pairs(points)
    ):
        assert a < b
        assert distance == pytest.approx(brute.distance(points[a], points[b]))
        assert distance <= 1.1 * exact_distance


def test_approx_nearest_center_is_within_10_percent_for_every_line(result_of, tables):
    lines, centers = expected.load_file_points(tables), expected.read(
        tables, "FROM centers"
    )
    distance_matrix = brute.distance_matrix(
        column_values(lines), column_values(centers, "center")
    )
    center_index = {
        (row["model_key"], row["center_id"]): i for i, row in enumerate(centers)
    }
    actual = collect_rows(result_of(neighbors.approx_nearest_center).orderBy("line_id"))
    assert column_values(actual, "line_id") == column_values(lines, "line_id")
    for row, distances in zip(actual, distance_matrix):
        assert row["distance"] == pytest.approx(
            distances[center_index[row["model_key"], row["center_id"]]]
        )
        assert row["distance"] <= 1.1 * distances.min()


def test_approx_distance_quantiles_are_within_rank_tolerance(result_of, tables):
    sql = "SELECT model_key, distance FROM matches WHERE distance IS NOT NULL ORDER BY distance"
    rows_by_model = group_by_key(expected.read(tables, sql))
    actual = collect_rows(result_of(neighbors.approx_distance_quantiles))
    assert sorted(column_values(actual, "model_key")) == sorted(rows_by_model)
    for row in actual:
        distances = column_values(rows_by_model[row["model_key"]], "distance")
        assert row["n_points"] == len(distances)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(distances, row[name] * (1 - 1e-12)) + 1
            max_rank = bisect_right(distances, row[name] * (1 + 1e-12))
            tolerance = 0.01 * len(distances) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(distances)
                <= max_rank + tolerance
            )


def test_approx_frequent_words_have_full_recall_and_bounded_error(result_of, tables):
    counts = {
        row["word"]: row["occurrences"]
        for row in tables.sql(words.LINE_WORD_COUNTS_SQL)
    }
    total = sum(counts.values())
    estimates = dict(result_of(words.approx_frequent_words).collect())
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert counts[word] >= 0.0009 * total
        assert abs(estimate - counts[word]) <= 0.0001 * total


def assert_good_centroids(actual, vectors, baseline):
    actual = collect_rows(actual.orderBy("cluster_id"))
    assert column_values(actual, "cluster_id") == list(range(30))
    learned = column_values(actual, "centroid")
    sizes = np.bincount(
        brute.distance_matrix(vectors, learned).argmin(axis=1), minlength=30
    )
    assert column_values(actual, "n_points") == sizes.tolist()
    assert brute.squared_error(vectors, learned) <= 1.25 * brute.squared_error(
        vectors, baseline
    )


def test_file_centroid_error_is_close_to_lloyd_baseline(result_of, tables):
    vectors = column_values(expected.load_file_points(tables))
    baseline = expected.centroids_from_components(expected.lloyd_kmeans(tables))
    assert_good_centroids(result_of(centroids.learn_file_clusters), vectors, baseline)


def test_fact_table_centroid_error_is_close_to_lloyd_baseline(result_of, tables):
    columns = centroids.LINE_ITEM_FEATURES
    sql = f"SELECT [{', '.join(columns)}] AS features FROM lineitem"
    vectors = column_values(
        tables.sql(f"{sql} WHERE isfinite({' + '.join(columns)}) ORDER BY features")
    )
    baseline, _, _ = brute.lloyd(vectors, brute.seeds(vectors, "spread"))
    assert_good_centroids(result_of(centroids.learn_table_centroids), vectors, baseline)


def test_embedding_cluster_error_is_close_to_lloyd_baseline(result_of, tables):
    points = expected.load_embedding_points(tables)
    vectors = column_values(points)
    matrix = brute.padded(vectors)

    def compute_squared_error(labels):
        clusters = (matrix[labels == label] for label in set(labels))
        return sum(
            ((members - members.mean(axis=0)) ** 2).sum() for members in clusters
        )

    actual = collect_rows(
        result_of(centroids.learn_embedding_clusters).orderBy("vec_id")
    )
    assert column_values(actual, "vec_id") == column_values(points, "vec_id")
    labels = np.array(column_values(actual, "cluster_id"))
    assert set(labels) <= set(range(30))
    assert len(set(zip(map(tuple, vectors), labels))) == len(set(map(tuple, vectors)))
    assert compute_squared_error(labels) <= 1.02 * compute_squared_error(
        brute.lloyd(vectors, brute.seeds(vectors, "leading"))[1]
    )


def test_last_timed_snapshot_matches_final_models(spark, small_tables):
    log = collect_rows(streams.stream_timed_snapshots(spark, small_tables.folder))
    rows_by_ts = group_by_key(log, "snapshot_ts")
    assert len(rows_by_ts) > 1
    last_snapshot = {
        row["gauge"]: (row["centers"], row["weights"])
        for row in rows_by_ts[max(rows_by_ts)]
    }
    final_models = {}
    for key, (_, model) in expected.final_streamed_models(small_tables).items():
        ids = model.heaviest()[::-1]
        final_models[f"{key}.kms"] = (
            [model.centers[i] for i in ids],
            [model.weights[i] for i in ids],
        )
    assert last_snapshot == final_models
