"""Tests for Lloyd's algorithm and centroid training."""

import random
from unittest.mock import patch

import pytest

from kentro.kernels.lloyd import StoppingCriteria
from kentro.operators.centroids import lloyd_seeds
from kentro.operators.learning import label_vectors, learn_centroids
from kentro.operators.lloyd import lloyd
from kentro.plans.lineage import materialize
from kentro.plans.sizing import MAX_TASK_BYTES_KEY
from kentro.plans.skew import GroupSplit
from tests import brute_force as brute
from tests.helpers import (
    LAYOUT_CONFS,
    POINTS_SCHEMA,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
)


def make_points_df(spark, vectors):
    return spark.createDataFrame(
        [(0, i, vector) for i, vector in enumerate(vectors)], POINTS_SCHEMA
    )


def make_features_df(spark, vectors):
    return spark.createDataFrame(
        [(vector,) for vector in vectors], "features array<double>"
    )


def assert_fit_matches_brute_force(spark, max_iterations):
    rng = random.Random(2)
    vectors = [
        [rng.random() for _ in range(rng.choice([2] * 30 + [1, 9]))] for _ in range(500)
    ]
    points_df = make_points_df(spark, vectors)
    fit = lloyd(
        points_df, lloyd_seeds(points_df, 5, "spread"), StoppingCriteria(max_iterations)
    ).stored()
    seeds = brute.seeds(vectors, "spread", 5)
    centroids, labels, history = brute.lloyd(
        vectors, seeds, max_iterations=max_iterations
    )
    expected_clusters = [
        {"cluster_id": i, "centroid": centroid, "n_members": (labels == i).sum()}
        for i, centroid in enumerate(centroids)
    ]
    assert_same_rows(fit.centroids().drop("model_key", "weight"), expected_clusters)
    assert_same_rows(fit.history().drop("model_key"), history)


def test_empty_cluster_keeps_its_centroid_and_can_regain_members(spark):
    points_df = make_points_df(spark, [[0.0], [1.0], [10.0], [11.0]])
    fit = lloyd(points_df, lloyd_seeds(points_df, 2, "leading")).stored()
    assert collect_sorted_tuples(fit.centroids(), "cluster_id", "centroid") == [
        (0, [10.5]),
        (1, [0.5]),
    ]
    history = collect_sorted_tuples(fit.history(), "iteration", "n_empty", "shift")
    assert history == [(1, 1, 5.5), (2, 0, 5.5), (3, 0, 0)]


def test_mean_of_ragged_vectors_treats_missing_components_as_zero(spark):
    points_df = make_points_df(spark, [[2.0, 4.0], [4.0]])
    assert lloyd(
        points_df, lloyd_seeds(points_df, 1, "spread")
    ).centroids().first().centroid == [3, 2]


def test_iterations_match_brute_force_in_every_layout(spark, layout):
    assert_fit_matches_brute_force(spark, max_iterations=8)


@pytest.mark.parametrize("lengths", [[1], [1] * 20 + [2, 20]], ids=["even", "ragged"])
def test_rounding_does_not_change_tie_breaking_across_layouts(spark, layout, lengths):
    rng = random.Random(1)
    vectors_by_model = {
        key: [
            [rng.randrange(30 + 10 * key) / 10] * lengths[i % len(lengths)]
            for i in range(1500)
        ]
        for key in range(6)
    }
    rows = [
        (key, i, vector)
        for key, vectors in vectors_by_model.items()
        for i, vector in enumerate(vectors)
    ]
    points_df = spark.createDataFrame(rows, POINTS_SCHEMA)
    centroids_df = lloyd(
        points_df, lloyd_seeds(points_df, 30, "spread"), StoppingCriteria(4)
    ).centroids()
    expected = []
    for key, vectors in vectors_by_model.items():
        centroids, labels, _ = brute.lloyd(
            vectors, brute.seeds(vectors, "spread"), None, 4
        )
        expected += [
            (key, i, centroid, (labels == i).sum())
            for i, centroid in enumerate(centroids)
        ]
    assert (
        collect_sorted_tuples(
            centroids_df, "model_key", "cluster_id", "centroid", "n_members"
        )
        == expected
    )


def test_stops_when_relative_improvement_is_below_min_gain(spark):
    rng = random.Random(3)
    points_df = make_points_df(
        spark, [[rng.random(), rng.random()] for _ in range(2000)]
    )
    fit = lloyd(
        points_df,
        lloyd_seeds(points_df, 20, "leading"),
        StoppingCriteria(min_gain=1e-3),
    )
    errors = [
        error
        for _, error in collect_sorted_tuples(
            fit.history(), "iteration", "squared_error"
        )
    ]
    gains = [1 - after / before for before, after in zip(errors, errors[1:])]
    assert len(errors) > 10 and 0 < gains[-1] < 1e-3 <= min(gains[:-1])


def test_merges_partial_aggregates_when_model_spans_many_tasks(spark):
    with settings(spark, {MAX_TASK_BYTES_KEY: 600}):
        assert_fit_matches_brute_force(spark, max_iterations=2)


@pytest.mark.parametrize("route", ["spread", "salted"])
def test_large_model_iterates_mostly_on_boundary_points(spark, route):
    rng = random.Random(5)
    vectors = [
        [rng.random() for _ in range(rng.choice([2] * 200 + [1, 3]))]
        for _ in range(5000)
    ]
    points_df = make_points_df(spark, vectors)
    seeds_df = materialize(lloyd_seeds(points_df, 6, "spread"))
    single_task_fit = lloyd(points_df, seeds_df, StoppingCriteria(20)).stored()
    map_heavy_patch = patch.object(
        GroupSplit, "map_heavy", autospec=True, side_effect=GroupSplit.map_heavy
    )
    with settings(spark, LAYOUT_CONFS[route]), map_heavy_patch as map_heavy_spy:
        distributed_fit = lloyd(points_df, seeds_df, StoppingCriteria(20)).stored()
    assert collect_sorted_tuples(distributed_fit.centroids()) == collect_sorted_tuples(
        single_task_fit.centroids()
    )
    assert_same_rows(
        distributed_fit.history(),
        [row.asDict() for row in single_task_fit.history().collect()],
    )
    n_full_passes = sum(
        "block" in call.args[1].columns for call in map_heavy_spy.call_args_list
    )
    assert n_full_passes <= single_task_fit.history().count() / 2


def test_skips_models_without_seeds(spark):
    points_df = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [2.0])], POINTS_SCHEMA)
    fit = lloyd(points_df, lloyd_seeds(points_df.filter("model_key = 1"), 3, "spread"))
    assert collect_sorted_tuples(fit.centroids(), "model_key", "centroid") == [
        (1, [2.0])
    ]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="max_iterations"):
        StoppingCriteria(0)
    with pytest.raises(ValueError, match="k must"):
        lloyd_seeds(make_points_df(spark, [[1.0]]), 0, "spread")


def test_distinct_vectors_become_centroids_when_fewer_than_k(spark):
    centroids_df = learn_centroids(
        make_features_df(spark, [[1.0, 1.0]] * 500 + [[2.0], [9.0, 0.5]]), 30
    )
    assert collect_sorted_tuples(centroids_df, "centroid", "n_points") == [
        ([1, 1], 500),
        ([2], 1),
        ([9, 0.5], 1),
    ]


def test_learned_centroids_group_held_out_points_by_source(spark):
    rng = random.Random(4)

    def sample_vectors(sizes):
        sources = [source for source, size in enumerate(sizes) for _ in range(size)]
        return [[rng.gauss(100 * source, 3), rng.gauss(0, 3)] for source in sources]

    centroids_df = materialize(
        learn_centroids(make_features_df(spark, sample_vectors([900, 300, 40, 3])), 4)
    )
    labeled_rows = label_vectors(
        make_features_df(spark, sample_vectors([20] * 4)), centroids_df
    ).collect()
    source_cluster_pairs = {
        (round(row.features[0] / 100), row.cluster_id) for row in labeled_rows
    }
    assert len(labeled_rows) == 80
    assert sorted(cluster_id for _, cluster_id in source_cluster_pairs) == [0, 1, 2, 3]
