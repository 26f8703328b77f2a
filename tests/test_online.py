"""Tests for online k-means: worked examples and consistent results across execution paths."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kentro.kernels import online as kernels
from kentro.operators import online
from kentro.operators.models import centers_with_weights, get_top_centers, update_models
from kentro.operators.online import (
    cluster_online,
    doubling_epochs,
    online_rule,
    two_stage_rule,
)
from kentro.operators.points import to_points, filter_valid_points
from kentro.operators.snapshots import explode_clusters, recluster, take_snapshots
from kentro.plans.lineage import materialize
from kentro.plans.sizing import MAX_TASK_BYTES_KEY
from kentro.sources.checkpoints import MODELS_SCHEMA
from tests import expected
from tests.brute_force import OnlineModel
from tests.helpers import (
    POINTS_SCHEMA,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
)

OUTCOME_COLUMNS = "point_id role center_id distance cost"


def make_1d_points(spark, coordinates):
    return spark.createDataFrame(
        [(0, i, [float(x)]) for i, x in enumerate(coordinates, 1)], POINTS_SCHEMA
    )


def make_drifting_points(count):
    """Generate points with a drifting mean, so a model of earlier points never fits later ones."""
    rng = random.Random(3)
    return [
        {
            "model_key": "a",
            "point_id": i * i,
            "features": [rng.gauss(i, 9), rng.gauss(0, 9)],
        }
        for i in range(count)
    ]


def test_cost_grows_tenfold_after_opening_k_centers(spark):
    coordinates = [*range(0, 260, 10), 10, *range(1000, 17000, 1000)]
    result_df = materialize(
        cluster_online(make_1d_points(spark, coordinates), online_rule(16))
    )
    assert collect_sorted_tuples(result_df, *OUTCOME_COLUMNS.split()) == [
        *((i, "seed", i, 0, None) for i in range(1, 27)),
        (27, "assigned", 2, 0, None),
        *((i, "opened", i - 1, 0, 500) for i in range(28, 43)),
        (43, "opened", 42, 0, 5000),
    ]
    assert centers_with_weights(result_df).agg(F.sum("weight")).first()[0] == 43


def test_two_stage_assigns_points_at_existing_centers_in_first_stage(spark):
    points_df = make_1d_points(spark, [*range(0, 110, 10), 1000, 10000, 1000, 0])
    result_df = cluster_online(points_df, two_stage_rule(16), epoch=F.col("point_id"))
    assert collect_sorted_tuples(
        result_df.filter("point_id > 11"), "point_id", "stage", "center_id", "cost"
    ) == [
        (12, 2, 12, 5000),
        (13, 2, 13, 50000),
        (14, 1, 12, None),
        (15, 1, 1, None),
    ]


def test_duplicate_seeds_do_not_make_every_point_a_center(spark):
    result_df = cluster_online(make_1d_points(spark, [1] * 27), online_rule(16)).filter(
        "point_id = 27"
    )
    assert collect_sorted_tuples(result_df, "role", "center_id", "model_cost") == [
        ("assigned", 1, 1e-9)
    ]


@pytest.mark.parametrize("build", [online_rule, two_stage_rule])
def test_k_below_minimum_is_clamped_with_warning(build):
    with pytest.warns(UserWarning, match="k=3 is below the minimum"):
        assert build(3) == build(16)


def test_clustering_drifting_points_matches_sequential_reference(spark, layout):
    points = make_drifting_points(700)
    result_df = cluster_online(
        spark.createDataFrame(points).repartition(5), online_rule(16)
    )
    expected_rows = expected.run(OnlineModel(16), points)
    assert_same_rows(
        result_df.select(*OUTCOME_COLUMNS.split()),
        expected.select_columns(expected_rows, OUTCOME_COLUMNS),
    )


def test_two_stage_epochs_are_independent_of_partitioning(spark, layout):
    points = make_drifting_points(600)
    points_df = spark.createDataFrame(points)
    columns = f"{OUTCOME_COLUMNS} stage n_known"
    result_df = cluster_online(
        points_df, two_stage_rule(50), epoch=doubling_epochs(points_df)
    )
    expected_rows = expected.run(
        OnlineModel(7, math.sqrt), points, lambda i: i.bit_count() == 1
    )
    assert_same_rows(
        result_df.select(*columns.split()),
        expected.select_columns(expected_rows, columns),
    )


def test_incremental_runs_match_single_run(spark):
    rng = random.Random(5)
    points_df = make_1d_points(spark, [rng.randint(0, 9999) for _ in range(150)])
    rule = online_rule(16)
    models_df = spark.createDataFrame([], MODELS_SCHEMA)
    incremental_rows = []
    for first_id, last_id in ((1, 5), (6, 26), (27, 42), (43, 150)):
        batch_df = points_df.filter(F.col("point_id").between(first_id, last_id))
        assignments_df = materialize(cluster_online(batch_df, rule, models_df))
        models_df = materialize(update_models(models_df, assignments_df))
        incremental_rows += collect_sorted_tuples(
            assignments_df, *OUTCOME_COLUMNS.split()
        )
    single_run_df = materialize(cluster_online(points_df, rule))
    assert incremental_rows == collect_sorted_tuples(
        single_run_df, *OUTCOME_COLUMNS.split()
    )
    columns = ("center_id", "center", "weight")
    assert collect_sorted_tuples(models_df, *columns) == collect_sorted_tuples(
        centers_with_weights(single_run_df), *columns
    )


@pytest.mark.parametrize(
    "rule, brute_rule",
    [(online_rule(), (30, None)), (two_stage_rule(), (3, math.sqrt))],
)
def test_saved_models_exceeding_task_size_limit_resume_exactly(
    spark, monkeypatch, rule, brute_rule
):
    rng = random.Random(7)

    def sample_vector(value_range=3000):
        return [float(rng.randrange(value_range)), float(rng.randrange(value_range))]

    states = {
        0: (
            0.0,
            [sample_vector() for _ in range(300)] + [[5.0], [5.0, 0.0], [5.0, 1.0]],
        ),
        1: (math.nan, [sample_vector(12) for _ in range(300)]),
        2: (4e4, [sample_vector() for _ in range(300)]),
        3: (None, [sample_vector() for _ in range(5)]),
    }
    model_rows = [
        (key, 30, cost, 2, 2 * i, c, 1)
        for key, (cost, centers) in states.items()
        for i, c in enumerate(centers, 1)
    ]
    points = [
        {"model_key": i % 4, "point_id": i, "features": sample_vector()}
        for i in range(300)
    ]
    original_cluster = kernels.cluster
    expected_rows = []

    def cluster_with_center_limit(rule, rows, history):
        if len(history) > 5:
            raise RuntimeError("A task got all centers of a large model")
        return original_cluster(rule, rows, history)

    monkeypatch.setattr(kernels, "cluster", cluster_with_center_limit)
    for key, (cost, centers) in states.items():
        reference_model = OnlineModel(
            *brute_rule, {2 * i: c for i, c in enumerate(centers, 1)}, cost, 2
        )
        expected_rows += expected.run(reference_model, points[key::4])
    columns = f"{OUTCOME_COLUMNS} stage"
    models_df = spark.createDataFrame(model_rows, MODELS_SCHEMA)
    with settings(spark, {MAX_TASK_BYTES_KEY: 12_000}):
        result_df = cluster_online(spark.createDataFrame(points), rule, models_df)
        assert_same_rows(
            result_df.select(*columns.split()),
            expected.select_columns(expected_rows, columns),
        )


def test_operators_chain_from_source_table_to_centroids(spark):
    trips_df = spark.range(400).selectExpr(
        "'city ' || id % 2 AS city",
        "id AS trip_id",
        "id * 7 % 90 AS minutes",
        "id / 8 AS fare",
    )
    points_df = filter_valid_points(
        to_points(trips_df, "city", "trip_id", ["minutes", "fare"])
    )
    snapshots_df = take_snapshots(
        centers_with_weights(cluster_online(points_df, online_rule(k=30)))
    )
    cluster_counts_df = (
        explode_clusters(recluster(snapshots_df, k=8), "model_key")
        .groupBy("model_key")
        .count()
    )
    assert collect_sorted_tuples(cluster_counts_df) == [("city 0", 8), ("city 1", 8)]


def test_top_centers_breaks_weight_ties_by_lowest_id(spark):
    rows = [(0, 1, 5), (0, 2, 9), (0, 3, 5), (0, 4, None)]
    centers_df = spark.createDataFrame(
        rows, "model_key bigint, center_id bigint, weight bigint"
    )
    top_centers_df = get_top_centers(centers_df, 2)
    assert collect_sorted_tuples(top_centers_df, "rank", "center_id", "center_no") == [
        (1, 2, 1),
        (2, 1, 0),
    ]


@pytest.mark.parametrize("resumed", [False, True])
def test_batched_small_models_match_per_model_clustering(spark, monkeypatch, resumed):
    rng = random.Random(11)
    point_rows = []
    model_rows = []
    for key in range(300):
        width, value_range = rng.choice([1, 2, 2, 3, 8, 64]), rng.choice([1, 4, 10_000])

        def sample_vector(scale=1):
            length = rng.choice([width] * 20 + [1, width + 3])
            return [scale * rng.randrange(value_range) / 7 for _ in range(length)]

        n_points = 700 if key == 0 else rng.choice([0, 1, 5, 30, 64])
        point_rows += [
            (key, 1000 * key + i, sample_vector(1 + i // 20)) for i in range(n_points)
        ]
        n_centers, k = rng.choice([0, 0, 3, 25, 60]), rng.choice([None, 3, 16, 20])
        cost = (
            rng.choice([0.01, 50.0])
            if n_centers == 60
            else rng.choice([None, None, 2.0])
        )
        model_state = {
            "model_key": key,
            "k": k,
            "cost": cost,
            "openings": rng.randrange(16),
        }
        centers = [
            {"center_id": 2 * i + 5, "center": sample_vector()}
            for i in range(n_centers)
        ]
        model_rows += [
            {**model_state, **center} for center in centers or [{}] * (key % 2)
        ]
    rng.shuffle(model_rows)
    points_df = spark.createDataFrame(point_rows + point_rows[::7], POINTS_SCHEMA)
    models_df = spark.createDataFrame(model_rows, MODELS_SCHEMA) if resumed else None
    original_cluster = kernels.cluster

    def cluster_large_model_only(rule, points, *history):
        if len(points) != 700:
            raise ValueError("a small model was set up by itself")
        return original_cluster(rule, points, *history)

    def skip_batched_clustering(rule, points, model_indices, *history):
        return points[:0], model_indices[: model_indices[-1] + 1] < 0

    def run_with_patched_kernel(module, name, kernel):
        with monkeypatch.context() as patch:
            patch.setattr(module, name, kernel)
            return collect_sorted_tuples(
                cluster_online(points_df, online_rule(16), models_df)
            )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}):
        batched_rows = run_with_patched_kernel(
            kernels, "cluster", cluster_large_model_only
        )
    assert len(batched_rows) == len(point_rows)
    assert batched_rows == run_with_patched_kernel(
        online, "cluster_in_step", skip_batched_clustering
    )
