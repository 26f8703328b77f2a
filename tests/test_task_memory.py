"""Check that peak memory per task does not grow with table size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from kentro.jobs.centroids import lloyd_files
from kentro.kernels.vectors import Vectors, nearest, to_column
from kentro.operators import lloyd
from kentro.operators.approx_nearest import _route_to_sub_cells
from kentro.operators.evaluation import compare_refined_to_full
from kentro.operators.learning import learn_centroids
from kentro.operators.nearest import _is_other_center, _match_batch
from kentro.operators.online import online_rule
from kentro.operators.points import by_model
from kentro.plans.sizing import MAX_TASK_BYTES_KEY, MIN_TASK_BYTES_KEY
from kentro.plans.tasks import serialize_block
from tests.helpers import settings, collect_sorted_tuples, measure_peak_memory

TASK_LIMIT_BYTES = 16_000


def make_vector_column(matrix):
    return to_column(matrix, np.full(len(matrix), matrix.shape[1]))


def make_points_batch(features):
    ids = np.arange(len(features))
    return pa.record_batch(
        {"model_key": ids * 0, "point_id": ids, "features": features}
    )


def profile_full_pass(features, centroids, budget, least_share=0):
    """Run a full pass over the points and return its result, peak memory and initial fit."""
    points = make_points_batch(features)
    serialized = [
        serialize_block(points.slice(offset, 10_000))
        for offset in range(0, len(points), 10_000)
    ]
    blocks = points[: len(serialized)].append_column(
        "block", pa.concat_arrays(serialized)
    )
    speeds = [1.0] * len(centroids)
    fit = pa.record_batch(
        {"centroids": [centroids], "speeds": [speeds], "budget": [budget]}
    )
    return (
        *measure_peak_memory(lambda: lloyd._full_pass(least_share, blocks, fit)),
        fit,
    )


@pytest.fixture
def iterated_bytes(spark, monkeypatch):
    """Record how many bytes of points each run of Lloyd's algorithm would assign to one task."""
    original_by_model, task_sizes = lloyd.by_model, []

    def by_model_spy(*args, **kwargs):
        groups = original_by_model(*args, **kwargs)
        task_sizes.append(groups.task_bytes)
        return groups

    monkeypatch.setattr(lloyd, "by_model", by_model_spy)
    with settings(
        spark, {MIN_TASK_BYTES_KEY: 1000, MAX_TASK_BYTES_KEY: TASK_LIMIT_BYTES}
    ):
        yield task_sizes


def test_full_pass_peak_memory_is_below_total_block_size():
    matrix = np.random.default_rng(1).integers(0, 1000, (1_000_000, 2)).astype(float)
    row, peak_bytes, _ = profile_full_pass(
        make_vector_column(matrix), [[0.0, 500.0], [999.0, 500.0]], budget=0.0
    )
    totals = lloyd._PartialAggregate.added_up(row).totals
    is_left = matrix[:, 0] < 500
    clusters = [matrix[is_left], matrix[~is_left]]
    assert totals.counts.tolist() == [len(cluster) for cluster in clusters]
    assert totals.sums.sum(axis=0).tolist() == [
        cluster.sum(axis=0).tolist() for cluster in clusters
    ]
    assert peak_bytes < 2 * matrix.nbytes


def test_lloyd_files_reserves_task_memory_for_iteration(
    spark, tmp_path, iterated_bytes
):
    (tmp_path / "vectors").write_text("1\n3\n" * 1000)
    fit = lloyd_files(spark, 1, str(tmp_path / "vectors"), str(tmp_path / "output"))
    assert fit.centroids().first().centroid == [2]
    assert iterated_bytes == [TASK_LIMIT_BYTES // 4]


def test_single_long_vector_does_not_pad_whole_model_at_once():
    lengths = np.append(np.ones(400_000, dtype=np.int64), 16)
    vectors = Vectors(np.arange(lengths.sum()) % 10.0, np.arange(len(lengths)), lengths)
    (index, distance), peak_bytes = measure_peak_memory(
        lambda: nearest(vectors, np.array([[0.0], [9.0]]))
    )
    coordinates = vectors.values[:400_000]
    assert (index[:-1] == (coordinates > 4)).all()
    assert (distance[:-1] == np.minimum(coordinates, 9 - coordinates)).all()
    assert peak_bytes < 8 * 16 * len(vectors) / 2


def test_compare_refined_to_full_reserves_task_memory_for_iteration(
    spark, iterated_bytes
):
    points = spark.range(2000).selectExpr(
        "id div 50 AS model_key", "id AS point_id", "array(id % 2 * 2d) AS features"
    )
    errors = compare_refined_to_full(points, online_rule(), 1)
    assert collect_sorted_tuples(errors) == [(key, 50, 50, 50) for key in range(40)]
    assert iterated_bytes == [TASK_LIMIT_BYTES // 4]


def test_map_rows_processes_small_model_in_batches_with_full_side_input(spark):
    def get_batch_sizes(batch, side):
        n_rows = [len(batch)] * len(batch)
        n_side = [len(side)] * len(batch)
        return pa.record_batch(
            {"id": batch["point_id"], "n_side": n_side, "n_rows": n_rows}
        )

    duplicated_df = spark.range(1500).selectExpr(
        "id div 1200 AS model_key", "id div 3 AS point_id"
    )
    side_df = spark.range(250).selectExpr("id div 1000 AS model_key", "id AS center_id")
    schema = StructType.fromDDL("id bigint, n_side bigint, n_rows bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        actual = collect_sorted_tuples(
            by_model(duplicated_df).map_rows(get_batch_sizes, schema, side_df)
        )
    assert [row[:2] for row in actual] == [
        (i, 250 if i < 400 else 0) for i in range(500)
    ]
    assert max(row[2] for row in actual) <= 100


@pytest.mark.parametrize(
    ("may_use", "winners"), [(None, [0, 9000]), (_is_other_center, [10_000, 9000])]
)
def test_single_long_center_does_not_pad_all_centers_at_once(may_use, winners):
    vectors = [[float(i % 10_000)] for i in range(20_000)] + [[-5.0] * 400]
    centers = pa.record_batch(
        {"center_id": np.arange(len(vectors)), "center": vectors}
    )[::-1]
    points = make_points_batch(pa.array([[0.25], [9000.25]]))
    matched, peak_bytes = measure_peak_memory(
        lambda: _match_batch(["center_id"], may_use, points, centers)
    )
    assert matched["center_id"].to_pylist() == winners
    assert matched["distance"].to_pylist() == [0.25, 0.25]
    assert peak_bytes < 8 * 400 * len(vectors) / 4


def test_points_routed_to_every_cell_are_replicated_in_small_batches():
    rng = np.random.default_rng(2)
    cells = np.arange(100)
    points = make_points_batch(make_vector_column(rng.random((200, 300))))
    points = points.append_column("reach", pa.repeat(1e6, 200))
    centers = make_vector_column(rng.random((100, 2)))
    pivots = pa.record_batch(
        {"center_id": cells, "center": centers, "radius": cells + 1.0}
    )
    batches = list(_route_to_sub_cells(points, pivots))
    routes = pa.concat_batches(batches).select(["point_id", "model_key"]).to_pydict()
    assert sorted(zip(*routes.values())) == [
        (i, cell) for i in range(200) for cell in range(100)
    ]
    assert max(batch.nbytes for batch in batches) < 2 << 20


@pytest.mark.parametrize("by_way_of_a_border", [False, True])
def test_long_boundary_vectors_do_not_overload_iteration_task(by_way_of_a_border):
    interior_vectors = [[float(i % 2 * 100)] for i in range(10_000)]
    boundary_vectors = [[50 + i / 1000] + [0.0] * 99 for i in range(1, 201)]
    features = pa.array(interior_vectors + boundary_vectors)
    min_fraction = 1 / 8 if by_way_of_a_border else 0
    row, _, fit = profile_full_pass(
        features, [[0.0], [100.0]], budget=0.02, least_share=min_fraction
    )
    aggregate = lloyd._PartialAggregate.added_up(
        lloyd._border_pass(row, fit) if by_way_of_a_border else row
    )
    assert aggregate.totals.counts.sum() + len(aggregate.undecided) == len(features)
    assert (
        0
        < len(aggregate.undecided["features"].flatten())
        <= 0.04 * len(features.flatten())
    )


def test_learn_centroids_reserves_task_memory_for_iteration(spark, iterated_bytes):
    vectors = spark.range(2048).selectExpr("array(double(id)) AS features")
    assert collect_sorted_tuples(learn_centroids(vectors, 1)) == [(0, [1023.5], 2048)]
    assert iterated_bytes == [TASK_LIMIT_BYTES // 4]
