"""Hot keys are split, sizes are checked, and the physical plans have the intended shape."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro.operators.nearest import nearest_center
from kentro.operators.online import cluster_online, online_rule
from kentro.operators.points import by_model
from kentro.plans import tasks
from kentro.plans.lineage import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from kentro.plans.ordering import (
    get_values_at_positions,
    with_position,
    with_previous,
    with_exclusive_prefix_sums,
)
from kentro.plans.skew import skew_safe_left_join, split_groups
from kentro.queries import centroids, neighbors, online, saved_models, vectors, words
from tests import expected
from tests.helpers import (
    CENTERS_SCHEMA,
    LAYOUT_CONFS,
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

HOT_KEY_ROWS = 4000


@pytest.fixture
def skewed(spark):
    """One key has two thirds of the rows; 100 others have 20 each."""
    return spark.range(HOT_KEY_ROWS + 2000).selectExpr(
        "if(id % 3 < 2, -1, id div 60) AS model_key",
        "id AS point_id",
        "array(id * 1d) AS features",
    )


def count_shuffles(frame):
    return get_physical_plan(frame).count("Exchange hashpartitioning")


def test_no_kernel_sees_a_hot_group_whole_or_a_copy_twice(spark, skewed, layout):
    def count(rows, side):
        return pa.record_batch(
            {"key": rows["model_key"][:1], "n": [len(rows)], "m": [len(side)]}
        )

    flood = spark.range(3000).selectExpr("0L", "2L", "array(2d)")
    side = spark.createDataFrame(
        [(-1, 1, [0.0]), (-1, 2, [1.0]), (999, 1, [0.0])], CENTERS_SCHEMA
    )
    schema = StructType.fromDDL("key bigint, n bigint, m bigint")
    calls = by_model(skewed.union(flood)).map_rows(count, schema, side).collect()
    assert sum(call.n for call in calls) == skewed.count()
    assert all(call.m == (2 if call.key == -1 else 0) for call in calls)
    assert layout == "whole" or max(call.n for call in calls) < HOT_KEY_ROWS


def test_positions_and_predecessors_follow_the_order(skewed, layout):
    groups = by_model(skewed, drop_copies=False)
    window = "OVER (PARTITION BY model_key ORDER BY point_id DESC)"
    plain = skewed.selectExpr(
        "point_id",
        f"row_number() {window} - 1 AS position",
        "count(*) OVER (PARTITION BY model_key) AS group_size",
        f"lag(struct(point_id)) {window} AS previous",
    )
    order = [F.desc("point_id")]
    for result in (
        with_position(groups, order),
        with_previous(groups, order, ["point_id"]),
    ):
        columns = result.drop("model_key", "features").columns
        assert collect_sorted_tuples(result, *columns) == collect_sorted_tuples(
            plain, *columns
        )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7],
        range(-50, 3000),
        [i**5 for i in range(-3000, 3000)],
        [
            -(2**63),
            *range(2**40, 2**40 + 60_000, 3),
            *(2**62 + 2**i for i in range(61)),
            2**63 - 1,
        ],
    ],
    ids=["none", "one", "gapless", "thinning", "clumps and extremes"],
)
def test_values_at_positions_are_those_of_a_sort(spark, values):
    rows = spark.createDataFrame([(value,) for value in reversed(values)], "id bigint")
    positions = [*(2**power - 1 for power in range(63)), *range(len(values))[-40:]]
    assert get_values_at_positions(rows, "id", positions) == [
        values[p] for p in positions if p < len(values)
    ]


def test_sums_over_earlier_rows_cross_partitions(spark):
    with settings(spark, LAYOUT_CONFS["spread"]):
        rows = with_exclusive_prefix_sums(
            spark.range(9000).selectExpr("id", "id AS n"), ["id"], ["n"]
        )
        assert collect_sorted_tuples(rows) == [
            (i, i * (i - 1) // 2) for i in range(9000)
        ]


def test_lookup_keeps_every_row_even_of_a_hot_null_key(spark, layout):
    rows = spark.range(6000).selectExpr("nullif(id % 3, 0) AS key", "id")
    table = spark.createDataFrame([(1, "one"), (7, "seven")], "key bigint, name string")
    joined = skew_safe_left_join(rows, table, ["key"], "id")
    assert collect_sorted_tuples(joined, "id", "name") == [
        (i, {1: "one"}.get(i % 3)) for i in range(6000)
    ]
    assert ("Broadcast" in get_physical_plan(joined)) == (layout != "salted")


def test_a_stored_result_joins_its_source_without_adaptive_execution(spark, odd_tables):
    with settings(
        spark, {**LAYOUT_CONFS["salted"], "spark.sql.adaptive.enabled": False}
    ):
        screened = saved_models.screen_candidates(spark, odd_tables.folder)
        assert_same_rows(screened, odd_tables.sql(saved_models.SCREENED_POINTS_SQL))


def test_an_empty_table_has_no_heavy_groups(skewed, layout):
    groups = split_groups(skewed.limit(0), ["model_key"], "point_id")
    assert groups.heavy is None
    assert groups.light_rows().isEmpty()


def test_light_models_are_shuffled_once(spark, skewed):
    centers = spark.createDataFrame([(0, 1, [0.0])], CENTERS_SCHEMA)
    assert count_shuffles(nearest_center(skewed, centers)) == 1
    assert count_shuffles(cluster_online(skewed, online_rule())) == 1


def test_a_heavy_model_is_labelled_without_a_shuffle(spark, skewed):
    with settings(spark, LAYOUT_CONFS["spread"]):
        hot = by_model(skewed.filter("model_key = -1"), drop_copies=False)
        assert "Exchange" not in get_physical_plan(cluster_online(hot, online_rule()))


def test_scans_are_pruned_and_filtered(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(neighbors.nearest_center(spark, small_tables.folder))
    assert "IsNotNull(model_key)" in plan
    assert not any(unused in plan for unused in ("sent_at", "batch_no", "weight"))


def test_rankings_are_cut_before_the_shuffle(spark, small_tables):
    assert "50, Partial" in get_physical_plan(
        saved_models.top_centers(spark, small_tables.folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        vectors.format_vectors,
        vectors.vector_add,
        vectors.vector_distance,
        neighbors.pairwise_distances,
        words.word_count,
    ],
)
def test_row_by_row_work_stays_in_the_jvm_and_joins_on_keys(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables.folder))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query", [online.online_kmeans_keyed, centroids.lloyd_convergence]
)
def test_results_survive_tasks_that_die_halfway(
    spark, odd_tables, monkeypatch, tmp_path, query
):
    gathered = tasks._gathered

    def dying_once(results, schema):
        for batch in gathered(results, schema):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise OSError("simulated loss of a task")

    monkeypatch.setattr(tasks, "_gathered", dying_once)
    with settings(spark, LAYOUT_CONFS["spread"]):
        result = query(spark, odd_tables.folder)
        assert_same_rows(result, getattr(expected, query.__name__)(odd_tables))
    assert (tmp_path / "died").exists()


def test_intermediate_results_go_to_the_shared_folder(spark):
    folder = spark.conf.get(CHECKPOINT_DIR_KEY)
    before = {path for path, _, _ in os.walk(folder)}
    stored = materialize(spark.range(3))
    assert {path for path, _, _ in os.walk(folder)} - before
    assert stored.count() == 3
    assert new_scratch_path(spark, "job").startswith(folder)


def test_a_cluster_never_falls_back_on_a_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
