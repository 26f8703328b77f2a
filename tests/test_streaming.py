"""Check that streaming jobs restart after a mid-batch failure without data loss or duplicates."""

import math
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kentro import cli
from kentro.operators.online import cluster_online, online_rule
from kentro.operators.points import filter_valid_points
from kentro.operators.snapshots import explode_clusters, recluster
from kentro.operators.transforms import explode_vector
from kentro.operators.words import frequent_words
from kentro.queries import streams
from kentro.sources.snapshot_log import parse_snapshots, filter_snapshot_lines
from kentro.sources.steps import format_step_name
from kentro.sources.tables import SCHEMAS, read_table
from kentro.streaming import files, keyed, logs, online_run, scoring, words
from kentro.streaming.clustering import two_stage_cluster_stream
from kentro.streaming.deliveries import STEP_BYTES, drain, read_parquet_stream
from kentro.streaming.online_run import (
    OnlineRun,
    assignments_table,
    load_current_models,
)
from tests import brute_force as brute
from tests import expected
from tests.helpers import (
    assert_same_rows,
    failing_commit,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


def run_once(start_query):
    query = start_query()
    try:
        drain(query)
    finally:
        query.stop()


def write_input_file(path, text, second):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (1_700_000_000 + second,) * 2)


def job_paths(base_dir):
    return [str(base_dir / name) for name in ("input", "output", "checkpoint")]


def write_points(spark, path, rows):
    spark.createDataFrame(
        [(*row, None) for row in rows], SCHEMAS["points"]
    ).write.parquet(path)


@pytest.fixture
def run_with_restarts(spark, odd_tables, tmp_path):
    """Stop a job after its first input, inject a failure on the remaining input, then restart it."""

    def run(job, inputs, failing_table, initial_filter="batch_no <= 1", **kwargs):
        paths = {
            name: str(tmp_path / name)
            for name in (*inputs, "output_path", "checkpoint_path")
        }
        if inputs["input_path"] != "points":
            kwargs["file_format"] = "parquet"

        def write_inputs(name, condition):
            for parameter, table in inputs.items():
                df = read_table(spark, odd_tables.folder, table).filter(condition)
                df.repartition(2).write.parquet(f"{paths[parameter]}/{name}")

        def start_query():
            return job(spark, **paths, **kwargs)

        write_inputs("first", initial_filter)
        run_once(start_query)
        write_inputs(
            "rest",
            f"NOT ({initial_filter})" if "batch_no" in initial_filter else "true",
        )
        with failing_commit(failing_table), pytest.raises(StreamingQueryException):
            run_once(start_query)
        run_once(start_query)
        return paths["output_path"]

    return run


def assert_table_equals(df, expected_rows):
    expected_rows = list(expected_rows)
    assert_same_rows(df.select(*expected_rows[0]), expected_rows)


def test_ingest(spark, odd_tables, run_with_restarts):
    output = run_with_restarts(
        files.stream_ingest, {"input_path": "vector_lines"}, "quarantine"
    )
    sql_template = "SELECT line_id, {} FROM parsed_lines WHERE features IS {}"
    points = expected.read(odd_tables, sql_template.format("features", "NOT NULL"))
    assert_table_equals(files.points_table(spark, output).read(), points)
    malformed = expected.read(odd_tables, sql_template.format("line", "NULL"))
    assert_table_equals(files.quarantine_table(spark, output).read(), malformed)


def test_two_stage_clustering(spark, odd_tables, run_with_restarts):
    inputs = {"input_path": "vector_lines"}
    output = run_with_restarts(files.stream_two_stage, inputs, "centers", target_k=50)
    assignments = (
        assignments_table(spark, output).read().withColumnRenamed("point_id", "line_id")
    )
    assert_table_equals(assignments, expected.stream_two_stage_kmeans(odd_tables))


def test_keyed_clustering_and_snapshots(spark, odd_tables, run_with_restarts):
    output = run_with_restarts(
        keyed.stream_snapshots, {"input_path": "points"}, "snapshots", k=30
    )
    assignments = assignments_table(spark, output)
    snapshots = keyed.snapshots_table(spark, output)
    assert_table_equals(assignments.read(), expected.stream_online_kmeans(odd_tables))
    assert_table_equals(snapshots.read(), expected.stream_snapshots(odd_tables))
    invalid_sql = "SELECT point_id FROM points ANTI JOIN valid_points USING (point_id)"
    assert_table_equals(
        spark.read.parquet(f"{output}/quarantine"),
        expected.read(odd_tables, invalid_sql),
    )


def test_replayed_steps_and_compaction_do_not_change_results(
    spark, odd_tables, tmp_path
):
    points = filter_valid_points(
        read_table(spark, odd_tables.folder, "points"), "batch_no"
    )
    for batch_no in (0, 0, 2, 0, 2, 10, 2):
        run = OnlineRun(spark, online_rule(), str(tmp_path), consolidate_every=2)
        run.advance(
            format_step_name(batch_no), points.filter(F.col("batch_no") == batch_no)
        )
    assignments = assignments_table(spark, str(tmp_path)).read()
    assert_table_equals(assignments, expected.stream_online_kmeans(odd_tables))
    assert len(list(tmp_path.glob("models/step=*"))) == 1
    centers = [
        {
            "model_key": key,
            "center_id": i,
            "weight": n,
            "cost": m.cost,
            "openings": m.openings,
        }
        for key, (_, m) in expected.final_streamed_models(odd_tables).items()
        for i, n in m.weights.items()
    ]
    assert_table_equals(load_current_models(spark, str(tmp_path)), centers)


def test_current_centroids(spark, odd_tables, run_with_restarts):
    output = run_with_restarts(
        keyed.stream_centroids, {"input_path": "points"}, "centroids", k=30
    )
    current = explode_vector(keyed.centroids_table(spark, output).current(), "centroid")
    assert_table_equals(current, expected.stream_current_centroids(odd_tables))


def test_weights(spark, odd_tables, run_with_restarts):
    output = run_with_restarts(
        scoring.stream_weights,
        {"input_path": "points"},
        "weights",
        models_path=odd_tables.folder,
    )
    weights = scoring.weights_table(spark, odd_tables.folder, output).current()
    assert_table_equals(weights, odd_tables.sql(streams.RUNNING_WEIGHTS_SQL))


def test_screening_with_feedback(spark, odd_tables, run_with_restarts):
    inputs = {"input_path": "points", "feed_path": "center_feed"}
    output = run_with_restarts(
        scoring.stream_screen, inputs, "assigned", models_path=odd_tables.folder
    )
    screened = expected.group_by_key(
        odd_tables.sql(streams.SCREENED_WITH_FEEDBACK_SQL), "is_candidate"
    )
    assert_table_equals(scoring.candidates_table(spark, output).read(), screened[True])
    assert_table_equals(scoring.assigned_table(spark, output).read(), screened[False])


def test_redelivered_log_lines_are_deduplicated(
    spark, odd_tables, run_with_restarts, tmp_path
):
    inputs = {"input_path": "report_log"}
    output = run_with_restarts(
        logs.stream_recluster, inputs, "quarantine", "line_id > 30", k=30
    )
    history = explode_vector(logs.history_table(spark, output).read(), "centroid")
    assert_table_equals(history, expected.stream_recluster(odd_tables))
    assert list(tmp_path.glob("checkpoint_path/state/**/*.sst"))


def test_plain_vector_files_are_clustered_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "vectors"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    command = [
        "stream-cluster-files",
        "16",
        str(input_dir),
        output,
        str(tmp_path / "state"),
        "--once",
    ]
    write_input_file(input_dir / "c.csv", "3\n", second=1)
    write_input_file(input_dir / "b.csv", "1\n\n2\n", second=1)
    cli.main(command)
    write_input_file(input_dir / "a.csv", "4\n", second=2)
    cli.main(command)
    assignments = assignments_table(spark, output).read()
    assert collect_sorted_tuples(assignments, "center_id", "features") == [
        (i, [i]) for i in (1, 2, 3, 4)
    ]
    assert collect_sorted_tuples(files.quarantine_table(spark, output).read()) == [
        (2, "b.csv", "", 0)
    ]


def test_output_lines_are_independent_of_file_batching(spark, tmp_path):
    rng = random.Random(8)
    vectors = [
        [float(rng.randrange(5000)), float(rng.randrange(5000))] for _ in range(300)
    ]
    texts = [
        "x,y\n" + "".join(f"{x},{y}\n" for x, y in vectors[n : n + 150])
        for n in (0, 150)
    ]
    model = brute.OnlineModel(30)
    center_ids = [
        model.take(point_no, v)["center_id"] for point_no, v in enumerate(vectors, 1)
    ]
    expected_lines = sorted(
        (f"({i},{brute.vector_text(v)})",) for i, v in zip(center_ids, vectors)
    )

    def run_job(base_dir):
        paths = job_paths(base_dir)
        run_once(
            lambda: files.stream_cluster_files(spark, 30, *paths, write_lines=True)
        )

    incremental_dir = tmp_path / "apart"
    bulk_dir = tmp_path / "together"
    for second, name in enumerate(["z.csv", "a.csv"]):
        for base_dir in (incremental_dir, bulk_dir):
            write_input_file(base_dir / "input" / name, texts[second], second)
        run_job(incremental_dir)
    with settings(spark, {STEP_BYTES: 1500}):
        with failing_commit("lines", after=1), pytest.raises(StreamingQueryException):
            run_job(bulk_dir)
        run_job(bulk_dir)
    tables = [
        files.assignment_lines_table(spark, str(d / "output"))
        for d in (incremental_dir, bulk_dir)
    ]
    assert [len(table.steps()) for table in tables] == [2, 3]
    assert [collect_sorted_tuples(table.read()) for table in tables] == [
        expected_lines,
        expected_lines,
    ]


def test_many_small_directories_are_coalesced_into_few_tasks(spark, tmp_path):
    n_files = 300
    paths = job_paths(tmp_path)
    tracker = spark.sparkContext.statusTracker()
    for file_no in range(1, n_files + 1):
        write_input_file(
            tmp_path / "input" / f"{file_no:03d}" / "part", f"{file_no}\n", second=1
        )
    original_conf = spark.conf.getAll
    query = files.stream_lines(spark, *paths)
    assert query.id in [active_query.id for active_query in spark.streams.active]
    run_once(lambda: query)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) < n_files / 10
    lines = collect_sorted_tuples(
        files.lines_table(spark, paths[1]).read(), "line_id", "line"
    )
    assert lines == [(file_no, str(file_no)) for file_no in range(1, n_files + 1)]
    assert (
        spark.conf.getAll == original_conf
        and SparkSession.builder.getOrCreate() is spark
    )


def test_session_built_with_application_config_can_read_stream(spark, tmp_path):
    options = {"spark.task.maxFailures": "7"}
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    points = read_parquet_stream(session, str(tmp_path), "points")
    assert points.isStreaming and points.sparkSession is session


def test_lines_are_numbered_exactly_once_after_failure(spark, tmp_path):
    paths = job_paths(tmp_path)
    write_input_file(tmp_path / "input" / "b", "one\ntwo\n", second=1)
    with failing_commit("lines", once_written=True), pytest.raises(
        StreamingQueryException
    ):
        run_once(lambda: files.stream_lines(spark, *paths))
    write_input_file(tmp_path / "input" / "a", "three", second=2)
    run_once(lambda: files.stream_lines(spark, *paths))
    lines = collect_sorted_tuples(files.lines_table(spark, paths[1]).read())
    assert lines == [(1, "b", "one", 0), (2, "b", "two", 0), (3, "a", "three", 1)]


def test_points_are_deduplicated_across_parts_of_a_batch(spark, odd_tables, tmp_path):
    (input_dir, output, checkpoint), models_path = (
        job_paths(tmp_path),
        odd_tables.folder,
    )
    for part, ids in enumerate([(1, 2), (1, 2, 3)]):
        write_points(spark, f"{input_dir}/{part}", [(i, 0, [float(i)], 5) for i in ids])
        run_once(
            lambda: keyed.stream_cluster_points(
                spark, 30, input_dir, output, checkpoint
            )
        )
        run_once(
            lambda: scoring.stream_weights(
                spark, input_dir, models_path, output, f"{checkpoint}2"
            )
        )
    assignments = assignments_table(spark, output).read()
    assert collect_sorted_tuples(assignments, "point_id", "center_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    weights = scoring.weights_table(spark, odd_tables.folder, output)
    current_total, initial_total = (
        df.agg(F.sum("weight")) for df in (weights.current(), weights.current(""))
    )
    assert current_total.first()[0] - initial_total.first()[0] == 3


def test_batch_shuffles_and_writes_only_affected_model(spark, tmp_path, monkeypatch):
    paths, captured_models = job_paths(tmp_path), []
    write_points(
        spark, f"{paths[0]}/0", [(key, key, [1.0], 0) for key in range(10_001)]
    )
    write_points(spark, f"{paths[0]}/1", [(20_000, 7, [9.0], 1)])

    def cluster_online_spy(points, rule, models, **kwargs):
        captured_models.append(models)
        return cluster_online(points, rule, models, **kwargs)

    monkeypatch.setattr(online_run, "cluster_online", cluster_online_spy)
    run_once(lambda: keyed.stream_centroids(spark, 30, *paths))
    assert collect_sorted_tuples(captured_models[1], "model_key") == [(7,)]
    assert "hashpartitioning" not in get_physical_plan(captured_models[1])
    step_paths = [
        str(step)
        for step in tmp_path.glob("output/*/step=*49")
        if "quar" not in str(step)
    ]
    assert len(step_paths) == 4
    assert all(
        set(collect_sorted_tuples(spark.read.parquet(step), "model_key")) == {(7,)}
        for step in step_paths
    )
    assert keyed.centroids_table(spark, paths[1]).current().count() == 10_002


def test_user_supplied_stateful_stream_recovers_from_failure(spark, tmp_path):
    input_dir, output, checkpoint = job_paths(tmp_path)
    rng = random.Random(9)
    schema = "model_key string, point_id bigint, features array<double>"
    rows = [("a", i, [float(rng.randrange(999))], i // 60) for i in range(120)]

    def start_clustering():
        points = spark.readStream.json(
            f"{input_dir}/*", f"{schema}, batch_no int"
        ).dropDuplicates()
        return two_stage_cluster_stream(50, points, output, checkpoint)

    def write_batch(batch_no):
        df = spark.createDataFrame(
            rows[: 60 * (batch_no + 1)], f"{schema}, batch_no int"
        )
        df.write.json(f"{input_dir}/{batch_no}")

    write_batch(0)
    with failing_commit("centers"), pytest.raises(StreamingQueryException):
        run_once(lambda: start_clustering().query)
    write_batch(1)
    clustered = start_clustering()
    run_once(lambda: clustered.query)
    run_once(
        lambda: clustered.assignments.writeStream.start(
            None, "memory", queryName="passed_on"
        )
    )
    points = [
        dict(zip(["model_key", "point_id", "features", "batch_no"], row))
        for row in rows
    ]
    expected_rows = expected.run_by_delivery(brute.OnlineModel(7, math.sqrt), points)
    assert_table_equals(spark.table("passed_on"), expected_rows)


def test_idle_timer_logs_every_tick_or_reports_it_missed(spark, tmp_path):
    message = spark.sql("SELECT 1L AS model_key, '1.kms: [[1.0]] [1]' AS message")
    keyed.messages_table(spark, str(tmp_path)).upsert(
        format_step_name(0), lambda: message
    )
    log = keyed.log_table(spark, str(tmp_path))
    for n_ticks, pause_seconds in ((5, 2), (6, 0)):
        query = keyed.stream_timed_snapshots(
            spark, *[str(tmp_path)] * 2, str(tmp_path / "clock")
        )
        while len(log.steps()) < n_ticks and not query.awaitTermination(0.05):
            pass
        query.stop()
        time.sleep(pause_seconds)
    ticks = list(map(int, log.steps()))
    text = str(collect_sorted_tuples(log.read()))
    n_missed = sum(map(int, re.findall(r"WARN .*?missed ticks: (\d+)", text)))
    assert text.count(".kms") == len(ticks) == ticks[-1] - ticks[0] + 1 - n_missed
    assert n_missed >= 1 and ticks[4] - ticks[1] <= 4


def test_unchanged_snapshots_are_logged_at_every_tick_but_stored_once(spark, tmp_path):
    base_dir = str(tmp_path)
    messages = keyed.messages_table(spark, base_dir)
    log = keyed.log_table(spark, base_dir)

    def upsert_messages(n_models, weight):
        message_expr = f"concat(id, '.kms: [[1.0]] [{weight}]') AS message"
        df = spark.range(n_models, numPartitions=1).selectExpr(
            "id AS model_key", message_expr
        )
        messages.upsert(format_step_name(weight), lambda: df)

    def wait_for_ticks(count):
        target_count = len(log.steps()) + count
        while len(log.steps()) < target_count and not query.awaitTermination(0.05):
            pass

    def count_stored_snapshots():
        return sum(
            part.read_text().count(".kms")
            for part in tmp_path.glob("log/step=*/part-*")
        )

    assert log.read().isEmpty() and log.snapshots().isEmpty()
    upsert_messages(3, weight=1)
    query = keyed.stream_timed_snapshots(spark, base_dir, base_dir, f"{base_dir}/clock")
    wait_for_ticks(3)
    upsert_messages(1, weight=2)
    wait_for_ticks(3)
    query.stop()
    assert count_stored_snapshots() <= 3 * 3
    snapshots = log.snapshots()
    parsed = parse_snapshots(filter_snapshot_lines(log.read()))
    logged = collect_sorted_tuples(snapshots)
    assert logged == collect_sorted_tuples(parsed, *snapshots.columns)
    assert list(Counter(row[0] for row in logged).values()) == [3] * len(log.steps())
    assert [row[3] for row in logged[:3] + logged[-3:]] == [
        [1],
        [1],
        [1],
        [2],
        [1],
        [1],
    ]

    n_lines = count_stored_snapshots()
    n_ticks = len(log.steps())
    query = keyed.stream_timed_snapshots(
        spark, base_dir, base_dir, f"{base_dir}/clock", in_full=True
    )
    wait_for_ticks(2)
    query.stop()
    assert count_stored_snapshots() - n_lines == 3 * (len(log.steps()) - n_ticks)


def test_stream_recluster_reads_plain_log_files(spark, tmp_path):
    input_dir = tmp_path / "logs"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    # Synthetic log data for this test.
    (input_dir / "worker.log").write_text("started\n - g: [[0], [1], [10], [11]]\n")
    command = [
        "stream-recluster",
        "2",
        str(input_dir),
        output,
        str(tmp_path / "state"),
        "--once",
    ]
    with failing_commit("centroids"), pytest.raises(StreamingQueryException):
        cli.main([*command, "--write-report"])
    cli.main([*command, "--write-report"])
    report = "".join(
        part.read_text() for part in tmp_path.glob("output/report/step=*/part-*")
    )
    assert report == "=======Centroids=======\n[10.5]\n[0.5]\n"
    history = logs.history_table(spark, output).read()
    assert collect_sorted_tuples(history, "cluster_id", "centroid") == [
        (0, [10.5]),
        (1, [0.5]),
    ]


def test_recluster_accepts_any_snapshot_stream(spark, tmp_path):
    snapshots = spark.sql(
        "SELECT array(array(0d), array(2d)) AS centers, array(3L, 4L) AS weights"
    )
    snapshots.write.parquet(input_dir := str(tmp_path / "snapshots"))
    clusters = explode_clusters(
        recluster(spark.readStream.schema(snapshots.schema).parquet(input_dir), 1)
    )
    output = str(tmp_path / "clusters")
    checkpoint = str(tmp_path / "progress")
    run_once(lambda: clusters.writeStream.start(output, checkpointLocation=checkpoint))
    assert collect_sorted_tuples(spark.read.parquet(output)) == [(0, [1], 2, 7)]


def test_word_count_emits_only_changed_totals(spark, tmp_path):
    input_dir = tmp_path / "lines"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    command = [
        "stream-word-count",
        str(input_dir),
        output,
        str(tmp_path / "checkpoint"),
        "--once",
    ]
    (input_dir / "1.txt").write_text("up and up\n")
    with failing_commit("updates", once_written=True), pytest.raises(
        StreamingQueryException
    ):
        cli.main(command)
    (input_dir / "2.txt").write_text("Up, away\n")
    cli.main(command)
    assert collect_sorted_tuples(words.updates_table(spark, output).latest()) == [
        ("away", 1),
        ("up", 3),
    ]
    assert collect_sorted_tuples(words.read_current_counts(spark, output)) == [
        ("and", 1),
        ("away", 1),
        ("up", 3),
    ]


def test_frequent_words_state_is_bounded_by_capacity(spark, tmp_path):
    input_dir = tmp_path / "lines"
    output = str(tmp_path / "output")
    capacity = 50
    input_dir.mkdir()
    paths = (str(input_dir), output, str(tmp_path / "checkpoint"))
    rng, counts = random.Random(6), Counter()
    for part in range(3):
        tokens = [f"w{int(rng.paretovariate(0.4)) + part}" for _ in range(4000)]
        counts.update(tokens)
        (input_dir / f"{part}.txt").write_text("\n".join(tokens))
        run_once(lambda: words.stream_frequent_words(spark, *paths, capacity=capacity))

    summary = words.summary_table(spark, output).latest()
    assert summary.filter(F.isnotnull("word")).count() <= capacity < len(counts) / 10
    estimates = dict(frequent_words(summary, 0.05).collect())
    max_error = counts.total() / capacity
    assert {word for word, n in counts.items() if n >= 0.05 * counts.total()} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert 0 < counts[word] - estimate <= max_error
        assert counts[word] >= 0.05 * counts.total() - max_error
