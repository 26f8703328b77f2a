"""End-to-end tests for the batch jobs and their CLI. Malformed input lines are synthetic."""

import pytest

from kentro import cli
from kentro.jobs import centroids, clustering, ingest, saved_models
from kentro.operators.models import get_top_centers
from kentro.sources.checkpoints import load_centers
from kentro.sources.tables import table_path
from kentro.sources.vector_files import MalformedInputError
from tests import expected
from tests.helpers import assert_same_rows, failing_commit, collect_sorted_tuples


@pytest.fixture
def vector_folder(tmp_path):
    input_dir = tmp_path / "vectors"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("0,0\n1,0\n")
    (input_dir / "b.csv").write_text("east,north\n10,0\n11,0\n")
    return str(input_dir)


def read_output_lines(output_dir):
    return "".join(
        part.read_text() for part in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_missing_arguments_fail(capsys):
    with pytest.raises(SystemExit):
        cli.main(["cluster-files", "30", "only-an-input"])
    assert "output_path" in capsys.readouterr().err


def test_malformed_line_fails_job_by_default(spark, vector_folder, tmp_path):
    with pytest.raises(MalformedInputError, match="b.csv.*east,north"):
        clustering.cluster_files(spark, 30, vector_folder, str(tmp_path / "out"))
    with pytest.raises(MalformedInputError, match="east,north"):
        ingest.ingest_vector_files(spark, vector_folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command, last_line",
    [
        (["cluster-files"], "(4,[11.0, 0.0])"),
        (["two-stage-cluster-files"], "(4,[11.0, 0.0])"),
        (["two-stage-cluster-files", "--gate", "linear"], "([11.0, 0.0],4)"),
    ],
)
def test_clustering_text_files_writes_lines(
    spark, vector_folder, tmp_path, command, last_line
):
    output_dir = tmp_path / "out"
    with pytest.warns(UserWarning, match="minimum"):
        cli.main(
            [
                *command,
                "3",
                vector_folder,
                str(output_dir),
                "--on-malformed",
                "quarantine",
            ]
        )
    lines = sorted(read_output_lines(output_dir / "lines"))
    assert (len(lines), lines[-1]) == (4, last_line)
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_sorted_tuples(quarantine_df) == [(3, "b.csv", "east,north")]


def test_lloyd_respects_max_iterations(spark, vector_folder, tmp_path):
    options = ["--max-iterations", "1", "--on-malformed", "quarantine"]
    cli.main(["lloyd-files", "2", vector_folder, str(tmp_path), *options])
    centroids_df = spark.read.parquet(str(tmp_path / "centroids"))
    assert collect_sorted_tuples(centroids_df, "cluster_id", "centroid") == [
        (0, [5.5, 0]),
        (1, [0, 0]),
    ]


def test_refine_and_label_writes_output_of_every_stage(spark, vector_folder, tmp_path):
    output_dir = tmp_path / "out"
    centroids.refine_and_label(spark, 16, vector_folder, str(output_dir), "quarantine")
    expected_dirs = {
        "quarantine",
        "assignments",
        "snapshot",
        "centroids",
        "report",
        "labels",
    }
    assert {path.name for path in output_dir.iterdir()} == expected_dirs
    assert spark.read.parquet(str(output_dir / "snapshot")).first().weights == [
        1,
        1,
        1,
        1,
    ]


def test_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text("Up and UP,\nand away\n")
    counts_df = ingest.count_words(spark, str(tmp_path / "text"), str(tmp_path))
    assert collect_sorted_tuples(counts_df) == [("and", 2), ("away", 1), ("up", 2)]


def test_report_has_header_and_ordered_centroids(spark, tmp_path):
    (tmp_path / "a.log").write_text(
        "started\n - g: [[0], [1], [10], [11]]\n - g: [[1], [\n"
    )
    centroids.recluster_log(spark, 2, str(tmp_path / "a.log"), str(tmp_path))
    assert read_output_lines(tmp_path / "report") == [
        "=======Centroids======= line_id 2",
        "[10.5]",
        "[0.5]",
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_id"
    ) == [(3,)]


def test_centers_round_trip_through_published_log(spark, odd_tables, tmp_path):
    saved_models.publish_snapshots(spark, odd_tables.folder, str(tmp_path))
    extracted_df = ingest.extract_snapshots(spark, str(tmp_path / "log"), str(tmp_path))
    columns = ("center_no", "center", "weight")
    top_centers_df = get_top_centers(load_centers(spark, odd_tables.folder))
    published_rows = collect_sorted_tuples(
        top_centers_df.selectExpr("model_key || '.kms' AS gauge", *columns)
    )
    assert (
        collect_sorted_tuples(
            extracted_df.filter("snapshot_ts IS NOT NULL"), "gauge", *columns
        )
        == published_rows
    )


def test_validation_routes_every_point_to_clean_or_quarantine(
    spark, odd_tables, tmp_path
):
    report_df = ingest.validate_points(
        spark, table_path(odd_tables.folder, "points"), str(tmp_path)
    )
    n_valid, n_invalid = report_df.selectExpr("sum(n_valid)", "sum(n_invalid)").first()
    assert spark.read.parquet(str(tmp_path / "clean")).count() == n_valid
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).distinct().count()
        == n_invalid
        > 0
    )


def test_table_to_points_converts_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path
):
    rows = [("a", 1, [1.0, 2.0], 3), ("a", 2, [1.0], None), (None, 3, [1.0], 1)]
    source_df = spark.createDataFrame(
        rows, "kind string, n int, head array<float>, last int"
    )
    source_df.write.parquet(source_path := str(tmp_path / "table"))
    cli.main(
        ["table-to-points", source_path, str(tmp_path), "kind", "n", "head", "last"]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "points"))) == [
        ("a", 1, [1, 2, 3])
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "n"
    ) == [(2,), (3,)]


def test_clustering_resumes_from_previous_run_checkpoint(
    spark, odd_tables, tmp_path, monkeypatch
):
    points_df = spark.read.parquet(table_path(odd_tables.folder, "points"))
    early_path, late_path, first_output, second_output = (
        str(tmp_path / name) for name in ("early", "late", "1", "2")
    )
    points_df.filter("point_id < 900").write.parquet(early_path)
    points_df.filter("point_id >= 900").write.parquet(late_path)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(saved_models, "save_models", None)
        saved_models.resume_clustering(
            spark, early_path, odd_tables.folder, first_output
        )
    assert not (tmp_path / "1").exists()

    first_run_df = saved_models.resume_clustering(
        spark, early_path, odd_tables.folder, first_output
    )
    second_run_df = saved_models.resume_clustering(
        spark, late_path, f"{first_output}/checkpoint", second_output
    )
    expected_rows = list(expected.resume_clustering(odd_tables))
    assert_same_rows(
        first_run_df.union(second_run_df).select(*expected_rows[0]), expected_rows
    )


def test_initial_run_writes_valid_checkpoint(spark, odd_tables, tmp_path):
    points_df = spark.read.parquet(table_path(odd_tables.folder, "points"))
    early_path, late_path, first_output, second_output = (
        str(tmp_path / name) for name in ("early", "late", "1", "2")
    )
    points_df.filter("point_id < 4000").write.parquet(early_path)
    points_df.filter("point_id >= 4000").write.parquet(late_path)
    clustering.cluster_points(spark, 30, early_path, first_output)
    clustering.save_checkpoint(spark, 30, f"{first_output}/assignments", first_output)
    report_df = ingest.validate_checkpoint(
        spark, f"{first_output}/checkpoint", first_output
    )
    assert set(collect_sorted_tuples(report_df, "status")) == {("ok",), ("seeding",)}

    resumed_df = saved_models.resume_clustering(
        spark, late_path, f"{first_output}/checkpoint", second_output
    )
    expected_rows = [
        row
        for row in expected.online_kmeans_keyed(odd_tables)
        if row["point_id"] >= 4000
    ]
    assert_same_rows(resumed_df.select(*expected_rows[0]), expected_rows)


def test_two_stage_run_resumes_after_last_committed_batch(spark, odd_tables, tmp_path):
    job_args = (
        table_path(odd_tables.folder, "points"),
        odd_tables.folder,
        str(tmp_path),
    )
    with failing_commit("centers", after=1), pytest.raises(OSError):
        saved_models.resume_two_stage(spark, *job_args)
    files_before_retry = set(tmp_path.glob("assignments/*/part-*"))
    resumed_df = saved_models.resume_two_stage(spark, *job_args)
    assert files_before_retry and files_before_retry < set(
        tmp_path.glob("assignments/*/part-*")
    )
    expected_rows = list(expected.resume_two_stage(odd_tables))
    assert_same_rows(resumed_df.select(*expected_rows[0]), expected_rows)


def test_upsert_ignores_late_arriving_stale_records(spark, odd_tables, tmp_path):
    feed_path, centers_path = (
        table_path(odd_tables.folder, name) for name in ("center_feed", "saved_centers")
    )
    merged_df = saved_models.upsert_centers(
        spark, centers_path, feed_path, str(tmp_path / "1")
    )
    spark.read.parquet(feed_path).filter("opened_at < 4000").write.parquet(
        str(tmp_path / "old")
    )
    replayed_df = saved_models.upsert_centers(
        spark,
        str(tmp_path / "1" / "centers"),
        str(tmp_path / "old"),
        str(tmp_path / "2"),
    )
    assert collect_sorted_tuples(replayed_df.drop("action")) == collect_sorted_tuples(
        merged_df.drop("action")
    )
