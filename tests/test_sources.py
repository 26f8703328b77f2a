"""Tests for reading text files and worker logs, and publishing output. Log lines are synthetic."""

import re
from datetime import datetime

import pytest

from kentro.sources.folders import publishing
from kentro.sources.lines import read_lines, write_lines
from kentro.sources.snapshot_log import (
    read_log,
    get_valid_snapshots,
    filter_malformed_snapshots,
)
from kentro.sources.steps import StepTable, UpsertTable, format_step_name
from kentro.sources.tables import sequence
from kentro.sources.vector_files import read_vector_files
from tests.helpers import get_physical_plan, settings, collect_sorted_tuples


@pytest.mark.parametrize("merge_parts", [False, True])
def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, merge_parts):
    input_dir = tmp_path / "in put"
    (input_dir / "c").mkdir(parents=True)
    (input_dir / "b +%.csv").write_text(
        "".join(f"{i},1\n" if i % 7 else "\n" for i in range(3000))
    )
    (input_dir / "Z.csv").write_text("x,y\r\n-1")
    (input_dir / "c" / "part-00001.txt").write_text("4001\n")
    (input_dir / "c" / "part-00000.txt").write_text("4000\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        points = read_vector_files(spark, str(input_dir), merge_parts).filter(
            "features IS NOT NULL"
        )
        actual = collect_sorted_tuples(
            points, "point_no", "file_name", "line_no", "features"
        )
    expected_lines = [
        ("Z.csv", 2, [-1]),
        *(("b +%.csv", i + 1, [i, 1]) for i in range(3000) if i % 7),
        ("c", 1, [4000]) if merge_parts else ("c/part-00000.txt", 1, [4000]),
        ("c", 2, [4001]) if merge_parts else ("c/part-00001.txt", 1, [4001]),
    ]
    assert actual == [
        (point_no, *line) for point_no, line in enumerate(expected_lines, start=1)
    ]
    assert not re.search(
        "FileScan|RLIKE|Window|Exchange (hash|range)", get_physical_plan(points)
    )


def test_read_lines_accepts_single_file(spark, tmp_path):
    (tmp_path / "only.csv").write_text("a\nb\n")
    actual = collect_sorted_tuples(read_lines(spark, str(tmp_path / "only.csv")))
    assert actual == [(1, "only.csv", "a"), (2, "only.csv", "b")]


def test_snapshots_are_parsed_from_log_files(spark, tmp_path):
    (tmp_path / "worker.log").write_text(
        "2024-01-01 00:00:01,250 INFO  Reporter - job.kms: [[1.0, 2.0], [3.0, 4.0]] [5, 9]\n"
        "ter: [[6.0]]\n"
        "2024-01-01 00:00:03,000 INFO  Reporter - job.kms: [[1.0, 2.0], [6.\n"
        "2024-01-01 00:00:04,000 INFO  Reporter - memory.used: 1024\n"
    )
    parsed = read_log(spark, str(tmp_path))
    assert collect_sorted_tuples(get_valid_snapshots(parsed)) == [
        (
            1,
            datetime(2024, 1, 1, 0, 0, 1, 250_000),
            "job.kms",
            [[1, 2], [3, 4]],
            [5, 9],
        ),
        (2, None, None, [[6]], None),
    ]
    assert collect_sorted_tuples(filter_malformed_snapshots(parsed), "line_id") == [
        (3,)
    ]


def test_sequence_bounds_are_inclusive(spark):
    assert collect_sorted_tuples(sequence(spark, -1, 1)) == [(-1,), (0,), (1,)]


def test_write_lines_overwrites_only_with_replace_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "lines")
    write_lines(spark.sql("SELECT 'old'"), path)
    with pytest.raises(FileExistsError):
        write_lines(spark.sql("SELECT 'new'"), path)
    assert collect_sorted_tuples(
        write_lines(spark.sql("SELECT 'new'"), path, replace=True)
    ) == [("new",)]
    assert [part.read_text() for part in tmp_path.glob(".lines.before-*/part-*")] == [
        "old\n"
    ]


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, str(tmp_path / "table")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise ZeroDivisionError
    assert not (tmp_path / "table").exists()


def test_step_commit_is_idempotent(spark, tmp_path):
    table = StepTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.commit(format_step_name(9), lambda: spark.range(1))
    table.commit(format_step_name(10), lambda: spark.range(1, 2))
    assert collect_sorted_tuples(
        table.commit(format_step_name(10), lambda: spark.range(5))
    ) == [(1,)]
    assert collect_sorted_tuples(table.latest(before=format_step_name(10))) == [(0,)]
    parquet_df = spark.read.parquet(str(tmp_path))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(parquet_df, "id")
        == [(0,), (1,)]
    )


def test_retention_only_expires_versions_from_same_run(spark, tmp_path):
    StepTable(spark, str(tmp_path), "id bigint").commit(
        format_step_name(0), lambda: spark.range(1)
    )
    table = StepTable(spark, str(tmp_path), "id bigint", keep=2)
    for step_no in (1, 2, 3):
        table.commit(format_step_name(step_no), lambda: spark.range(1))
    assert table.steps() == [
        format_step_name(0),
        format_step_name(2),
        format_step_name(3),
    ]


def test_upsert_writes_only_changed_keys_until_compaction(spark, tmp_path):
    schema = "model_key bigint, value int"
    table = UpsertTable(spark, str(tmp_path / "state"), schema, compact_every=3)
    changes = [[(1, 10), (1, 11), (2, 20)], [(1, 12)], [(3, 30)], [(2, 21)]]
    for step_no in (0, 1, 1, 2, 0, 3):
        table.upsert(
            format_step_name(step_no),
            lambda: spark.createDataFrame(changes[step_no], schema),
        )
    assert collect_sorted_tuples(table.current()) == [(1, 12), (2, 21), (3, 30)]
    assert collect_sorted_tuples(table.current(before=format_step_name(2))) == [
        (1, 12),
        (2, 20),
    ]
    assert spark.read.parquet(str(tmp_path / "state")).count() == 6
    assert spark.read.parquet(str(tmp_path / "state_compacted")).count() == 3
