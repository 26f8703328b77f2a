"""Helpers to compare rows, read tables without Spark, and run large-data code paths on small data."""

import math
import tracemalloc
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from kentro.plans.sizing import (
    BROADCAST_BYTES_KEY,
    MAX_TASK_BYTES_KEY,
    MIN_TASK_BYTES_KEY,
)
from kentro.sources.steps import StepTable

POINTS_SCHEMA = "model_key bigint, point_id bigint, features array<double>"
CENTERS_SCHEMA = "model_key bigint, center_id bigint, center array<double>"

# With 12 kB tasks, a model with about 250 points is a hot key. AQE must not coalesce these tasks.
_SMALL_TASK_CONF = {
    MIN_TASK_BYTES_KEY: 12_000,
    MAX_TASK_BYTES_KEY: 12_000,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 4_000,
}
LAYOUT_CONFS = {
    "whole": {},
    "spread": _SMALL_TASK_CONF,
    "salted": {
        **_SMALL_TASK_CONF,
        BROADCAST_BYTES_KEY: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def failing_commit(table_name, after=0, once_written=False):
    """Make a step table's commits fail after ``after`` successful ones.

    The error is raised before the write, or just after it if ``once_written`` is set.
    """
    original_commit = StepTable.commit
    attempts = count()

    def commit_or_fail(table, step, compute):
        if not table.path.endswith(f"/{table_name}") or next(attempts) < after:
            return original_commit(table, step, compute)
        if once_written:
            original_commit(table, step, compute)
        raise OSError("simulated outage")

    with patch.object(StepTable, "commit", commit_or_fail):
        yield


class Tables:
    """Exposes a directory of Parquet tables as DuckDB views."""

    def __init__(self, folder):
        self.folder = folder
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def sql(self, statement):
        cursor = self._database.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_rows(data):
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def _python_type(value):
    return type(value.item() if isinstance(value, np.generic) else value)


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and _python_type(left) == _python_type(right)


def assert_same_rows(actual, expected):
    """Assert that columns, types and values match, ignoring row order and float rounding."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert expected, "an empty result proves nothing"
    columns = list(expected[0])
    assert list(actual[0]) == columns, f"columns {list(actual[0])} instead of {columns}"
    approx_columns = {
        name
        for row in expected
        for name in columns
        if isinstance(row[name], (float, list))
    }
    sort_columns = sorted(columns, key=approx_columns.__contains__)

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
