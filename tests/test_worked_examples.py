"""Tests for reports and cost schedules on inputs small enough to verify by hand."""

import math
from datetime import datetime

from kentro.operators.seeding import cost_schedule
from kentro.operators.snapshots import snapshot_changes
from kentro.operators.validation import checkpoint_report, point_report
from kentro.sources.tables import SCHEMAS
from tests.helpers import CENTERS_SCHEMA, POINTS_SCHEMA, collect_sorted_tuples


def test_point_report(spark):
    rows = [
        (1, 5, [1.0, 2.0], 0),
        (1, 5, [1.0, 2.0], 0),
        (1, 3, [1.0], 1),
        (1, 4, [math.nan], 1),
        (1, 9, [], 0),
        (1, 6, [0.0, 0.0], 1),
        (2, 7, [1.0, 2.0, 3.0], 0),
        (2, 8, [1.0], 0),
        (None, 1, [1.0], 0),
    ]
    report = point_report(spark.createDataFrame(rows, f"{POINTS_SCHEMA}, batch_no int"))
    assert {tuple(row) for row in report.collect()} == {
        (1, 6, 1, 3, 2, 2, 1, 1),
        (2, 2, 0, 2, 0, 1, 1, 0),
        (None, 1, 0, 0, 1, None, 0, 0),
    }


def test_checkpoint_report(spark):
    models = {
        "no_state": (None, [1]),
        "no_centers": ((16, 1.0, 0), []),
        "id_gap": ((16, 1.0, 0), [1, 3]),
        "bad_center": ((16, 1.0, 0), [1]),
        "seeding": ((3, None, 0), range(1, 26)),
        "bad_cost": ((3, None, 0), range(1, 27)),
        "bad_counter": ((3, 1.0, 16), [1]),
        "ok": ((3, 1.0, 15), [1]),
    }
    counters, centers = [], []
    for key, (status, (state, ids)) in enumerate(models.items()):
        counters += [(key, *state)] if state else []
        centers += [
            (key, i, [math.inf if status == "bad_center" else 0.0]) for i in ids
        ]
    counters = spark.createDataFrame(counters, SCHEMAS["saved_models"])
    assert collect_sorted_tuples(
        checkpoint_report(counters, spark.createDataFrame(centers, CENTERS_SCHEMA))
    ) == [
        (key, len(ids), status) for key, (status, (_, ids)) in enumerate(models.items())
    ]


def test_cost_schedule(spark):
    # k is raised to 16, giving 26 seeds. They are 2 apart, so the initial cost is 10 * 2^2 / 2.
    centers = spark.createDataFrame(
        [(0, i, [2.0 * i]) for i in range(1, 44)], CENTERS_SCHEMA
    )
    schedule = cost_schedule(
        centers, spark.createDataFrame([(0, 5)], "model_key bigint, k int")
    )
    assert collect_sorted_tuples(
        schedule, "center_id", "opening_no", "phase", "q", "cost"
    ) == [
        *((26 + n, n, 0, n, 20) for n in range(1, 16)),
        (42, 16, 1, 0, 200),
        (43, 17, 1, 1, 200),
    ]


def test_snapshot_changes(spark):
    def make_timestamp(milliseconds):
        return datetime(2024, 1, 1, microsecond=1000 * milliseconds)

    rows = [
        (1, make_timestamp(0), "a", [[0.0], [1.0]], [1, 2]),
        (3, make_timestamp(250), "a", [[-0.0], [2.0], [3.0]], [1, 2, 7]),
        (2, make_timestamp(900), "a", [[3.0]], None),
        (4, make_timestamp(100), "b", [[5.0]], [9]),
        (5, None, "a", [[6.0]], [9]),
    ]
    schema = (
        "line_id bigint, snapshot_ts timestamp_ntz, gauge string, centers array<array<double>>, "
        "weights array<bigint>"
    )
    assert collect_sorted_tuples(
        snapshot_changes(spark.createDataFrame(rows, schema))
    ) == [
        (2, "a", 3, 650, 0, 2, None),
        (3, "a", 1, 250, 2, 1, 7),
    ]
