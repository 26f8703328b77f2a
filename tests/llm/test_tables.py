from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from kentro.llm.tables import count_at_most, lookup_join, store, with_preceding_weight
from tests.helpers import LAYOUT_CONFS, get_physical_plan, settings


def test_skewed_join_key_is_salted_across_tasks_without_aqe(spark):
    skewed_df = spark.range(6_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS k")
    with settings(
        spark, {**LAYOUT_CONFS["salted"], "spark.sql.adaptive.enabled": False}
    ):
        lookup_table = store(spark.range(3_000).selectExpr("id AS k", "-id AS v"))
        joined_df = lookup_join(skewed_df, lookup_table, ["k"], 6_000, "left")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert "Broadcast" not in get_physical_plan(joined_df)
    assert (lookup_table.n_rows, lookup_table.n_bytes) == (3_000, 48_000)
    assert sorted(row.id for row in rows) == list(range(6_000))
    assert all(row.v == (-row.k if row.k < 3_000 else None) for row in rows)
    assert len({row.task for row in rows if row.k == 0}) > 4


def test_preceding_weight_accumulates_per_group_in_priority_order(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS queue", "id % 3 AS rank", "id % 7 + 1 AS w"
    )
    cumulative_df = with_preceding_weight(
        df, ["queue"], ["id"], F.col("w"), 500, F.col("rank")
    )
    for queue in (0, 1):
        rows = cumulative_df.filter(f"queue = {queue}").orderBy("before").collect()
        assert [row.before for row in rows] == [
            0,
            *(row.before + row.w for row in rows[:-1]),
        ]
        assert [row.rank for row in rows] == sorted(
            (row.rank for row in rows), reverse=True
        )


@pytest.mark.parametrize("bounds", [[], [3], [0, 2, 2, 5], list(range(0, 15, 2))])
def test_binary_search(spark, bounds):
    rows = (
        spark.range(-1, 16).select("id", count_at_most(bounds, F.col("id"))).collect()
    )
    assert all(count == bisect_right(bounds, value) for value, count in rows)
