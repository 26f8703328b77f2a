"""Queries on the model snapshots in the worker logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.jobs import centroids as jobs
from kentro.operators import snapshots
from kentro.operators.transforms import explode_vector
from kentro.plans.lineage import new_scratch_path
from kentro.queries.inputs import K
from kentro.queries.shared_sql import WITH_INPUTS_SQL
from kentro.sources.snapshot_log import read_log, get_valid_snapshots
from kentro.sources.tables import table_path


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_snapshots(read_log(spark, table_path(data_dir, "report_log")))


def recluster_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each logged snapshot to k centroids, one row per component."""
    input_path = table_path(data_dir, "report_log")
    output_path = new_scratch_path(spark, "centroids")
    reclustered = jobs.recluster_log(spark, K, input_path, output_path)
    return explode_vector(
        reclustered.select("line_id", "cluster_id", "centroid", "n_members"), "centroid"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gauge's highest-weight centers and their weight across consecutive snapshots."""
    return snapshots.snapshot_changes(_load_snapshots(spark, data_dir))


SNAPSHOT_CHANGES_SQL = f"""{WITH_INPUTS_SQL}, paired AS (
    SELECT *, lag(s) OVER (PARTITION BY gauge ORDER BY snapshot_ts, line_id) AS before
    FROM snapshots s WHERE gauge IS NOT NULL AND snapshot_ts IS NOT NULL
), compared AS (
    SELECT *, len(list_intersect(centers, before.centers)) AS n_common FROM paired
)
SELECT line_id, gauge, before.line_id AS previous_line_id,
       date_diff('millisecond', before.snapshot_ts, snapshot_ts) AS elapsed_ms,
       (list_unique(centers) - n_common)::INT AS n_entered,
       (list_unique(before.centers) - n_common)::INT AS n_left,
       (list_sum(weights) - list_sum(before.weights))::BIGINT AS weight_gain
FROM compared WHERE before IS NOT NULL
"""


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's centroid drift between consecutive snapshots."""
    return snapshots.centroid_drift(_load_snapshots(spark, data_dir), K)
