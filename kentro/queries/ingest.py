"""Queries that ingest and validate raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.parsing import json_number
from kentro.jobs import ingest
from kentro.operators.validation import checkpoint_report
from kentro.plans.lineage import new_scratch_path
from kentro.queries.shared_sql import WITH_INPUTS_SQL, is_valid_sql
from kentro.sources.tables import read_table, sequence, table_path


def sequence_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 0 to the number of vector lines, inclusive."""
    return sequence(spark, 0, read_table(spark, data_dir, "vector_lines").count())


SEQUENCE_SQL = "SELECT unnest(generate_series(0, count(*))) AS id FROM vector_lines"


def to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert events to points keyed by event type, with ``value`` and ``props.k`` as features."""
    points = ingest.table_to_points(
        spark,
        table_path(data_dir, "events"),
        new_scratch_path(spark, "event-points"),
        model_key="event_type",
        point_id="event_id",
        features=["value", json_number(F.col("props"), "k")],
    )
    return points.select("point_id", "model_key", "features")


EVENT_POINTS_SQL = """
SELECT event_id AS point_id, event_type AS model_key, [value, k] AS features
FROM (
    SELECT *, CASE WHEN json_type(try_cast(props AS JSON), '$.k') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN try_cast(try_cast(props AS JSON) ->> '$.k' AS DOUBLE) END AS k
    FROM events
)
WHERE event_type IS NOT NULL AND isfinite(value) AND isfinite(k)
"""


def read_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each center from the worker logs with its weight, snapshot timestamp and gauge."""
    output_path = new_scratch_path(spark, "snapshots")
    return ingest.extract_snapshots(
        spark, table_path(data_dir, "report_log"), output_path
    )


LOGGED_CENTERS_SQL = f"""{WITH_INPUTS_SQL}
SELECT line_id, (generate_subscripts(centers, 1) - 1)::INT AS center_no, snapshot_ts, gauge,
       unnest(centers) AS center, unnest(weights) AS weight
FROM snapshots
"""


def validate_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector file's malformed line counts, first bad line and dimension range."""
    output_path = new_scratch_path(spark, "file-report")
    return ingest.validate_vector_files(
        spark, table_path(data_dir, "vector_lines"), output_path
    )


VECTOR_FILE_REPORT_SQL = rf"""{WITH_INPUTS_SQL}
SELECT file_name, count(*) AS n_lines, count(features) AS n_ok,
       count(*) FILTER (regexp_full_match(coalesce(line, ''), '[ \t]*')) AS n_blank,
       n_lines - n_ok - n_blank AS n_unreadable,
       min(line_id) FILTER (features IS NULL) AS first_bad_line_id,
       min(len(features))::INT AS min_dim, max(len(features))::INT AS max_dim
FROM parsed_lines GROUP BY file_name
"""


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's duplicate, invalid, late-arriving and dimension-mismatched points."""
    output_path = new_scratch_path(spark, "point-report")
    return ingest.validate_points(spark, table_path(data_dir, "points"), output_path)


POINT_REPORT_SQL = f"""{WITH_INPUTS_SQL}, totals AS (
    SELECT model_key, count(*) AS n_rows, count(DISTINCT point_id) AS n FROM points GROUP BY ALL
), lengths AS (
    SELECT model_key, len(features)::INT AS dim, count(*) AS n_usual,
           sum(count(*)) OVER (PARTITION BY model_key)::BIGINT AS valid
    FROM valid_points GROUP BY model_key, dim
    QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY n_usual DESC, dim) = 1
), late AS (
    SELECT p.model_key, count(DISTINCT p.point_id) AS n_late
    FROM valid_points p
    JOIN (SELECT model_key, batch_no, max(point_id) AS newest FROM valid_points GROUP BY ALL) d
      ON d.model_key = p.model_key AND d.batch_no < p.batch_no AND d.newest > p.point_id
    GROUP BY ALL
)
SELECT model_key, n_rows, n_rows - n AS n_repeats, coalesce(valid, 0) AS n_valid,
       n - n_valid AS n_invalid, dim AS usual_dim, coalesce(valid - n_usual, 0) AS n_mismatched,
       coalesce(n_late, 0) AS n_late
FROM totals LEFT JOIN lengths USING (model_key) LEFT JOIN late USING (model_key)
"""


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved model is complete and consistent enough to resume from."""
    return checkpoint_report(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "saved_centers"),
    )


CHECKPOINT_REPORT_SQL = f"""
SELECT model_key, coalesce(len(ids), 0) AS n_centers,
       CASE WHEN k IS NULL THEN 'no_state'
            WHEN ids IS NULL THEN 'no_centers'
            WHEN ids != generate_series(1, len(ids)) THEN 'id_gap'
            WHEN NOT all_valid THEN 'bad_center'
            WHEN cost IS NULL AND len(ids) < greatest(k, 16) + 10 THEN 'seeding'
            WHEN cost IS NULL OR NOT isfinite(cost) OR cost <= 0 THEN 'bad_cost'
            WHEN openings NOT BETWEEN 0 AND greatest(k, 16) - 1 THEN 'bad_counter'
            ELSE 'ok' END AS status
FROM saved_models FULL JOIN (
    SELECT model_key, list(center_id ORDER BY center_id) AS ids,
           bool_and({is_valid_sql("center")}) AS all_valid
    FROM saved_centers GROUP BY model_key
) USING (model_key)
"""
