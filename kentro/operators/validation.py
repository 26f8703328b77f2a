"""Data quality reports for catching bad input before running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kentro.functions.parsing import is_blank
from kentro.functions.vectors import is_valid
from kentro.kernels.online import EXTRA_SEEDS
from kentro.operators.online import HAS_COST, MIN_K
from kentro.operators.points import is_valid_point
from kentro.plans.lineage import materialize
from kentro.plans.skew import skew_safe_left_join

_MODEL_STATUS_SQL = f"""
    CASE
        WHEN k IS NULL THEN 'no_state'
        WHEN n_centers IS NULL THEN 'no_centers'
        WHEN first_id != 1 OR last_id != n_centers THEN 'id_gap'
        WHEN NOT all_valid THEN 'bad_center'
        WHEN cost IS NULL AND n_centers - {EXTRA_SEEDS} < greatest(k, {MIN_K}) THEN 'seeding'
        WHEN cost IS NULL OR NOT ({HAS_COST}) THEN 'bad_cost'
        WHEN openings < 0 OR openings >= greatest(k, {MIN_K}) THEN 'bad_counter'
        ELSE 'ok'
    END
"""


def vector_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Report each file's valid, blank and malformed line counts, and its min and max dimension."""
    well_formed = F.isnotnull("features")
    blank = is_blank(F.col("line"))
    return parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(well_formed).alias("n_ok"),
        F.count_if(~well_formed & blank).alias("n_blank"),
        F.count_if(~well_formed & ~blank).alias("n_unreadable"),
        F.min(F.when(~well_formed, F.col("line_id"))).alias("first_bad_line_id"),
        F.min(F.array_size("features")).alias("min_dim"),
        F.max(F.array_size("features")).alias("max_dim"),
    )


def point_report(points: DataFrame) -> DataFrame:
    """Count duplicates, invalid points, dimension mismatches and late points per model.

    A valid point is late if an earlier batch had a valid point of the same model with a higher id.
    """
    dim = F.when(is_valid_point(), F.size("features")).alias("dim")
    point_dims = points.select("model_key", "batch_no", "point_id", dim)
    batch_window = Window.partitionBy("model_key").orderBy("batch_no")
    prior_batches = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        point_dims.filter("dim IS NOT NULL")
        .groupBy("model_key", "batch_no")
        .agg(F.max("point_id").alias("newest"))
        .select(
            "model_key",
            "batch_no",
            F.max("newest").over(prior_batches).alias("frontier"),
        )
    )
    deduplicated = point_dims.groupBy(*point_dims.columns).agg(
        F.count("*").alias("copies")
    )
    counts_by_dim = (
        skew_safe_left_join(
            deduplicated, materialize(watermarks), ["model_key", "batch_no"], "point_id"
        )
        .groupBy("model_key", "dim")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS n"),
            F.expr("count_if(dim IS NOT NULL AND point_id < frontier) AS late"),
        )
    )
    valid_count_sql = "if(dim IS NULL, 0, n)"
    return counts_by_dim.groupBy("model_key").agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - n) AS n_repeats"),
        F.expr(f"sum({valid_count_sql}) AS n_valid"),
        F.expr(f"sum(n - {valid_count_sql}) AS n_invalid"),
        F.expr(f"max_by(dim, struct({valid_count_sql}, -dim)) AS usual_dim"),
        F.expr(f"sum({valid_count_sql}) - max({valid_count_sql}) AS n_mismatched"),
        F.expr("sum(late) AS n_late"),
    )


def checkpoint_report(counters: DataFrame, centers: DataFrame) -> DataFrame:
    """Report each saved model's center count and a ``status`` naming the first failed check."""
    summary = centers.groupBy("model_key").agg(
        F.count("*").alias("n_centers"),
        F.min("center_id").alias("first_id"),
        F.max("center_id").alias("last_id"),
        F.bool_and(is_valid("center")).alias("all_valid"),
    )
    return counters.join(summary, "model_key", "full").selectExpr(
        "model_key",
        "coalesce(n_centers, 0) AS n_centers",
        f"{_MODEL_STATUS_SQL} AS status",
    )
