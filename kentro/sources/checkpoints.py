"""Online model checkpoints: directories with ``saved_models`` and ``saved_centers`` tables.

The two tables are loaded as one denormalized *models* DataFrame with a row per center. Each row
repeats its model's counters, which are null if none were saved. Rows with null center columns
hold only the counters, so that models without centers are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.functions.vectors import is_valid
from kentro.plans.parallel import run_concurrently
from kentro.sources.folders import publishing
from kentro.sources.tables import read_table, table_path

MODELS_SCHEMA = (
    "model_key bigint, k int, cost double, openings bigint, "
    "center_id bigint, center array<double>, weight bigint"
)


def load_centers(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Load the saved centers, filtering out empty or non-finite vectors."""
    return read_table(spark, checkpoint_dir, "saved_centers").filter(is_valid("center"))


def load_models(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Load both checkpoint tables into a single models DataFrame."""
    counters = read_table(spark, checkpoint_dir, "saved_models")
    # Unlike a full outer join, a left join supports broadcasting and skew join optimization.
    centers = load_centers(spark, checkpoint_dir).join(counters, "model_key", "left")
    return counters.unionByName(centers, allowMissingColumns=True)


def save_models(models: DataFrame, checkpoint_dir: str) -> None:
    """Write a materialized models DataFrame as a new checkpoint, publishing both tables atomically."""
    counters = models.filter("k IS NOT NULL").select(
        "model_key", "k", "cost", "openings"
    )
    centers = models.filter("center_id IS NOT NULL").select(
        "model_key", "center_id", "center", "weight"
    )
    with publishing(models.sparkSession, checkpoint_dir) as staging_dir:
        run_concurrently(
            models.sparkSession,
            lambda: counters.distinct().write.parquet(
                table_path(staging_dir, "saved_models")
            ),
            lambda: centers.write.parquet(table_path(staging_dir, "saved_centers")),
        )
