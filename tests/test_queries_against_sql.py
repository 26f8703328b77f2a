"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from kentro.queries import (
    centroids,
    ingest,
    logs,
    neighbors,
    online,
    saved_models,
    streams,
    vectors,
    words,
)
from tests.helpers import assert_same_rows

STATEMENTS = {
    ingest.sequence_source: ingest.SEQUENCE_SQL,
    ingest.to_points: ingest.EVENT_POINTS_SQL,
    ingest.read_snapshot_log: ingest.LOGGED_CENTERS_SQL,
    ingest.validate_vector_files: ingest.VECTOR_FILE_REPORT_SQL,
    ingest.validate_points: ingest.POINT_REPORT_SQL,
    ingest.validate_saved_models: ingest.CHECKPOINT_REPORT_SQL,
    vectors.vector_components: vectors.COMPONENTS_SQL,
    vectors.vector_add: vectors.SHIFTED_POINTS_SQL,
    vectors.vector_scale: vectors.SCALED_POINTS_SQL,
    vectors.vector_distance: vectors.ORIGIN_DISTANCES_SQL,
    vectors.vector_subtract: vectors.RESIDUALS_SQL,
    words.tokenize: words.TOKENS_SQL,
    words.word_count: words.DOCUMENT_WORD_COUNTS_SQL,
    words.stream_word_count: words.LINE_WORD_COUNTS_SQL,
    neighbors.nearest_center: neighbors.NEAREST_CENTERS_SQL,
    neighbors.assign_as_of: neighbors.NEAREST_CENTERS_AS_OF_SQL,
    neighbors.cluster_weights: neighbors.CLUSTER_WEIGHTS_SQL,
    neighbors.cluster_quality: neighbors.CLUSTER_QUALITY_SQL,
    neighbors.farthest_points: neighbors.FARTHEST_POINTS_SQL,
    neighbors.pairwise_distances: neighbors.CENTER_DISTANCES_SQL,
    neighbors.closest_pairs: neighbors.CLOSEST_PAIRS_SQL,
    neighbors.min_pairwise_distance: neighbors.MIN_DISTANCES_SQL,
    online.bootstrap_centers: online.SEEDS_SQL,
    online.initial_cost: online.INITIAL_COSTS_SQL,
    saved_models.top_centers: saved_models.TOP_CENTERS_SQL,
    saved_models.cost_schedule: saved_models.COST_SCHEDULE_SQL,
    saved_models.merge_center_feed: saved_models.MERGED_CENTERS_SQL,
    saved_models.opening_sample: saved_models.OPENING_SAMPLE_SQL,
    saved_models.screen_candidates: saved_models.SCREENED_POINTS_SQL,
    centroids.lloyd_seeds: centroids.LLOYD_SEEDS_SQL,
    centroids.update_centroids: centroids.UPDATED_CENTROIDS_SQL,
    centroids.centroid_shift: centroids.CENTROID_SHIFTS_SQL,
    logs.snapshot_changes: logs.SNAPSHOT_CHANGES_SQL,
    streams.stream_vector_ingest: streams.INGESTED_LINES_SQL,
    streams.stream_cluster_weights: streams.RUNNING_WEIGHTS_SQL,
    streams.stream_screen_with_feedback: streams.SCREENED_WITH_FEEDBACK_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(rows_from, tables, query):
    assert_same_rows(rows_from(query), tables.sql(STATEMENTS[query]))
