"""Tests comparing every sequential or iterative query with a point-by-point reference implementation."""

import pytest

from kentro.queries import (
    centroids,
    logs,
    neighbors,
    online,
    saved_models,
    streams,
    vectors,
)
from tests import expected
from tests.helpers import assert_same_rows

QUERIES = [
    vectors.format_vectors,
    neighbors.write_assignments,
    online.online_kmeans_keyed,
    online.cluster_vector_files,
    online.online_kmeans_global,
    online.two_stage_cluster_files,
    online.two_stage_linear_cluster_files,
    online.two_stage_kmeans,
    online.two_stage_kmeans_linear,
    online.compare_online_variants,
    online.centers_with_weights,
    online.heaviest_event_clusters,
    online.online_k_sweep,
    online.reassign_to_final_centers,
    online.score_last_delivery,
    saved_models.write_snapshot_log,
    saved_models.resume_clustering,
    saved_models.resume_two_stage,
    saved_models.save_model_state,
    saved_models.route_decisions,
    saved_models.merge_assignments,
    centroids.lloyd_kmeans,
    centroids.lloyd_convergence,
    centroids.lloyd_kmeans_keyed,
    centroids.recluster_snapshots,
    centroids.weighted_refine,
    centroids.cluster_summarize_refine,
    centroids.label_with_refined_centroids,
    centroids.refine_vs_lloyd,
    streams.stream_recluster,
    logs.recluster_log,
    logs.centroid_drift,
    streams.stream_cluster_vector_files,
    streams.stream_two_stage_kmeans,
    streams.stream_online_kmeans,
    streams.stream_snapshots,
    streams.stream_current_centroids,
    streams.stream_after_backfill,
    streams.stream_cluster_events,
    streams.stream_centroid_report,
    online.save_checkpoint,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_brute_force(rows_from, tables, query):
    assert_same_rows(rows_from(query), getattr(expected, query.__name__)(tables))
