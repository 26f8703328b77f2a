"""Property-based tests comparing the numeric kernels with brute force, including tie-breaking."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.kernels import lloyd, online, pairs, snapshots, sums
from kentro.kernels.vectors import Vectors, nearest
from kentro.operators.online import online_rule, two_stage_rule
from tests import brute_force as brute

hypothesis_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)


@st.composite
def vector_lists(draw, max_size):
    """Generate ragged integer-valued vectors, sometimes from a narrow range to produce duplicates."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    value_range = draw(st.sampled_from([1, 6, 1000]))
    offset = draw(st.sampled_from([0, 10**8]))
    width = draw(st.sampled_from([1, 2, 3, 24]))
    lengths = rng.choice([width] * 20 + [1, width + 9], draw(st.integers(1, max_size)))
    return [
        (
            rng.integers(0, value_range, length)
            + offset * (np.arange(length) == 0)
            + 0.0
        ).tolist()
        for length in lengths
    ]


def as_vectors(vectors):
    return Vectors.of(pa.array([[0.0], *vectors])[1:])


@hypothesis_settings
@given(vector_lists(300), vector_lists(40))
def test_nearest_breaks_ties_by_lowest_index(points, centers):
    indices, distances = nearest(as_vectors(points), as_vectors(centers).padded())
    centers_by_id = dict(enumerate(centers))
    assert list(zip(distances, indices)) == [
        brute.nearest(point, centers_by_id) for point in points
    ]


@hypothesis_settings
@given(vector_lists(900), st.sampled_from([1, 10]))
def test_closest_pairs_are_exact(vectors, n_pairs):
    ids = range(0, 3 * len(vectors), 3)
    batch = pa.record_batch(
        {"model_key": [0] * len(ids), "point_id": ids, "features": vectors}
    )
    actual = (
        pairs.closest(n_pairs, batch)
        .select(["distance", "point_a", "point_b"])
        .to_pylist()
    )
    expected = brute.closest_pairs(dict(zip(ids, vectors)), n_pairs)
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize(
    "rule, k, gate",
    [
        (online_rule(16), 16, None),
        (two_stage_rule(30), 3, math.sqrt),
        (two_stage_rule(16, "linear"), 1, float),
    ],
)
@hypothesis_settings
@given(vectors=vector_lists(500), epoch_length=st.sampled_from([1, 7, 100]))
def test_online_rules_match_sequential_reference(rule, k, gate, vectors, epoch_length):
    ids = range(len(vectors))
    columns = {
        "point_id": ids,
        "features": vectors,
        "_epoch": [i // epoch_length for i in ids],
        "_screen_draw": [brute.random_draw(1, i) for i in ids],
        "_open_draw": [brute.random_draw(2 if gate else 1, i) for i in ids],
    }
    reference_model = brute.OnlineModel(k, gate)
    for row in online.cluster(rule, pa.record_batch(columns)).to_pylist():
        if row["point_id"] % epoch_length == 0:
            reference_model.start_epoch()
        expected = reference_model.take(row["point_id"], row["features"])
        assert online.ROLES[row["role"]] == expected["role"]
        assert all(
            row[name] == expected[name] for name in ("stage", "center_id", "distance")
        )


@hypothesis_settings
@given(vector_lists(400), st.integers(1, 6), st.floats(0, 0.9))
def test_preaggregating_settled_points_preserves_iteration_results(
    vectors, k, active_fraction
):
    points = as_vectors(vectors)
    weights = np.arange(len(vectors)) % 3 + 1
    seeds = points[:k]
    initial_state = seeds.padded(points.width), seeds.lengths
    drift_rates = np.arange(len(seeds)) + 0.5
    n_active = int(active_fraction * len(points))
    totals, horizon, active = lloyd.aggregate_settled_points(
        points, weights, initial_state[0], drift_rates, n_active
    )
    settled = lloyd.SettledPoints(totals, horizon * drift_rates)
    full_iterations = lloyd.iterate(
        lloyd.WeightedPoints(points, weights), *initial_state
    )
    pruned_iterations = lloyd.iterate(
        lloyd.WeightedPoints(points[active], weights[active]), *initial_state, settled
    )
    for actual, expected in islice(zip(pruned_iterations, full_iterations), 12):
        assert np.array_equal(actual.centroids, expected.centroids)
        assert np.array_equal(actual.lengths, expected.lengths)
        assert np.array_equal(actual.totals.counts, expected.totals.counts)
        assert actual.totals.errors == pytest.approx(expected.totals.errors, abs=1e-4)


@hypothesis_settings
@given(st.lists(st.floats(-1e300, 1e300), max_size=50))
def test_sums_are_rounded_only_once(terms):
    parts = np.array(sums.split_exact_parts(np.array(terms)))
    assert sums.rounded_sum(parts.sum(axis=1, keepdims=True)) == [math.fsum(terms)]


@hypothesis_settings
@given(st.lists(vector_lists(60), min_size=1, max_size=8), st.sampled_from([1, 4, 30]))
def test_batched_reclustering_matches_per_snapshot_reference(vector_sets, k):
    vector_sets = [
        [[x / 10 for x in vector] for vector in vectors] for vectors in vector_sets
    ]
    weights = [
        [3] * len(vectors) if len(vectors) % 2 else None for vectors in vector_sets
    ]
    weights_array = pa.array(weights, pa.list_(pa.int64()))
    actual = snapshots.recluster(
        pa.array(vector_sets), weights_array, k, lloyd.StoppingCriteria()
    ).to_pylist()
    for clusters, vectors in zip(actual, vector_sets):
        seeds = brute.seeds(vectors, "leading", k)
        centroids, labels, _ = brute.lloyd(vectors, seeds, add=brute.add_in_order)
        sizes = np.bincount(labels, minlength=len(seeds))
        expected = zip(centroids, sizes, sizes * 3 * (len(vectors) % 2))
        assert [tuple(cluster.values()) for cluster in clusters] == list(expected)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("extreme", [1e200, 1.7e308, 1e-200, 1e-160])
def test_distances_match_brute_force_when_squares_overflow_or_underflow(extreme):
    rng = np.random.default_rng(0)
    scales = rng.choice([1.0, extreme], (600, 1))
    vectors = (rng.integers(-999, 999, (600, 2)) / 1000 * scales).tolist()
    indices, distances = nearest(
        as_vectors(vectors[60:]), as_vectors(vectors[:60]).padded()
    )
    centers = dict(enumerate(vectors[:60]))
    assert list(zip(distances, indices)) == [
        brute.nearest(point, centers) for point in vectors[60:]
    ]

    batch = pa.record_batch(
        {"model_key": [0] * 600, "point_id": range(600), "features": vectors}
    )
    actual = (
        pairs.closest(10, batch).select(["distance", "point_a", "point_b"]).to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == brute.closest_pairs(
        dict(enumerate(vectors))
    )
