"""Brute-force reference implementations used to verify the library's results."""

import hashlib
import math
from collections import Counter
from decimal import Decimal
from itertools import combinations, zip_longest

import numpy as np


def distance(left, right):
    total = 0.0
    for x, y in zip_longest(left, right, fillvalue=0.0):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def nearest(vector, centers):
    """Return the distance and id of the nearest center. ``centers`` maps ids to vectors."""
    return min(
        (distance(vector, center), center_id) for center_id, center in centers.items()
    )


def random_draw(stage, point_id):
    return (
        int(hashlib.md5(f"42:{stage}:{point_id}".encode()).hexdigest()[:13], 16) / 2**52
    )


def initial_cost(seed_centers):
    distances = sorted(distance(a, b) for a, b in combinations(seed_centers, 2))
    for smallest in (distances[:10], [dist for dist in distances if dist > 0][:10]):
        if any(smallest):
            return sum(dist * dist for dist in smallest) / 2
    return 1e-9


def number_text(number):
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    sign, digits, exponent = Decimal(repr(number)).normalize().as_tuple()
    decimals = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{decimals}E{exponent + len(digits) - 1}"


def vector_text(vector):
    return f"[{', '.join(map(number_text, vector))}]"


class OnlineModel:
    """Online k-means. ``gate`` is the two-stage acceptance function, or None for single-stage."""

    def __init__(self, k, gate=None, centers=(), cost=None, openings=0):
        self.k = k
        self.gate = gate
        self.centers = dict(centers)
        self.cost, self.openings = cost, openings
        self.opened_at, self.weights = {}, Counter()
        if not (self.centers and cost is not None and 0 < cost < math.inf):
            self.cost, self.openings = None, 0
            self._end_seeding()
        self.start_epoch()

    def _end_seeding(self):
        if len(self.centers) >= self.k + 10:
            self.cost = initial_cost(self.centers.values())

    def start_epoch(self):
        self.known, self.known_cost = dict(self.centers), self.cost

    def _promote(self, point_id, vector):
        center_id = max(self.centers, default=0) + 1
        self.centers[center_id], self.opened_at[center_id] = vector, point_id
        return center_id

    def _outcome(self, stage, role, center_id, dist=0.0):
        self.weights[center_id] += 1
        cost = self.cost if role == "opened" else None
        return {
            "stage": stage,
            "role": role,
            "center_id": center_id,
            "distance": dist,
            "cost": cost,
        }

    def take(self, point_id, vector):
        if self.gate and self.known_cost is not None:
            dist, center_id = nearest(vector, self.known)
            if random_draw(1, point_id) > self.gate(dist * dist / self.known_cost):
                return self._outcome(1, "assigned", center_id, dist)
        return self.decide(point_id, vector)

    def decide(self, point_id, vector):
        if self.cost is None:
            center_id = self._promote(point_id, vector)
            self._end_seeding()
            return self._outcome(2, "seed", center_id)
        dist, center_id = nearest(vector, self.centers)
        cost_ratio = dist * dist / self.cost
        if (
            random_draw(2, point_id) > self.gate(cost_ratio)
            if self.gate
            else random_draw(1, point_id) > cost_ratio
        ):
            return self._outcome(2, "assigned", center_id, dist)
        self.openings += 1
        if self.openings >= self.k:
            self.cost, self.openings = self.cost * 10, 0
        return self._outcome(2, "opened", self._promote(point_id, vector))

    def heaviest(self, count=50):
        return sorted(self.centers, key=lambda c: (-self.weights[c], c))[:count]


def padded(vectors, min_width=0):
    matrix = np.zeros((len(vectors), max(min_width, *map(len, vectors))))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _distance_matrix(points, centers):
    squared_distances = np.zeros((len(points), len(centers)))
    for point_coords, center_coords in zip(points.T, centers.T):
        squared_distances += (point_coords[:, None] - center_coords) ** 2
    return np.sqrt(squared_distances)


def distance_matrix(vectors, centers):
    width = max(map(len, [*vectors, *centers]))
    return _distance_matrix(padded(vectors, width), padded(centers, width))


def squared_error(vectors, centroids):
    return float((distance_matrix(vectors, centroids).min(axis=1) ** 2).sum())


def seeds(vectors, init, k=30):
    k = min(k, len(vectors))
    span = {"leading": k, "spread": len(vectors)}[init]
    return [vectors[i * span // (k + 1)] for i in range(k)]


def add_in_order(terms):
    return terms.cumsum()[-1]


def lloyd(
    vectors,
    initial_centroids,
    weights=None,
    max_iterations=100,
    tolerance=0.0,
    add=math.fsum,
):
    """Run Lloyd's algorithm and return the final centroids, last assigned labels and history."""
    points = padded(vectors)
    lengths = np.array([len(vector) for vector in vectors])
    weights = np.array(weights or [1] * len(vectors))
    centroids, history = list(initial_centroids), []
    for iteration in range(1, max_iterations + 1):
        distances = _distance_matrix(points, padded(centroids, points.shape[1]))
        labels = distances.argmin(axis=1)
        previous_centroids = list(centroids)
        for cluster in set(labels):
            member_mask = labels == cluster
            terms = (
                points[member_mask, : lengths[member_mask].max()]
                * weights[member_mask, None]
            )
            inv_total_weight = 1.0 / int(weights[member_mask].sum())
            centroids[cluster] = [
                float(add(component)) * inv_total_weight for component in terms.T
            ]
        shift = sum(map(distance, previous_centroids, centroids))
        history.append(
            {
                "iteration": iteration,
                "squared_error": float((distances.min(axis=1) ** 2 * weights).sum()),
                "n_empty": len(centroids) - len(set(labels)),
                "shift": shift,
            }
        )
        if shift == 0 or shift < tolerance:
            break
    return centroids, labels, history


def closest_pairs(points, count=10):
    """Return the closest pairs as (distance, id, id) tuples. ``points`` maps ids to vectors."""
    ids = sorted(points)
    distances = distance_matrix(*[[points[i] for i in ids]] * 2)
    row_idx, col_idx = np.triu_indices(len(ids), 1)
    closest_idx = np.argsort(distances[row_idx, col_idx], kind="stable")[:count]
    return [
        (float(distances[i, j]), ids[i], ids[j])
        for i, j in zip(row_idx[closest_idx], col_idx[closest_idx])
    ]
