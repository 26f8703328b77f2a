"""Shingling, fast similarity sketches, and exact Jaccard verification of candidate pairs.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). The probability
that two sketches match in a coordinate equals the sets' Jaccard similarity. The match count is as
concentrated as for independent MinHashes, but needs O(n + t log t) hashes instead of n * t.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from kentro.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    GOLDEN_GAMMA,
    Words,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    segment_sums,
)

_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, and the offsets delimiting the texts."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than shingle_words words still yields one shingle.
    padded_bounds = lengths_to_bounds(counts + shingle_words)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], counts)] = words.hashes()
    rolling_hashes = padded
    for step in range(1, shingle_words):
        rolling_hashes = mix64(rolling_hashes[:-1] * GOLDEN_GAMMA + padded[step:])
    counts = np.maximum(counts - (shingle_words - 1), np.minimum(counts, 1))
    shingles = rolling_hashes[concat_ranges(padded_bounds[:-1], counts)]
    bounds = lengths_to_bounds(counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(segment_sums(is_first, bounds))


def compute_sketches(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each shingle set, one row per set.

    Each of the first ``size`` rounds assigns every shingle to a bin by hash. Round ``size + b``
    assigns all shingles to bin ``b``, so no bin stays empty. Each bin keeps the minimum hash from
    the earliest round that hit it, and a sketch is complete once all its bins are filled.
    """
    bins = np.full((len(bounds) - 1, size), _EMPTY)
    counts = np.diff(bounds)
    round_bits = np.uint64((2 * size).bit_length())
    pending, next_round = np.flatnonzero(counts), 0
    while len(pending):
        # Later rounds never overwrite a filled bin, so rounds can run in growing batches.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(
            shingles[concat_ranges(bounds[pending], counts[pending])]
            + rounds * GOLDEN_GAMMA
        )
        hashed_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(
            32
        )
        flat_indices = np.where(
            rounds < size, hashed_bins, rounds % np.uint64(size)
        ).view(np.int64)
        flat_indices += np.repeat(pending * size, counts[pending])
        values = hashes >> round_bits | rounds << (np.uint64(64) - round_bits)
        np.minimum.at(bins.reshape(-1), flat_indices.ravel(), values.ravel())
        pending = pending[(bins[pending] == _EMPTY).any(axis=1)]
        next_round = next_round + len(rounds)
    return bins


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch, together with its band index, to a signed 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + coordinates)
    return keys.view(np.int64)


def merge_similar(
    shingles: np.ndarray,
    bounds: np.ndarray,
    bands: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the clusters of sets that share a band and have Jaccard similarity >= ``threshold``.

    A merged cluster takes the lowest of its labels. Sets already in the same cluster are not
    compared, and each set is first checked against one representative of every other cluster, so a
    dense cluster costs about one comparison per set.
    """
    codes = np.unique(shingles, return_inverse=True)[1]
    labels, counts, last_seen_in = (
        labels.copy(),
        np.diff(bounds),
        np.full(len(codes), -1),
    )

    def merge_candidates(current: int, candidates: np.ndarray) -> None:
        candidate_codes = codes[concat_ranges(bounds[candidates], counts[candidates])]
        intersection_sizes = segment_sums(
            last_seen_in[candidate_codes] == current,
            lengths_to_bounds(counts[candidates]),
        )
        union_sizes = counts[current] + counts[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        merged_labels = np.append(labels[matches], labels[current])
        labels[np.isin(labels, merged_labels, kind="sort")] = merged_labels.min()

    for current in range(1, len(labels)):
        candidates = np.flatnonzero(labels[:current] != labels[current])
        candidates = candidates[(bands[candidates] == bands[current]).any(axis=1)]
        if not len(candidates):
            continue
        last_seen_in[codes[bounds[current] : bounds[current + 1]]] = current
        representative_indices = np.unique(labels[candidates], return_index=True)[1]
        merge_candidates(current, candidates[representative_indices])
        remaining = np.delete(candidates, representative_indices)
        if len(remaining := remaining[labels[remaining] != labels[current]]):
            merge_candidates(current, remaining)
    return labels
