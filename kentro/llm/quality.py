"""Grade text quality using ordinal regression with a cumulative logit link.

A single score, linear in hashed text features, is mapped to grades by ordered thresholds:
P(grade above the j-th) = sigmoid(score - threshold j) (McCullagh, "Regression Models for Ordinal
Data", 1980). The model is fitted on a bounded sample, and applied to all rows without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    GOLDEN_GAMMA,
    SPACE,
    Words,
    mix64,
    segment_ids,
    apply_arrow_kernel,
    valid_utf8_text,
)
from kentro.llm.documents import with_fields
from kentro.llm.linear import DesignMatrix, SparseRows, minimize, sigmoid
from kentro.llm.sampling import SampleSize, training_sample
from kentro.plans.sizing import ensure_parallelism


def _char_shape(character: bytes) -> int:
    if character.isspace():
        return SPACE
    if character.isalpha() or not character.isascii():
        return ord("A" if character.isupper() else "a")
    return ord("9" if character.isdigit() else character)


_CHAR_SHAPES = bytes(_char_shape(bytes([byte])) for byte in range(256))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ascending ``grades``, thresholds between them and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and grade g, with a trailing column of zeros."""
        scores = _extract_features(texts).dot(self.weights)
        return sigmoid(scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf]))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: SampleSize = SampleSize(rows=10_000, bytes=24 << 20),
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit a model on ``ratings`` (``doc_id``, numeric ``grade``), capped at ``sample_size``.

    Only the order of the grades affects the fit. ``l2_penalty`` is the L2 regularization strength.
    Ratings containing null or NaN are dropped, and multiple ratings for an id or text resolve to
    the highest. With one distinct grade the model always predicts it; with none it predicts 0.
    """
    labels = ratings.select(
        "doc_id", F.col("grade").cast("double").alias("label")
    ).dropna()
    design, sample = DesignMatrix.collect(
        training_sample(docs, sample_size, labels), _extract_features
    )
    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            np.resize(grades, 1), np.zeros(0), design.for_all_features(0.0)
        )
    thresholds, weights = _fit_ordinal_regression(design, levels, l2_penalty)
    return QualityModel(grades, thresholds, design.for_all_features(weights))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    ``kept`` is true when ``tail_probability >= min_probability``. Results depend only on the text,
    so duplicates get identical results. A null or blank text has no features and is assigned the
    lowest grade with probability 1.
    """
    grade_idx = int(model.grades.searchsorted(min_grade))

    def kernel(texts: pa.Array, has_words: pa.Array) -> dict:
        tail_probs = model.tails(texts)
        tail_probs[~has_words.to_numpy(zero_copy_only=False), 1:] = 0
        return {
            "expected_grade": model.grades[0]
            + tail_probs[:, 1:-1] @ np.diff(model.grades),
            "tail_probability": tail_probs[:, grade_idx].copy(),
            "kept": tail_probs[:, grade_idx] >= min_probability,
        }

    schema = "expected_grade double, tail_probability double, kept boolean"
    graded = apply_arrow_kernel(
        kernel, schema, valid_utf8_text(), valid_utf8_text().rlike(r"\S")
    )
    return with_fields(ensure_parallelism(docs), graded)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram and word-shape features.

    A shape feature encodes the first and last character classes of a word and of the previous
    word, plus whether the two words are identical.
    """
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    char_shapes = np.frombuffer(Words.of(texts, _CHAR_SHAPES).data, np.uint8)
    hashes = words.hashes()
    rows = segment_ids(words.bounds)
    word_shapes = (
        char_shapes[words.starts].astype(np.uint64) << 8
        | char_shapes[words.starts + words.lengths - 1]
    )
    has_previous = np.diff(rows, prepend=-1) == 0
    context = (
        np.roll(word_shapes, 1) << 1 | (hashes == np.roll(hashes, 1))
    ) * has_previous
    features = np.concatenate(
        [hashes, mix64((context << 16 | word_shapes) * GOLDEN_GAMMA)]
    )
    return SparseRows.of_hashes(np.tile(rows, 2), features, np.diff(words.bounds))


def _fit_ordinal_regression(
    design: DesignMatrix, levels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the L2-penalized likelihood. The gaps between thresholds are fitted in log space."""
    n_thresholds = levels.max()

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        thresholds = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = design.dot(weights)
        upper = thresholds[levels + 1] - scores
        lower = thresholds[levels] - scores
        # Factor the likelihood sigmoid(upper) - sigmoid(lower) to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - sigmoid(-lower)
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *np.exp(params[1:n_thresholds])]
        )
        grad_weights = l2_penalty * weights - design.column_sums(
            grad_upper + grad_lower
        )
        return loss.sum() + l2_penalty / 2 * weights @ weights, np.append(
            grad_gaps, grad_weights
        )

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    initial_params = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), np.zeros(len(design.used))]
    )
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        fitted_params = minimize(objective, initial_params)
    return unpack_thresholds(fitted_params), fitted_params[n_thresholds:]
