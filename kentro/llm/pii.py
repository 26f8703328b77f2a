"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Rule-based matches are always redacted. The classifier adds PII that the rules miss, such as
obfuscated email addresses, national phone numbers, mistyped card numbers, SSNs and IBANs.
The model is fitted on a bounded sample, and applied to all rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import apply_arrow_kernel, valid_utf8_text
from kentro.llm.boosting import N_VALUES, BoostedTrees, calibrate
from kentro.llm.documents import with_fields
from kentro.llm.linear import sigmoid
from kentro.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
    features,
)
from kentro.plans.sizing import ensure_parallelism

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """A boosted-tree PII classifier with margin calibration and per-kind probability thresholds."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.trees.margins(feature_matrix) + self.shift)


def span_lists(spans_per_row: Iterable[Sequence[Span]]) -> pa.Array:
    """Convert lists of spans to an Arrow array matching ``SPANS_SCHEMA``."""
    return pa.array(spans_per_row, pa.list_(_SPAN_TYPE))


def fit_detector(
    examples: DataFrame, max_candidates: int = 40_000, recall_weight: float = 1.0
) -> Detector:
    """Fit a detector on ``text`` and its ground-truth ``spans``, where null means no spans.

    Samples at most ``max_candidates`` candidate spans by text hash. Candidates from about 75% of
    the texts train the trees. The rest are held out for calibration and to select the per-kind
    threshold with the best F-beta score, using ``recall_weight`` as beta.
    """

    def kernel(texts: pa.Array, spans: pa.Array) -> dict:
        rows = []
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            true_spans = {Span(**span) for span in row_spans or () if span}
            rows.append(
                [
                    bytes([c in true_spans, *_extract_span_features(text, c)])
                    for c in find_candidate_spans(text)
                ]
            )
        return {"rows": pa.array(rows, pa.list_(pa.binary()))}

    labeled = apply_arrow_kernel(
        kernel,
        "rows array<binary>",
        valid_utf8_text(),
        F.col("spans").cast(SPANS_SCHEMA),
    )
    candidates = examples.select(
        F.xxhash64("text").alias("draw"), F.posexplode(labeled["rows"])
    )
    sample = candidates.orderBy("draw", "pos").limit(max_candidates).toArrow()
    if not len(sample):
        raise ValueError("The examples hold nothing that looks like personal data")
    rows = np.frombuffer(b"".join(sample["col"].to_pylist()), np.uint8).reshape(
        len(sample), -1
    )
    is_held_out = sample["draw"].to_numpy() % 4 == 0
    training = rows[~is_held_out]
    held_out = rows[is_held_out]

    trees = BoostedTrees.fit(training[:, 1:], training[:, 0])
    margins = trees.margins(held_out[:, 1:])
    labels = held_out[:, 0] == 1
    scale, shift = calibrate(margins, labels)
    probs = sigmoid(scale * margins + shift)
    kind_masks = held_out[:, 1 : len(KINDS) + 1].T == 1
    thresholds = [
        _best_threshold(probs[mask], labels[mask], recall_weight) for mask in kind_masks
    ]
    return Detector(trees, scale, shift, dict(zip(KINDS, thresholds)))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Adds ``rule_spans`` (rule-based matches) and ``spans`` (those plus the candidates accepted by
    the classifier). Both are sorted by start, then kind, and use code point offsets into the
    original text. Overlapping candidates are resolved by highest probability, then longest span,
    then earliest start. Results depend only on the text, so duplicates get identical results.
    A null text has no spans and stays null.
    """

    def kernel(texts: pa.Array) -> dict:
        rows = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        candidate_texts = dict(zip(rows.tolist(), texts.take(rows).to_pylist()))
        rule_spans = [()] * len(texts)
        spans = [()] * len(texts)
        redacted = [None] * len(texts)
        for row, accepted in _classify_candidates(candidate_texts, detector).items():
            rule_spans[row] = find_rule_spans(candidate_texts[row])
            spans[row] = _merge_spans(
                rule_spans[row], accepted, len(candidate_texts[row])
            )
            redacted[row] = (
                _mask_spans(candidate_texts[row], spans[row]) if spans[row] else None
            )
        return {
            "rule_spans": span_lists(rule_spans),
            "spans": span_lists(spans),
            "text": pa.array(redacted, pa.string()),
        }

    result = apply_arrow_kernel(
        kernel,
        f"rule_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, text string",
        valid_utf8_text(),
    )
    return with_fields(ensure_parallelism(docs), result, unless_null="text")


def _extract_span_features(text: str, span: Span) -> list[int]:
    return [min(value, N_VALUES - 1) for value in features(text, span)]


def _best_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    def score_threshold(threshold: float) -> tuple[float, float]:
        preds = probs >= threshold
        score = (preds & labels).sum() / max(
            recall_weight**2 * labels.sum() + preds.sum(), 1
        )
        return score, -abs(threshold - 0.5)

    return max((step / 20 for step in range(1, 20)), key=score_threshold)


def _classify_candidates(
    texts: dict[int, str], detector: Detector
) -> dict[int, list[Span]]:
    """Return each text's candidates that meet their threshold, by descending probability."""
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    accepted = {row: [] for row in texts}
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        feature_matrix = np.array(
            [_extract_span_features(texts[row], span) for row, span in batch], np.uint8
        )
        for (row, span), prob in zip(batch, detector.probabilities(feature_matrix)):
            if prob >= detector.thresholds[span.kind]:
                accepted[row].append((-prob, span.start - span.end, span.order(), span))
    return {
        row: [entry[-1] for entry in sorted(entries)]
        for row, entries in accepted.items()
    }


def _merge_spans(
    rule_spans: list[Span], model_spans: list[Span], text_length: int
) -> list[Span]:
    """Merge in model spans that cover new text and overlap no previously added model span."""
    uncovered = b"\0"
    rule_marker = b"\1"
    model_marker = b"\2"
    spans = list(rule_spans)
    coverage = bytearray(text_length)
    for span in rule_spans:
        coverage[span.start : span.end] = rule_marker * (span.end - span.start)
    for span in model_spans:
        if (
            uncovered in (region := coverage[span.start : span.end])
            and model_marker not in region
        ):
            coverage[span.start : span.end] = model_marker * len(region)
            spans.append(span)
    return sorted(spans, key=Span.order)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
