"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", NeurIPS 2016).

1. Lexicon- and pattern-based labeling functions (voters) are applied to every document.
2. A label model learns their accuracies and correlations from the counts of each vote pattern.
3. A linear classifier on hashed words and stems is trained on the label model's posteriors. It
   generalizes to word forms that no voter covers, and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import segment_ids, apply_arrow_kernel, valid_utf8_text
from kentro.llm.documents import with_fields
from kentro.llm.label_model import LabelModel
from kentro.llm.linear import DesignMatrix, SparseRows, minimize, sigmoid
from kentro.llm.sampling import SampleSize, training_sample
from kentro.llm.voters import (
    ENGLISH_VOTERS,
    VoterEnsemble,
    Voter,
    find_terms,
    induce_lexicons,
)
from kentro.plans.sizing import ensure_parallelism

# Added to the word count when normalizing term frequencies, to avoid extreme values for short texts.
_EXTRA_WORDS = 50
_MIN_ODDS_RATIO = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with its ``voters`` and label model kept for inspection."""

    weights: np.ndarray
    bias: float
    voters: tuple[Voter, ...]
    label_model: LabelModel


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    sample_size: SampleSize = SampleSize(rows=8_000, bytes=20 << 20),
    l2_penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model from the votes on all documents and optional ``labels_df`` (``doc_id``, ``toxic``).

    Labels are used to induce lexicons that extend ``voters``, and fix the class of their documents
    in the label model. The lexicons and the classifier are each fitted on a sample limited by
    ``sample_size``. ``l2_penalty`` is the classifier's L2 regularization strength.

    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic.
    With no evidence of toxicity, such as for empty input, the model predicts non-toxic for every text.
    """
    if labels_df is None:
        labels_df = docs_df.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    is_toxic = F.max("toxic").cast("int") > 0
    doc_labels_df = labels_df.groupBy("doc_id").agg(is_toxic.cast("int").alias("label"))
    ensemble = VoterEnsemble(
        [
            *voters,
            *induce_lexicons(training_sample(docs_df, sample_size, doc_labels_df)),
        ]
    )

    def with_votes_and_labels(df: DataFrame) -> DataFrame:
        vote_struct = apply_arrow_kernel(
            lambda texts: {"bits": ensemble.ballots(texts)},
            "bits bigint",
            valid_utf8_text(),
        )
        return df.withColumn("ballot", vote_struct["bits"]).join(
            doc_labels_df.hint("merge"), "doc_id", "left"
        )

    votes_df = with_votes_and_labels(
        ensure_parallelism(docs_df.select("doc_id", "text"))
    )
    vote_counts = votes_df.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = ensemble.votes(vote_counts["ballot"].to_numpy())
    initial_posterior = np.minimum(votes.sum(axis=1) ** 2 / 5, 1)
    label_model = LabelModel.fit(
        votes,
        vote_counts["count"].to_numpy(),
        _extract_labels(vote_counts),
        initial_posterior,
    )

    design, sample = DesignMatrix.collect(
        with_votes_and_labels(training_sample(docs_df, sample_size)), _extract_features
    )
    posterior = label_model.posterior(ensemble.votes(sample["ballot"].to_numpy()))
    targets = np.where(
        np.isnan(_extract_labels(sample)), posterior, _extract_labels(sample)
    )
    return ToxicityModel(
        *_fit_linear(design, targets, l2_penalty), ensemble.voters, label_model
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    The score depends only on the text, so identical texts get identical scores. A text that is null
    or contains no words has no features and gets the model's low baseline score.
    """
    weights, bias = model.weights, model.bias

    def score_batch(texts: pa.Array) -> dict:
        return {"score": sigmoid(_extract_features(texts).dot(weights) + bias)}

    return with_fields(
        ensure_parallelism(docs_df),
        apply_arrow_kernel(score_batch, "score double", valid_utf8_text()),
    )


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _extract_features(texts: pa.Array) -> SparseRows:
    words, word_indices, lengths = find_terms(texts)
    hashes = words.hash_ranges(words.starts[word_indices], lengths)
    smoothed_word_counts = np.diff(words.bounds) + _EXTRA_WORDS
    return SparseRows.of_hashes(
        segment_ids(words.bounds)[word_indices], hashes, smoothed_word_counts
    )


def _fit_linear(
    design: DesignMatrix, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft targets and return its weights and bias.

    Features are scaled by their squared log odds ratio for toxicity (Wang and Manning, "Baselines
    and Bigrams", ACL 2012). Those below ``_MIN_ODDS_RATIO`` are dropped, so benign words cannot
    outweigh abusive ones, and the few informative features are penalized less.
    """
    toxic_sums = design.column_sums(targets)
    total_sums = design.column_sums(np.ones(len(targets)))
    base_rate = (toxic_sums.sum() + 1) / (total_sums.sum() + 2)
    # Smooth with a pseudocount to shrink rare features toward the base rate.
    toxic_rates = (toxic_sums + 0.3 * base_rate) / (total_sums + 0.3)
    odds_ratios = toxic_rates / (1 - toxic_rates) * (1 - base_rate) / base_rate
    is_informative = odds_ratios >= _MIN_ODDS_RATIO
    design, scales = (
        design.only(is_informative),
        np.log(odds_ratios[is_informative]) ** 2,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        logits = design.dot(weights * scales) + bias
        errors = sigmoid(logits) - targets
        # Include the empty text as one additional non-toxic example.
        loss = np.logaddexp(0, np.append(logits, bias)).sum() - logits @ targets
        weight_gradient = design.column_sums(errors) * scales + l2_penalty * weights
        gradient = np.append(errors.sum() + sigmoid(bias), weight_gradient)
        return loss + l2_penalty / 2 * weights @ weights, gradient

    fitted_params = minimize(objective, np.zeros(len(scales) + 1))
    return design.for_all_features(fitted_params[1:] * scales), float(fitted_params[0])
