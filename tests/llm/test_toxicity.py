"""The toxic texts in these tests are synthetic, as is most of their vocabulary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kentro.llm.label_model import LabelModel
from kentro.llm.toxicity import fit_toxicity_model, score_toxicity
from kentro.llm.voters import ENGLISH_VOTERS, Lexicon, VoterEnsemble, Pattern
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_edge_case_rows,
    random_words,
)

LABELED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, toxic int"
SLURS = [
    stem + suffix
    for stem in ("grumb", "snarx")
    for suffix in ("o", "el", "ish", "ers", "at")
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(1_500):
        words = random_words(rng, rng.randint(20, 120))
        is_toxic = rng.random() < 0.15
        words += rng.choices(
            SLURS, k=rng.randint(3, 6) if is_toxic else rng.random() < 0.02
        )
        rng.shuffle(words)
        rows.append(
            (doc_id, " ".join(words) + "!!" * (rng.random() < 0.1), int(is_toxic))
        )
    return spark.createDataFrame(rows, LABELED_DOCS_SCHEMA)


def compute_holdout_f1(corpus, model):
    scored_df = score_toxicity(corpus.filter("doc_id >= 1000"), model)
    labels, predicted = np.array(
        [(row.toxic, row.score >= 0.5) for row in scored_df.collect()]
    ).T
    return 2 * (labels & predicted).sum() / (labels.sum() + predicted.sum())


def test_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    labels = rng.random(40_000) < 0.2
    rates = np.where(
        labels[:, None], [0.8, 0.6, 0.5, 0.7, 0.3], [0.05, 0.02, 0.1, 0.2, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, [3, 3]] ^ (rng.random((len(labels), 2)) < 0.03)
    votes = np.hstack([votes, correlated_votes]).astype(np.uint8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [labels[v == 1].mean() for v in votes.T], abs=0.04
    )
    assert model.correlations[3, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    assert list(model.parents) == [-1, -1, -1, -1, -1, 3, 3]
    p_single, p_correlated = model.posterior(
        np.array([[0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 1, 0, 1, 1]])
    )
    assert max(p_single, p_correlated) < 0.15


def test_voters_match_words_stems_and_patterns():
    voters = [Lexicon("once", ("Grumb*", "öd")), Lexicon("twice", ("grumb*",), 2)]
    voters.append(Pattern("excited", "!!"))
    texts = [
        "",
        "GRUMBLE on",
        "ÖD, grumb-grumb!!",
        "öde grum",
        "grumb " + "calm " * 600,
    ]
    assert list(VoterEnsemble(voters).ballots(pa.array(texts))) == [
        0,
        0b001,
        0b111,
        0,
        0,
    ]
    toxic_texts = pa.array(["Shut up, you are such an idiot"])
    assert VoterEnsemble(ENGLISH_VOTERS).ballots(toxic_texts)[0] == 0b1010001
    with pytest.raises(ValueError):
        VoterEnsemble([Lexicon("phrase", ("two words",))])


def test_classifier_generalizes_to_word_forms_outside_lexicons(spark, corpus):
    voters = [*(Lexicon(slur, (slur,)) for slur in SLURS[:5]), Pattern("excited", "!!")]
    model = fit_toxicity_model(corpus.filter("doc_id < 1000"), voters=voters)
    assert (
        model.label_model.accuracies[-1]
        < 0.3
        < 0.7
        < model.label_model.accuracies[:-1].min()
    )
    assert compute_holdout_f1(corpus, model) > 0.85
    texts = ["ka grumbify lo grumbest grumbery", "ka lo mi ne ru"]
    scored_df = score_toxicity(
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), model
    )
    unseen_toxic_score, benign_score = (
        row.score for row in sorted(scored_df.collect())
    )
    assert unseen_toxic_score > 10 * benign_score
    assert "Exchange" not in get_physical_plan(scored_df)


def test_induces_lexicons_from_labels_for_unknown_language(corpus):
    model = fit_toxicity_model(corpus, corpus.filter("doc_id < 500"))
    induced_terms = {
        term for voter in model.voters[len(ENGLISH_VOTERS) :] for term in voter.terms
    }
    assert induced_terms == {"grumb*", "snarx*"}
    assert compute_holdout_f1(corpus, model) > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    labels = [(4, 1), (4, 0), (5, None), (None, 1), (1, 0), (6, 0), (7, 0), (99, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity_model(make_edge_case_docs(spark), labels)
    rows = score_toxicity(make_edge_case_docs(spark), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.result == "mine" for row in rows)
    assert all(row.score < 0.5 for row in rows if not row.text)
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_model_fit_on_empty_input_flags_no_documents(spark):
    docs = spark.createDataFrame([], LABELED_DOCS_SCHEMA)
    model = fit_toxicity_model(docs, docs)
    assert score_toxicity(docs, model).collect() == []
    assert all(
        row.score < 0.5
        for row in score_toxicity(make_edge_case_docs(spark), model).collect()
    )
