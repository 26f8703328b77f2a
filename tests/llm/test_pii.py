"""All personal data in these tests is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.llm.boosting import BoostedTrees, calibrate
from kentro.llm.linear import sigmoid
from kentro.llm.pii import fit_detector, redact
from kentro.llm.pii_examples import generate_synthetic_examples
from kentro.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_rule_spans,
)
from tests.helpers import get_physical_plan
from tests.llm.brute_force import rule_spans
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
)

FRAGMENTS = [
    *"a.@-+ (0é_:",
    *"b@c.de|1.2|255.|256|+49 30 1|4242 |42424242|[at]".split("|"),
]


@pytest.fixture(scope="module")
def corpus(spark, small_tables):
    return spark.read.parquet(f"{small_tables.folder}/documents.parquet")


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_detector(generate_synthetic_examples(corpus))


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == rule_spans(text)
    if find_rule_spans(text) or [
        c for c in find_candidate_spans(text) if c.end - c.start > 6
    ]:
        assert pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[0].as_py()


def test_boosted_trees_learn_xor_and_calibration_recovers_noise_rate():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 64, (8_000, 5), dtype=np.uint8)
    true_labels = (features[:, 0] > 20) ^ (features[:, 3] > 40)
    labels = true_labels ^ (rng.random(8_000) < 0.1)
    margins = BoostedTrees.fit(features[:5_000], labels[:5_000], 15, 3).margins(
        features[5_000:]
    )
    assert ((margins > 0) == true_labels[5_000:]).mean() > 0.99
    scale, shift = calibrate(3 * margins + 2, labels[5_000:])
    probabilities = sigmoid(scale * (3 * margins + 2) + shift)
    assert probabilities[true_labels[5_000:]].mean() == pytest.approx(0.9, abs=0.02)


def test_detector_outperforms_rules_on_holdout_examples(corpus, detector):
    holdout_df = generate_synthetic_examples(corpus, 7_500).filter("doc_id >= 6000")
    rows = redact(holdout_df.withColumnRenamed("spans", "truth"), detector).collect()

    def get_offsets(column):
        return {
            (r.doc_id, pos)
            for r in rows
            for s in r[column]
            for pos in range(s.start, s.end)
        }

    expected, rule_detected, detected = map(
        get_offsets, ("truth", "rule_spans", "spans")
    )
    assert len(rule_detected & expected) < 0.5 * len(expected)
    assert len(detected & expected) > 0.95 * max(len(expected), len(detected))
    assert all(set(row.rule_spans) <= set(row.spans) for row in rows)


def test_redacts_based_on_format_and_context(spark, detector):
    expected = {
        "Écris à jo.doe@example.org or 203.0.113.9.": "Écris à [EMAIL] or [IP].",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "we are on (212) 555-0147 all day": "we are on [PHONE] all day",
        "my phone: 2125550147": "my phone: [PHONE]",
        "it was 4111111111111112 and no other": "it was [CARD] and no other",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
    }
    clean = [
        "my invoice: 2125550147",
        "on 2021-03-14 it cost 1,250,000 in all",
        "the version 4.0.",
    ]
    expected |= {text: text for text in clean}
    redacted_df = redact(
        spark.createDataFrame(enumerate(expected), DOCS_SCHEMA), detector
    )
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_edge_case_rows_are_unchanged(spark, detector):
    rows = redact(make_edge_case_docs(spark), detector).collect()
    assert sort_null_safe((row.doc_id, row.text) for row in rows) == sort_null_safe(
        make_edge_case_rows()
    )
    assert all(row.spans == [] and row.result == "mine" for row in rows)


def test_handles_inputs_that_cause_regex_backtracking(spark, detector):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "0" * 5_000 + ".1.1.1", "a@" * 50_000]
    texts.append("1." * 9_000)
    rows = sorted(
        redact(spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), detector).collect()
    )
    assert [len(row.rule_spans) for row in rows] == [0, 0, 1, 0, 2_250]


def test_fits_detector_on_empty_corpus(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert (
        redact(docs, fit_detector(generate_synthetic_examples(docs, 200))).collect()
        == []
    )
