import random

import pytest
from pyspark.sql import functions as F

from kentro.llm import fingerprints
from kentro.llm.fingerprints import sketch, with_sketches
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)


def get_shingles(text):
    words = (text or "").encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def evaluate(spark, left, right, *columns):
    return (
        spark.createDataFrame([(left, right)], "a string, b string")
        .select(*columns)
        .first()
    )


def test_full_sketch_has_one_hash_per_shingle_for_edge_case_rows(spark):
    sketched = with_sketches(make_edge_case_docs(spark), fraction=1.0)
    actual = sketched.collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(len(row.sketch) == len(get_shingles(row.text)) for row in actual)
    assert len({(row.text, tuple(row.sketch)) for row in actual}) == len(
        {r.text for r in actual}
    )
    assert not any(
        operator in get_physical_plan(sketched) for operator in ("Exchange", "Python")
    )
    assert with_sketches(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_sketch_contains_all_hashes_below_threshold(spark):
    full_sketch = sketch(F.col("a"), fraction=1.0)
    columns = (
        full_sketch,
        sketch(F.col("a")),
        fingerprints.downscale(full_sketch, 0.125),
    )
    all_hashes, scaled, downscaled = evaluate(
        spark, random_text(random.Random(1), 4_000), "", *columns
    )
    assert (
        scaled == downscaled == sorted(value for value in all_hashes if value < 2**60)
    )
    assert len(scaled) == pytest.approx(500, rel=0.2)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = random.Random(2)
    shared_text = random_text(rng, 600)
    short = f"{shared_text} {random_text(rng, 200)}"
    long = f"{random_text(rng, 60_000)} {shared_text}"
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    metrics = fingerprints.containment(a, b), fingerprints.resemblance(a, b)
    containment, resemblance = evaluate(spark, short, long, *metrics)
    assert containment == pytest.approx(0.75, abs=0.12)
    assert resemblance == pytest.approx(0.01, abs=0.005)


def test_merged_sketches_match_sketch_of_full_text(spark):
    words = random_text(random.Random(3), 900).split()
    merged = fingerprints.merge(sketch(F.col("a")), sketch(F.col("b")))
    halves = " ".join(words[:504]), " ".join(words[500:])
    columns = merged, sketch(F.lit(" ".join(words))), fingerprints.to_hex(merged)
    actual, expected, hex_string = evaluate(spark, *halves, *columns)
    assert actual == expected
    assert hex_string == "".join(f"{value:016X}" for value in expected)


def test_estimates_containment_in_merged_corpus_sketch(spark):
    rng = random.Random(4)
    sources = [random_text(rng, 500) for _ in range(20)]
    texts = [f"{sources[3]} {sources[9]}", f"{sources[0]} {random_text(rng, 500)}"]
    texts += [random_text(rng, 99), None]
    docs, corpus = (
        spark.createDataFrame(enumerate(rows), DOCS_SCHEMA)
        for rows in (texts, sources * 2)
    )
    actual = fingerprints.containment_in_corpus(
        with_sketches(docs), with_sketches(corpus)
    )
    assert dict(actual.collect()) == pytest.approx(
        {0: 1, 1: 0.5, 2: 0, 3: None}, abs=0.1
    )


def test_empty_texts_match_only_other_empty_texts(spark):
    a, b = F.col("a"), F.col("b")
    empty = sketch(a)
    non_empty = sketch(b, fraction=1.0)
    pairs = [
        (empty, empty, (a, a)),
        (empty, non_empty, (a, b)),
        (non_empty, empty, (b, a)),
    ]
    estimators = fingerprints.containment, fingerprints.resemblance
    metrics = [estimate(*pair) for estimate in estimators for pair in pairs]
    assert list(evaluate(spark, None, "word", *metrics)) == [1, 0, 0, 1, 0, 0]


def test_empty_sketches_without_texts_return_null_estimates(spark):
    a, b = (sketch(F.col(name), fraction=1e-9) for name in "ab")
    metrics = fingerprints.containment(a, b), fingerprints.resemblance(a, b)
    assert list(evaluate(spark, "one text", "another", a, b, *metrics)) == [
        [],
        [],
        None,
        None,
    ]


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ("a b c", "a b c", [1, 1]),
        ("a b c", "x y z", [0, 0]),
        ("a b c", "a b y z", [0.5, 0.25]),
        (" ", "", [0, 0]),
    ],
)
def test_texts_with_empty_sketches_are_compared_exactly(spark, left, right, expected):
    texts = F.col("a"), F.col("b")
    a, b = (sketch(text, 2, fraction=1e-9) for text in texts)
    metrics = fingerprints.containment(a, b, texts, 2), fingerprints.resemblance(
        a, b, texts, 2
    )
    assert list(evaluate(spark, left, right, a, b, *metrics)) == [[], [], *expected]
