import random

import numpy as np
import pytest

from kentro.llm.quality import fit_quality_model, grade_documents
from kentro.llm.sampling import SampleSize, training_sample
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"
GRADES = [1, 2, 3, 5]


@pytest.fixture(scope="module")
def rated():
    """Synthetic texts mixing "fine" and "poor" words, graded by the mixing ratio plus noise."""
    rng, rows = random.Random(1), []
    for doc_id in range(2_000):
        ratio = rng.random()
        prefixes = rng.choices(["fine", "poor"], [ratio, 1 - ratio], k=80)
        text = " ".join(f"{prefix}{rng.choice('abcdef')}" for prefix in prefixes)
        rows.append(
            (doc_id, text, GRADES[min(3, max(0, int(4 * ratio + rng.gauss(0, 0.25))))])
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, rated):
    train_df = spark.createDataFrame(rated[:1_500], f"{DOCS_SCHEMA}, grade int")
    return fit_quality_model(train_df, train_df)


def test_holdout_grades_and_tail_probabilities(spark, rated, model):
    assert list(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    graded_df = grade_documents(
        spark.createDataFrame(rated[1_500:], f"{DOCS_SCHEMA}, grade int"), model, 3
    )
    columns = "grade", "expected_grade", "tail_probability", "kept"
    grade, expected_grade, tail_probability, kept = np.array(
        graded_df.select(*columns).collect()
    ).T
    assert np.abs(expected_grade - grade).mean() < 0.45
    assert (kept == (grade >= 3)).mean() > 0.9
    assert tail_probability.mean() == pytest.approx((grade >= 3).mean(), abs=0.03)
    assert "Exchange" not in get_physical_plan(graded_df)


def test_handles_edge_case_rows_and_ratings(spark):
    ratings = [
        (4, 2),
        (4, 1),
        (5, 0),
        (7, None),
        (None, 9),
        (1, 0),
        (99, 7),
        (6, 1),
        (1 << 62, 2),
    ]
    model = fit_quality_model(
        make_edge_case_docs(spark), spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert list(model.grades) == [0, 1, 2]
    rows = grade_documents(make_edge_case_docs(spark), model, 1).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.expected_grade <= 2 and row.result == "mine" for row in rows)
    assert {row.kept for row in rows if row.doc_id == 4} == {True}
    blank_rows = [row for row in rows if not (row.text or "").strip()]
    assert {
        (row.expected_grade, row.tail_probability, row.kept) for row in blank_rows
    } == {(0, 0, 0)}


@pytest.mark.parametrize("ratings, grade", [([], 0), ([(4, 3)], 3)])
def test_fewer_than_two_grades(spark, ratings, grade):
    model = fit_quality_model(
        make_edge_case_docs(spark), spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    rows = grade_documents(make_edge_case_docs(spark), model, 1).collect()
    assert {row.expected_grade for row in rows} == {grade}
    assert (
        grade_documents(spark.createDataFrame([], DOCS_SCHEMA), model, 1).collect()
        == []
    )


def test_sample_respects_size_limits_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame(
        [(n, random_text(rng, 20)) for n in range(300)] * 2, DOCS_SCHEMA
    )
    assert training_sample(docs, SampleSize(50, 10**6)).count() == 50
    sample = sorted(training_sample(docs, SampleSize(50, 2_000)).collect())
    assert 1_800 < sum(len(row.text.encode()) for row in sample) <= 2_000
    assert (
        sorted(training_sample(docs.repartition(5), SampleSize(50, 2_000)).collect())
        == sample
    )
