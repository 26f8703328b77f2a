import math
import random

import pytest

from kentro.llm.decontamination import decontaminate
from tests.helpers import get_physical_plan
from tests.llm.brute_force import find_benchmark_matches, tokenize_words
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def longest_match(text, items):
    words, max_length = tokenize_words(text), 0
    padded_items = [b" %s " % b" ".join(tokenize_words(item)) for _, item in items]
    for start in range(len(words)):
        while start + max_length < len(words) and any(
            b" %s " % b" ".join(words[start : start + max_length + 1]) in item
            for item in padded_items
        ):
            max_length += 1
    return max_length


@pytest.mark.parametrize(
    "coverage, page_bytes", [(1.0, 1 << 20), (0.5, 1 << 20), (1.0, 700)]
)
def test_decontamination_matches_brute_force(spark, coverage, page_bytes):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice("abCcé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(5, 24))) for n in range(40)]
    items += [(100, "Lone!"), (101, "a lone")]
    texts = [make_text(rng.randint(0, 60)) for _ in range(150)] + [
        make_text(3_000),
        "a LONE x lone",
    ]
    texts += [
        f"{make_text(3)}{text[rng.randrange(9) :]} new {make_text(4)}"
        for _, text in items
    ]
    docs = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = decontaminate(docs, benchmark, 7, coverage, page_bytes).collect()

    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        text = texts[row.doc_id]
        hit_positions, item_ids = find_benchmark_matches(
            text, items, lambda n: min(7, math.ceil(coverage * n))
        )
        words = tokenize_words(text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert {i for span in row.hit_spans for i in range(*span)} == hit_positions
        assert tokenize_words(row.text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert row.longest_match == longest_match(text, items)
        assert hit_positions or row.text == text


def test_removes_only_matched_passage_without_shuffle(spark):
    docs = spark.createDataFrame(
        [(1, "Héllo: «Two plus-TWO» is four. Bye")], DOCS_SCHEMA
    )
    cleaned = decontaminate(
        docs, spark.createDataFrame([(7, "«two plus two» is four?")], ITEMS_SCHEMA)
    )
    assert cleaned.first().text == "Héllo: . Bye"
    assert "Exchange" not in get_physical_plan(cleaned)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    passage = dict(make_edge_case_rows())[4]
    items = [
        (1, None),
        (2, " ,"),
        (None, "ONE"),
        (10, passage),
        (10, passage),
        (9, passage),
    ]
    actual = decontaminate(
        make_edge_case_docs(spark), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    expected_by_text = {passage: ("", "10,9"), "one": ("", "")}
    expected = [
        (doc_id, *expected_by_text.get(text, (text, "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_null_safe(
        (r.doc_id, r.text, ",".join(r.item_ids)) for r in actual
    ) == sort_null_safe(expected)
    assert {(row.result, row["a.b"]) for row in actual} == {("mine", "mine")}


def test_handles_empty_docs_or_benchmark(spark):
    no_items, items = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "a")])
    )
    assert decontaminate(spark.createDataFrame([], DOCS_SCHEMA), items).collect() == []
    actual = decontaminate(make_edge_case_docs(spark), no_items).select(
        "doc_id", "text"
    )
    assert sort_null_safe(actual.collect()) == sort_null_safe(make_edge_case_rows())
