import os
import random

import pytest

from kentro.llm.line_dedup import remove_repeated_lines
from kentro.llm.suffix_array import suffix_array
from kentro.llm.tables import store
from tests.helpers import LAYOUT_CONFS, settings
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)


@pytest.mark.parametrize("layout_name", ["whole", "salted"])
def test_suffix_array_and_lcp_match_naive_sort(spark, layout_name):
    rng = random.Random(1)
    base = rng.choices(range(3), k=22)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(120)]
    sequences += [
        base,
        base,
        base[:13] + [7] + base[14:],
        base[5:],
        base[:11],
        [0] * 20,
    ]
    df = spark.createDataFrame(
        enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )
    with settings(spark, LAYOUT_CONFS[layout_name]):
        actual = suffix_array(store(df)).rows.orderBy("index").collect()

    suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(sequences)
        for offset in range(len(s))
    )
    assert [(row.sequence, row.offset) for row in actual] == [
        suffix[1:] for suffix in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert [row.lcp for row in actual] == [0, *lcp_lengths]
    assert (len({row.part for row in actual}) > 1) or layout_name == "whole"


# No line reaches the larger min_copies, so in that case short lines are removed only as part of a run.
@pytest.mark.parametrize("min_copies", [5, 10_000])
@pytest.mark.parametrize(
    "min_lines, layout_name", [(1, "whole"), (2, "spread"), (3, "salted")]
)
def test_line_deduplication_matches_brute_force(
    spark, min_lines, layout_name, min_copies
):
    rng = random.Random(min_lines)
    common_lines = [
        "a",
        "b ",
        " b",
        "c\r",
        "",
        "  ",
        random_text(rng, 15),
        random_text(rng, 15),
    ]

    def make_line():
        return rng.choice(common_lines) if rng.random() < 0.8 else random_text(rng, 4)

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(300)
    ]
    texts += [texts[7]] * 150
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    with settings(spark, LAYOUT_CONFS[layout_name]):
        actual = sorted(
            remove_repeated_lines(docs, min_lines, min_copies=min_copies).collect()
        )
    expected = deduplicate_lines(texts, min_lines, 40, min_copies)
    assert [(r.text, r.n_removed_lines) for r in actual] == expected


def test_removes_frequent_short_lines_and_keeps_rare_ones(spark):
    rows = [(n, f"Home\nown {n}\nYes.") for n in range(4)] + [(4, "own 4\n Home ")]
    actual = sorted(
        remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    )
    expected = [rows[0][1], "own 1\nYes.", "own 2\nYes.", "own 3\nYes.", "own 4"]
    assert [row.text for row in actual] == expected


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    rows = [(1, "Yes.\nfirst")] * 9 + [(2, "second\nYes.")]
    actual = sorted(
        remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    )
    assert [(row.doc_id, row.text) for row in actual] == rows


def test_removes_maximal_runs_and_keeps_first_occurrence(spark):
    rows = [(9, "x\na\n\nb\nc\ny\na"), (3, "a\nb\nc"), (5, "c\nz\nz\nz")]
    actual = sorted(
        remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    )
    assert [(row.text, [tuple(run) for run in row.removed_runs]) for row in actual] == [
        ("a\nb\nc", []),
        ("c\nz", [(2, 4)]),
        ("x\ny\na", [(1, 5)]),
    ]


def test_keeps_edge_case_rows_and_empties_only_null_id_duplicate(spark):
    actual = remove_repeated_lines(make_edge_case_docs(spark)).collect()
    null_id_duplicate = (None, dict(make_edge_case_rows())[4])
    expected = [
        (None, "") if row == null_id_duplicate else row for row in make_edge_case_rows()
    ]
    assert sort_null_safe((row.doc_id, row.text) for row in actual) == sort_null_safe(
        expected
    )
    assert {(row.key, row.found, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    actual = remove_repeated_lines(spark.createDataFrame([], DOCS_SCHEMA))
    assert actual.columns == ["doc_id", "text", "removed_runs", "n_removed_lines"]
    assert actual.collect() == []
