import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kentro.llm import near_duplicates
from kentro.llm.components import connected_components
from kentro.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kentro.llm.similarity_sketch import shingle_sets, compute_sketches
from kentro.llm.tables import store
from tests.helpers import LAYOUT_CONFS, settings
from tests.llm.brute_force import find_near_duplicates
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
    random_words,
)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for replacement in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def sketch_of(texts, size):
    return compute_sketches(*shingle_sets(pa.array(texts), 1), size)


def test_single_shingle_fills_every_sketch_bin():
    bins = sketch_of([f"word{n}" for n in range(20)], 240)
    assert (bins >> np.uint64(55) < 480).all()
    assert not any((a == b).any() for a, b in combinations(bins, 2))


@pytest.mark.parametrize("n_shared", [2, 20, 2_000])
def test_jaccard_estimate_is_at_least_as_precise_as_minhash(n_shared):
    def make_text(trial, start):
        return " ".join(f"{trial}-{n}" for n in range(start, start + n_shared * 3 // 2))

    left, right = (
        sketch_of([make_text(n, s) for n in range(200)], 128)
        for s in (0, n_shared // 2)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.012)
    assert estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [random_text(random.Random(n), 3**n) for n in range(8)]
    assert (sketch_of(texts, 64) == [sketch_of([text], 64)[0] for text in texts]).all()


@pytest.mark.parametrize(
    "shingle_words, block_bytes, layout_name",
    [(5, 1 << 20, "whole"), (2, 6_000, "salted")],
)
def test_groups_match_brute_force(spark, shingle_words, block_bytes, layout_name):
    rng = random.Random(shingle_words)
    texts = [random_text(rng, rng.randint(1, 150)) for _ in range(100)]
    base_text = random_text(rng, 100)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(0, 18 // shingle_words))
        for _ in range(250)
    ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 8 // shingle_words))
    texts += [texts[3]] * 200 + [
        base_text.title().replace(" ", "\t\n"),
        "a b c d e f",
        "a b c d e",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(shingle_words, block_bytes=block_bytes)
    with settings(spark, LAYOUT_CONFS[layout_name]):
        actual = near_duplicate_groups(
            spark.createDataFrame(rows, DOCS_SCHEMA), config
        ).drop("key")
        assert sort_null_safe(actual.collect()) == find_near_duplicates(
            rows, shingle_words
        )


def test_avoids_all_pairs_comparison_for_templated_docs(spark, monkeypatch):
    rng = random.Random(3)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, rng.randint(16, 40))}" for _ in range(600)]
    texts += [
        f"{template} {random_text(rng, 5)}",
        f"{texts[0]} too",
        apply_random_edits(rng, texts[1], 1),
    ]

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(
        spark.createDataFrame(rows, DOCS_SCHEMA), SimilarityConfig(block_bytes=4_000)
    )
    assert sort_null_safe(actual.drop("key").collect()) == find_near_duplicates(rows, 5)
    linear_pass_count, exact_pass_count = tile_row_counts
    # Candidate pools have about 20 blocks, so comparing all block pairs would need 10x as many rows.
    assert exact_pass_count < 2 * linear_pass_count


def test_long_path_forms_single_connected_component(spark):
    pairs = [(n, n + 1) for n in range(60)] + [(100, 101)]
    edges = store(spark.createDataFrame(pairs, "a bigint, b bigint"))
    labels = dict(connected_components(edges).rows.collect())
    assert len({labels[n] for n in range(61)}) == 1
    assert labels[100] == labels[101] != labels[0]


def test_drops_only_duplicates_from_edge_case_rows(spark):
    actual = drop_near_duplicates(make_edge_case_docs(spark)).collect()
    expected = set(make_edge_case_rows()) - {(None, dict(make_edge_case_rows())[4])}
    assert sort_null_safe((row.doc_id, row.text) for row in actual) == sort_null_safe(
        expected
    )
    assert {(row.key, row.kept, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
