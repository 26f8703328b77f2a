import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kentro.llm.lattice import SPACE_MARK, Lattice
from kentro.llm.pieces import decode_pieces, sample_pieces
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
LATTICE = Lattice.of(Path(MODEL_PATH).read_bytes())
EDGE_CASE_FRAGMENTS = [
    *"the é\n\r\x00\U0001f600\U00010348日",
    SPACE_MARK,
    "    ",
    "<s>",
    "<0x41>",
]


def enumerate_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := PROCESSOR.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest) for rest in enumerate_segmentations(text[end:])
            )


@pytest.mark.parametrize(
    "text, smoothing", [("there", 0.0), ("année  on", 0.1), ("tionest", 0.5)]
)
def test_sampled_segmentations_match_exact_distribution(text, smoothing):
    paths = list(enumerate_segmentations(f" {text}".replace(" ", SPACE_MARK)))
    weights = [
        math.exp(smoothing * LATTICE.log_probabilities[list(p)].sum()) for p in paths
    ]
    n_samples = 60_000
    samples = LATTICE.sample(
        pa.array([text] * n_samples), np.arange(n_samples), smoothing
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert set(counts) <= set(paths)
    for path, weight in zip(paths, weights):
        expected = n_samples * weight / sum(weights)
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 3


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_text_round_trips_through_both_decoders(texts):
    ids = LATTICE.sample(pa.array(texts), np.arange(len(texts)), 0.2)
    assert LATTICE.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [PROCESSOR.decode(pieces) for pieces in ids.to_pylist()] == texts


def test_sampling_depends_only_on_row_key_and_seed(spark):
    text = random_text(random.Random(1), 80)
    docs = spark.createDataFrame([(doc_id, text) for doc_id in range(40)], DOCS_SCHEMA)

    def collect_samples(df, seed):
        encoded = sample_pieces(df, MODEL_PATH, seed=seed).collect()
        return {row.doc_id: tuple(row.piece_ids) for row in encoded}

    baseline = collect_samples(docs, 0)
    assert (
        collect_samples(docs.filter("doc_id % 3 = 1").repartition(11), 0).items()
        <= baseline.items()
    )
    assert len({*baseline.values(), *collect_samples(docs, 1).values()}) == 80
    assert "Exchange" not in get_physical_plan(sample_pieces(docs, MODEL_PATH))


def test_edge_case_rows_round_trip(spark):
    actual = decode_pieces(
        sample_pieces(make_edge_case_docs(spark), MODEL_PATH), MODEL_PATH
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        row.decoded == (row.text or "") and row.result == "mine" for row in actual
    )
    assert all(row.piece_ids == [] for row in actual if not row.text)
    assert len({tuple(row.piece_ids) for row in actual if row.doc_id == 4}) == 1
    assert (
        sample_pieces(
            spark.createDataFrame([], DOCS_SCHEMA), MODEL_PATH, decode=True
        ).collect()
        == []
    )


def test_long_multibyte_text_is_split_on_character_boundaries():
    texts = pa.array(["日本\U00010348é" * 2_000])
    ids = LATTICE.sample(texts, np.arange(1), 0.5)
    assert PROCESSOR.decode(ids[0].as_py()) == texts[0].as_py()


def test_decode_skips_null_special_and_out_of_range_ids(spark):
    word_id = PROCESSOR.piece_to_id(f"{SPACE_MARK}word")
    lead_byte_id = PROCESSOR.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, word_id, 2],),
        ([lead_byte_id],),
    ]
    actual = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>"), MODEL_PATH
    ).collect()
    assert [row.decoded for row in actual] == ["", "", "word word", "�"]
