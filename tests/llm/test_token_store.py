import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kentro.llm.byte_pairs import TokenEncoder
from kentro.llm.token_store import MAGIC, read_index, read_tokens, write_token_store
from tests.helpers import LAYOUT_CONFS, settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)

VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = TokenEncoder(Path(VOCABULARY_PATH).read_text(), end_id=2)
EDGE_CASE_FRAGMENTS = [
    *"ab é.,!7\n\t\r\x1c\x85\xa0 　日",
    "  ",
    "'s",
    "'re",
    "'",
    "<|endoftext|>",
]


def ids_of(text, tokenizer=TOKENIZER, end_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@hypothesis_settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text()
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_token_ids_are_independent_of_cache_contents(monkeypatch):
    monkeypatch.setattr("kentro.llm.byte_pairs._CACHE_BYTES", 50_000)
    rng = random.Random(2)
    encoder = TokenEncoder(Path(VOCABULARY_PATH).read_text(), end_id=2)
    for _ in range(8):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_supports_other_tokenizers_and_ids_above_uint16():
    tokenizer_json = Path(VOCABULARY_PATH).with_name("word_bpe_49k.json").read_text()
    (ids,) = TokenEncoder(tokenizer_json, 70_000).encode(
        pa.array(["Some words, and more."])
    )
    assert ids.tolist() == ids_of(
        "Some words, and more.", Tokenizer.from_str(tokenizer_json), 70_000
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rng = random.Random(1)
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    texts = {
        doc_id: random_text(rng, rng.randint(1, 40))
        for doc_id in rng.sample(range(10**6), 900)
    }
    with settings(spark, LAYOUT_CONFS["spread"]):
        docs = spark.createDataFrame(texts.items(), DOCS_SCHEMA)
        write_token_store(
            docs, store_dir.as_uri(), VOCABULARY_PATH, 2, dictionary_bytes=16_000
        )
    return store_dir, texts


def test_tokens_round_trip_in_doc_id_order_across_files(spark, stored):
    store_dir, texts = stored
    rows = sorted(
        read_tokens(read_index(spark, str(store_dir)), str(store_dir)).collect()
    )
    start = 0
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        assert (row.start, row.ids) == (start, ids_of(texts[row.doc_id]))
        start += len(row.ids)
    assert len(list(store_dir.glob("frames/*.bin"))) > 1


def test_each_document_is_one_dictionary_compressed_frame(spark, stored):
    store_dir, texts = stored
    index_df = read_index(spark, str(store_dir))
    entries = index_df.orderBy("file", "offset").collect()
    assert [entry.doc_id for entry in entries] == sorted(texts)
    entry = entries[500]
    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    content = (store_dir / "frames" / entry.file).read_bytes()
    assert content.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    ids = np.frombuffer(
        decompressor.decompress(content[entry.offset :][: entry.n_bytes]), "<u2"
    )
    assert ids.tolist() == ids_of(texts[entry.doc_id])
    (row,) = read_tokens(
        index_df.filter(f"doc_id = {entry.doc_id}"), str(store_dir), True
    ).collect()
    assert row.ids == ids.astype("<u4").tobytes()
    baseline_bytes = sum(
        len(zstandard.compress(np.array(ids_of(t), "<u2"))) for t in texts.values()
    )
    assert sum(entry.n_bytes for entry in entries) < 0.9 * baseline_bytes


def test_stores_all_edge_case_rows_with_null_doc_ids_last(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(make_edge_case_docs(spark), path, VOCABULARY_PATH, 2)
    rows = read_tokens(read_index(spark, path), path).orderBy("start").collect()
    expected = sort_null_safe(
        (doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert sort_null_safe((row.doc_id, row.ids) for row in rows) == expected
    with pytest.raises(FileExistsError):
        write_token_store(make_edge_case_docs(spark), path, VOCABULARY_PATH, 2)

    # Deliberately corrupt the dictionary checksum in the file header.
    part_file = next(Path(path).glob("frames/*.bin"))
    part_file.write_bytes(MAGIC + bytes(32) + part_file.read_bytes()[40:])
    with pytest.raises(PythonException, match="dictionary"):
        read_tokens(read_index(spark, path), path).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(spark.createDataFrame([], DOCS_SCHEMA), path, VOCABULARY_PATH, 2)
    assert read_tokens(read_index(spark, path), path).collect() == []
