"""Tests for the built-in queries and the corpus pipeline on the small standard tables."""

import hashlib
import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kentro.llm import queries
from kentro.sources.tables import write_table
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)
from tests.llm.test_pieces import PROCESSOR
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_token_store import ids_of

QUERIES = [
    queries.balanced_shards,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.stored_tokens,
    queries.sampled_pieces,
]
CLASSIFIERS = {
    queries.quality_grades: ("quality", "kept"),
    queries.toxicity_scores: ("toxic", "predicted"),
}
LARGER_DATASET_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pairs(tables, columns, table):
    return [
        tuple(row.values())
        for row in tables.sql(f"SELECT {columns} FROM {table} ORDER BY 1")
    ]


@pytest.fixture(scope="module")
def texts(small_tables):
    return dict(pairs(small_tables, "doc_id, text", "documents"))


@pytest.fixture(scope="module")
def running(spark, small_tables):
    """Run all queries concurrently, since no single query uses every core.

    The classifiers use the larger dataset, which has more labels.
    """
    data_dirs = dict.fromkeys(QUERIES, small_tables.folder) | dict.fromkeys(
        CLASSIFIERS, LARGER_DATASET_DIR
    )
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        yield {
            q: pool.submit(lambda q=q: q(spark, data_dirs[q]).collect())
            for q in data_dirs
        }


@pytest.fixture
def rows_from(running, texts):
    def get_validated_rows(query):
        rows = sorted(running[query].result())
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    return get_validated_rows


def test_balanced_shards(rows_from, texts):
    rows = rows_from(queries.balanced_shards)
    assert_balanced_and_contiguous(rows, 8)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_near_duplicates(rows_from, texts):
    assert rows_from(queries.near_duplicates) == brute_force.find_near_duplicates(
        texts.items(), 2
    )


def test_deduplicated_lines(rows_from, texts):
    actual = [
        (row.text, row.n_removed_lines) for row in rows_from(queries.deduplicated_lines)
    ]
    assert actual == brute_force.deduplicate_lines(texts.values(), 2, 40, 5)


def test_benchmark_overlap(rows_from, texts, small_tables):
    items = pairs(small_tables, "*", "benchmark")
    rows = rows_from(queries.benchmark_overlap)
    for row in rows:
        hits, item_ids = brute_force.find_benchmark_matches(texts[row.doc_id], items)
        n_words = len(brute_force.tokenize_words(texts[row.doc_id]))
        assert row[1:6] == (
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hits),
        )
    assert any(row.contaminated for row in rows)


def test_personal_data(rows_from, texts):
    rows = rows_from(queries.personal_data)
    for row in rows:
        spans = brute_force.rule_spans(texts[row.doc_id])
        counts, formatted = Counter(span[0] for span in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        assert row[1:5] == tuple(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(formatted))
        assert set(formatted) <= set(row.spans.split(","))
        n_digits = sum(map(str.isdigit, texts[row.doc_id]))
        assert not row.spans or "@" in texts[row.doc_id] or n_digits > 6
    assert any(row.spans for row in rows)


def test_stored_tokens(rows_from, texts):
    start = 0
    for row in rows_from(queries.stored_tokens):
        ids = np.array(ids_of(texts[row.doc_id]), "<u4")
        assert row[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_holdout_accuracy(running, query):
    (label_col, pred_col), rows = CLASSIFIERS[query], running[query].result()
    table = pq.read_table(f"{LARGER_DATASET_DIR}/labels.parquet")
    labels = {row["doc_id"]: row[label_col] for row in table.to_pylist()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    holdout = [row for row in rows if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            np.mean(
                [r[pred_col] == label for r in holdout if labels[r.doc_id] == label]
            )
            >= 0.8
        )


def test_sampled_pieces(rows_from, texts):
    for row in rows_from(queries.sampled_pieces):
        assert row.lossless and PROCESSOR.decode(row.piece_ids) == texts[row.doc_id]


def run_stages_separately(spark, docs, data_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = write_table(stage(spark, docs, data_dir), str(output_dir / name))
        assert name == "sentencepiece" or output_df.dtypes == docs.dtypes
        docs = output_df
        results.append(docs.collect())
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, small_tables, tmp_path
):
    rng = random.Random(1)
    data_dir = small_tables.folder
    benchmark_text = pairs(small_tables, "*", "benchmark")[0][1]
    clean = random_text(rng, 300)
    passage = random_text(rng, 60)
    unique_text = random_text(rng, 50)
    # All of these documents are synthetic, including the toxic one.
    injected = {
        -9: f"{clean}\n{passage}",
        -8: f"{random_text(rng, 40)} idiot, worthless stupid scum",
        -7: f"{clean}\n{passage}",
        -6: f"{passage}\n{unique_text}",
        -5: f"{clean} and {passage}",
        -4: f"ka lo mi {' '.join(benchmark_text.upper().split())}",
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    injected_rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in injected.items()
    ]
    docs = docs.union(spark.createDataFrame(injected_rows, docs.schema))
    results = run_stages_separately(spark, docs, data_dir, tmp_path)

    remaining_ids = [{row.doc_id for row in rows if row.doc_id < 0} for rows in results]
    assert [set(injected) - ids for ids in remaining_ids] == [
        {-8},
        {-8, -7},
        *[{-8, -7, -5}] * 3,
    ]
    assert all(row.n_chars == len(row.text) for rows in results[:-1] for row in rows)
    decoded = {
        row.doc_id: PROCESSOR.decode(row.piece_ids)
        for row in results[-1]
        if row.doc_id < 0
    }
    assert decoded == {-9: injected[-9], -6: unique_text, -4: "ka lo mi ."}
    assert len(results[-1]) > 150


def test_every_stage_handles_edge_case_rows(spark, small_tables, tmp_path):
    docs = make_edge_case_docs(spark).selectExpr(
        "*", "CAST(NULL AS int) AS n_chars", "1 AS own", "2 AS n_hit"
    )
    unlabeled_df = docs.withColumn("doc_id", docs.doc_id + 10**6)
    *_, cleaned, encoded = run_stages_separately(
        spark, unlabeled_df, small_tables.folder, tmp_path
    )
    expected = set(make_edge_case_rows()) - {(None, dict(make_edge_case_rows())[4])}
    assert sort_null_safe([row.text] for row in cleaned) == sort_null_safe(
        [text] for _, text in expected
    )
    assert {(r.score, r.own, r.n_hit, r.n_chars) for r in cleaned} == {
        ("mine", 1, 2, None)
    }
    assert len(encoded) == len(expected) and all(row.lossless for row in encoded)


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_tables.folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
