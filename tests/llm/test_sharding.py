import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kentro.llm.sharding import assign_shards, link_exact_duplicates, write_shards
from tests.helpers import LAYOUT_CONFS, get_physical_plan, settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_null_safe,
    make_edge_case_docs,
    make_edge_case_rows,
    random_text,
)

EDGES_SCHEMA = "src bigint, dst bigint"


def assert_balanced_and_contiguous(assignments, n_shards):
    shard_sizes = Counter()
    shard_slots = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        shard_slots[row.shard].append(row.slot)
    assert set(shard_slots) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    target_size = sum(shard_sizes.values()) / n_shards
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(shard_sizes[shard] - target_size) <= max_doc_size
        for shard in range(n_shards)
    )


def test_duplicates_are_colocated_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 60)) for _ in range(600)]
    texts += rng.choices(texts[:40], k=200)
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    assignments_df = assign_shards(docs, link_exact_duplicates(docs), 8)
    assignments = assignments_df.collect()
    assert_balanced_and_contiguous(assignments, 8)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts)
    )
    assert all(row.size == len(texts[row.doc_id].encode()) + 1 for row in assignments)
    assert all(
        row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in assignments
    )
    assert "Python" not in get_physical_plan(assignments_df)
    with settings(spark, LAYOUT_CONFS["salted"]):
        repartitioned = assign_shards(
            docs.repartition(3), link_exact_duplicates(docs), 8
        ).collect()
    assert sorted(repartitioned) == sorted(assignments)


def test_label_propagation_finds_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(2)
    ids = rng.sample(range(400), 400)
    communities = [ids[start : start + 20] for start in range(0, 400, 20)]
    edges = [
        (src, rng.choice(group))
        for group in communities
        for src in group
        for _ in range(5)
    ]
    docs = spark.createDataFrame([(doc_id, "") for doc_id in ids], DOCS_SCHEMA)
    edges_df = spark.createDataFrame([*edges, (1, 999), (None, 1)], EDGES_SCHEMA)

    def compute_edge_cut_ratio(max_rounds):
        assignments = assign_shards(docs, edges_df, 4, F.lit(1), max_rounds).collect()
        assert set(Counter(row.shard for row in assignments).values()) == {100}
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges) / len(
            edges
        )

    assert compute_edge_cut_ratio(0) > 0.6
    assert compute_edge_cut_ratio(6) < 0.15


def test_oversized_group_is_split_to_keep_shards_balanced(spark):
    rows = [(n, "the same" if n % 3 == 0 else f"no. {n:04}") for n in range(1_500)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    with settings(spark, LAYOUT_CONFS["salted"]):
        assignments = assign_shards(
            docs, link_exact_duplicates(docs), 8, max_rounds=2
        ).collect()
    assert_balanced_and_contiguous(assignments, 8)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        >= 185
    )


def test_edge_case_rows_are_written_to_assigned_slots(spark, tmp_path):
    docs = make_edge_case_docs(spark)
    assignments_df = assign_shards(docs, link_exact_duplicates(docs), 3)
    assignments = assignments_df.collect()
    assert_balanced_and_contiguous(assignments, 3)
    sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_null_safe(
        (row.doc_id, row.size) for row in assignments
    ) == sort_null_safe(sizes)

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_null_safe((row.doc_id, row.text) for row in written) == sort_null_safe(
        make_edge_case_rows()
    )
    assert {row.key for row in written} == {"mine"}
    assert {(r.doc_id, r.shard, r.slot) for r in written} == {
        (r.doc_id, r.shard, r.slot) for r in assignments
    }


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert assign_shards(docs, link_exact_duplicates(docs), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs, spark.createDataFrame([], EDGES_SCHEMA), 0)
