"""Queries that run each operator with production settings on a directory of standard tables.

Vocabulary files are loaded from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.llm.decontamination import decontaminate
from kentro.llm.documents import text_or_empty
from kentro.llm.line_dedup import remove_repeated_lines
from kentro.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from kentro.llm.pieces import sample_pieces
from kentro.llm.pii import fit_detector, redact
from kentro.llm.pii_examples import generate_synthetic_examples
from kentro.llm.quality import fit_quality_model, grade_documents
from kentro.llm.sharding import assign_shards, link_exact_duplicates
from kentro.llm.token_store import read_index, read_tokens, write_token_store
from kentro.llm.toxicity import fit_toxicity_model, score_toxicity
from kentro.plans.lineage import new_scratch_path
from kentro.sources.tables import read_table


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels must not be trained on. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding held-out rows."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating exact duplicates."""
    docs = _read_documents(spark, sf_dir)
    return assign_shards(docs, link_exact_duplicates(docs), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking texts that share 80% of their word bigrams."""
    groups = near_duplicate_groups(
        _read_documents(spark, sf_dir), SimilarityConfig(shingle_words=2)
    )
    return groups.drop("key")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and report their positions."""
    return remove_repeated_lines(_read_documents(spark, sf_dir))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontaminate(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of rule-based matches, plus all detected spans."""

    def count_rule_spans(kind: str) -> Column:
        matches = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    docs = _read_documents(spark, sf_dir)
    return redact(docs, fit_detector(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans("rule_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a new token store to shared scratch space, then read it back and summarize it."""
    path = new_scratch_path(spark, "tokens")
    vocab_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(_read_documents(spark, sf_dir), path, vocab_path, end_id=2)
    return read_tokens(read_index(spark, path), path, packed=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade texts as low quality (0), good but toxic (1) or good (2), marking 1 and 2 as kept."""
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    docs = _read_documents(spark, sf_dir)
    model = fit_quality_model(
        docs, training_labels(spark, sf_dir).withColumn("grade", grade)
    )
    return grade_documents(docs, model, min_grade=1).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "kept",
        is_held_out().alias("held_out"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's toxicity probability and its predicted label at a 0.5 threshold."""
    docs = _read_documents(spark, sf_dir)
    return score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def sample_and_verify_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each text and report whether it decodes losslessly."""
    model_file = _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return sample_pieces(docs.select("doc_id", "text"), model_file, decode=True).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        F.crc32("decoded").alias("decoded_crc32"),
        (F.col("decoded") == text_or_empty()).alias("lossless"),
    )


def sampled_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`sample_and_verify_pieces` on all documents."""
    return sample_and_verify_pieces(_read_documents(spark, sf_dir), tokenizer_dir)
