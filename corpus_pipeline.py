"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names, and updates ``n_chars`` when it removes text. Null or empty texts pass through every stage
and produce no tokens, and null ids are treated as regular ids. Duplicate rows are handled
identically until the near-duplicate stage keeps one of them. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.llm.decontamination import decontaminate
from kentro.llm.line_dedup import remove_repeated_lines
from kentro.llm.near_duplicates import drop_near_duplicates
from kentro.llm.queries import sample_and_verify_pieces, training_labels
from kentro.llm.toxicity import fit_toxicity_model, score_toxicity
from kentro.plans.lineage import new_scratch_path
from kentro.sources.folders import FileSystemClient
from kentro.sources.tables import read_table, write_table


def _apply_and_filter(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Apply ``transform`` to the text and filter on ``condition``, preserving the input columns."""
    passthrough_names = [name for name in docs.columns if name != "text"]
    passthrough_struct = F.struct(
        *(F.col("`{}`".format(name.replace("`", "``"))) for name in passthrough_names)
    )
    packed = docs.select(
        "doc_id",
        "text",
        passthrough_struct.alias("own"),
        F.octet_length("text").alias("size"),
    )
    columns = {name: F.col("own")[name] for name in passthrough_names} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        size_changed = F.octet_length("text") != F.col("size")
        columns["n_chars"] = F.when(size_changed, length).otherwise(columns["n_chars"])
    return (
        transform(packed)
        .filter(condition)
        .select(*(columns[n].alias(n) for n in docs.columns))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of 0.5 or higher."""
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir))
    return _apply_and_filter(docs, lambda df: score_toxicity(df, model), "score < 0.5")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become blank as a result."""
    return _apply_and_filter(
        docs, remove_repeated_lines, r"n_removed_lines = 0 OR text RLIKE r'\S'"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop documents that lose all their words."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    condition = "n_hit = 0 OR n_hit < n_words"
    return _apply_and_filter(docs, lambda df: decontaminate(df, benchmark), condition)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece token ids for each text and verify that they decode back to it."""
    return sample_and_verify_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes a new table to the shared scratch directory. That table is deleted once the
    next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, f"corpus-{name}")
        docs = write_table(stage(spark, docs, sf_dir), path)
        if previous_path:
            FileSystemClient(spark).remove(previous_path)
        previous_path = path
    return docs
