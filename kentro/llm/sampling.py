"""Deterministic training samples, bounded by row count and byte size."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import valid_utf8_text
from kentro.llm.documents import text_or_empty


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on the document count and total text bytes of a training sample."""

    rows: int
    bytes: int


def training_sample(
    docs: DataFrame, size: SampleSize, labels: DataFrame | None = None
) -> DataFrame:
    """Sample whole documents in ascending hash order, up to the ``size`` limits.

    Returns ``doc_id``, ``text`` and ``draw`` (the text hash). Sampling by hash deduplicates texts
    and is independent of partitioning and row order. If ``labels`` (``doc_id``, ``label``) is
    given, only documents with a non-null label are sampled, each with its highest ``label``.
    Selection shuffles only hashes and sizes; afterwards, only the selected texts are shuffled.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("draw")
    metadata = docs.select(
        "doc_id", text_hash, F.octet_length(text_or_empty()).alias("n_bytes")
    )
    if labels is None:
        metadata = metadata.withColumn("label", F.lit(None).cast("int"))
    else:
        max_labels = (
            labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
        )
        metadata = metadata.join(max_labels.hint("merge"), "doc_id")
    grouped = metadata.filter(F.col("n_bytes") <= size.bytes).groupBy("draw", "n_bytes")
    deduplicated = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    candidates = deduplicated.orderBy("draw").limit(size.rows).toArrow()
    n_selected = sum(
        total <= size.bytes for total in accumulate(candidates["n_bytes"].to_pylist())
    )
    selected = docs.sparkSession.createDataFrame(
        candidates.slice(0, n_selected), deduplicated.schema
    )
    sample = docs.select(text_hash, valid_utf8_text().alias("text")).join(
        F.broadcast(selected), "draw"
    )
    return sample.dropDuplicates(["draw"]).drop(
        "n_bytes", *(["label"] if labels is None else [])
    )
