"""FracMinHash sketches, which keep every shingle hash in the lowest fraction of the hash range.

A sketch grows with its text, and whether a shingle is kept depends only on that shingle. Sketches
are therefore mergeable and, unlike fixed-size sketches, can estimate the containment of a short
text in a very long one (Irber et al., "Lightweight compositional analysis of metagenomes with
FracMinHash", 2022). This module uses only column expressions and DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.llm.documents import let
from kentro.llm.tables import lookup_join, store

_HASH_RANGE = 1 << 63


def sketch(text: Column, shingle_words: int = 5, fraction: float = 0.125) -> Column:
    """Return a text's sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range.

    Words are whitespace-delimited and case-sensitive. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has an empty sketch, and a short text may
    have one too.
    """
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and fraction above 0 and at most 1"
        )
    max_hash = int(fraction * _HASH_RANGE) - 1
    tokens = F.split(F.coalesce(text.cast("string"), F.lit("")), r"\s+")
    word_hashes = F.transform(F.array_remove(tokens, ""), lambda word: F.xxhash64(word))

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first: Column, index: Column) -> Column:
            rest = (F.get(words, index + offset) for offset in range(1, shingle_words))
            return F.shiftrightunsigned(F.xxhash64(first, *rest), 1)

        n_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        return F.transform(F.slice(words, 1, n_shingles), hash_shingle)

    retained = F.filter(
        let(word_hashes, hash_shingles), lambda value: value <= max_hash
    )
    return F.sort_array(F.array_distinct(retained))


def with_sketches(
    docs: DataFrame, shingle_words: int = 5, fraction: float = 0.125
) -> DataFrame:
    """Add a ``sketch`` column without a shuffle.

    Sketches depend only on the text: equal texts get equal sketches, and null gets an empty one.
    """
    return docs.withColumn("sketch", sketch(F.col("text"), shingle_words, fraction))


def merge(left: Column, right: Column) -> Column:
    """Return the union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def downscale(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` of the hash range."""
    return F.filter(hashes, lambda value: value <= int(fraction * _HASH_RANGE) - 1)


def _exact(
    metric: Callable[[Column, Column], Column],
    texts: tuple[Column, Column],
    shingle_words: int,
) -> Column:
    """Compute ``metric`` on all shingles; without any, return 1 if the texts are equal, else 0."""
    left, right = (F.coalesce(text.cast("string"), F.lit("")) for text in texts)
    score = metric(sketch(left, shingle_words, 1.0), sketch(right, shingle_words, 1.0))
    return F.coalesce(score, (left == right).cast("double"))


def containment(
    part: Column,
    whole: Column,
    texts: tuple[Column, Column] | None = None,
    shingle_words: int = 5,
) -> Column:
    """Estimate the fraction of the shingles of ``part`` that also occur in ``whole``.

    An empty ``part`` carries no information and yields null. Given both ``texts`` and the
    ``shingle_words`` they were sketched with, such pairs fall back to comparing all shingles.
    A text with no words then has containment 1 in an identical text and 0 in any other.
    """
    score = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return (
        F.coalesce(score, _exact(containment, texts, shingle_words)) if texts else score
    )


def containment_in_corpus(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` of ``docs`` in ``corpus`` as a whole.

    Both inputs need a ``sketch`` column. The merged corpus sketch stays distributed. Rows with the
    same id, including null, are treated as one text, and an empty sketch yields null.
    """
    merged = store(
        corpus.selectExpr("explode(sketch) AS hash", "true AS hit").distinct()
    )
    hashes = store(
        docs.select("doc_id", F.explode_outer("sketch").alias("hash")).distinct()
    )
    grouped = lookup_join(hashes.rows, merged, ["hash"], hashes.n_rows, "left").groupBy(
        "doc_id"
    )
    return grouped.agg(
        F.try_divide(F.count("hit"), F.count("hash")).alias("containment")
    )


def resemblance(
    left: Column,
    right: Column,
    texts: tuple[Column, Column] | None = None,
    shingle_words: int = 5,
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles.

    Two empty sketches yield null, or the exact value given ``texts``, as in :func:`containment`.
    """
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    score = F.try_divide(F.size(intersection), F.size(union))
    return (
        F.coalesce(score, _exact(resemblance, texts, shingle_words)) if texts else score
    )


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
