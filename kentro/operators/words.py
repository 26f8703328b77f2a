"""Tokenization, word counts and approximate frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kentro.functions.parsing import WORD, words

# A summary has one row per tracked word, plus a row with a null word that holds the total count.
SUMMARY_SCHEMA = "word string, occurrences bigint, undercount bigint"


def tokenize(texts: DataFrame, column: str, pattern: str = WORD) -> DataFrame:
    """Explode ``column`` into one row per ``word``, with its 0-based ``pos``."""
    return texts.select(
        "*", F.posexplode(words(column, pattern)).alias("pos", "word")
    ).drop(column)


def word_count(texts: DataFrame, column: str, pattern: str = WORD) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. On a stream, these are running totals."""
    tokens = texts.select(F.explode(words(column, pattern)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def update_summary(
    summary: DataFrame, texts: DataFrame, column: str, capacity: int
) -> DataFrame:
    """Merge texts into a Misra-Gries summary that tracks at most ``capacity`` words.

    Each word's count is decremented by the count of the first word beyond capacity. These
    decrements accumulate in ``undercount``, which bounds the error of every count and is at most
    ``1 / (capacity + 1)`` of all occurrences (Agarwal et al., "Mergeable Summaries", 2012).
    """
    tokens = texts.select(words(column).alias("words")).selectExpr(
        "size(words) AS n_words", "explode(array_append(words, string(NULL))) AS word"
    )
    new_counts = tokens.selectExpr(
        "word", "if(word IS NULL, n_words, 1L) AS occurrences", "0L AS undercount"
    )
    top_counts = (
        summary.unionByName(new_counts)
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.max("undercount").alias("undercount"),
        )
        .orderBy(F.isnotnull("word"), F.desc("occurrences"))
        .limit(capacity + 2)
    )
    global_window = Window.partitionBy()
    exceeds_capacity = F.count("word").over(global_window) > capacity
    decrement = F.when(
        exceeds_capacity, F.min("occurrences").over(global_window)
    ).otherwise(0)
    return top_counts.select(
        "word",
        (F.col("occurrences") - F.when(F.isnull("word"), 0).otherwise(decrement)).alias(
            "occurrences"
        ),
        (F.max("undercount").over(global_window) + decrement).alias("undercount"),
    ).filter("word IS NULL OR occurrences > 0")


def frequent_words(summary: DataFrame, min_support: float) -> DataFrame:
    """Return words whose relative frequency may reach ``min_support``, with a count ``estimate``."""
    total = summary.filter("word IS NULL").agg(F.sum("occurrences")).first()[0] or 0
    is_candidate = (
        F.try_divide(F.col("occurrences") + F.col("undercount"), F.lit(total))
        >= min_support
    )
    return summary.filter(F.isnotnull("word") & is_candidate).selectExpr(
        "word", "occurrences AS estimate"
    )
