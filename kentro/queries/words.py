"""Tokenization and word count queries over documents and streamed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.operators import words
from kentro.plans.sizing import ensure_parallelism
from kentro.queries.streams import replay_table
from kentro.sources.tables import read_table
from kentro.streaming import words as word_streams

MIN_WORD_FREQUENCY = 0.001


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase words, one row per occurrence."""
    return words.tokenize(_documents(spark, data_dir), "text")


TOKENS_SQL = """
SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
FROM (SELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9_]+') AS words
      FROM documents)
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.word_count(_documents(spark, data_dir), "text")


DOCUMENT_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS occurrences FROM ({TOKENS_SQL}) GROUP BY word"
)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text lines and return the final running count of each word."""
    output_path = replay_table(
        spark, data_dir, "text_lines", word_streams.stream_word_count
    )
    return word_streams.read_current_counts(spark, output_path)


LINE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(replace(line, 'İ', 'i ')), '[a-z0-9_]+')) AS word
      FROM text_lines)
GROUP BY word
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which streamed words have a frequency of at least 0.1%, using a fixed-size sketch."""
    output_path = replay_table(
        spark, data_dir, "text_lines", word_streams.stream_frequent_words
    )
    return words.frequent_words(
        word_streams.summary_table(spark, output_path).latest(), MIN_WORD_FREQUENCY
    )
