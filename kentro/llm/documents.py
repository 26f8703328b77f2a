"""Document keys and helpers for attaching results to the input DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit digest, so that duplicates can be matched without shuffling full texts."""
    return F.unhex(F.md5(text))


def document_key() -> Column:
    """Return a non-null key that orders documents by id (nulls last), then by text hash."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_anonymous"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(
    df: DataFrame, result: Column, unless_null: str | None = None
) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any of the same name.

    The column named by ``unless_null`` keeps its original value where the field is null.
    """
    result_col = unique_column_name(df, "result")
    packed = df.withColumn(result_col, result)
    fields = {
        field: F.col(result_col)[field]
        for field in packed.schema[result_col].dataType.names
    }
    if unless_null:
        fields[unless_null] = F.coalesce(fields[unless_null], F.col(unless_null))
    return packed.withColumns(fields).drop(result_col)


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` to ``docs``, matching its ``key`` column against the document key.

    The results grow with the corpus, so they are never broadcast: the documents are shuffled once.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    values = F.struct(*(column for column in results.columns if column != "key"))
    packed = results.select(F.col("key").alias(key_col), values.alias(result_col)).hint(
        "merge"
    )
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, how)
    return with_fields(joined, F.col(result_col)).drop(key_col, result_col)
