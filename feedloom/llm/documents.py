"""Helpers for reading document text and building join keys, so results from narrow tables can be joined back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import decode_utf8
from feedloom.operators.distribution import join_lookup


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(decode_utf8(column), F.lit("")).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join ``key`` from ``doc_id`` and a hash of ``text`` and any ``extra_cols`` a result depends on.

    Rows with a duplicate or null id are therefore still evaluated on their own text. Keys sort by id, nulls last.
    """
    content_hash = F.xxhash64(
        *(
            expr
            for name in ("text", *extra_cols)
            for expr in (F.isnull(name), F.col(name))
        )
    )
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", content_hash.alias("content")
    ).alias("key")


def filter_documents_by_key(
    documents: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``documents`` to the ``key`` column of ``keys_df``, preserving columns of any name.

    ``keys_df`` is evaluated eagerly; ``documents`` is read lazily.
    """
    keyed_documents = documents.select(key, F.struct("*").alias("document"))
    return join_lookup(
        keyed_documents, keys_df.select("key").distinct(), ["key"], how
    ).select("document.*")
