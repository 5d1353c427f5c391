"""Document keys, and helpers for joining per-document results back to the source rows.

Operators process narrow rows of hashes and join their results back on :data:`DOC_KEY_COLUMNS`. The key's
``variant`` is a content hash, so rows with a duplicate or null ``doc_id`` still get their own results.
During the join, the original columns are nested in the ``doc`` struct to avoid name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.joins import (
    MAX_BLOOM_FILTER_KEYS,
    is_broadcastable,
    null_safe_join,
    split_by_bloom_filter,
)

DOC_KEY_COLUMNS = ("doc_id", "variant")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_digest(text: Column) -> Column:
    """Return the SHA-256 of the whitespace-normalized text, treating null as empty."""
    return F.sha2(
        F.trim(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
        ),
        256,
    )


def select_with_key(
    docs: DataFrame, *columns: Column | str, variant: Column | None = None
) -> DataFrame:
    """Select the document key and ``columns``. ``variant`` defaults to a hash of the text."""
    variant = F.xxhash64("text") if variant is None else variant
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), variant.alias("variant"), *columns
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    how: str = "left",
    *,
    variant: Column | None = None,
) -> DataFrame:
    """Join each document, nested in the ``doc`` struct, to the materialized ``results`` on the document key.

    ``how`` is ``inner``, ``left`` or ``left_anti``. Small results are broadcast to avoid shuffling the texts.
    If the results are larger but match a minority of documents, a Bloom filter lets non-matching documents
    bypass the shuffle. Shuffled texts use a sort-merge join, so that a retried task sees the same row order.
    """
    keyed_docs = select_with_key(docs, F.struct("*").alias("doc"), variant=variant)
    if is_broadcastable(results):
        return null_safe_join(keyed_docs, F.broadcast(results), DOC_KEY_COLUMNS, how)
    if results.count() > min(docs.count() // 2, MAX_BLOOM_FILTER_KEYS):
        return null_safe_join(keyed_docs, results.hint("merge"), DOC_KEY_COLUMNS, how)
    candidates, unmatched = split_by_bloom_filter(keyed_docs, results, DOC_KEY_COLUMNS)
    joined = null_safe_join(candidates, results.hint("merge"), DOC_KEY_COLUMNS, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def flatten_doc(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append the ``results`` columns, overwriting fields of the same name."""
    field_names = rows.schema["doc"].dataType.names
    columns = {name.lower(): F.col("doc")[name].alias(name) for name in field_names}
    columns |= {name: value.alias(name) for name, value in results.items()}
    return rows.select(*columns.values())


def join_selected_documents(
    docs: DataFrame, selections: DataFrame, *, variant: Column | None = None
) -> DataFrame:
    """Like an inner :func:`join_results`, but return exactly one document per row of ``selections``.

    ``selections.n_rows`` is the number of documents with that key. Only duplicate keys are shuffled
    for deduplication, which keeps the document whose JSON representation sorts first.
    """
    unique_docs = join_results(
        docs, selections.where("n_rows = 1"), "inner", variant=variant
    )
    duplicate_keys = selections.where("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    rank = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.to_json("doc"))
    )
    duplicate_docs = join_results(docs, duplicate_keys, "inner", variant=variant)
    return unique_docs.unionByName(
        duplicate_docs.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
    )
