"""Merkle tree comparison of each document with its edited text, and with an unrelated document as a baseline."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.joins import null_safe_join
from grantloom.llm.merkle import compare_trees, build_merkle_tree
from grantloom.workspace import task_count

_RANGES_PER_TASK = 16


def compare_revisions(texts: DataFrame, edited: Column) -> DataFrame:
    """Fingerprint each row from :func:`with_next_text` and its ``edited`` text, and compute text similarities.

    ``near_edited`` and ``near_next`` are similarity scores from 0 to 1. ``changed_sentences`` is the number of
    sentences removed by the edit, and ``first_change`` is the code point offset of the first one. Texts are
    never truncated.
    """
    trees = texts.withColumn("edited", F.coalesce(edited, F.lit(""))).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        build_merkle_tree("text").alias("tree"),
        build_merkle_tree("edited").alias("edited_tree"),
        build_merkle_tree("next_text").alias("next_tree"),
    )
    compared = trees.withColumns(
        {
            "to_edited": compare_trees("tree", "edited_tree"),
            "to_next": compare_trees("tree", "next_tree"),
        }
    )
    return compared.selectExpr(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "tree.root AS fingerprint",
        "edited_tree.root AS edited_fingerprint",
        "to_edited.likeness AS near_edited",
        "to_next.likeness AS near_next",
        "size(to_edited.removed) AS changed_sentences",
        "array_min(to_edited.removed.start) AS first_change",
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around at the end.

    Ids are range-partitioned into buckets of similar size, and the first document of each bucket is replicated
    to the end of the previous one. This shuffles the texts once and avoids sending them all to a single task.

    A null text is treated as empty, and null ids sort last. Ties on id are broken by text, and duplicate
    rows are collapsed into one. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    n_ranges = _RANGES_PER_TASK * task_count(docs.sparkSession)
    quantiles = docs.approxQuantile(
        "doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    with_numeric_id = docs.withColumn(
        "number", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="number", outputCol="bucket"
    ).transform(with_numeric_id)
    bucketed = bucketed.select(
        "doc_id", "text", F.col("bucket").cast("int").alias("range", metadata={})
    )

    # One row per range regardless of corpus size, so the global window and broadcast stay small.
    first_ids = bucketed.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    previous_range = F.coalesce(
        F.lag("range").over(Window.orderBy("range")), F.expr("max(range) OVER ()")
    )
    first_ids = first_ids.select("doc_id", previous_range.alias("host"))

    target_ranges = F.posexplode(F.array_compact(F.array("range", "host"))).alias(
        "is_guest", "place"
    )
    replicated = null_safe_join(
        bucketed, F.broadcast(first_ids), ["doc_id"], "left"
    ).select("doc_id", "text", target_ranges)
    range_window = Window.partitionBy("place").orderBy(
        "is_guest", F.asc_nulls_last("doc_id"), "text"
    )
    # Use one lead() per column: a struct would be built before the shuffle, so each text would be shuffled twice.
    lead_columns = {
        f"next_{name}": F.lead(name).over(range_window)
        for name in ("is_guest", "doc_id", "text")
    }
    is_duplicate = "next_is_guest = 0 AND next_doc_id <=> doc_id AND next_text = text"
    deduplicated = replicated.withColumns(lead_columns).where(
        f"is_guest = 0 AND NOT ({is_duplicate})"
    )
    return deduplicated.select("doc_id", "text", "next_text")
