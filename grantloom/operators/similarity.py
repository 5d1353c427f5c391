"""Exact set-similarity join on a Jaccard threshold, using prefix filtering.

Tokens are ranked by ascending frequency. Two sets with enough overlap must share a token in both
of their prefixes, so only prefix tokens are indexed. The prefix length depends on both set sizes,
which are part of the index key: a frequent token produces a candidate pair only if it could be the
rarest shared token of a match. When many sets have no rare token, their key is extended with the
next token that a match must share. Every candidate is then verified exactly, and no match is missed.
"""

from __future__ import annotations

import itertools
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.identity import fingerprint
from grantloom.functions.names import ColumnOrName, column, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.joins import lookup
from grantloom.workspace import materialize

# Each set size up to this limit has its own size class; above it, there are four classes per doubling.
_MAX_EXACT_SIZE = 8

# A bucket is oversized above this many pairs per index entry needed to extend its key. Affects performance only.
PAIRS_PER_ENTRY = 8
_PAIR_COUNT_EXPR = "double(count_if(is_left)) * count_if(NOT is_left) AS pairs"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(column(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_tokens: ColumnOrName,
    right_tokens: ColumnOrName,
    threshold: Fraction | float,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join rows whose token arrays have a Jaccard similarity of at least ``threshold``.

    The result has the columns of both inputs, the number of ``shared`` tokens and the ``similarity``.
    Order, duplicates and nulls within an array are ignored, and a row without tokens matches nothing.
    With ``keep_unmatched``, each unmatched left row is returned once with nulls, as in a left join.
    Identical token sets are deduplicated before the search. Both inputs are read twice.
    """
    threshold = Fraction(str(threshold))
    if not 0 < threshold <= 1 or threshold.denominator > 10**6:
        raise ValueError(
            "the threshold must be above 0 and at most 1, with six decimals at most"
        )
    columns.require_distinct_names(
        [*left.columns, *right.columns, "shared", "similarity"]
    )
    left_df = _with_token_set(left, left_tokens)
    right_df = _with_token_set(right, right_tokens)
    combined = left_df.selectExpr("_set", "_tokens", "true AS is_left").union(
        right_df.selectExpr("_set", "_tokens", "false")
    )
    sets = combined.where("size(_tokens) > 0").groupBy("_set", "_tokens")
    sets = materialize(
        sets.agg(
            F.expr("bool_or(is_left) AS in_left"),
            F.expr("bool_or(NOT is_left) AS in_right"),
        )
    )

    matches = (
        _candidates(sets, threshold)
        .distinct()
        .join(sets.selectExpr("_set AS _left", "_tokens AS own"), "_left")
        .join(sets.selectExpr("_set AS _right", "_tokens AS other"), "_right")
        .withColumn("shared", F.size(F.array_intersect("own", "other")))
        .withColumn("either", F.expr("size(own) + size(other) - shared"))
        .where(f"{threshold.denominator}L * shared >= {threshold.numerator}L * either")
        .selectExpr("_left", "_right", "shared", "shared / either AS similarity")
    )
    right_matches = (
        right_df.drop("_tokens")
        .withColumnRenamed("_set", "_right")
        .join(matches, "_right")
    )
    joined = left_df.join(
        right_matches,
        F.col("_set") == F.col("_left"),
        "left" if keep_unmatched else "inner",
    )
    return joined.select(
        *quote_identifiers([*left.columns, *right.columns]), "shared", "similarity"
    )


def _with_token_set(rows: DataFrame, tokens: ColumnOrName) -> DataFrame:
    distinct_tokens = F.sort_array(
        F.array_distinct(F.array_compact(column(tokens).cast("array<string>")))
    )
    return rows.withColumn("_tokens", distinct_tokens).withColumn(
        "_set", fingerprint(["_tokens"])
    )


def _candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of sets, with one row per index bucket that they share.

    An oversized bucket is split by extending its key with one more token, but only if that at least
    halves its pair count. This bounds the iterations and avoids repeatedly splitting a group of true matches.
    """
    ranked = _rank_tokens_by_frequency(sets)
    index = _build_prefix_index(ranked, threshold)
    finalized_parts = []
    for key_length in itertools.count(1):
        oversized = materialize(_find_oversized_buckets(index, key_length, threshold))
        if oversized.isEmpty():
            break
        extended_index = materialize(
            _extend_prefix_index(index.join(oversized, "bucket", "left_semi"), ranked)
        )
        child_counts = extended_index.groupBy("parent", "bucket").agg(
            F.expr(_PAIR_COUNT_EXPR)
        )
        remaining_pairs = child_counts.groupBy(F.col("parent").alias("bucket")).agg(
            F.sum("pairs").alias("remaining")
        )
        split_buckets = oversized.join(remaining_pairs, "bucket", "left").where(
            "2 * coalesce(remaining, 0) <= pairs"
        )
        split_buckets = materialize(split_buckets.select("bucket"))
        finalized_parts.append(index.join(split_buckets, "bucket", "left_anti"))
        index = extended_index.join(
            split_buckets.toDF("parent"), "parent", "left_semi"
        ).drop("parent")

    index = reduce(DataFrame.unionByName, finalized_parts, index)
    left = index.where("is_left").selectExpr("bucket", "_set AS _left")
    return left.join(
        index.where("NOT is_left").selectExpr("bucket", "_set AS _right"), "bucket"
    ).drop("bucket")


def _rank_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Materialize the tokens found on both sides, with ``place`` as their zero-based rank in each set, rarest first."""
    postings = sets.selectExpr(
        "_set",
        "in_left",
        "in_right",
        "size(_tokens) AS size",
        "explode(_tokens) AS token",
    )
    # Measure a token's frequency by the number of candidate pairs it would generate.
    frequencies = postings.groupBy("token").agg(
        F.expr("double(count_if(in_left)) * count_if(in_right) AS pairs")
    )
    position = (
        F.row_number().over(Window.partitionBy("_set").orderBy("pairs", "token")) - 1
    )
    ranked = lookup(postings, frequencies, ["token"], skewed_like=postings).withColumn(
        "place", position
    )
    return materialize(ranked.where("pairs > 0").drop("pairs"))


def _build_prefix_index(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by the tokens that could be the rarest in a match, once per compatible size class.

    ``spare`` is the number of subsequent tokens that a matching set of that size class may still be missing.
    """
    # If the rarest shared token is at this position, the other set's size must lie within these bounds.
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_size = F.expr(f"({numerator}L * size + {denominator - 1}) DIV {denominator}")
    max_size = F.expr(
        f"({denominator}L * size - {numerator + denominator}L * place) DIV {numerator}"
    )
    size_class = _size_class(F.col("size"))
    other_class = F.col("other_class")
    bucket = F.when(
        F.col("is_left"), F.xxhash64("token", size_class, other_class)
    ).otherwise(F.xxhash64("token", other_class, size_class))
    return (
        ranked.where(min_size <= max_size)
        .selectExpr(
            "*", "stack(2, true, in_left, false, in_right) AS (is_left, is_present)"
        )
        .where("is_present")
        .withColumn(
            "other_class",
            F.explode(F.sequence(_size_class(min_size), _size_class(max_size))),
        )
        .withColumns(
            {
                "bucket": bucket,
                "other_size": F.greatest(
                    min_size, _size_class_lower_bound(other_class)
                ),
            }
        )
        .withColumn(
            "spare",
            F.expr(
                f"int(({denominator}L * size - {numerator}L * other_size) DIV {numerator + denominator}) - place"
            ),
        )
        .select("bucket", "_set", "is_left", "size", "place", "spare")
    )


def _find_oversized_buckets(
    index: DataFrame, key_length: int, threshold: Fraction
) -> DataFrame:
    """Find buckets whose ``pairs`` cost more than extending the key, and whose matches must all share another token."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_size_sum = F.expr(
        "min(size) FILTER (WHERE is_left) + min(size) FILTER (WHERE NOT is_left) AS least_sizes"
    )
    return (
        index.groupBy("bucket")
        .agg(
            F.expr(_PAIR_COUNT_EXPR),
            F.expr("sum(spare + 1) AS next_entries"),
            min_size_sum,
        )
        .where(
            f"pairs > {PAIRS_PER_ENTRY} * next_entries AND {numerator}L * least_sizes > {(numerator + denominator) * key_length}L"
        )
        .select("bucket", "pairs")
    )


def _extend_prefix_index(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """Extend each entry's key with every possible next shared token, keeping the previous bucket as ``parent``."""
    next_positions = index.withColumn(
        "skipped", F.expr("explode(sequence(0, spare))")
    ).selectExpr(
        "bucket AS parent",
        "_set",
        "is_left",
        "size",
        "place + skipped + 1 AS place",
        "spare - skipped AS spare",
    )
    next_tokens = next_positions.join(
        ranked.select("_set", "place", "token"), ["_set", "place"]
    )
    return next_tokens.withColumn("bucket", F.xxhash64("parent", "token")).drop("token")


def _size_class(size: Column) -> Column:
    return F.when(size <= _MAX_EXACT_SIZE, size).otherwise(
        _MAX_EXACT_SIZE + F.ceil(4 * F.log2(size / _MAX_EXACT_SIZE))
    )


def _size_class_lower_bound(size_class: Column) -> Column:
    """Return a lower bound on the size of the sets in a size class."""
    lower_bound = F.floor(
        _MAX_EXACT_SIZE * F.pow(F.lit(2), (size_class - _MAX_EXACT_SIZE - 1) / 4)
    )
    return F.when(size_class <= _MAX_EXACT_SIZE, size_class).otherwise(lower_bound)
