"""Per-key aggregation and deduplication.

These functions use aggregations rather than window functions, so partial aggregation runs before
the shuffle and the rows of a skewed key are never all sent to one executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, strict_sum
from grantloom.functions.names import (
    ColumnOrName,
    column,
    quote_identifier,
    quote_identifiers,
)
from grantloom.operators import columns
from grantloom.operators.joins import lookup


def count_by(rows: DataFrame, by: Sequence[str], count_col: str = "n") -> DataFrame:
    """Count the rows per key, including null keys."""
    return rows.groupBy(*quote_identifiers(by)).agg(F.count("*").alias(count_col))


def deduplicate_rows(rows: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the lowest position."""
    dedup_keys = quote_identifiers(columns.columns_except(rows, [position_col]))
    deduplicated = rows.groupBy(*dedup_keys).agg(
        F.min(quote_identifier(position_col)).alias(position_col)
    )
    return columns.keep(deduplicated, rows.columns)


def first_per_key(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    value_columns = quote_identifiers(columns.columns_except(rows, by))
    sort_key = F.struct(*map(column, order_by))
    first_rows = rows.groupBy(*quote_identifiers(by)).agg(
        F.min_by(F.struct(*value_columns), sort_key).alias("_row")
    )
    return first_rows.selectExpr(
        *(
            quote_identifier(n) if n in by else f"_row.{quote_identifier(n)}"
            for n in rows.columns
        )
    )


def flag_duplicates(rows: DataFrame, by: Sequence[str], flag_col: str) -> DataFrame:
    """Flag every row with a duplicate key, including the first occurrence."""
    duplicate_keys = count_by(rows, by, flag_col).where(column(flag_col) > 1)
    return lookup(rows, duplicate_keys, by).withColumn(
        flag_col, F.isnotnull(column(flag_col))
    )


def collect_distinct_ordered(
    rows: DataFrame, by: Sequence[str], value: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Collect each key's distinct values, including null, in order of first occurrence.

    Returns the ``by`` columns, the array ``values`` and the struct ``first_row``, which holds the ``order_by``
    columns of the key's first row. Values are deduplicated before they are collected, so the array size is
    bounded by the cardinality of ``value``. Use this for codes and labels, not for free text.
    """
    keys = quote_identifiers(by)
    first_occurrences = rows.groupBy(*keys, column(value).alias("_value")).agg(
        F.min(F.struct(*map(column, order_by))).alias("_first")
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("_first", "_value"))).alias(
        "_ordered"
    )
    return (
        first_occurrences.groupBy(*keys)
        .agg(sorted_values)
        .selectExpr(
            *keys, "_ordered._value AS values", "_ordered[0]._first AS first_row"
        )
    )


def collapse_with_total(
    rows: DataFrame,
    parent_cols: Sequence[str],
    amount_col: str,
    total_by: Sequence[str],
) -> DataFrame:
    """Roll up line items to one row per distinct combination of ``parent_cols``, with the total of ``amount_col``.

    The total is grouped by ``total_by``, a subset of ``parent_cols``, and is repeated on every parent row
    with that key. It is null if any amount in the group is null.
    """
    totals = rows.groupBy(*quote_identifiers(total_by)).agg(
        strict_sum(amount_col).cast(MONEY_TOTAL_TYPE).alias(amount_col)
    )
    return lookup(columns.keep(rows, parent_cols).distinct(), totals, total_by)
