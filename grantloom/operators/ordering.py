"""Sorting, row numbering and ranking without shuffling a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.names import column, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.joins import lookup
from grantloom.workspace import materialize

_BLOCK_ROWS = 20_000


def sort_rows(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls last and strings in byte order; end ``by`` with a position column to break ties."""
    return rows.orderBy(*map(F.asc_nulls_last, quote_identifiers(by)))


def number_rows(rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add a global row number, starting at 1, in the order of :func:`sort_rows`.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. The sorted data is materialized first, so that task retries cannot change the partitions.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(sort_rows(rows, by).withColumns(id_columns))

    # Collects one row per shuffle partition, regardless of table size.
    partition_stats = (
        sorted_rows.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count

    row_number = F.expr(f"_serial + array({', '.join(map(str, offsets))})[_range]")
    return sorted_rows.withColumn(name, row_number).drop(*id_columns)


def with_group_median(
    rows: DataFrame, by: Sequence[str], value: str, *, median: str, size: str
) -> DataFrame:
    """Add each group's exact lower median of ``value`` and its row count to every row.

    The median is located by row number in a single global sort, which spreads a large group across as
    many tasks as needed. Nulls sort last; filter them out first if they should not count.
    """
    tie_breakers = columns.columns_except(rows, [*by, value])
    numbered = number_rows(rows, [*by, value, *tie_breakers], "_position")
    block_id = F.expr(f"_position DIV {_BLOCK_ROWS}")
    median_positions = numbered.groupBy(*quote_identifiers(by)).agg(
        F.expr("min(_position) + (count(*) - 1) DIV 2").alias("_position"),
        F.count("*").alias(size),
        F.sequence(F.min(block_id), F.max(block_id)).alias("_block"),
    )
    medians = numbered.select("_position", column(value).alias(median)).join(
        median_positions, "_position"
    )
    # Replicate the median to each block of the group's rows to avoid a hot key in the join.
    block_medians = medians.drop("_position").withColumn("_block", F.explode("_block"))
    return lookup(
        numbered.withColumn("_block", block_id), block_medians, [*by, "_block"]
    ).drop("_position", "_block")


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``rank_column``.

    Spark applies the rank limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*quote_identifiers(by)).orderBy(*order_by)
    )
    return rows.withColumn(rank_column, row_number).where(column(rank_column) <= n)
