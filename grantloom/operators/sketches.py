"""Aggregations based on fixed-size sketches, which shuffle far less data than the input table.

Each scan task builds sketches of its own rows. These are merged in two stages, first within a fixed
number of buckets (``_lane``), so that no single task has to merge all the sketches of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.names import column, quote_identifier, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.filters import drop_null_rows

# 2**14 registers take 8 KB at most and give a standard error of 0.8%.
_HLL_PRECISION = 14
# Quantiles are exact up to this many rows per group; above it, the rank error is about 0.15% at most.
_KLL_CAPACITY = 2048
_NUM_SKETCH_BUCKETS = 128


def build_distinct_sketches(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate each group's non-null values into a ``row_count`` and a HyperLogLog ``sketch``."""
    # Hash first to support every data type and to count empty strings, which the sketch would ignore.
    sketch = F.hll_sketch_agg(F.xxhash64(column(value_col)), _HLL_PRECISION)
    bucketed = (
        drop_null_rows(rows, value_col)
        .withColumn("_lane", _lane())
        .groupBy(*quote_identifiers(by), "_lane")
    )
    return (
        bucketed.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy(*quote_identifiers(by))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def roll_up_sketches(
    sketches: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Merge the sketches of any number of loads into approximate distinct counts for every prefix of ``by``.

    ``depth`` is the prefix length, which distinguishes a subtotal from a group with a null key.
    """
    estimates = sketches.rollup(*quote_identifiers(by)).agg(
        (len(by) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col),
    )
    return columns.move_columns(estimates, ["depth"])


def estimate_amount_quantiles(
    rows: DataFrame, by: Sequence[str], amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of a monetary column per group, along with the exact non-null count ``n``.

    The KLL sketch stores integer cents, so every estimate is an amount that occurs in the input.
    """
    amount_type = dict(rows.dtypes)[amount_col]
    sketch = F.kll_sketch_agg_bigint(
        (column(amount_col) * 100).cast("bigint"), _KLL_CAPACITY
    )
    quantile_exprs = (
        f"CAST(CAST(kll_sketch_get_quantile_bigint(_sketch, {rank}D) AS decimal(20)) / 100 AS {amount_type})"
        f" AS {quote_identifier(name)}"
        for name, rank in quantiles.items()
    )
    return (
        drop_null_rows(rows, amount_col)
        .withColumn("_lane", _lane())
        .groupBy(*quote_identifiers(by), "_lane")
        .agg(F.count("*").alias("n"), sketch.alias("_sketch"))
        .groupBy(*quote_identifiers(by))
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_bigint("_sketch", _KLL_CAPACITY).alias("_sketch"),
        )
        .selectExpr(*quote_identifiers(by), "n", *quantile_exprs)
    )


def find_frequent_values(
    rows: DataFrame, column_names: Sequence[str], k: int
) -> DataFrame:
    """Find the heavy hitters of each column: values that occur in at least ``1 / k`` of its non-null rows.

    Such a value reaches that frequency in at least one bucket, where a sketch of ``16 * k`` counters
    ranks it in the top ``2 * k``. A second pass counts only those candidates, so ``n`` is exact
    without building a full frequency table.
    """
    top_k_exprs = (
        F.expr(f"approx_top_k({name}, {2 * k}, {16 * k}).item AS {name}")
        for name in quote_identifiers(column_names)
    )
    candidates = (
        rows.withColumn("_lane", _lane())
        .groupBy("_lane")
        .agg(*top_k_exprs)
        .unpivot([], quote_identifiers(column_names), "column_name", "values")
        .select(
            "column_name",
            F.explode("values").alias("value"),
            F.lit(True).alias("candidate"),
        )
        .distinct()
    )
    # Safe to broadcast: the bucket count and top-k limit bound the candidates. Other values are grouped under null.
    counts = (
        rows.unpivot([], quote_identifiers(column_names), "column_name", "value")
        .where("value IS NOT NULL")
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", F.expr("IF(candidate, value, NULL) AS value"))
        .agg(F.count("*").alias("n"))
    )
    return (
        counts.withColumn("_all", F.sum("n").over(Window.partitionBy("column_name")))
        .where(f"value IS NOT NULL AND n * {k} >= _all")
        .drop("_all")
    )


def _lane() -> Column:
    return F.spark_partition_id() % _NUM_SKETCH_BUCKETS
