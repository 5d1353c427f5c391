"""Skew-resistant running totals, minimums and maximums per key, without a window over an entire hot key.

Boundaries chosen from a sample split each hot key into *slices* of consecutive rows. The first pass
aggregates each slice to one row and computes its *carry*, the aggregate of all preceding slices. The second
pass runs a window within each slice and combines it with that carry. The rows are shuffled once. Boundaries
and carries are broadcast, as their number depends on the session's task count, not on the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grantloom.functions.folds import Aggregator
from grantloom.functions.names import column, quote_identifiers
from grantloom.operators import columns
from grantloom.workspace import materialize, task_count

# These affect performance only. Slices are smaller than tasks because hash partitioning distributes them unevenly.
SLICES_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 20


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggregators: Mapping[str, Aggregator],
    *,
    descending: bool = False,
    contributing: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregators``, computed over the key's rows up to and including the current row.

    The input is scanned several times, including eagerly during this call, so pass a materialized DataFrame.

    Args:
        by: Partition key columns; null is a valid key value. If empty, the whole table is one group.
        order_by: Sort columns within a key, with null as the smallest value. End with a position column to
            break ties: tied rows stay in one task, in nondeterministic order.
        descending: Accumulate from the last row of a key to the first.
        contributing: The rows that have a value for any aggregator, if cheaper to read than all of ``rows``.
    """
    columns.require_columns(rows, [*by, *order_by])
    columns.require_distinct_names([*rows.columns, *aggregators])
    group_key = _to_struct([F.lit(0), *map(column, by)])
    sort_key = _to_struct(list(map(column, order_by)))
    n_slices = SLICES_PER_TASK * task_count(rows.sparkSession)
    boundaries = _cuts(
        rows.select(group_key.alias("_hot_key"), sort_key.alias("_place")), n_slices
    )

    def assign_slices(df: DataFrame, how: str) -> DataFrame:
        with_boundaries = df.join(
            F.broadcast(boundaries), group_key == F.col("_hot_key"), how
        )
        return _with_slice_id(with_boundaries, sort_key, _max_boundaries(n_slices))

    def build_running_window(
        window: WindowSpec, sort_columns: Sequence[str], frame_end: int
    ) -> WindowSpec:
        direction = F.desc if descending else F.asc
        return window.orderBy(
            *map(direction, quote_identifiers(sort_columns))
        ).rowsBetween(Window.unboundedPreceding, frame_end)

    carry_aggregators = {
        f"_carry_{index}": aggregator
        for index, aggregator in enumerate(aggregators.values())
    }
    slice_totals = assign_slices(
        rows if contributing is None else contributing, "inner"
    ).groupBy("_hot_key", "_slice")
    slice_totals = slice_totals.agg(
        *(
            aggregator.aggregate(aggregator.value).alias(name)
            for name, aggregator in carry_aggregators.items()
        )
    )
    slices = boundaries.selectExpr(
        "_hot_key", "explode(sequence(0, size(_cuts))) AS _slice"
    )
    preceding_slices_window = build_running_window(
        Window.partitionBy("_hot_key"), ["_slice"], -1
    )
    carries = slices.join(slice_totals, ["_hot_key", "_slice"], "left").select(
        "_hot_key",
        F.col("_slice").alias("_into"),
        *(
            aggregator.aggregate(name).over(preceding_slices_window).alias(name)
            for name, aggregator in carry_aggregators.items()
        ),
    )

    slice_window = build_running_window(
        Window.partitionBy(*quote_identifiers(by), "_slice"),
        order_by,
        Window.currentRow,
    )
    partials = assign_slices(rows, "left").drop("_hot_key")
    partials = partials.withColumns(
        {
            name: aggregator.aggregate(aggregator.value).over(slice_window)
            for name, aggregator in aggregators.items()
        }
    )
    result_columns = (
        aggregator.combine(
            F.col(carry_name), column(name), partials.schema[name].dataType
        ).alias(name)
        for name, (carry_name, aggregator) in zip(
            aggregators, carry_aggregators.items(), strict=True
        )
    )
    join_condition = (group_key == F.col("_hot_key")) & (
        F.col("_slice") == F.col("_into")
    )
    return partials.join(
        F.broadcast(materialize(carries)), join_condition, "left"
    ).select(*quote_identifiers(rows.columns), *result_columns)


def _to_struct(values: Sequence[Column]) -> Column:
    """Pack values into a struct, which compares field by field with nulls equal to each other and sorted first."""
    return F.struct(
        *(value.alias(f"field_{index}") for index, value in enumerate(values))
    )


def _max_boundaries(n_slices: int) -> int:
    """Return the boundary limit, with headroom for an oversized sample. Any choice of boundaries gives the same result."""
    return 2 * n_slices


def _cuts(sort_keys: DataFrame, n_slices: int) -> DataFrame:
    """For each key larger than one slice, return the sorted boundaries at which its subsequent slices start."""
    fraction = min(n_slices * SAMPLED_ROWS_PER_SLICE / max(sort_keys.count(), 1), 1.0)
    row_number = F.row_number().over(Window.partitionBy("_hot_key").orderBy("_place"))
    sample = sort_keys.sample(fraction=fraction, seed=0).withColumn(
        "_number", row_number
    )
    boundaries = sample.where(F.col("_number") % SAMPLED_ROWS_PER_SLICE == 0).limit(
        _max_boundaries(n_slices)
    )
    # Materialize so that both passes and any retried tasks use the same boundaries.
    return materialize(
        boundaries.groupBy("_hot_key").agg(
            F.sort_array(F.collect_list("_place")).alias("_cuts")
        )
    )


def _with_slice_id(rows: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below ``sort_key``, by binary search unrolled to stay in codegen."""
    rows = rows.withColumn("_slice", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << power)
        is_boundary_reached = F.get("_cuts", candidate_slice - 1) <= sort_key
        rows = rows.withColumn(
            "_slice",
            F.when(is_boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return rows.drop("_cuts")
