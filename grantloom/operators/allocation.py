"""FIFO allocation: fill each demand from the earliest supplies with a remaining balance.

Running totals map the demands and the supplies of each key to consecutive intervals on a shared axis. A
demand is allocated from a supply where their intervals overlap, and every overlap begins at the start of
one of the two. A second pass over the start offsets therefore finds all allocations, without a range join
and without processing a whole key in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from grantloom.errors import SchemaError
from grantloom.functions.folds import Aggregator
from grantloom.functions.names import column, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.running import with_running_aggregates
from grantloom.workspace import materialize

# The running total adds 10 digits of precision and the two subtractions add one each; above 38, Spark would round.
MAX_AMOUNT_DIGITS = 26


@dataclass(frozen=True)
class AllocationQueue:
    """Demand or supply rows with an ``amount``, allocated in ``order_by`` order with nulls first.

    End ``order_by`` with a unique tiebreaker column. Remaining ties are ordered by the other columns,
    and identical rows are processed in a single task.
    """

    rows: DataFrame
    amount: str
    order_by: Sequence[str]


def allocate_in_order(
    demands: AllocationQueue,
    supplies: AllocationQueue,
    by: Sequence[str],
    share_col: str,
) -> DataFrame:
    """Return one row per demand and supply allocated to it within a key, with the allocated amount in ``share_col``.

    Any unmet demand becomes an extra row with nulls in the supply columns. A demand's allocations
    therefore sum to its amount, and the output has at most as many rows as both inputs combined.

    Rows with a null, zero or negative amount are ignored. Duplicate rows are allocated separately, and
    key matching is null-safe. Both inputs are scanned more than once, so pass materialized tables.
    """
    amount_type = _resolve_amount_type(demands, supplies, by)
    supply_columns = columns.columns_except(supplies.rows, by)
    columns.require_distinct_names([*demands.rows.columns, *supply_columns, share_col])

    start_offsets = _compute_start_offsets(demands, supplies, by)
    latest_aggs = {
        "_asking": Aggregator.max("_demand"),
        "_giving": Aggregator.max("_supply"),
    }
    active_intervals = with_running_aggregates(
        start_offsets, by, ["_start", "_is_demand"], latest_aggs
    )
    # When both start at the same offset, the supply sorts first and pairs with the previous demand, which has ended. Drop that row.
    overlaps = active_intervals.where("_asking.end > _start")
    return overlaps.select(
        *(
            column(name) if name in by else F.col("_asking.row")[name].alias(name)
            for name in demands.rows.columns
        ),
        *(F.col("_giving.row")[name].alias(name) for name in supply_columns),
        (F.least("_asking.end", "_giving.end") - F.col("_start"))
        .cast(amount_type)
        .alias(share_col),
    )


def _compute_start_offsets(
    demands: AllocationQueue, supplies: AllocationQueue, by: Sequence[str]
) -> DataFrame:
    """Return the start offset of each ``_demand`` and ``_supply``, adding an unbounded sentinel after a key's last supply."""
    entries = _pack_sortable_rows(demands, by, "_demand").unionByName(
        _pack_sortable_rows(supplies, by, "_supply"), allowMissingColumns=True
    )
    entries = entries.withColumn("_is_demand", F.isnotnull("_demand"))
    intervals = with_running_aggregates(
        entries,
        [*by, "_is_demand"],
        ["_demand", "_supply"],
        {"_end": Aggregator.sum("_amount")},
    )
    intervals = materialize(intervals).withColumn(
        "_start", F.col("_end") - F.col("_amount")
    )

    supplies_by_key = intervals.where("NOT _is_demand").groupBy(
        *quote_identifiers(by), "_is_demand"
    )
    with_sentinels = intervals.unionByName(
        supplies_by_key.agg(F.max("_end").alias("_start")), allowMissingColumns=True
    )
    return with_sentinels.selectExpr(
        *quote_identifiers(by),
        "_start",
        "_is_demand",
        "IF(_is_demand, named_struct('start', _start, 'end', _end, 'row', _demand), NULL) AS _demand",
        "IF(_is_demand, NULL, named_struct('start', _start, 'end', _end, 'row', _supply)) AS _supply",
    )


def _pack_sortable_rows(
    queue: AllocationQueue, by: Sequence[str], struct_col: str
) -> DataFrame:
    """Pack each row with a positive amount into a struct that sorts in queue order."""
    fields = dict.fromkeys([*queue.order_by, *columns.columns_except(queue.rows, by)])
    positive_rows = queue.rows.where(column(queue.amount) > 0)
    row_struct = F.struct(*quote_identifiers(fields)).alias(struct_col)
    return positive_rows.select(
        *quote_identifiers(by), column(queue.amount).alias("_amount"), row_struct
    )


def _resolve_amount_type(
    demands: AllocationQueue, supplies: AllocationQueue, by: Sequence[str]
) -> DataType:
    def get_column_types(queue: AllocationQueue) -> list[DataType]:
        columns.require_columns(queue.rows, [*by, queue.amount, *queue.order_by])
        return [queue.rows.schema[name].dataType for name in (queue.amount, *by)]

    if get_column_types(demands) != get_column_types(supplies):
        raise SchemaError(
            "the keys and amounts of demands and supplies must have the same types"
        )
    amount_type = get_column_types(demands)[0]
    if isinstance(amount_type, IntegralType) or (
        isinstance(amount_type, DecimalType)
        and amount_type.precision <= MAX_AMOUNT_DIGITS
    ):
        return amount_type
    raise SchemaError(
        f"amounts must be integers or decimals of {MAX_AMOUNT_DIGITS} digits at most"
    )
