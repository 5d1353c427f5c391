"""Temporal joins: an as-of join, and an interval join that aggregates the events in a time range.

Neither builds a per-key cross product, and both spread hot keys across tasks. As in every lookup,
join keys are compared null-safely; a null time matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from grantloom.errors import SchemaError
from grantloom.functions.folds import Aggregator
from grantloom.functions.names import ColumnOrName, column, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.joins import JoinKeys, resolve_join_keys, lookup
from grantloom.operators.running import with_running_aggregates


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    on: JoinKeys,
    *,
    at: str,
    since: str,
    forward: bool = False,
    inclusive: bool = True,
    tolerance: int | timedelta | None = None,
) -> DataFrame:
    """Add the non-key columns of the latest ``history`` record as of each row's time, or nulls if there is none.

    Both inputs are unioned into one timeline per key, and the latest record is forward-filled along it.
    No row is dropped or duplicated. Both inputs are read more than once, so pass materialized tables.

    Args:
        on: Join key names, or a mapping from column names in ``rows`` to column names in ``history``.
        at: The time column in ``rows``.
        since: The time column in ``history``. Ties go to the record with the greatest values.
        forward: Match the earliest later record instead. Ties then go to the record with the smallest values.
        inclusive: Whether a record at exactly the row's time can match.
        tolerance: The maximum time difference for a match; in days if the time columns are dates.
    """
    keys = resolve_join_keys(rows, history, on)
    keys_with_time = resolve_join_keys(rows, history, {**keys, at: since})
    if mismatched_cols := [
        left_col
        for left_col, right_col in keys_with_time.items()
        if dict(rows.dtypes)[left_col] != dict(history.dtypes)[right_col]
    ]:
        raise SchemaError(
            f"the columns {mismatched_cols} have other types in the history"
        )
    value_cols = columns.columns_except(history, keys.values())
    columns.require_distinct_names([*rows.columns, *value_cols])

    record = F.struct(
        column(since), *quote_identifiers(name for name in value_cols if name != since)
    )
    history_records = drop_null_rows(history, since).select(
        *(
            column(right_col).alias(left_col)
            for left_col, right_col in keys_with_time.items()
        ),
        record.alias("_entry"),
        F.lit(-1 if inclusive != forward else 2**31 - 1).alias("_turn"),
    )
    # Rows with the same time all match the same record, so they can safely be split by source partition.
    timeline = rows.withColumn("_turn", F.spark_partition_id()).unionByName(
        history_records, allowMissingColumns=True
    )
    nearest_agg = {
        "_nearest": Aggregator.min("_entry") if forward else Aggregator.max("_entry")
    }
    timeline = with_running_aggregates(
        timeline,
        list(keys),
        [at, "_turn"],
        nearest_agg,
        descending=forward,
        contributing=history_records,
    )

    is_valid_match = column(at).isNotNull()
    if tolerance is not None:
        is_valid_match = F.col("_nearest")[since].between(
            column(at) - F.lit(tolerance), column(at) + F.lit(tolerance)
        )
    value_exprs = (
        F.when(is_valid_match, F.col("_nearest")[name]).alias(name)
        for name in value_cols
    )
    return timeline.where("_entry IS NULL").select(
        *quote_identifiers(rows.columns), *value_exprs
    )


def interval_join(
    rows: DataFrame,
    events: DataFrame,
    on: JoinKeys,
    aggregators: Mapping[str, Aggregator],
    *,
    at: ColumnOrName,
    first: ColumnOrName,
    last: ColumnOrName,
) -> DataFrame:
    """Add one column per aggregator, computed over the events that match the row's key and fall within its interval.

    Events are pre-aggregated into bins whose widths are powers of two, as in a segment tree. Each interval
    decomposes into at most two bins of each width, so each of its events is counted exactly once and the
    cost is logarithmic in its length. No row is dropped or duplicated. ``rows`` is read more than once.

    Args:
        on: Join key names, or a mapping from column names in ``rows`` to column names in ``events``.
        at: The event time: a date, a timestamp with or without a time zone, or an integer.
        first: The inclusive start of a row's interval, of the same kind as ``at``.
        last: The inclusive end. The interval is empty if this is before ``first``, or if either is null.
    """
    keys = resolve_join_keys(rows, events, on)
    columns.require_distinct_names([*rows.columns, *aggregators])
    (tick, unit), (start, start_unit), (end, end_unit) = (
        _to_ticks(events, at),
        _to_ticks(rows, first),
        _to_ticks(rows, last),
    )
    if not unit == start_unit == end_unit:
        raise SchemaError(
            f"events count in {unit}, but intervals from {start_unit} to {end_unit}"
        )
    interval_cols = [*keys, "_start", "_end"]
    rows = rows.withColumns({"_start": start, "_end": end + 1})
    intervals = columns.keep(rows, interval_cols).where("_start < _end")
    max_length = intervals.agg(F.expr("max(_end - _start)")).first()[0] or 1
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_length.bit_length() - 1)))

    aliased_keys = (
        column(right_col).alias(left_col) for left_col, right_col in keys.items()
    )
    tick_aggregates = events.where(tick.isNotNull()).groupBy(
        *aliased_keys, tick.alias("_tick")
    )
    tick_aggregates = tick_aggregates.agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregators.items())
    )
    merge_exprs = [
        agg.aggregate(column(name)).alias(name) for name, agg in aggregators.items()
    ]
    bins = tick_aggregates.withColumn("_level", levels).withColumn(
        "_bin", F.expr("shiftright(_tick, _level)")
    )
    bins = bins.groupBy(*quote_identifiers(keys), "_level", "_bin").agg(*merge_exprs)

    # Of the bins fully inside an interval, only the outermost can lack the sibling needed to form a parent bin.
    covering_bins = (
        intervals.distinct()
        .withColumn("_level", levels)
        .selectExpr(
            "*",
            "-shiftright(-_start, _level) AS _low",
            "shiftright(_end, _level) - 1 AS _high",
        )
        .where("_low <= _high")
        .selectExpr(
            "*",
            "explode(array(IF(_low % 2 <> 0, _low, NULL), IF(_high % 2 = 0, _high, NULL))) AS _bin",
        )
        .where("_bin IS NOT NULL")
    )
    totals = lookup(
        covering_bins, bins, [*keys, "_level", "_bin"], skewed_like=covering_bins
    )
    totals = totals.groupBy(*quote_identifiers(interval_cols)).agg(*merge_exprs)
    data_types = {field.name: field.dataType for field in tick_aggregates.schema}
    result_exprs = {
        name: agg.combine(column(name), F.lit(None), data_types[name])
        for name, agg in aggregators.items()
    }
    return (
        lookup(rows, totals, interval_cols, skewed_like=rows)
        .withColumns(result_exprs)
        .drop("_start", "_end")
    )


def _to_ticks(rows: DataFrame, time_col: ColumnOrName) -> tuple[Column, str]:
    """Convert a time column to integer ticks, and return it with the name of the tick unit."""
    time_col = column(time_col)
    data_type = rows.select(time_col).schema[0].dataType
    if isinstance(data_type, DateType):
        return F.unix_date(time_col).cast("long"), "days"
    if isinstance(data_type, TimestampType):
        return F.unix_micros(time_col), "microseconds"
    if isinstance(data_type, TimestampNTZType):
        seconds = (time_col - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
            "decimal(20,6)"
        )
        return (seconds * 1_000_000).cast("long"), "microseconds without a zone"
    if isinstance(data_type, IntegralType):
        return time_col.cast("long"), "integers"
    raise SchemaError(
        f"a time must be a date, a timestamp or an integer, not {data_type.simpleString()}"
    )
