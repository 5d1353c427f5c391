"""Null-aware aggregate functions. All support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def _has_nulls(value: Column) -> Column:
    return F.bool_or(F.isnull(value))


def strict_sum(value: ColumnOrName) -> Column:
    """Return the sum of a group, or null if any value is null."""
    value = column(value)
    return F.when(~_has_nulls(value), F.sum(value))


def strict_max(value: ColumnOrName) -> Column:
    """Return the maximum of a group, or null if any value is null."""
    value = column(value)
    return F.when(~_has_nulls(value), F.max(value))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by ``where``; return 0 if there are none."""
    amount = column(amount) if where is None else F.when(where, column(amount))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two totals, or null unless the denominator is positive."""
    denominator = column(denominator).cast("double")
    return F.when(denominator > 0, column(numerator).cast("double") / denominator)


def n_distinct(value: ColumnOrName) -> Column:
    """Return the exact distinct count of a group, counting null as a value."""
    value = column(value)
    return F.count_distinct(value) + F.least(F.count_if(F.isnull(value)), F.lit(1))


def is_multi_valued(value: ColumnOrName) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value.

    Comparing min and max needs one shuffle, whereas a distinct count needs two.
    """
    value = column(value)
    min_value = F.min(value)
    return F.isnotnull(min_value) & (_has_nulls(value) | (min_value != F.max(value)))


def sole_value(value: ColumnOrName) -> Column:
    """Return the single distinct value of a group, or null if its rows differ."""
    return F.when(~is_multi_valued(value), F.min(column(value)))
