"""Mergeable aggregates, whose partial results can be combined into the result for the whole group."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from grantloom.functions.names import ColumnOrName, column

_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregation over the per-row expression ``value``.

    ``aggregate`` reduces values or partial results. ``combine`` merges two results and also receives their data
    type. Nulls are ignored. With no non-null values, count and sum are 0, and min and max are null.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column, DataType], Column]

    @classmethod
    def count(cls) -> Aggregator:
        """Count the rows."""
        return cls.sum(F.lit(1))

    @classmethod
    def sum(cls, value: ColumnOrName) -> Aggregator:
        """Sum the values. The result is exact for integer and decimal types."""
        return cls(column(value), F.sum, _add)

    @classmethod
    def max(cls, value: ColumnOrName) -> Aggregator:
        """Compute the maximum value."""
        return cls(column(value), F.max, lambda one, other, _: F.greatest(one, other))

    @classmethod
    def min(cls, value: ColumnOrName) -> Aggregator:
        """Compute the minimum value."""
        return cls(column(value), F.min, lambda one, other, _: F.least(one, other))


def _add(one: Column, other: Column, kind: DataType) -> Column:
    """Add two partial sums, treating null as 0.

    Spark rounds the sum of two maximum-precision decimals to make room for a carry, so such operands are
    first narrowed by one digit of precision.
    """
    zero, operand_type = F.lit(0).cast(kind), kind
    if (
        isinstance(kind, DecimalType)
        and kind.scale < kind.precision == _MAX_DECIMAL_PRECISION
    ):
        operand_type = DecimalType(_MAX_DECIMAL_PRECISION - 1, kind.scale)
    left, right = (
        F.coalesce(value.cast(kind), zero).cast(operand_type) for value in (one, other)
    )
    return (left + right).cast(kind)
