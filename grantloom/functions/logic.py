"""Conditional expressions for three-valued logic, where null means "unknown"."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column


def first_match(*rules: tuple[Column, Any], default: Any = None) -> Column:
    """Return the result of the first ``(condition, result)`` rule whose condition is true.

    A matching rule takes precedence over later rules even if its result is null.
    """
    if not rules:
        return F.lit(default)
    case_expr = F.when(*rules[0])
    for condition, result in rules[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def if_else(condition: Column, when_true: Any, when_false: Any) -> Column:
    """Choose between two values; a null condition returns null rather than ``when_false``."""
    return F.when(condition, when_true).when(~condition, when_false)


def is_true(condition: Column) -> Column:
    """Convert a nullable condition to a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def in_set(value: ColumnOrName, members: Collection[Any]) -> Column:
    """Test membership without ever returning null. A null value matches only if ``members`` contains ``None``."""
    non_null_members = [member for member in members if member is not None]
    value = column(value)
    return F.when(F.isnull(value), len(non_null_members) < len(members)).otherwise(
        value.isin(non_null_members)
    )


def nullify(
    text: ColumnOrName, placeholders: Collection[str], pattern: str | None = None
) -> Column:
    """Replace a string with null if it equals one of ``placeholders`` or contains a match for ``pattern``."""
    text = column(text)
    is_placeholder = text.isin(list(placeholders))
    if pattern is not None:
        is_placeholder |= text.rlike(pattern)
    return F.when(~is_placeholder, text)
