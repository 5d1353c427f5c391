"""Select, rename and reorder columns.

Names are matched exactly and a missing column raises an error, whereas Spark's ``drop`` and
``withColumnsRenamed`` silently ignore it. None of these functions triggers a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.functions.names import quote_identifiers


def require_columns(
    rows: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`SchemaError` unless ``rows`` has all the named columns."""
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {missing}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise :class:`SchemaError` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"the column names {duplicates} would occur more than once")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except ``names``, in schema order."""
    excluded = list(names)
    require_columns(rows, excluded)
    return [name for name in rows.columns if name not in excluded]


def span(rows: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, reversed if ``last`` precedes ``first``."""
    require_columns(rows, [first, last])
    names = rows.columns
    start, end = names.index(first), names.index(last)
    return names[start : end + 1] if start <= end else names[end : start + 1][::-1]


def keep(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns, in the given order."""
    require_columns(rows, names)
    return rows.selectExpr(*quote_identifiers(names))


def drop(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns."""
    return keep(rows, columns_except(rows, names))


def keep_span(rows: DataFrame, first: str, last: str) -> DataFrame:
    """Select the columns from ``first`` to ``last`` inclusive."""
    return keep(rows, span(rows, first, last))


def drop_span(rows: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the columns from ``first`` to ``last`` inclusive."""
    return drop(rows, span(rows, first, last))


def drop_columns_containing(rows: DataFrame, substring: str) -> DataFrame:
    """Drop the columns whose name contains ``substring`` (case-insensitive)."""
    return keep(
        rows,
        [name for name in rows.columns if substring.casefold() not in name.casefold()],
    )


def rename(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Renames apply simultaneously, so two names can be swapped."""
    require_columns(rows, new_names)
    names = [new_names.get(name, name) for name in rows.columns]
    require_distinct_names(names)
    return rows.toDF(*names) if new_names else rows


def move_columns(
    rows: DataFrame,
    names: Sequence[str],
    *,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Move columns before or after an anchor column, or to the front if no anchor is given."""
    if before is not None and after is not None:
        raise ValueError("give either before or after, not both")
    other_columns = columns_except(rows, names)
    anchor = after if before is None else before
    if anchor is None:
        return keep(rows, [*names, *other_columns])
    if anchor not in other_columns:
        raise SchemaError(f"the anchor {anchor!r} must be a column that stays in place")
    position = other_columns.index(anchor) + (after is not None)
    return keep(rows, [*other_columns[:position], *names, *other_columns[position:]])


def derive(
    rows: DataFrame, exprs: Mapping[str, Column], *, after: str | None = None
) -> DataFrame:
    """Add or replace columns. New columns are appended at the end unless ``after`` names an anchor column."""
    derived = rows.withColumns(dict(exprs))
    if after is None:
        return derived
    return move_columns(
        derived, [name for name in exprs if name not in rows.columns], after=after
    )


def derive_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    The optimizer inlines a regular column's expression into every filter on it, but does not inline a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
