"""Quoting helpers for exported column names that contain spaces, dots, slashes or line breaks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name with backticks so that Spark treats it as a literal identifier."""
    return [quote_identifier(name) for name in names]


def column(value: ColumnOrName) -> Column:
    """Return the column with exactly this name, or the given expression unchanged."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value
