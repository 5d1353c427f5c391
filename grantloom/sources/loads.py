"""Input and result types shared by all file loaders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

REJECTION_COLUMNS = ("file_id", "folder", "file_name", "reason", "detail")


@dataclass(frozen=True)
class Field:
    """A column definition: output name, data type and header in the source file."""

    name: str
    data_type: str = "string"
    heading: str | None = None


@dataclass(frozen=True)
class LoadResult:
    """The lazily evaluated result of loading a set of files.

    Attributes:
        rows: Typed rows from the accepted files.
        findings: Diagnostic tables, keyed by name. ``rejected`` lists each rejected file and the reason.
        decoded: Expensive intermediate DataFrames shared by the outputs; cache them when writing more than one.
    """

    rows: DataFrame
    findings: Mapping[str, DataFrame]
    decoded: tuple[DataFrame, ...]

    def with_rows(self, rows: DataFrame) -> LoadResult:
        """Return a copy with ``rows`` replaced by a DataFrame derived from the current rows."""
        return replace(self, rows=rows)
