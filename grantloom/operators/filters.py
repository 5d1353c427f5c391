"""Row filters for report exports, written to allow predicate pushdown to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantloom.functions.names import column, quote_identifier

# Publisher footer that appears in the first data column of budget and plan exports.
REPORT_FOOTER = "Office of U.S. Foreign Assistance Resources"


def drop_null_rows(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns."""
    return rows.where(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )


def drop_footer(rows: DataFrame, name: str, footer: str = REPORT_FOOTER) -> DataFrame:
    """Drop an export's footer rows, along with the spacer rows where column ``name`` is null."""
    return rows.where(column(name) != footer)


def filter_contains(rows: DataFrame, name: str, substring: str) -> DataFrame:
    """Keep rows where column ``name`` contains the literal ``substring`` (case-sensitive)."""
    return rows.where(column(name).contains(substring))
