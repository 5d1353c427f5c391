"""Read-only scan queries, one for each supported input layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators.joins import lookup
from grantloom.sources import layouts
from grantloom.sources.delimited import load_csv
from grantloom.sources.tables import Inputs
from grantloom.sources.workbooks import SheetLayout, load_workbooks


def scan_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read award summaries from a named sheet with a header row and typed cells."""
    return _workbook_rows(spark, data_dir, "award_summary", layouts.AWARD_SUMMARY)


def scan_skip_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the budget, skipping the report banner but keeping footer rows."""
    return _workbook_rows(spark, data_dir, "budget", layouts.BUDGET)


def scan_positional_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless approved plan, assigning column names by position."""
    return _workbook_rows(spark, data_dir, "plan_approved", layouts.APPROVED_PLAN)


def scan_cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read statuses from a fixed cell range, including unfunded rows."""
    return _workbook_rows(spark, data_dir, "status", layouts.STATUS)


def scan_all_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read obligations with every column as a string, so no values are lost to failed casts."""
    return _workbook_rows(spark, data_dir, "obligations", layouts.OBLIGATIONS.as_text())


def scan_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner types table and left join the lookup document's ``units`` tab."""
    inputs = Inputs(spark, data_dir)
    return lookup(
        inputs.table("partner_types"),
        inputs.tab("units").drop("line_id"),
        ["operating_unit"],
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read subaward feeds from CSV files with a header row, quoted fields and typed columns."""
    return load_csv(
        Inputs(spark, data_dir).deliveries("subawards"), layouts.SUBAWARD_FEED
    ).rows


def _workbook_rows(
    spark: SparkSession, data_dir: str, folder: str, layout: SheetLayout
) -> DataFrame:
    return load_workbooks(Inputs(spark, data_dir).deliveries(folder), layout).rows
