"""Loaders that parse each type of raw export file into rows of the corresponding input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.convert import file_date, report_date
from grantloom.functions.logic import first_match
from grantloom.functions.text import file_stem, last_characters
from grantloom.operators.columns import derive
from grantloom.operators.filters import drop_footer, drop_null_rows
from grantloom.sources import layouts
from grantloom.sources.delimited import load_csv
from grantloom.sources.loads import LoadResult
from grantloom.sources.workbooks import (
    SheetLayout,
    load_by_folder,
    load_workbooks,
    read_text_cell,
)

# Maps each plan workbook folder to its plan version and sheet layout.
PLAN_FOLDERS = {
    "plan_current": ("current", layouts.CURRENT_PLAN),
    "plan_approved": ("approved", layouts.APPROVED_PLAN),
}


def load_budget(files: DataFrame, layout: SheetLayout = layouts.BUDGET) -> LoadResult:
    """Load budget workbooks, skipping banner and footer rows."""
    result = load_workbooks(files, layout)
    return result.with_rows(
        drop_footer(result.rows, "planning_cycle").drop("file_name")
    )


def obligation_extract_name() -> Column:
    """Return the obligation extract name: the last two characters of the file stem."""
    return last_characters(file_stem("file_name"), 2)


def load_obligations(files: DataFrame) -> LoadResult:
    """Union obligation workbooks by header name, regardless of column order or count.

    ``findings["notes"]`` contains each workbook's report timestamp.
    """
    result = load_workbooks(files, layouts.OBLIGATIONS)
    rows = derive(
        result.rows, {"source_extract": obligation_extract_name()}, after="row_no"
    )
    return result.with_rows(rows.drop("file_name"))


def read_report_dates(files: DataFrame) -> DataFrame:
    """Return each obligation workbook's export timestamp, both as text and as a parsed date."""
    report_times = read_text_cell(files, layouts.REPORT_TIME_CELL, "as_of_text")
    return report_times.withColumn("as_of_date", report_date("as_of_text"))


def load_plans(files: DataFrame) -> LoadResult:
    """Load the headerless current and approved plan workbooks into one table."""
    result = load_by_folder(
        files, {folder: layout for folder, (_, layout) in PLAN_FOLDERS.items()}
    )
    version_col = first_match(
        *(
            (F.col("folder") == folder, version)
            for folder, (version, _) in PLAN_FOLDERS.items()
        )
    )
    return result.with_rows(
        derive(result.rows, {"plan_version": version_col}, after="row_no").drop(
            "folder"
        )
    )


def load_statuses(files: DataFrame) -> LoadResult:
    """Load the fixed cell range of the status workbooks, dropping rows with a null amount."""
    result = load_workbooks(files, layouts.STATUS)
    return result.with_rows(
        drop_null_rows(result.rows, "fy2022_op_current").drop("file_name")
    )


def load_award_vendors(files: DataFrame) -> LoadResult:
    """Load award numbers and vendors from the award summary workbooks."""
    return load_workbooks(files, layouts.AWARD_VENDORS)


def load_travel(files: DataFrame) -> LoadResult:
    """Load travel workbooks as strings and add an ``update_date`` parsed from the file name."""
    result = load_workbooks(files, layouts.TRAVEL)
    return result.with_rows(
        result.rows.withColumn("update_date", file_date("file_name")).drop("file_id")
    )


def load_subawards(files: DataFrame) -> LoadResult:
    """Load subaward CSV feeds."""
    return load_csv(files, layouts.SUBAWARD_FEED)
