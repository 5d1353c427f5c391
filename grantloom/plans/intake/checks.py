"""Validation of delivered files before loading."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.logic import first_match
from grantloom.operators.joins import lookup
from grantloom.operators.reshape import stack
from grantloom.sources import layouts
from grantloom.sources.deliveries import FILE_KEY, arrival_order, with_checksum
from grantloom.sources.workbooks import infer_column_kinds, with_sheet_names

# The only folder that receives CSV files; all others receive workbooks.
CSV_FOLDER = "subawards"

REQUIRED_SHEETS = {
    "obligations": layouts.REPORT_TIME_CELL.sheet,
    "status": layouts.STATUS.cells.sheet,
    "award_summary": layouts.AWARD_VENDORS.cells.sheet,
}


def workbooks(files: DataFrame) -> DataFrame:
    """Return the delivered files that are expected to be workbooks."""
    return files.where(F.col("folder") != CSV_FOLDER)


def inspect_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with derived metadata: size, checksum, sheet count and ``defect``."""
    files = with_checksum(files)
    header_prefix = f"{layouts.SUBAWARD_FEED[0].heading},".encode()
    has_expected_header = F.startswith("content", F.lit(header_prefix)) | F.startswith(
        "content", F.lit(codecs.BOM_UTF8 + header_prefix)
    )
    csv_files = files.where(F.col("folder") == CSV_FOLDER).withColumn(
        "readable", has_expected_header
    )
    workbook_files = with_sheet_names(workbooks(files)).withColumn(
        "readable", F.isnotnull("sheet_names")
    )

    required_sheet = first_match(
        *(
            (F.col("folder") == folder, sheet)
            for folder, sheet in REQUIRED_SHEETS.items()
        )
    )
    defect = first_match(
        (F.col("size_bytes") == 0, "empty"),
        (~F.col("readable"), "unreadable"),
        (~F.array_contains("sheet_names", required_sheet), "missing_sheet"),
    )
    return (
        stack(workbook_files, csv_files.drop("content"))
        .withColumns({"defect": defect, "sheets": F.array_size("sheet_names")})
        .drop("readable", "sheet_names")
    )


def validate_files(inspected: DataFrame) -> DataFrame:
    """Assign each file the first verdict that applies: its defect, superseded by name, duplicate by checksum, or ok."""
    latest_arrivals = inspected.groupBy(*FILE_KEY).agg(
        F.max(arrival_order()).alias("newest")
    )
    first_occurrences = inspected.groupBy("sha256").agg(
        F.min("file_id").alias("original")
    )
    verdict = first_match(
        (F.isnotnull("defect"), F.col("defect")),
        (arrival_order() < F.col("newest"), "superseded"),
        (F.col("file_id") > F.col("original"), "repeat"),
        default="ok",
    )
    joined = lookup(
        lookup(inspected, latest_arrivals, FILE_KEY), first_occurrences, ["sha256"]
    )
    return joined.select(
        "file_id", *FILE_KEY, verdict.alias("verdict"), "size_bytes", "sheets"
    )


def profile_column_types(files: DataFrame) -> DataFrame:
    """Count files per folder, column header and inferred type, and flag columns with conflicting types."""
    type_counts = (
        infer_column_kinds(files)
        .groupBy("folder", "heading", F.col("kind").alias("column_type"))
        .agg(F.count("*").alias("files"), F.sum("cells").alias("cells"))
    )
    # Each window partition has at most one row per cell type.
    num_non_empty_types = F.count_if(F.col("column_type") != "empty").over(
        Window.partitionBy("folder", "heading")
    )
    return type_counts.withColumn("conflict", num_non_empty_types > 1)
