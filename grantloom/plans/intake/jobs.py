"""Ingestion jobs for all types of raw file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.joins import lookup
from grantloom.plans.intake import checks
from grantloom.sinks.archive import DATED_FILE_KEY, archive_by_day
from grantloom.sinks.history import exclude_logged_rows
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources.deliveries import FILE_KEY, received_date, with_checksum
from grantloom.sources.tables import Inputs
from grantloom.sources.workbooks import load_cells
from grantloom.workspace import run_concurrently, materialize

MANIFEST_TABLE = "intake_manifest"
CELLS_TABLE = "workbook_cells"
ARCHIVE_TABLE = "raw_archive"
ARCHIVE_LOG_TABLE = "raw_archive_log"


def check_deliveries(inputs: Inputs, store: TableStore) -> None:
    """Publish a manifest with the validation result of every delivered file."""
    inspected = materialize(checks.inspect_files(inputs.table("export_files")))
    store.replace(MANIFEST_TABLE, checks.validate_files(inspected))


def publish_cells(inputs: Inputs, store: TableStore) -> None:
    """Publish the cells of all workbooks as one table, so any sheet or range can be selected with a filter."""
    stage(
        store, CELLS_TABLE, load_cells(checks.workbooks(inputs.table("export_files")))
    )


def archive_deliveries(inputs: Inputs, store: TableStore) -> None:
    """Archive the latest delivery per file name and day, and log every delivery with non-null content."""
    files = inputs.table("export_files").where("content IS NOT NULL")
    log_entries = files.select("file_id", received_date().alias("run_date"), *FILE_KEY)
    run_concurrently(
        store.spark,
        lambda: archive_by_day(store, ARCHIVE_TABLE, files),
        lambda: store.append(
            ARCHIVE_LOG_TABLE,
            exclude_logged_rows(store, ARCHIVE_LOG_TABLE, log_entries, ["file_id"]),
        ),
    )


def build_archive_index(store: TableStore) -> DataFrame:
    """List each archived file with its size, checksum and the number of deliveries it ``replaced``."""
    replaced_counts = (
        store.read(ARCHIVE_LOG_TABLE)
        .groupBy(*DATED_FILE_KEY)
        .agg(F.expr("count(*) - 1 AS replaced"))
    )
    archived_files = with_checksum(store.read(ARCHIVE_TABLE))
    file_metadata = archived_files.select(
        *DATED_FILE_KEY, "archive_name", "file_id", "size_bytes", "sha256"
    )
    return lookup(file_metadata, replaced_counts, DATED_FILE_KEY)
