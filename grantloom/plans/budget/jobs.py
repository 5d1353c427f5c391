"""Jobs that publish the budget tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.columns import keep_span
from grantloom.operators.grouping import count_by
from grantloom.plans.budget import matrix, reports, validation
from grantloom.plans.lookups import read_tab
from grantloom.sinks.archive import archive_by_day
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports, layouts
from grantloom.sources.deliveries import newest
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached, run_concurrently

ARCHIVE = "budget_archive"
LOADED = "budget_rows"
MATRIX_TABLE = "budget_matrix"
MECHANISMS_TABLE = "budget_mechanisms"
PARTNER_ROWS_TABLE = "budget_partner_rows"
PARTNER_VIEW_TABLE = "budget_partner_view"
PARTNER_PROFILE_TABLE = "budget_partner_profile"
TBD_COUNTS_TABLE = "budget_tbd_counts"
FUNDING_BY_CYCLE_TABLE = "budget_by_cycle"
ACCEPTED_LINES_TABLE = "budget_accepted"
QUARANTINE_TABLE = "budget_quarantine"


def run_budget_job(inputs: Inputs, store: TableStore, run_date: date) -> None:
    """Archive and load the latest budget workbooks, then publish the matrix and mechanisms tables."""
    lookups = _read_lookups(inputs, store)
    latest_files = newest(inputs.deliveries("budget"))
    run_concurrently(
        store.spark,
        lambda: archive_by_day(store, ARCHIVE, latest_files, run_date, are_newest=True),
        lambda: stage(store, LOADED, exports.load_budget(latest_files)),
    )
    budget = inputs.with_line_ids(store.read(LOADED), latest_files)
    run_concurrently(
        store.spark,
        lambda: write_matrix(store, matrix.build_matrix(budget, *lookups)),
        lambda: store.replace(
            MECHANISMS_TABLE, matrix.build_mechanisms(budget, *lookups)
        ),
    )


def run_partner_job(inputs: Inputs, store: TableStore, run_date: date) -> None:
    """Archive and load the latest budget workbooks, including those with fewer columns, and publish the partner view.

    Also publish a profile of the view with row counts per partner number and per funding category.
    """
    lookups = _read_lookups(inputs, store)
    latest_files = newest(inputs.deliveries("budget"))
    run_concurrently(
        store.spark,
        lambda: archive_by_day(store, ARCHIVE, latest_files, run_date, are_newest=True),
        lambda: stage(
            store,
            PARTNER_ROWS_TABLE,
            exports.load_budget(latest_files, layouts.PARTNER_EXPORT),
        ),
    )
    store.replace(
        PARTNER_VIEW_TABLE,
        matrix.build_partner_view(
            store.read(PARTNER_ROWS_TABLE), *lookups, place=("file_id", "row_no")
        ),
    )
    unpivoted = store.read(PARTNER_VIEW_TABLE).unpivot(
        [], list(matrix.PROFILED_COLUMNS), "column_name", "value"
    )
    store.replace(PARTNER_PROFILE_TABLE, count_by(unpivoted, ["column_name", "value"]))


def publish_matrix(inputs: Inputs, store: TableStore) -> None:
    """Build and publish the budget matrix from the budget lines."""
    write_matrix(
        store,
        matrix.build_matrix(
            inputs.table("budget_lines"), *_read_lookups(inputs, store)
        ),
    )


def write_matrix(store: TableStore, rows: DataFrame) -> None:
    """Overwrite the matrix table, dropping the helper columns ``line_id`` and ``partner_type``."""
    store.replace(MATRIX_TABLE, keep_span(rows, "planning_cycle", "tbd_flag"))


def publish_mechanisms(inputs: Inputs, store: TableStore) -> None:
    """Build and publish the mechanisms table from the budget lines, sorted for display."""
    store.replace(
        MECHANISMS_TABLE,
        matrix.build_mechanisms(
            inputs.table("budget_lines"), *_read_lookups(inputs, store)
        ),
    )


def publish_tbd_counts(
    inputs: Inputs,
    store: TableStore,
    *,
    agency: str = matrix.COUNTED_AGENCY,
    excluded_cycle: str = matrix.EXCLUDED_CYCLE,
) -> None:
    """Publish the number of an agency's funded mechanisms with no assigned partner, per planning cycle."""
    budget = inputs.table("budget_lines")
    lookups = _read_lookups(inputs, store)
    counts = matrix.count_tbd_mechanisms(
        budget, *lookups, agency=agency, excluded_cycle=excluded_cycle
    )
    store.replace(TBD_COUNTS_TABLE, counts)


def publish_funding_by_cycle(
    inputs: Inputs, store: TableStore, *, strict: bool = False
) -> None:
    """Publish each unit's funding, pivoted to one column per planning cycle."""
    store.replace(
        FUNDING_BY_CYCLE_TABLE,
        reports.pivot_funding_by_cycle(inputs.table("budget_lines"), strict=strict),
    )


def validate_lines(inputs: Inputs, store: TableStore) -> None:
    """Split the budget lines into an accepted table and a quarantine table with rejection reasons."""
    validated_lines = validation.judge_lines(
        inputs.table("budget_lines"), read_tab(inputs, store, "units")
    )
    is_accepted = F.col("verdict") == validation.VERDICT_ACCEPTED
    with cached(validated_lines):
        store.replace(QUARANTINE_TABLE, validated_lines.where(~is_accepted))
        store.replace(ACCEPTED_LINES_TABLE, validated_lines.where(is_accepted))


def _read_lookups(inputs: Inputs, store: TableStore) -> tuple[DataFrame, DataFrame]:
    return read_tab(inputs, store, "units"), read_tab(inputs, store, "partner_types")
