"""Export the published tables as CSV files with the column headings that consumers expect."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from grantloom.operators.reshape import stack
from grantloom.plans.awards.jobs import AWARDS_TABLE
from grantloom.plans.budget.jobs import MATRIX_TABLE, MECHANISMS_TABLE
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.operating_plan.jobs import TRACKER_TABLE
from grantloom.plans.subawards.jobs import AWARD_LOG, QUEUE
from grantloom.plans.subawards.queues import QUEUE_COLUMNS
from grantloom.plans.travel.jobs import TRAVEL
from grantloom.sinks.csv_store import ExportStats, CsvStore
from grantloom.sinks.history import read_snapshot
from grantloom.sinks.store import TableStore
from grantloom.sources import layouts
from grantloom.workspace import run_concurrently

# Most columns are exported under their source heading; the first layout that defines a column takes precedence.
_SOURCE_FIELDS = (
    *(
        layout.fields
        for layout in (
            layouts.BUDGET,
            layouts.OBLIGATIONS,
            layouts.STATUS,
            layouts.TRAVEL,
        )
    ),
    layouts.SUBAWARD_FEED,
    *(layout.fields for layout in layouts.MANUAL_LAYOUTS.values()),
)

# The explicit entries cover derived columns and columns whose published heading differs from the source.
HEADINGS = {
    **{
        field.name: field.heading
        for fields in reversed(_SOURCE_FIELDS)
        for field in fields
    },
    "bureau": "USAID Bureau",
    "cross_bureau_im": "Cross-bureau IM",
    "im_name": "Implementing Mechanism (IM)",
    "im_narrative": "IM Narrative",
    "prime_partner": "Prime Partner",
    "status_all_hp": "Mechanism Status (All HP)",
    "staff_signed": "Staff signed (All HP)",
    "status_2020_2022": "Mechanism Status (All HP 2020-2022)",
    "status_final": "Mechanism Status (final)",
    "support_needed": "HQ support needed",
    "op_current": "OP Current",
    "op_approved": "OP Approved",
    "tbd_flag": "TBD flag",
    "mechanism_areas": "Mechanism Areas",
    "partner_type": "Partner Type (from MechID file)",
    "partner_type_final": "Partner Type (final)",
    "multiple_entities": "Multiple SPSD Area Entities",
    "entities": "SPSD Area Entities",
    "as_of_date": "asofdate",
    "gh_office": "GH office/division",
    "latest_fy": "Latest Obligation FY",
    "date_added": "Date added",
}
_HEADING_OVERRIDES = {"plan_tracker_publish": {"vendor_name": "GLAAS Vendor Name"}}

_METADATA_COLUMNS = ("line_id", "file_name", "row_no", "sort_position")

# Maps each refresh step to a function that reads its published output for a run date.
_PUBLISHED: dict[str, Callable[[TableStore, date], DataFrame]] = {
    "budget_matrix_publish": lambda store, _: store.read(MATRIX_TABLE),
    "budget_mechanisms_publish": lambda store, _: store.read(MECHANISMS_TABLE),
    "prime_awards_publish": lambda store, _: store.document(LOOKUPS_TABLE).read(
        AWARDS_TABLE
    ),
    "new_subawards_snapshot": lambda store, run_date: read_snapshot(
        store, QUEUE, run_date
    ).select(*QUEUE_COLUMNS),
    "new_awards_log": lambda store, _: store.read(AWARD_LOG),
    "plan_tracker_publish": lambda store, _: store.read(TRACKER_TABLE),
    "travel_job": lambda store, _: store.read(TRAVEL),
}


def hand_over(store: TableStore, csv_store: CsvStore, run_date: date) -> DataFrame:
    """Export the refreshed tables, overwriting previous exports, and summarise the files as read back.

    The result has one row per ``job`` and ``column_name``, with its ``heading``, the record count
    (``row_count``) and the number of populated values (``filled``). The stored tables are not modified.
    """
    tables = {
        job: read(store, run_date).drop(*_METADATA_COLUMNS)
        for job, read in _PUBLISHED.items()
    }
    stats_by_job: dict[str, ExportStats] = {}

    def export_table(job: str) -> None:
        stats_by_job[job] = csv_store.export(job, rename_to_headings(tables[job], job))

    run_concurrently(store.spark, *(partial(export_table, job) for job in tables))
    return stack(
        *(
            _build_export_summary(
                job, df.columns, csv_store.read_text(job), stats_by_job[job]
            )
            for job, df in tables.items()
        )
    )


def rename_to_headings(rows: DataFrame, job: str | None = None) -> DataFrame:
    """Rename columns to their export headings, leaving unmapped columns unchanged."""
    headings = HEADINGS | _HEADING_OVERRIDES.get(job, {})
    return rows.toDF(*(headings.get(name, name) for name in rows.columns))


def _build_export_summary(
    job: str, names: list[str], exported: DataFrame, stats: ExportStats
) -> DataFrame:
    """Summarise each column. Only the header of ``exported`` is read; the counts come from export validation."""
    summary_rows = [
        dict(
            job=job,
            column_name=name,
            heading=heading,
            row_count=stats.records,
            filled=stats.filled[heading],
        )
        for name, heading in zip(names, exported.columns, strict=True)
    ]
    return exported.sparkSession.createDataFrame(
        pa.Table.from_pylist(summary_rows)
    ).coalesce(1)
