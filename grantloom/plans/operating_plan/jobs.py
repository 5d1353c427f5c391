"""Jobs that publish the plan tracker."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from grantloom.operators.controls import ControlTotals
from grantloom.plans.awards.jobs import publish_vendors
from grantloom.plans.lookups import LOOKUPS_TABLE, STATUSES, VENDORS, read_tab
from grantloom.plans.operating_plan.audits import ambiguous_vendors
from grantloom.plans.operating_plan.changes import diff_trackers
from grantloom.plans.operating_plan.tracker import Lookups, RuleWords, build_tracker
from grantloom.sinks.archive import archive_by_day
from grantloom.sinks.history import read_snapshot, write_snapshot
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports
from grantloom.sources.deliveries import received_date, newest
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached, run_concurrently

ARCHIVE = "plan_archive"
LOADED = "plan_rows"
STATUS_ROWS_TABLE = "status_rows"
LATEST_STATUS_ROWS_TABLE = "plan_status_rows"
TRACKER_TABLE = "plan_tracker"
AMBIGUOUS_VENDORS_TABLE = "plan_tracker_ambiguous_vendors"
TRACKER_HISTORY_TABLE = "plan_tracker_history"
TRACKER_CHANGES_TABLE = "plan_tracker_changes"
CONTROL_TOTALS_TABLE = "plan_tracker_control_totals"

# Document that stores the tracker snapshots built from workbooks, with the changes and rejected files for each.
WORKBOOK_HISTORY_TABLE = "plan_history"
REJECTED_FILES_TABLE = "rejected_files"


def run_plan_job(
    inputs: Inputs,
    store: TableStore,
    run_date: date,
    *,
    words: RuleWords = RuleWords(),
    raw_lookups: bool = False,
    keep_unflagged: bool = False,
    control_totals: bool = False,
) -> None:
    """Archive and load the latest plan workbooks, then build and publish the tracker.

    With ``raw_lookups``, the vendor and status lookups are first republished from their workbooks.
    With ``control_totals``, row counts and amounts after each lookup are collected during the tracker write
    and published alongside it. Once a store has control totals, every later tracker publish refreshes them.
    """
    lookups = _read_lookups(inputs, store, words, raw_lookups)
    plan_df = _load_plan(
        inputs, store, inputs.deliveries(*exports.PLAN_FOLDERS), run_date
    )
    build_fn = partial(
        build_tracker, plan_df, lookups, words=words, keep_unflagged=keep_unflagged
    )
    _publish(
        store,
        lambda **kwargs: build_fn(**kwargs).drop("line_id"),
        lookups,
        control_totals,
    )


def run_plan_history(
    inputs: Inputs,
    store: TableStore,
    run_date: date,
    *,
    words: RuleWords = RuleWords(),
    lookups: Lookups | None = None,
) -> None:
    """Snapshot the tracker for workbooks received by ``run_date`` and publish changes since the previous snapshot.

    If ``lookups`` is not provided, the lookups are read and cleaned here.
    """
    lookups = lookups or _read_lookups(inputs, store, words, raw=False)
    received_df = inputs.deliveries(*exports.PLAN_FOLDERS).where(
        received_date() <= run_date
    )
    plan_df = _load_plan(inputs, store, received_df, run_date)
    history_store = store.document(WORKBOOK_HISTORY_TABLE)
    rejected_df = store.read(f"{LOADED}_rejected")
    write_snapshot(
        history_store,
        REJECTED_FILES_TABLE,
        rejected_df,
        run_date,
        dict(rejected_df.dtypes),
    )
    _write_snapshot_and_changes(
        history_store, build_tracker(plan_df, lookups, words=words), run_date
    )


def backfill_plan_history(
    inputs: Inputs,
    store: TableStore,
    run_dates: Iterable[date],
    *,
    words: RuleWords = RuleWords(),
) -> None:
    """Call :func:`run_plan_history` for each date, reading and cleaning the lookups only once.

    Only lookup keys and values are cached. They spill to disk if memory is low and are unpersisted after the last date.
    """
    lookups = _read_lookups(inputs, store, words, raw=False)
    with cached(lookups.statuses, lookups.answers, lookups.vendors):
        for run_date in run_dates:
            run_plan_history(inputs, store, run_date, words=words, lookups=lookups)


def publish_tracker(
    inputs: Inputs,
    store: TableStore,
    *,
    words: RuleWords = RuleWords(),
    raw_lookups: bool = False,
    keep_unflagged: bool = False,
    control_totals: bool = False,
) -> None:
    """Build and publish the tracker from the plan table. See :func:`run_plan_job` for the options."""
    plan_df = inputs.table("plan_lines")
    lookups = _read_lookups(inputs, store, words, raw_lookups)
    build_fn = partial(
        build_tracker, plan_df, lookups, words=words, keep_unflagged=keep_unflagged
    )
    _publish(store, build_fn, lookups, control_totals)


def read_control_totals(store: TableStore) -> DataFrame:
    """Read the control totals for the current tracker version. None exist if its run stopped before publishing them."""
    return store.read(CONTROL_TOTALS_TABLE, label=_tracker_label(store))


def publish_lookups(inputs: Inputs, store: TableStore) -> None:
    """Publish the vendor and historical status lookups from their workbooks for use by later tracker runs."""

    def publish_statuses() -> None:
        statuses_df = exports.load_statuses(newest(inputs.deliveries("status")))
        store.document(LOOKUPS_TABLE).replace(
            STATUSES, stage(store, LATEST_STATUS_ROWS_TABLE, statuses_df)
        )

    run_concurrently(
        store.spark, lambda: publish_vendors(inputs, store), publish_statuses
    )


def track_changes(
    inputs: Inputs,
    store: TableStore,
    run_date: date,
    *,
    words: RuleWords = RuleWords(),
    plan_table: str = "plan_lines",
) -> None:
    """Snapshot the tracker for ``run_date`` and publish changes since the previous snapshot."""
    tracker_df = build_tracker(
        inputs.table(plan_table),
        _read_lookups(inputs, store, words, raw=False),
        words=words,
    )
    _write_snapshot_and_changes(store, tracker_df, run_date)


def load_statuses(inputs: Inputs, store: TableStore) -> None:
    """Load and stage the historical statuses from all delivered status workbooks."""
    stage(store, STATUS_ROWS_TABLE, exports.load_statuses(inputs.deliveries("status")))


def _read_lookups(
    inputs: Inputs, store: TableStore, words: RuleWords, raw: bool
) -> Lookups:
    cross_bureau, areas, answers = (
        read_tab(inputs, store, name)
        for name in ("cross_bureau", "areas", "tbd_survey")
    )
    if raw:
        publish_lookups(inputs, store)
    status_history, award_register = (
        read_tab(inputs, store, name) for name in (STATUSES, VENDORS)
    )
    return Lookups.clean(
        cross_bureau, areas, status_history, answers, award_register, words
    )


def _load_plan(
    inputs: Inputs, store: TableStore, deliveries_df: DataFrame, run_date: date
) -> DataFrame:
    latest_files_df = newest(deliveries_df)
    run_concurrently(
        store.spark,
        lambda: archive_by_day(
            store, ARCHIVE, latest_files_df, run_date, are_newest=True
        ),
        lambda: stage(store, LOADED, exports.load_plans(latest_files_df)),
    )
    return inputs.with_line_ids(store.read(LOADED), latest_files_df)


def _write_snapshot_and_changes(
    store: TableStore, tracker_df: DataFrame, run_date: date
) -> None:
    """Write a snapshot and its changes. Rerunning or backfilling a date also recomputes the next snapshot's changes."""
    write_snapshot(
        store, TRACKER_HISTORY_TABLE, tracker_df, run_date, dict(tracker_df.dtypes)
    )
    for date_pair in pairwise(
        sorted(map(date.fromisoformat, store.labels(TRACKER_HISTORY_TABLE)))
    ):
        if run_date in date_pair:
            changes_df = diff_trackers(
                *(read_snapshot(store, TRACKER_HISTORY_TABLE, day) for day in date_pair)
            )
            write_snapshot(
                store,
                TRACKER_CHANGES_TABLE,
                changes_df,
                date_pair[1],
                dict(changes_df.dtypes),
            )


def _publish(
    store: TableStore,
    build_fn: Callable[..., DataFrame],
    lookups: Lookups,
    control_totals: bool,
) -> None:
    if control_totals or store.exists(CONTROL_TOTALS_TABLE):
        controls = ControlTotals("op_current")
        store.replace(TRACKER_TABLE, build_fn(watch=controls.watch))
        store.replace(
            CONTROL_TOTALS_TABLE, controls.report(), label=_tracker_label(store)
        )
    else:
        store.replace(TRACKER_TABLE, build_fn())
    store.replace(
        AMBIGUOUS_VENDORS_TABLE,
        ambiguous_vendors(store.read(TRACKER_TABLE), lookups.vendors),
    )


def _tracker_label(store: TableStore) -> str:
    return f"tracker version {store.version(TRACKER_TABLE)}"
