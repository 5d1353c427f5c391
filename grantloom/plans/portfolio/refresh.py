"""Refresh all published tables in a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.convert import format_run_date
from grantloom.plans.awards import jobs as awards
from grantloom.plans.budget import jobs as budget
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.operating_plan import jobs as operating_plan
from grantloom.plans.subawards import jobs as subawards
from grantloom.plans.subawards.baseline import read_baseline
from grantloom.plans.travel import jobs as travel
from grantloom.sinks.history import read_snapshot
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import SCHEMAS, Inputs
from grantloom.workspace import run_concurrently

MANIFEST = "refresh_manifest"

_UNREAD_TABLES = ("trips", "plan_lines_later", "hand_kept_files")


def _read_budget_matrix(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    budget.publish_matrix(inputs, store)
    return store.read(budget.MATRIX_TABLE)


def _mechanisms(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    budget.publish_mechanisms(inputs, store)
    return store.read(budget.MECHANISMS_TABLE)


def _read_awards(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    awards.publish_awards(inputs, store)
    return store.document(LOOKUPS_TABLE).read(awards.AWARDS_TABLE)


def _read_subaward_queue(
    inputs: Inputs, store: TableStore, run_date: date
) -> DataFrame:
    subawards.publish_queue(
        store,
        inputs.table("subawards"),
        read_baseline(inputs, store, run_date),
        run_date,
    )
    return read_snapshot(store, subawards.QUEUE, run_date)


def _read_award_log(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    subawards.log_new_awards(
        store,
        inputs.table("subawards"),
        read_baseline(inputs, store, run_date),
        run_date,
    )
    return store.read(subawards.AWARD_LOG)


def _read_tracker(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    operating_plan.publish_tracker(inputs, store)
    return store.read(operating_plan.TRACKER_TABLE)


def _read_travel(inputs: Inputs, store: TableStore, run_date: date) -> DataFrame:
    travel.run_travel_job(inputs, store)
    return store.read(travel.TRAVEL)


# Each step publishes one table and reads it back from the store. Steps are independent and safe to rerun.
STEPS: dict[str, Callable[[Inputs, TableStore, date], DataFrame]] = {
    "budget_matrix_publish": _read_budget_matrix,
    "budget_mechanisms_publish": _mechanisms,
    "prime_awards_publish": _read_awards,
    "new_subawards_snapshot": _read_subaward_queue,
    "new_awards_log": _read_award_log,
    "plan_tracker_publish": _read_tracker,
    "travel_job": _read_travel,
}


def run_refresh(
    inputs: Inputs, store: TableStore, run_date: date, *, postpone: Collection[str] = ()
) -> None:
    """Run each step not yet in the manifest for ``run_date``, and record it there on completion.

    Steps listed in ``postpone``, and any that fail, remain pending for the next run.
    """
    if unknown_steps := set(postpone) - STEPS.keys():
        raise ValueError(f"there are no steps named {sorted(unknown_steps)}")
    is_imported = store.document(LOOKUPS_TABLE).exists
    inputs.require(
        *(
            name
            for name in SCHEMAS
            if name not in _UNREAD_TABLES and not is_imported(name)
        )
    )
    completed_labels = store.labels(MANIFEST)
    manifest_lock = Lock()

    def run_step(job: str) -> None:
        label = f"{run_date} {job}"
        if label in completed_labels or job in postpone:
            return
        manifest_entry = STEPS[job](inputs, store, run_date).agg(
            F.lit(job).alias("job"),
            format_run_date(run_date).alias("run_date"),
            F.count("*").alias("row_count"),
        )
        with manifest_lock:
            store.append(MANIFEST, manifest_entry, label=label)

    run_concurrently(store.spark, *(partial(run_step, job) for job in STEPS))
