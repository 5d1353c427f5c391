"""Operating plan queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantloom.plans.operating_plan import audits, jobs, tracker
from grantloom.sinks.history import read_snapshot
from grantloom.sinks.staging import stage
from grantloom.sources import exports
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE, set_up_trial_run

_EARLIER_RUN_DATES = (date(2023, 3, 1), date(2023, 5, 1))
_LATER_EXTRACT_DATE = date(2023, 10, 2)


def plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plan job on the raw workbooks and return the published tracker."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_plan_job(inputs, store, TRIAL_DATE)
    return store.read(jobs.TRACKER_TABLE)


def plan_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vendor and status lookups from raw workbooks and return the tracker built from them."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_tracker(inputs, store, raw_lookups=True)
    return store.read(jobs.TRACKER_TABLE)


def plan_tracker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the tracker for two plan extracts and return the lines whose award or status changed."""
    inputs, store = set_up_trial_run(spark, data_dir)
    inputs.require("plan_lines_later")
    jobs.track_changes(inputs, store, TRIAL_DATE)
    jobs.track_changes(
        inputs, store, _LATER_EXTRACT_DATE, plan_table="plan_lines_later"
    )
    return read_snapshot(store, jobs.TRACKER_CHANGES_TABLE, _LATER_EXTRACT_DATE).drop(
        "run_date"
    )


def plan_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tracker snapshots from workbooks for three dates and return the changes between consecutive dates."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.backfill_plan_history(inputs, store, (*_EARLIER_RUN_DATES, TRIAL_DATE))
    return store.document(jobs.WORKBOOK_HISTORY_TABLE).read(jobs.TRACKER_CHANGES_TABLE)


def plan_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tracker and return row counts and amounts after each lookup, to show which join fans out."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_tracker(inputs, store, control_totals=True)
    return jobs.read_control_totals(store)


def plan_tbd_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TBD mechanism counts, funding and survey responses for each unit."""
    return audits.summarise_tbd_followup(*_read_plan_and_lookups(spark, data_dir))


def plan_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered plan workbook and return the stored rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    return stage(
        store, jobs.LOADED, exports.load_plans(inputs.deliveries(*exports.PLAN_FOLDERS))
    )


def status_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered status workbook and return the stored rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.load_statuses(inputs, store)
    return store.read(jobs.STATUS_ROWS_TABLE)


def plan_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current plan lines joined to their approved amounts."""
    return tracker.consolidate_plan(Inputs(spark, data_dir).table("plan_lines"))


def plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance between the current and approved plans, classified by change type."""
    return audits.compute_variance(Inputs(spark, data_dir).table("plan_lines"))


def plan_status_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical statuses whose duplicate keys cause plan lines to fan out."""
    return audits.flag_duplicate_statuses(
        Inputs(spark, data_dir).table("status_history")
    )


def plan_support_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey answers that have a mechanism number, with placeholder responses set to null."""
    return tracker.clean_answers(Inputs(spark, data_dir).table("tbd_survey"))


def plan_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each plan line with its managing entity, statuses, survey answers, TBD flag and vendor."""
    return tracker.enrich_plan(*_read_plan_and_lookups(spark, data_dir))


def plan_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched plan lines with one final status each."""
    return tracker.build_tracker(*_read_plan_and_lookups(spark, data_dir))


def plan_tracker_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tracker and return the stored table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_tracker(inputs, store)
    return store.read(jobs.TRACKER_TABLE)


def plan_status_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker totals by final status, including the statuses the tracker omits for unflagged lines."""
    return audits.compute_status_totals(*_read_plan_and_lookups(spark, data_dir))


def plan_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan lines duplicated by join fan-out and the resulting overstated amounts."""
    return audits.find_fanout_lines(*_read_plan_and_lookups(spark, data_dir))


def plan_stale_tbd_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mechanisms still marked TBD even though their award has a registered vendor."""
    return audits.find_stale_tbd_statuses(*_read_plan_and_lookups(spark, data_dir))


def _read_plan_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tracker.Lookups]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("plan_lines"), tracker.Lookups.read(inputs)
