"""Subaward and review queries over a directory of input tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.convert import format_run_date
from grantloom.operators.ordering import sort_rows
from grantloom.operators.reshape import stack
from grantloom.plans.awards.jobs import publish_awards
from grantloom.plans.subawards import analysis, index, jobs, queues, timeline, versions
from grantloom.sinks.history import read_snapshot
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE, set_up_trial_run

_PREVIOUS_QUARTER = date(2023, 4, 3)


def review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review job on the raw CSV feeds and return the union of both stored queues."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_review_job(inputs, store, TRIAL_DATE)
    return _read_both_queues(store)


def review_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queues from three review runs, each of which merges its feed into the baseline.

    The first run uses the feed as of the previous quarter, and the last finds no new records.
    """
    return _run_three_review_cycles(*set_up_trial_run(spark, data_dir))


def review_cycle_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queues from the same three review runs, using a bucketed index to avoid shuffling the baseline."""
    inputs, store = set_up_trial_run(spark, data_dir)
    index.index_baseline(inputs, store)
    return _run_three_review_cycles(inputs, store)


def subaward_office_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each of the bureau's subawards to an office, and flag unassigned ones missing from both queues."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.attribute_offices(inputs, store)
    return store.read(jobs.OFFICES)


def subaward_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered subaward feed and return the stored rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    return stage(
        store, jobs.LOADED_ROWS, exports.load_subawards(inputs.deliveries("subawards"))
    )


def subaward_feed_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the award list, refresh the feed from it, and return the stored feed."""
    inputs, store = set_up_trial_run(spark, data_dir)
    inputs.require("subawards")
    publish_awards(inputs, store)
    jobs.publish_feed(inputs, store)
    return store.read(jobs.FEED)


def new_subawards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new subawards that need a manual office assignment."""
    return queues.find_unreviewed_subawards(*_read_feed_and_baseline(spark, data_dir))


def new_subawards_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subaward queue as a dated snapshot and return that snapshot."""
    _, store = set_up_trial_run(spark, data_dir)
    jobs.publish_queue(store, *_read_feed_and_baseline(spark, data_dir), TRIAL_DATE)
    return read_snapshot(store, jobs.QUEUE, TRIAL_DATE).select(
        "run_date", *queues.QUEUE_COLUMNS
    )


def new_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the awards missing from the baseline, sorted by officer and latest fiscal year."""
    awards = queues.find_new_awards(*_read_feed_and_baseline(spark, data_dir))
    return sort_rows(
        awards.withColumn("date_added", format_run_date(TRIAL_DATE)), jobs.LOG_ORDER
    )


def new_awards_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new awards to an empty log and return the log."""
    _, store = set_up_trial_run(spark, data_dir)
    jobs.log_new_awards(store, *_read_feed_and_baseline(spark, data_dir), TRIAL_DATE)
    return store.read(jobs.AWARD_LOG)


def new_awards_log_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log after three runs, in which each award keeps the date it was first seen.

    The first run uses the feed as of the previous quarter, and the last appends no rows.
    """
    _, store = set_up_trial_run(spark, data_dir)
    feed, baseline = _read_feed_and_baseline(spark, data_dir)
    feeds_by_run_date = {
        _PREVIOUS_QUARTER: feed.where(
            F.col("subaward_action_date") <= _PREVIOUS_QUARTER
        ),
        TRIAL_DATE: feed,
        TRIAL_DATE + timedelta(days=1): feed,
    }
    for run_date, run_feed in feeds_by_run_date.items():
        jobs.log_new_awards(store, run_feed, baseline, run_date, only_once=True)
    return store.read(jobs.AWARD_LOG).drop("sort_position")


def officer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each officer's backlog: subaward and award counts, total amount and oldest action date."""
    return queues.summarise_officer_workload(
        *_read_feed_and_baseline(spark, data_dir), TRIAL_DATE
    )


def subaward_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subawards that were added, withdrawn or changed since the baseline."""
    return versions.diff_against_baseline(*_read_feed_and_baseline(spark, data_dir))


def baseline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the baseline, upsert the feed into it and return the merged table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.merge_into_baseline(inputs, store)
    return store.read(jobs.KEYED_BASELINE)


def subaward_officer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each subaward's officer as of its action date, and flag mismatches with the feed's officer."""
    inputs = Inputs(spark, data_dir)
    return timeline.with_officer_in_force(
        inputs.table("subawards"), inputs.table("obligations")
    )


def unfunded_subawards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the subawards whose award received no funding in the year before their action date."""
    inputs = Inputs(spark, data_dir)
    return timeline.flag_unfunded(
        inputs.table("subawards"), inputs.table("obligations")
    )


def subaward_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the awards whose subaward total exceeds their obligated amount."""
    inputs = Inputs(spark, data_dir)
    return analysis.pass_through(inputs.table("obligations"), inputs.table("subawards"))


def subaward_local_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of subaward funding that goes to local subawardees, per assigned office and fiscal year."""
    return analysis.local_share(*_read_feed_and_baseline(spark, data_dir))


def subaward_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subawards whose amount exceeds 100 times their award's median, which are likely typos."""
    return analysis.find_amount_outliers(Inputs(spark, data_dir).table("subawards"))


def subawardee_respellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match new subawardee names against baseline names to find likely spelling variants."""
    return analysis.fuzzy_match_names(*_read_feed_and_baseline(spark, data_dir))


def subaward_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every organisation reachable from the most active vendor through chains of subawards."""
    return analysis.find_downstream_subawardees(
        Inputs(spark, data_dir).table("subawards")
    )


def approx_distinct_subawardees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches of the subawardees and return their approximate distinct counts."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.summarise_subawardees(store, inputs.table("subawards"), TRIAL_DATE.isoformat())
    return jobs.estimate_subawardees(store)


def _run_three_review_cycles(inputs: Inputs, store: TableStore) -> DataFrame:
    jobs.run_review_cycle(inputs, store, _PREVIOUS_QUARTER, until=_PREVIOUS_QUARTER)
    jobs.run_review_cycle(inputs, store, TRIAL_DATE)
    jobs.run_review_cycle(inputs, store, TRIAL_DATE + timedelta(days=1))
    return _read_both_queues(store)


def _read_both_queues(store: TableStore) -> DataFrame:
    return stack(
        store.read(jobs.QUEUE).selectExpr(
            "'subaward' AS queue", "run_date", *queues.QUEUE_COLUMNS
        ),
        store.read(jobs.AWARD_LOG).selectExpr(
            "'award' AS queue",
            "date_added AS run_date",
            *queues.AWARD_COLUMNS,
            "latest_fy",
        ),
    )


def _read_feed_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("subawards"), inputs.table("subaward_baseline")
