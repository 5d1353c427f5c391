"""Jobs that publish the review queues and maintain the baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.convert import format_run_date
from grantloom.operators.joins import lookup
from grantloom.operators.ordering import number_rows
from grantloom.operators.reshape import stack
from grantloom.operators.sketches import build_distinct_sketches, roll_up_sketches
from grantloom.plans.awards.jobs import AWARDS_TABLE
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.subawards import analysis, index, queues, versions
from grantloom.plans.subawards.baseline import (
    fold_in,
    read_assignments,
    read_baseline,
    initialize_baseline,
)
from grantloom.sinks.history import exclude_logged_rows, write_snapshot
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports
from grantloom.sources.deliveries import newest
from grantloom.sources.tables import SCHEMAS, Inputs
from grantloom.workspace import run_concurrently

LOADED_ROWS = "subaward_rows"
FEED = "review_feed"
QUEUE = "subaward_queue"
AWARD_LOG = "new_awards_log"
LOG_CORRECTIONS = "new_awards_log_corrections"
OFFICES = "subaward_offices"
UNATTRIBUTED = "subaward_offices_quarantine"
KEYED_BASELINE = "keyed_baseline"
KEYED_BASELINE_QUARANTINE = "keyed_baseline_quarantine"
SUBAWARDEE_SUMMARIES = "subawardee_summaries"

# Schema of the queue sent to officers, who fill in the last two columns.
QUEUE_TEMPLATE = {
    **{name: SCHEMAS["subawards"][name] for name in queues.QUEUE_COLUMNS},
    "assigned_office": "string",
    "comment": "string",
}

LOG_ORDER = ("cor_aor_name", "latest_fy", *queues.AWARD_COLUMNS[1:])
_SUMMARY_KEY = ("managing_organization", "original_fy")


def run_review_job(
    inputs: Inputs, store: TableStore, run_date: date, *, only_once: bool = False
) -> None:
    """Load the latest CSV feeds, then publish the subaward queue for ``run_date`` and log the new awards."""
    baseline = read_baseline(inputs, store, run_date)
    feed = stage(
        store,
        LOADED_ROWS,
        exports.load_subawards(newest(inputs.deliveries("subawards"))),
    )
    _publish_both_queues(store, feed, baseline, run_date, only_once)


def review_prepared_feed(
    inputs: Inputs, store: TableStore, run_date: date, *, only_once: bool = False
) -> None:
    """Publish the subaward queue for ``run_date`` and log the new awards, using the prepared feed."""
    _publish_both_queues(
        store,
        store.read(FEED),
        read_baseline(inputs, store, run_date),
        run_date,
        only_once,
    )


def run_review_cycle(
    inputs: Inputs, store: TableStore, run_date: date, *, until: date | None = None
) -> None:
    """Queue records missing from the stored baseline, then merge the feed into it so the next run is incremental.

    If ``until`` is set, only subawards dated on or before that date are processed.
    """
    feed = inputs.table("subawards")
    if until:
        feed = feed.where(F.col("subaward_action_date") <= until)
    initialize_baseline(inputs, store)
    _publish_both_queues(
        store, feed, read_baseline(inputs, store, run_date), run_date, only_once=False
    )
    _merge_into_baseline(store, feed, run_date)


def _merge_into_baseline(
    store: TableStore, feed: DataFrame, queued_on: date | None = None
) -> None:
    merge_fn = index.fold_in if index.has_index(store) else fold_in
    merge_fn(store, feed, queued_on)


def _publish_both_queues(
    store: TableStore,
    feed: DataFrame,
    baseline: DataFrame,
    run_date: date,
    only_once: bool,
) -> None:
    """Publish both queues. If the baseline is indexed, the feed keys found in the index are used in its place."""
    reviewed_keys = known_awards = baseline
    if index.has_index(store):
        index.update_index(store)
        reviewed_keys = index.lookup_known_keys(
            store, feed, queues.REVIEWED_SUBAWARD_KEY, run_date
        )
        known_awards = index.lookup_known_keys(
            store, feed, queues.KNOWN_AWARD_KEY, run_date
        )
    run_concurrently(
        store.spark,
        lambda: publish_queue(store, feed, reviewed_keys, run_date),
        lambda: log_new_awards(
            store, feed, known_awards, run_date, only_once=only_once
        ),
    )


def publish_queue(
    store: TableStore, feed: DataFrame, baseline: DataFrame, run_date: date
) -> None:
    """Publish the subaward queue as the snapshot for ``run_date``."""
    write_snapshot(
        store,
        QUEUE,
        queues.find_unreviewed_subawards(feed, baseline),
        run_date,
        QUEUE_TEMPLATE,
    )


def log_new_awards(
    store: TableStore,
    feed: DataFrame,
    baseline: DataFrame,
    run_date: date,
    *,
    only_once: bool = False,
) -> None:
    """Append awards missing from the baseline to the log, numbered by officer and latest fiscal year.

    An award is logged on every run date until it is in the baseline, or only on the first such date
    if ``only_once`` is set. Rerunning a date never duplicates rows: new rows continue that date's
    numbering, and awards whose latest fiscal year differs from the logged one are reported as corrections.
    """
    awards = queues.find_new_awards(feed, baseline).withColumn(
        "date_added", format_run_date(run_date)
    )
    dedup_key = (
        queues.AWARD_COLUMNS if only_once else (*queues.AWARD_COLUMNS, "date_added")
    )
    new_rows = exclude_logged_rows(store, AWARD_LOG, awards, dedup_key)
    new_rows = number_rows(new_rows, LOG_ORDER, "sort_position")
    if store.exists(AWARD_LOG):
        logged_rows = store.read(AWARD_LOG).where(
            F.col("date_added") == format_run_date(run_date)
        )
        if logged_count := logged_rows.count():
            new_rows = new_rows.withColumn(
                "sort_position", F.col("sort_position") + logged_count
            )
            _report_corrections(store, awards, logged_rows, run_date)
    store.append(AWARD_LOG, new_rows)


def _report_corrections(
    store: TableStore, awards: DataFrame, logged_rows: DataFrame, run_date: date
) -> None:
    previous = logged_rows.selectExpr(
        *queues.AWARD_COLUMNS, "latest_fy AS logged_fy", "sort_position"
    )
    changed = lookup(awards, previous, queues.AWARD_COLUMNS).where(
        "sort_position IS NOT NULL AND NOT latest_fy <=> logged_fy"
    )
    if store.exists(LOG_CORRECTIONS) or not changed.isEmpty():
        store.replace_part(LOG_CORRECTIONS, changed, label=run_date.isoformat())


def attribute_offices(inputs: Inputs, store: TableStore) -> None:
    """Publish the office for each of the bureau's subawards, and quarantine rows with an incomplete key."""
    feed = queues.filter_bureau_rows(inputs.table("subawards"))
    offices = analysis.office_attribution(feed, read_assignments(inputs, store))
    run_concurrently(
        store.spark,
        lambda: store.replace(OFFICES, offices),
        lambda: store.replace(
            UNATTRIBUTED,
            feed.where("document_number IS NULL OR subaward_number IS NULL"),
        ),
    )


def publish_feed(inputs: Inputs, store: TableStore) -> None:
    """Publish the reported subawards, enriched with award details from the published award list."""
    awards = store.document(LOOKUPS_TABLE).read(AWARDS_TABLE)
    store.replace(FEED, queues.refresh_feed(inputs.table("subawards"), awards))


def merge_into_baseline(inputs: Inputs, store: TableStore) -> None:
    """Merge the reviewed feed into the baseline that the jobs read, and upsert it into the keyed baseline.

    Only new subawards and newer versions are written, so the merge is idempotent.
    """
    feed = inputs.table("subawards")
    baseline = read_assignments(inputs, store)
    null_key_rows = versions.filter_incomplete_keys(
        stack(
            baseline.withColumn("origin", F.lit("baseline")),
            versions.rename_to_baseline_key(feed).withColumn("origin", F.lit("feed")),
        )
    )

    def upsert_keyed_baseline() -> None:
        if not store.exists(KEYED_BASELINE):
            store.upsert(
                KEYED_BASELINE, versions.keyed_baseline(baseline), versions.SUBAWARD_KEY
            )
        store.upsert(
            KEYED_BASELINE,
            versions.get_rows_to_upsert(feed, store.read(KEYED_BASELINE)),
            versions.SUBAWARD_KEY,
        )

    def update_baseline() -> None:
        initialize_baseline(inputs, store)
        _merge_into_baseline(store, feed)

    run_concurrently(
        store.spark,
        upsert_keyed_baseline,
        update_baseline,
        lambda: store.replace(KEYED_BASELINE_QUARANTINE, null_key_rows),
    )


def summarise_subawardees(store: TableStore, feed: DataFrame, load_name: str) -> None:
    """Append distinct-count sketches of one load's subawardees, unless that load is already stored."""
    sketches = build_distinct_sketches(feed, _SUMMARY_KEY, "subawardee_name")
    store.append(SUBAWARDEE_SUMMARIES, sketches, label=load_name)


def estimate_subawardees(store: TableStore) -> DataFrame:
    """Estimate the distinct subawardee count across all loads per organisation and year, with subtotals."""
    return roll_up_sketches(
        store.read(SUBAWARDEE_SUMMARIES), _SUMMARY_KEY, "subawardees"
    )
