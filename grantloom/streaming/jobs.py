"""Incremental jobs. Each processes the files that have landed in an input table's directory since its
last run, then stops. Schedule them according to the required data freshness.
"""

from __future__ import annotations

from grantloom.plans.lookups import read_tab
from grantloom.plans.subawards.baseline import read_baseline
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.streaming import bursts, funding, intake, obligations, review, travel
from grantloom.streaming.flows import read_input_stream, run_until_caught_up


def follow_obligations(inputs: Inputs, store: TableStore) -> None:
    """Update the deduplicated obligation lines, current awards and monthly totals."""
    lines = read_input_stream(inputs, "obligations")
    areas = read_tab(inputs, store, "areas")
    flows = [
        *obligations.build_distinct_line_flows(lines, store),
        *obligations.build_current_award_flows(lines, areas, store),
        *obligations.build_monthly_total_flows(lines, store),
    ]
    run_until_caught_up(store.spark, flows)


def follow_subawards(inputs: Inputs, store: TableStore) -> None:
    """Update the review queues for new subawards and new awards."""
    subawards = read_input_stream(inputs, "subawards")
    baseline = read_baseline(inputs, store)
    flows = [
        *review.subaward_queue(subawards, baseline, store),
        *review.build_award_queue_flows(subawards, baseline, store),
    ]
    run_until_caught_up(store.spark, flows)


def follow_bursts(inputs: Inputs, store: TableStore) -> None:
    """Update each award's booking bursts."""
    bursts.follow_bursts(read_input_stream(inputs, "obligations"), store)


def follow_funding(inputs: Inputs, store: TableStore) -> None:
    """Update the flags for subawards without a recent obligation."""
    run_until_caught_up(
        store.spark,
        funding.build_funding_flag_flows(
            read_input_stream(inputs, "subawards"),
            read_input_stream(inputs, "obligations"),
            store,
        ),
    )


def follow_trips(inputs: Inputs, store: TableStore) -> None:
    """Update the stored trips to their latest versions."""
    run_until_caught_up(
        store.spark,
        travel.build_current_trip_flows(read_input_stream(inputs, "trips"), store),
    )


def follow_deliveries(inputs: Inputs, store: TableStore) -> None:
    """Update the archive with the latest version of each file."""
    run_until_caught_up(
        store.spark,
        intake.build_archive_flows(read_input_stream(inputs, "export_files"), store),
    )
