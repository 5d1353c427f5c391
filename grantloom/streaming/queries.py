"""Streaming backfills: each replays an entire input table through one job and returns the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.streaming import bursts, funding, intake, obligations, review, travel
from grantloom.streaming.flows import run_until_caught_up, replay_table
from grantloom.trial import set_up_trial_run


def stream_new_subawards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subaward feed and queue each distinct new subaward once."""
    inputs, store = set_up_trial_run(spark, data_dir)
    baseline = inputs.table("subaward_baseline")
    run_until_caught_up(
        spark, review.subaward_queue(replay_table(inputs, "subawards"), baseline, store)
    )
    return store.read(review.SUBAWARD_QUEUE).drop("fingerprint")


def stream_new_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subaward feed and upsert the awards that are missing from the baseline."""
    inputs, store = set_up_trial_run(spark, data_dir)
    baseline = inputs.table("subaward_baseline")
    run_until_caught_up(
        spark,
        review.build_award_queue_flows(
            replay_table(inputs, "subawards"), baseline, store
        ),
    )
    return store.read(review.AWARD_QUEUE)


def stream_obligations_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the obligation extracts into one deduplicated table of lines."""
    inputs, store = set_up_trial_run(spark, data_dir)
    run_until_caught_up(
        spark,
        obligations.build_distinct_line_flows(
            replay_table(inputs, "obligations"), store
        ),
    )
    return store.read(obligations.LINES)


def stream_award_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream obligation lines and maintain one current row per award."""
    inputs, store = set_up_trial_run(spark, data_dir)
    areas = inputs.tab("areas")
    run_until_caught_up(
        spark,
        obligations.build_current_award_flows(
            replay_table(inputs, "obligations"), areas, store
        ),
    )
    return store.read(obligations.AWARDS)


def stream_monthly_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly totals per managing organisation, updating past months for late-arriving lines."""
    inputs, store = set_up_trial_run(spark, data_dir)
    run_until_caught_up(
        spark,
        obligations.build_monthly_total_flows(
            replay_table(inputs, "obligations"), store
        ),
    )
    return store.read(obligations.MONTHS)


def stream_booking_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each award's bookings into bursts, closing completed bursts without dropping late-arriving lines."""
    inputs, store = set_up_trial_run(spark, data_dir)
    bursts.follow_bursts(replay_table(inputs, "obligations"), store)
    return bursts.read_bursts(store)


def stream_unfunded_subawards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream subawards and obligations, flagging subawards whose award had no funding in the preceding year."""
    inputs, store = set_up_trial_run(spark, data_dir)
    run_until_caught_up(
        spark,
        funding.build_funding_flag_flows(
            replay_table(inputs, "subawards"),
            replay_table(inputs, "obligations"),
            store,
        ),
    )
    return funding.read_flags(store)


def stream_travel_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the travel extracts and maintain the latest version of each trip."""
    inputs, store = set_up_trial_run(spark, data_dir)
    run_until_caught_up(
        spark, travel.build_current_trip_flows(replay_table(inputs, "trips"), store)
    )
    return store.read(travel.TRIPS)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive incoming files and return metadata for the latest copy of each file name."""
    inputs, store = set_up_trial_run(spark, data_dir)
    run_until_caught_up(
        spark, intake.build_archive_flows(replay_table(inputs, "export_files"), store)
    )
    return intake.read_archive_index(store)
