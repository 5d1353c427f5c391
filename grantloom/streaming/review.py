"""Review queues updated incrementally from the streaming subaward feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.identity import fingerprint
from grantloom.plans.subawards import queues
from grantloom.sinks.history import exclude_logged_rows
from grantloom.sinks.store import TableStore
from grantloom.streaming.flows import build_flow
from grantloom.workspace import materialize

SUBAWARD_QUEUE = "live_subaward_queue"
AWARD_QUEUE = "live_new_awards"


def subaward_queue(
    feed: DataFrame, baseline: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Build the flow that queues each distinct new subaward once.

    The baseline keys are materialized once per run. The queue table doubles as the deduplication state:
    each entry is stored with its ``fingerprint``, the only column that later batches read.
    """
    reviewed_keys = materialize(queues.get_reviewed_keys(baseline))

    def enqueue_batch(batch: DataFrame, label: str) -> None:
        entries = (
            queues.build_subaward_queue(batch, reviewed_keys)
            .distinct()
            .select("*", fingerprint(queues.QUEUE_COLUMNS))
        )
        store.append(
            SUBAWARD_QUEUE,
            exclude_logged_rows(store, SUBAWARD_QUEUE, entries, ["fingerprint"]),
            label=label,
        )

    return [
        build_flow(
            queues.filter_bureau_rows(feed), store, SUBAWARD_QUEUE, enqueue_batch
        )
    ]


def build_award_queue_flows(
    feed: DataFrame, baseline: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Build the flow that upserts awards missing from the baseline, with their latest fiscal year and row count.

    The feed is aggregated by award before the baseline join, so even a large award contributes only one row.
    """
    known_awards = materialize(queues.get_known_awards(baseline))

    def upsert_batch(awards: DataFrame, label: str) -> None:
        store.upsert(
            AWARD_QUEUE,
            queues.exclude_known_awards(awards, known_awards),
            queues.AWARD_COLUMNS,
            label=label,
        )

    return [
        build_flow(
            queues.aggregate_reported_awards(feed), store, AWARD_QUEUE, upsert_batch
        )
    ]
