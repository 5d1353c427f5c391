"""Detect bursts of bookings per award by applying session windows to the obligation stream.

A burst stays in streaming state until the watermark passes it, and is then written to the table store. A
line is *late* if the watermark dropped it and no duplicate of it was counted earlier. Late lines are recorded
and merged into the stored bursts, where they may extend a burst or bridge two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.aggregates import total
from grantloom.operators.grouping import deduplicate_rows
from grantloom.operators.joins import lookup, anti_join
from grantloom.plans.awards.obligations import LINE_CONTENT_COLUMNS
from grantloom.sinks.store import TableStore
from grantloom.streaming.event_time import (
    WATERMARK_DELAY_DAYS,
    build_branching_flow,
    read_state,
    with_event_time,
)
from grantloom.streaming.flows import (
    build_append_flow,
    run_until_caught_up,
    deduplicate_within_partitions,
)
from grantloom.workspace import materialize

BURSTS = "live_booking_bursts"
COUNTED_FINGERPRINTS = "live_booking_bursts_counted"
LATE_LINES = "live_booking_bursts_late"
QUARANTINE = "live_booking_bursts_quarantine"

# Maximum gap, in days, between consecutive dates in the same burst.
GAP_DAYS = 7

_AWARD_KEY = "document_number"
_LINE_COLUMNS = ("line_id", _AWARD_KEY, "obligation_date", "obligated_amount")
_BURST_COLUMNS = ("first_date", "last_date", "line_count", "net_amount")
_SESSION_OPERATOR = "sessionWindowStateStoreSaveExec"


def follow_bursts(
    obligations: DataFrame, store: TableStore, *, delay_days: int = WATERMARK_DELAY_DAYS
) -> None:
    """Process all available obligation lines, then also publish the bursts that are still open."""
    has_award_and_date = F.expr(
        "document_number IS NOT NULL AND obligation_date IS NOT NULL"
    )
    flows = [
        _build_closed_bursts_flow(
            obligations.where(has_award_and_date), store, delay_days
        ),
        build_append_flow(obligations.where(~has_award_and_date), store, QUARANTINE),
    ]
    run_until_caught_up(store.spark, flows)
    if store.exists(BURSTS):
        _publish_open_bursts(store)


def read_bursts(store: TableStore) -> DataFrame:
    """Read each award's closed and open bursts, with their date range, distinct line count and net amount."""
    return store.read(BURSTS).selectExpr(_AWARD_KEY, "inline(bursts)")


def read_open_bursts(store: TableStore) -> DataFrame:
    """Read the open bursts from the streaming state store."""
    sessions = read_state(store, BURSTS, _SESSION_OPERATOR).select("value.*")
    return sessions.select(_AWARD_KEY, "min", "max", "count", "sum").toDF(
        _AWARD_KEY, *_BURST_COLUMNS
    )


def _build_closed_bursts_flow(
    obligations: DataFrame, store: TableStore, delay_days: int
) -> DataStreamWriter:
    """Maintain one row per award: ``settled`` holds its closed bursts, and ``bursts`` also includes open ones."""

    def write_batch(
        label: str, arrived: DataFrame, counted: DataFrame, finished: DataFrame
    ) -> None:
        min_counted_date = _record_fingerprints(store, counted, label)
        # The watermark precedes every date it accepted, so only lines with an earlier date can be late.
        late_candidates = (
            arrived
            if min_counted_date is None
            else arrived.where(F.col("obligation_date") < min_counted_date)
        )
        store.append(
            LATE_LINES,
            _deduplicate_new_lines(store, materialize(late_candidates)),
            label=label,
        )
        late_daily_totals = (
            store.read(LATE_LINES, label)
            .groupBy(_AWARD_KEY, "obligation_date")
            .agg(*_burst_aggregates())
        )
        intervals = finished.unionByName(late_daily_totals.drop("obligation_date"))
        if store.exists(BURSTS):
            intervals = intervals.unionByName(
                store.read_keys(BURSTS, intervals).selectExpr(
                    _AWARD_KEY, "inline(settled)"
                )
            )
        store.upsert(
            BURSTS,
            _merge_burst_intervals(intervals).withColumn("settled", F.col("bursts")),
            [_AWARD_KEY],
            label=label,
        )

    # The branches reuse one shuffle instead of rescanning the source. Reuse needs identical columns, hence the struct.
    lines = deduplicate_within_partitions(
        obligations, LINE_CONTENT_COLUMNS, _LINE_COLUMNS
    ).select("fingerprint", F.struct(*_LINE_COLUMNS).alias("line"))
    lines = lines.repartition("fingerprint")
    # Apply the watermark after the shuffle: Spark does not propagate watermarks through a reused exchange.
    watermarked = with_event_time(
        lines, "line.obligation_date", "time", delay_days
    ).select("fingerprint", "time", "line.*")
    # Duplicates share a date, so a fingerprint is evicted from state exactly when the watermark starts dropping them.
    on_time = watermarked.dropDuplicates(["fingerprint", "time"])
    session_window = F.session_window("time", f"{24 * GAP_DAYS + 12} hours")
    branches = {
        "arrived": lines.select("fingerprint", "line.*"),
        "counted": on_time.select("fingerprint", "obligation_date"),
        "finished": on_time.groupBy(_AWARD_KEY, session_window)
        .agg(*_burst_aggregates())
        .select(_AWARD_KEY, *_BURST_COLUMNS),
    }
    return build_branching_flow(
        branches, store, BURSTS, write_batch, beside=[COUNTED_FINGERPRINTS, LATE_LINES]
    )


def _publish_open_bursts(store: TableStore) -> None:
    """Merge the open bursts with each award's closed bursts and upsert the result.

    The batch that closes a burst rewrites its award's row, so no burst is listed as both open and closed.
    """
    open_bursts = materialize(read_open_bursts(store))
    existing = materialize(store.read_keys(BURSTS, open_bursts).drop("bursts"))
    awards = _merge_burst_intervals(
        open_bursts.unionByName(existing.selectExpr(_AWARD_KEY, "inline(settled)"))
    )
    store.upsert(BURSTS, lookup(awards, existing, [_AWARD_KEY]), [_AWARD_KEY])
    store.compact(BURSTS, newest=2)


def _burst_aggregates() -> list[Column]:
    aggregates = (
        F.min("obligation_date"),
        F.max("obligation_date"),
        F.count("*"),
        total("obligated_amount"),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(_BURST_COLUMNS, aggregates, strict=True)
    ]


def _record_fingerprints(
    store: TableStore, counted: DataFrame, label: str
) -> Column | None:
    """Store the fingerprints counted in a batch and return their earliest date, or ``None`` if there are none."""
    min_day_expr = F.min(F.unix_date("obligation_date")).alias("day")
    if label in store.labels(COUNTED_FINGERPRINTS):
        # Already written before a restart, so there is no write to observe.
        min_day = counted.agg(min_day_expr).first().day
    else:
        observation = Observation()
        store.append(
            COUNTED_FINGERPRINTS,
            counted.observe(observation, min_day_expr),
            label=label,
        )
        min_day = observation.get["day"]
    return None if min_day is None else F.date_from_unix_date(F.lit(min_day))


def _deduplicate_new_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Deduplicate lines and drop those already seen, reading only stored fingerprints within their date range."""
    min_date, max_date = lines.agg(
        F.min("obligation_date"), F.max("obligation_date")
    ).first()
    lines = deduplicate_rows(lines, "line_id")
    for table in filter(store.exists, (COUNTED_FINGERPRINTS, LATE_LINES)):
        seen = store.read(table).where(
            F.col("obligation_date").between(min_date, max_date)
        )
        lines = anti_join(lines, seen, ["fingerprint"], is_distinct=True)
    return lines


def _merge_burst_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most ``GAP_DAYS`` apart, and collect them into each award's ``bursts``.

    An award has at most a few intervals per calendar day, regardless of its line count.
    """
    award_window = Window.partitionBy(_AWARD_KEY).orderBy("first_date")
    previous_max_date = F.max("last_date").over(
        award_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts", F.datediff("first_date", previous_max_date) > GAP_DAYS
        )
        .withColumn("burst_no", F.count_if("starts").over(award_window))
        .groupBy(_AWARD_KEY, "burst_no")
        .agg(
            F.min("first_date"),
            F.max("last_date"),
            F.sum("line_count"),
            total("net_amount"),
        )
        .toDF(_AWARD_KEY, "burst_no", *_BURST_COLUMNS)
        .groupBy(_AWARD_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*_BURST_COLUMNS))).alias("bursts"))
    )
