"""Flag subawards whose award has no recent funding, using a stream-stream join with obligations.

For each incoming row, the join scans all buffered state for that award. Each batch of either stream is therefore
pre-aggregated into one bucket per award and period, listing its distinct dates. A flag is stored as soon as
its bucket matches an obligation bucket, or otherwise once the watermark is one period past the bucket.

A row is *late* if both streams had advanced past its date by the watermark delay before it arrived. Late rows
are recorded, and the dates they can affect are recomputed from the stored history.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.operators.joins import lookup, semi_join
from grantloom.operators.reshape import stack
from grantloom.plans.subawards.timeline import (
    ACTION_COLUMNS,
    ACTION_DAY_KEY,
    FUNDING_DAY_KEY,
    FUNDING_LOOKBACK_DAYS,
    filter_funding_lines,
    with_last_funding,
)
from grantloom.sinks.store import TableStore
from grantloom.streaming.event_time import (
    WATERMARK_DELAY_DAYS,
    build_branching_flow,
    with_event_time,
)
from grantloom.streaming.flows import build_append_flow
from grantloom.workspace import run_concurrently, materialize

FLAGS = "live_funding_flags"
ACTIONS = "live_funding_actions"
FUNDED_DAYS = "live_funding_days"
LATE_ACTIONS = "live_funding_late_actions"
LATE_FUNDING = "live_funding_late_obligations"
CLOCK = "live_funding_clock"
QUARANTINE = "live_funding_quarantine"

# Period length in days, and the number of rows a task pre-aggregates at a time. Neither affects results.
PERIOD_DAYS = 32
PACKED_ROWS = 1_000_000

_WATERMARK_POLICY_SETTING = "spark.sql.streaming.multipleWatermarkPolicy"


def build_funding_flag_flows(
    subawards: DataFrame,
    obligations: DataFrame,
    store: TableStore,
    *,
    delay_days: int = WATERMARK_DELAY_DAYS,
) -> list[DataStreamWriter]:
    """Track the latest funding date per award and action date, and quarantine rows missing either key."""
    if store.spark.conf.get(_WATERMARK_POLICY_SETTING).lower() != "min":
        raise ValueError(
            f"{_WATERMARK_POLICY_SETTING} must be min, so that the slower stream sets the pace"
        )

    def write_batch(
        label: str, actions: DataFrame, funding: DataFrame, matches: DataFrame
    ) -> None:
        late_cutoff = _get_watermark_upper_bound(store, delay_days)
        rows_by_table = {
            ACTIONS: actions.distinct(),
            FUNDED_DAYS: funding.select(*FUNDING_DAY_KEY).distinct(),
            LATE_ACTIONS: actions.where(
                F.unix_date("subaward_action_date") <= late_cutoff
            ),
            LATE_FUNDING: funding.where(F.unix_date("obligation_date") <= late_cutoff),
            CLOCK: stack(actions, funding).selectExpr(
                "max(subaward_action_date) AS actions_until",
                "max(obligation_date) AS funding_until",
            ),
        }
        run_concurrently(
            store.spark,
            *(
                partial(store.append, *append_args, label=label)
                for append_args in rows_by_table.items()
            ),
        )

        updates = matches.unionByName(_compute_late_corrections(store, label))
        updates = materialize(
            updates.groupBy(*ACTION_DAY_KEY).agg(
                F.max("last_funded_on").alias("last_funded_on")
            )
        )
        if store.exists(FLAGS):
            existing = store.read_keys(FLAGS, updates).selectExpr(
                *ACTION_DAY_KEY, "last_funded_on AS stored"
            )
            last_funded_on = F.greatest("last_funded_on", "stored").alias(
                "last_funded_on"
            )
            updates = lookup(updates, existing, ACTION_DAY_KEY).select(
                *ACTION_DAY_KEY, last_funded_on
            )
        store.upsert(
            FLAGS,
            updates.withColumn("unfunded", F.isnull("last_funded_on")),
            ACTION_DAY_KEY,
            label=label,
        )

    has_award_and_date = F.expr(
        "document_number IS NOT NULL AND subaward_action_date IS NOT NULL"
    )
    actions = subawards.where(has_award_and_date).select(*ACTION_COLUMNS)
    funding = filter_funding_lines(obligations).select("line_id", *FUNDING_DAY_KEY)
    branches = {
        "actions": actions,
        "funding": funding,
        "matches": _matches(actions, funding, delay_days),
    }
    auxiliary_tables = [ACTIONS, FUNDED_DAYS, LATE_ACTIONS, LATE_FUNDING, CLOCK]
    return [
        build_branching_flow(
            branches, store, FLAGS, write_batch, beside=auxiliary_tables
        ),
        build_append_flow(subawards.where(~has_award_and_date), store, QUARANTINE),
    ]


def read_flags(store: TableStore) -> DataFrame:
    """Read each distinct action with its flag. Actions still waiting for a join match default to unfunded."""
    return lookup(
        store.read(ACTIONS).distinct(), store.read(FLAGS), ACTION_DAY_KEY
    ).fillna({"unfunded": True})


def _matches(actions: DataFrame, funding: DataFrame, delay_days: int) -> DataFrame:
    action_buckets = _aggregate_by_period(actions, "subaward_action_date").toDF(
        *ACTION_DAY_KEY, "action_days"
    )
    action_buckets = with_event_time(
        action_buckets, "subaward_action_date", "acted_at", delay_days
    )
    funding_buckets = _aggregate_by_period(funding, "obligation_date").toDF(
        "award", "last_funded_on", "funded_days"
    )
    funding_buckets = with_event_time(
        funding_buckets, "last_funded_on", "funded_at", delay_days
    )
    # The timestamp bounds let Spark evict state, with a day of slack for DST changes; the dates determine matches.
    join_condition = F.expr(
        f"""document_number = award AND funded_at <= acted_at + INTERVAL {PERIOD_DAYS} DAYS
        AND funded_at >= acted_at - INTERVAL {FUNDING_LOOKBACK_DAYS + PERIOD_DAYS} DAYS
        AND datediff(subaward_action_date, last_funded_on) < {FUNDING_LOOKBACK_DAYS + PERIOD_DAYS}"""
    )
    is_within_lookback = f"day -> datediff(subaward_action_date, day) BETWEEN 0 AND {FUNDING_LOOKBACK_DAYS}"
    return (
        action_buckets.join(funding_buckets, join_condition, "left")
        .selectExpr(
            "document_number",
            "explode(action_days) AS subaward_action_date",
            "funded_days",
        )
        .selectExpr(
            *ACTION_DAY_KEY,
            f"array_max(filter(funded_days, {is_within_lookback})) AS last_funded_on",
        )
    )


def _aggregate_by_period(rows: DataFrame, date_col: str) -> DataFrame:
    """Aggregate each batch into buckets by award and period, with the ``latest`` date and all distinct ``days``.

    A streaming aggregation would not emit a period until it closed, so each task aggregates its own rows.
    A bucket's event time is its latest date, so it falls behind the watermark only if all its dates are late.
    A date that recurs in a later batch is emitted again, which does not change any flag.
    """

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(
            ["award", "period"], use_threads=False
        )
        aggregated = groups.aggregate([("day", "distinct")])
        return pa.table(
            {"award": aggregated["award"], "days": aggregated["day_distinct"]}
        ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= PACKED_ROWS:
                yield from aggregate_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    period_expr = f"floor(unix_date({date_col}) / {PERIOD_DAYS}) AS period"
    award_days = rows.selectExpr(
        "document_number AS award", period_expr, f"{date_col} AS day"
    ).repartition("award", "period")
    buckets = award_days.mapInArrow(
        aggregate_partition, "award string, days array<date>"
    )
    return buckets.selectExpr("award", "array_max(days) AS latest", "days")


def _get_watermark_upper_bound(store: TableStore, delay_days: int) -> int:
    """Return an upper bound on the current watermark, in days since the Unix epoch."""
    if not store.exists(CLOCK):
        return 0
    max_event_days = (
        store.read(CLOCK)
        .selectExpr("unix_date(max(actions_until))", "unix_date(max(funding_until))")
        .first()
    )
    return max(min(day or 0 for day in max_event_days) - delay_days, 0)


def _compute_late_corrections(store: TableStore, label: str) -> DataFrame:
    """Use the stored history to recompute the last funding date wherever the join may have missed a match.

    This covers late action dates, and action dates within the one-year lookback after a late obligation.
    """
    affected_days = stack(
        store.read(LATE_ACTIONS, label).select(*ACTION_DAY_KEY),
        _find_affected_action_days(
            store.read(ACTIONS), store.read(LATE_FUNDING, label)
        ),
        _find_affected_action_days(
            store.read(ACTIONS, label), store.read(LATE_FUNDING)
        ),
    )
    affected_days = materialize(affected_days.distinct())
    min_date, max_date = affected_days.agg(
        F.min("subaward_action_date"), F.max("subaward_action_date")
    ).first()
    if min_date is None:
        return affected_days.withColumn("last_funded_on", F.lit(None).cast("date"))
    history = store.read(FUNDED_DAYS).where(
        F.col("obligation_date").between(
            F.lit(min_date) - FUNDING_LOOKBACK_DAYS, max_date
        )
    )
    return with_last_funding(
        affected_days,
        materialize(
            semi_join(history, affected_days.select("document_number").distinct())
        ),
    )


def _find_affected_action_days(actions: DataFrame, funding: DataFrame) -> DataFrame:
    funded_ranges = funding.groupBy("document_number").agg(
        F.min("obligation_date").alias("earliest"),
        (F.max("obligation_date") + FUNDING_LOOKBACK_DAYS).alias("latest"),
    )
    action_days = actions.select(*ACTION_DAY_KEY).join(funded_ranges, "document_number")
    return action_days.where("subaward_action_date BETWEEN earliest AND latest").select(
        *ACTION_DAY_KEY
    )
