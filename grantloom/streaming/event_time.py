"""Helpers for event-time flows, whose state is evicted as the watermark advances.

Spark silently drops rows that arrive behind the watermark. These flows therefore send the raw rows
to the sink alongside the output of the stateful operators, and the sink records late rows and
corrects the stored tables. State retention affects only performance, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.operators.reshape import stack
from grantloom.sinks.store import TableStore
from grantloom.streaming.flows import build_flow, get_checkpoint_path
from grantloom.workspace import materialize

# Number of days by which the watermark trails the latest event date seen.
WATERMARK_DELAY_DAYS = 14


def with_event_time(
    rows: DataFrame, date_col: str, event_time_col: str, delay_days: int
) -> DataFrame:
    """Add a watermarked event-time column set to midnight UTC of ``date_col``, regardless of session time zone."""
    timestamped = rows.withColumn(
        event_time_col, F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86_400)
    )
    return timestamped.withWatermark(event_time_col, f"{delay_days} days")


def build_branching_flow(
    branches: Mapping[str, DataFrame],
    store: TableStore,
    name: str,
    write_batch: Callable[..., None],
    *,
    beside: Sequence[str],
) -> DataStreamWriter:
    """Union several streams into one flow (see :func:`build_flow`).

    ``write_batch`` receives the batch label, plus each branch's rows as a keyword argument named after the branch.
    """

    def split_batch(batch: DataFrame, label: str) -> None:
        # Materialize first so the stateful operators run only once, however often their output is read.
        materialized = materialize(batch, partition_by=["branch"])
        branch_dfs = {
            key: materialized.where(F.col("branch") == key).select(*df.columns)
            for key, df in branches.items()
        }
        write_batch(label, **branch_dfs)

    unioned = stack(
        *(df.withColumn("branch", F.lit(key)) for key, df in branches.items())
    )
    return build_flow(unioned, store, name, split_batch, beside=beside).outputMode(
        "append"
    )


def read_state(store: TableStore, name: str, operator_name: str) -> DataFrame:
    """Read the state of a flow's stateful operator as of the last batch."""
    checkpoint_path = get_checkpoint_path(store, name)
    metadata = (
        store.spark.read.format("state-metadata")
        .load(checkpoint_path)
        .where(F.col("operatorName") == operator_name)
        .first()
    )
    return (
        store.spark.read.format("statestore")
        .option("operatorId", metadata.operatorId)
        .load(checkpoint_path)
    )
