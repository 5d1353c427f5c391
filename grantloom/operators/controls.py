"""Control totals: row counts and amount totals for each stage of a plan, collected as the plan executes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, total
from grantloom.functions.names import column

_REPORT_SCHEMA = (
    f"stage_no int, stage string, row_count long, amount {MONEY_TOTAL_TYPE}, missing_amounts long, "
    f"added_rows long, added_amount {MONEY_TOTAL_TYPE}"
)

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a task's partition.
_ROWS_PER_TASK = 1 << 33


class ControlTotals:
    """Collects metrics for the stages of one plan and reports them after an action has executed the whole plan."""

    def __init__(self, amount: str) -> None:
        self._amount = amount
        self._stages: dict[str, tuple[DataFrame, Observation]] = {}

    def watch(self, stage: str, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with an observation that records metrics for ``stage``. Adds no scan or shuffle."""
        if stage in self._stages:
            raise ValueError(f"there already is a stage named {stage!r}")
        observation = Observation()
        self._stages[stage] = rows, observation
        is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
        tagged = rows.withColumn("_task", F.when(is_first_row, F.spark_partition_id()))
        run_count = F.count("_task").alias("runs")
        task_count = F.size(F.collect_set("_task")).alias("tasks")
        return tagged.observe(
            observation, *self._measures(), run_count, task_count
        ).drop("_task")

    def report(self) -> DataFrame:
        """Return each stage's row count, total amount and deltas from the previous stage, in registration order.

        Null amounts are counted and excluded from the total. Blocks until an action on the observed plan completes.
        """
        records: list[tuple] = []
        previous = None
        for stage_no, (stage, (rows, observation)) in enumerate(
            self._stages.items(), 1
        ):
            # A stage pruned at runtime reports a row with no fields, which ``get`` cannot convert.
            observed = observation.get if observation._jo.getRow().length() else {}
            count, amount, _ = metrics = self._figures(rows, observed)
            previous = previous or metrics
            records.append(
                (stage_no, stage, *metrics, count - previous[0], amount - previous[1])
            )
            previous = metrics
        records_array = F.array(
            *(F.struct(*map(F.lit, record)) for record in records)
        ).cast(f"array<struct<{_REPORT_SCHEMA}>>")
        report = rows.sparkSession.range(1, numPartitions=1).select(
            F.inline(records_array)
        )
        return report.withColumnRenamed("amount", self._amount)

    def _measures(self) -> list[Column]:
        null_count = F.count_if(F.isnull(column(self._amount)))
        return [
            F.count("*").alias("rows"),
            total(self._amount).alias("amount"),
            null_count.alias("missing"),
        ]

    def _figures(self, rows: DataFrame, observed: dict) -> tuple[int, Decimal, int]:
        """Return a stage's observed metrics, recomputing them if the observation is unreliable.

        Spark double-counts a task that is rerun after executor loss, and reports no metrics for a stage
        that the optimizer removed.
        """
        if observed and observed["runs"] == observed["tasks"]:
            return observed["rows"], observed["amount"], observed["missing"]
        return tuple(rows.agg(*self._measures()).first())
