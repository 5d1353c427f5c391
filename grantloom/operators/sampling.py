"""Weighted sampling without replacement, with unbiased estimates of any subset sum.

Implements priority sampling (Duffield, Lund and Thorup, 2007). A row's priority is its weight divided by
a uniform random number, and the sample is the highest-priority rows. The random number is a hash of the row's
ID, so samples are reproducible, and samples of separate batches merge into the sample of their union.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.names import column, quote_identifier, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.ordering import top_n_per_group
from grantloom.workspace import task_count

_HEX_DIGITS = 13
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class PrioritySampler:
    """Samples ``size`` rows from each group, weighted by the absolute value of ``amount``.

    Attributes:
        by: The grouping columns; null is a valid key value.
        identity: A column that uniquely identifies a row within its group. The smallest value wins priority ties.
        seed: Any string; different seeds give independent samples.
    """

    by: Sequence[str]
    identity: str
    amount: str
    size: int
    seed: str

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a sample must hold a row at least")

    def summarize(self, rows: DataFrame) -> DataFrame:
        """Return a mergeable summary: the top ``size + 1`` rows of each group by an added ``priority`` column.

        Rows with a null or zero amount contribute to no total, and are never sampled.
        """
        columns.require_distinct_names(
            [*rows.columns, "priority", "draw_no", "threshold", "estimated_amount"]
        )
        row_id = F.coalesce(
            column(self.identity).cast("string"),
            F.raise_error(f"{self.identity} is null"),
        )
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), row_id), 256)
        uniform_int = (
            F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long") + 1
        )
        priority = self._weight() * float(16**_HEX_DIGITS) / uniform_int
        return self._ranked(
            rows.where(column(self.amount) != 0).withColumn("priority", priority)
        ).drop("draw_no")

    def draw(self, summaries: DataFrame) -> DataFrame:
        """Draw the sample from one summary or a union of several, counting duplicate rows once.

        Adds ``draw_no`` (the 1-based rank), ``threshold`` (the highest unsampled priority in the group, or 0
        if there is none) and ``estimated_amount`` (the row's contribution to an estimated total).
        """
        # Each window partition holds at most size + 1 rows; the extra row sets the threshold.
        max_unsampled_priority = F.max(
            F.when(F.col("draw_no") > self.size, F.col("priority"))
        )
        threshold = F.coalesce(
            max_unsampled_priority.over(
                Window.partitionBy(*quote_identifiers(self.by))
            ),
            F.lit(0.0),
        )
        ranked = self._ranked(summaries.distinct()).withColumn("threshold", threshold)
        estimate = F.signum(column(self.amount)) * F.greatest(
            self._weight(), "threshold"
        )
        return (
            ranked.where(F.col("draw_no") <= self.size)
            .withColumn("estimated_amount", estimate)
            .drop("priority")
        )

    def estimate(self, sample: DataFrame, by: Sequence[str]) -> DataFrame:
        """Estimate the total amount and its ``standard_error`` for any grouping of a sample."""
        variance = F.col("threshold") * F.greatest(
            F.col("threshold") - self._weight(), F.lit(0.0)
        )
        return sample.groupBy(*quote_identifiers(by)).agg(
            F.count("*").alias("drawn"),
            F.sum("estimated_amount").alias("estimated_total"),
            F.sqrt(F.sum(variance)).alias("standard_error"),
        )

    def _weight(self) -> Column:
        return F.abs(column(self.amount).cast("double"))

    def _ranked(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        order_by = [F.desc("priority"), F.asc(quote_identifier(self.identity))]
        limit = self.size + 1
        if limit > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
            # Above this threshold Spark would shuffle each whole group to one task, so take the top rows per salt first.
            salted = rows.withColumn(
                "_share",
                F.pmod(F.xxhash64(column(self.identity)), F.lit(task_count(spark))),
            )
            rows = top_n_per_group(
                salted, [*self.by, "_share"], order_by, limit, "draw_no"
            ).drop("_share")
        return top_n_per_group(rows, self.by, order_by, limit, "draw_no")
