"""Reconciliations and summaries across multiple sources.

Sources are unioned and aggregated rather than joined, so each table is scanned once, is partially
aggregated before the shuffle, and cannot inflate another's totals through join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import total
from grantloom.functions.text import ascii_upper
from grantloom.operators.columns import derive_column_once
from grantloom.operators.filters import drop_footer
from grantloom.operators.reshape import stack
from grantloom.plans.operating_plan.status import TBD, TBD_SPELLED_OUT
from grantloom.plans.operating_plan.tracker import NO_AWARD_PLACEHOLDERS

_INVALID_AWARD_KEYS = [
    "",
    *(text.upper() for text in (*NO_AWARD_PLACEHOLDERS, TBD_SPELLED_OUT)),
]


def trace_awards(
    obligations: DataFrame,
    budget: DataFrame,
    plan: DataFrame,
    feed: DataFrame,
    award_register: DataFrame,
) -> DataFrame:
    """Count each award's rows in five sources and report the first stage at which it is missing."""
    award_numbers_by_source = {
        "obligation_rows": obligations.select("document_number"),
        "budget_rows": budget.select("award_number"),
        "plan_rows": _filter_current_plan(plan).select("award_number"),
        "subaward_rows": feed.select("document_number"),
        "register_rows": award_register.select("award_number"),
    }
    award_numbers = stack(
        *(
            df.toDF("number").withColumn(name, F.lit(1))
            for name, df in award_numbers_by_source.items()
        )
    )
    award_key = F.col("award_key")
    return (
        derive_column_once(award_numbers, "award_key", ascii_upper(F.trim("number")))
        .where(~award_key.isin(_INVALID_AWARD_KEYS) & ~award_key.contains(TBD))
        .groupBy("award_key")
        .agg(*(F.count(name).alias(name) for name in award_numbers_by_source))
        .selectExpr(
            "*",
            """CASE WHEN obligation_rows = 0 THEN 'not_obligated'
                WHEN register_rows = 0 THEN 'not_registered'
                WHEN budget_rows + plan_rows = 0 THEN 'not_planned' ELSE 'ok' END AS finding""",
        )
    )


def summarise_units(
    budget: DataFrame, plan: DataFrame, feed: DataFrame, trips: DataFrame, *, cycle: str
) -> DataFrame:
    """Aggregate one cycle's budget, current plan funding, and subawardee and trip counts per operating unit."""
    facts = stack(
        budget.where(F.col("planning_cycle") == cycle).selectExpr(
            "operating_unit", "mechanism_id", "total_planned_funding AS budgeted"
        ),
        _filter_current_plan(plan).selectExpr("operating_unit", "amount AS planned"),
        feed.selectExpr(
            "subaward_pop_country_name AS operating_unit", "subawardee_name"
        ),
        trips.selectExpr("benefitting_country AS operating_unit", "trip_number"),
    )
    # At most one of the three counted columns is non-null per row, so one groupBy serves all three distinct counts.
    pre_aggregated = (
        drop_footer(facts, "operating_unit")
        .groupBy("operating_unit", "mechanism_id", "subawardee_name", "trip_number")
        .agg(F.sum("budgeted").alias("budgeted"), F.sum("planned").alias("planned"))
    )
    return pre_aggregated.groupBy("operating_unit").agg(
        total("budgeted").alias("budget_funding"),
        F.count("mechanism_id").alias("mechanisms"),
        total("planned").alias("plan_funding"),
        F.count("subawardee_name").alias("subawardees"),
        F.count("trip_number").alias("trip_count"),
    )


def _filter_current_plan(plan: DataFrame) -> DataFrame:
    return plan.where("plan_version = 'current'")
