"""Validation of raw budget lines before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.identity import fingerprint
from grantloom.functions.logic import first_match
from grantloom.operators.columns import columns_except
from grantloom.operators.filters import REPORT_FOOTER
from grantloom.operators.joins import lookup
from grantloom.plans.budget.matrix import (
    FUNDING_COLUMN,
    IMPLEMENTING_RECORD_TYPE,
    filter_report_lines,
)

VERDICT_ACCEPTED = "ok"


def judge_lines(budget: DataFrame, units: DataFrame) -> DataFrame:
    """Validate each line, adding its ``verdict`` and, for duplicates, the ID of the first occurrence as ``repeat_of``."""
    lines = budget.select("*", fingerprint(columns_except(budget, ["line_id"])))
    duplicate_groups = (
        filter_report_lines(lines)
        .groupBy("fingerprint")
        .agg(F.min("line_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    known_units = units.selectExpr("operating_unit", "true AS known_unit").distinct()
    joined = lookup(
        lookup(lines, duplicate_groups, ["fingerprint"]),
        known_units,
        ["operating_unit"],
    )

    duplicate_of = F.expr("IF(line_id > original, original, NULL)")
    verdict = first_match(
        (F.col("planning_cycle") == REPORT_FOOTER, "footer"),
        (F.isnull("planning_cycle"), "no_cycle"),
        (F.isnotnull(duplicate_of), "repeat"),
        (F.isnull("mechanism_id"), "no_mechanism"),
        (F.isnull(FUNDING_COLUMN), "no_amount"),
        (
            F.isnull("partner_name")
            & (F.col("record_type") == IMPLEMENTING_RECORD_TYPE),
            "no_partner",
        ),
        (F.isnull("known_unit"), "unknown_unit"),
        default=VERDICT_ACCEPTED,
    )
    return joined.select(
        *budget.columns, verdict.alias("verdict"), duplicate_of.alias("repeat_of")
    )
