"""Data quality audits for what the tracker drops, duplicates or masks.

Duplicate lookup keys cause join fan-out, which can make the tracker far larger than the plan. The audits
avoid building it: they pre-aggregate each lookup to counts per join key and multiply those counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, sole_value, total
from grantloom.functions.convert import to_integer
from grantloom.functions.logic import first_match
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.grouping import count_by, flag_duplicates
from grantloom.operators.joins import lookup
from grantloom.plans.operating_plan import status
from grantloom.plans.operating_plan.tracker import (
    ANSWER_KEY,
    LINE_KEY,
    STATUS_KEY,
    Lookups,
    apply_lookups,
    clean_identifiers,
    filter_funded_statuses,
    filter_plan_versions,
)


def flag_duplicate_statuses(history_df: DataFrame) -> DataFrame:
    """Add a ``dup`` flag for funded historical statuses that share a mechanism, account and area."""
    return flag_duplicates(
        filter_funded_statuses(history_df), ["im_number", "account", "spsd_area"], "dup"
    )


def compute_variance(plan_df: DataFrame) -> DataFrame:
    """Compare current and approved totals, including keys in only one version and counting each line once."""
    is_current = F.col("plan_version") == "current"
    totals_df = (
        filter_plan_versions(plan_df, "current", "approved")
        .groupBy(
            "operating_unit",
            "spsd_area",
            "account",
            to_integer("im_number").alias("im_number"),
        )
        .agg(
            total("amount", where=is_current).alias("op_current"),
            total("amount", where=~is_current).alias("op_approved"),
            F.bool_and(is_current).alias("only_current"),
            F.bool_and(~is_current).alias("only_approved"),
        )
    )
    return totals_df.selectExpr(
        "* EXCEPT (only_current, only_approved)",
        f"CAST(op_current - op_approved AS {MONEY_TOTAL_TYPE}) AS difference",
        """CASE WHEN only_current THEN 'added' WHEN only_approved THEN 'dropped'
            WHEN op_current > op_approved THEN 'increased'
            WHEN op_current < op_approved THEN 'decreased' ELSE 'unchanged' END AS change_type""",
    )


def find_fanout_lines(plan_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the plan lines duplicated by join fan-out, with their match counts and overstated amounts."""
    vendor_counts_df = lookups.vendors.groupBy("award_number").agg(
        F.count("*").alias("vendor_matches"),
        F.count("vendor_name").alias("vendor_names"),
    )
    lines_df = _current_with_approved_totals(plan_df)
    for counts_df, join_keys in (
        (
            count_by(lookups.cross_bureau, ["im_number"], "override_matches"),
            ["im_number"],
        ),
        (count_by(lookups.areas, ["spsd_area"], "area_matches"), ["spsd_area"]),
        (_count_statuses(lookups.statuses, STATUS_KEY, "status"), STATUS_KEY),
        (_count_statuses(lookups.answers, ANSWER_KEY, "survey"), ANSWER_KEY),
        (vendor_counts_df, ["award_number"]),
    ):
        lines_df = lookup(lines_df, counts_df, join_keys)

    # Each (historical status, survey answer) pair produces one row. A pair is marked TBD if either side
    # contains TBD, unless the award number is already TBD. Only marked pairs fan out per vendor.
    pair_count = _fanout_factor_expr("status_matches", "survey_matches")
    marked_count = F.expr(
        f"{pair_count} - {_fanout_factor_expr('status_settled', 'survey_settled')}"
    )
    base_fanout = _fanout_factor_expr(
        "approved_matches", "override_matches", "area_matches"
    )
    tracker_row_count = (
        f"{base_fanout} * ({pair_count} + marked * (coalesce(vendor_matches, 1) - 1))"
    )
    return (
        lines_df.withColumn(
            "marked", F.when(status.award_is_tbd(), 0).otherwise(marked_count)
        )
        .withColumn("tracker_rows", F.expr(tracker_row_count))
        .where("tracker_rows > 1")
        .selectExpr(
            "line_id",
            "tracker_rows",
            "coalesce(approved_matches, 0) AS approved_matches",
            "coalesce(status_matches, 0) AS status_matches",
            "coalesce(survey_matches, 0) AS survey_matches",
            "IF(marked > 0, coalesce(vendor_names, 0), 0) AS vendor_names",
            "op_current",
            f"CAST(op_current * (tracker_rows - 1) AS {MONEY_TOTAL_TYPE}) AS overstated",
        )
    )


def compute_status_totals(plan_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate the tracker by entity, final status and repaired status, which is also set on unflagged lines."""
    first_col, second_col, latest_col = status.STATUS_COLUMNS
    lookup_counts = Lookups(
        cross_bureau=count_by(
            lookups.cross_bureau, lookups.cross_bureau.columns, "overrides"
        ),
        areas=count_by(lookups.areas, lookups.areas.columns, "areas"),
        statuses=count_by(
            lookups.statuses, [*STATUS_KEY, first_col, second_col], "statuses"
        ),
        answers=count_by(lookups.answers, [*ANSWER_KEY, latest_col], "answers"),
        vendors=count_by(lookups.vendors, ["award_number"], "vendors"),
    )
    lookup_fanout = _fanout_factor_expr(
        "overrides", "areas", "statuses", "answers", "vendors"
    )
    row_count = f"{lookup_fanout} * {_fanout_factor_expr('approved_matches')}"
    reconciled_status = F.col("reconciled")
    return (
        apply_lookups(_current_with_approved_totals(plan_df), lookup_counts)
        .withColumn("reconciled", status.reconcile_status())
        .groupBy(
            "managing_gh_entity",
            status.derive_final_status(reconciled_status).alias("status_final"),
            status.derive_final_status(reconciled_status, keep_unflagged=True).alias(
                "status_repaired"
            ),
        )
        .agg(
            F.expr(f"sum({row_count}) AS tracker_rows"),
            total(F.expr(f"op_current * ({row_count})")).alias("op_current"),
            total(F.expr(f"op_approved * ({lookup_fanout})")).alias("op_approved"),
        )
    )


def find_stale_tbd_statuses(plan_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return, per unit, the mechanisms that have a TBD status even though their award has a vendor.

    Each marked line is counted once. ``vendor_name`` is null if the award register lists multiple ``vendors``.
    """
    vendors_df = (
        drop_null_rows(lookups.vendors, "award_number", "vendor_name")
        .groupBy("award_number")
        .agg(
            sole_value("vendor_name").alias("vendor_name"),
            F.count("*").alias("vendors"),
        )
    )
    awarded_df = clean_identifiers(filter_plan_versions(plan_df, "current")).where(
        ~status.award_is_tbd()
    )
    lines_df = lookup(awarded_df, vendors_df, ["award_number"]).where("vendors > 0")
    lines_df = lookup(
        lines_df, _count_statuses(lookups.statuses, STATUS_KEY, "status"), STATUS_KEY
    )
    lines_df = lookup(
        lines_df, _count_statuses(lookups.answers, ANSWER_KEY, "answer"), ANSWER_KEY
    )
    return (
        lines_df.where(
            "status_matches > status_settled OR answer_matches > answer_settled"
        )
        .groupBy(
            "operating_unit", "im_number", "award_number", "vendor_name", "vendors"
        )
        .agg(F.count("*").alias("marked_lines"), total("amount").alias("op_current"))
    )


def summarise_tbd_followup(plan_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Summarise mechanisms, plan lines, funding and survey responses by unit and TBD flag.

    Statuses and answers are reduced to boolean flags before joining to minimise fan-out.
    """
    first_col, second_col, latest_col = status.STATUS_COLUMNS
    response_cols = {
        "answered": latest_col,
        "signed": "signed_off",
        "support": "support_needed",
    }
    statuses_df = lookups.statuses.groupBy(*STATUS_KEY).agg(
        F.bool_or(status.any_column_contains(status.TBD, first_col, second_col)).alias(
            "status_is_open"
        )
    )
    answers_df = lookups.answers.select(
        *ANSWER_KEY,
        status.any_column_contains(status.TBD, latest_col).alias("answer_is_open"),
        *(F.isnotnull(column).alias(name) for name, column in response_cols.items()),
    )
    flag = first_match(
        (status.award_is_tbd(), status.TBD),
        (F.expr("status_is_open OR answer_is_open"), status.MARKED_TBD),
    )
    df = clean_identifiers(filter_plan_versions(plan_df, "current"))
    df = lookup(
        lookup(df, statuses_df, STATUS_KEY), answers_df.distinct(), ANSWER_KEY
    ).withColumn("tbd_flag", flag)
    group_cols = ("operating_unit", "tbd_flag")
    response_aggs = [F.bool_or(name).alias(name) for name in response_cols]
    return (
        drop_null_rows(df, "tbd_flag")
        .groupBy(*group_cols, "im_number", "line_id", "amount")
        .agg(*response_aggs)
        .groupBy(*group_cols, "im_number")
        .agg(
            *response_aggs, F.count("*").alias("lines"), F.sum("amount").alias("amount")
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("mechanisms"),
            *(F.count_if(name).alias(f"{name}_mechanisms") for name in response_cols),
            F.sum("lines").alias("plan_line_count"),
            total("amount").alias("funding"),
        )
    )


def ambiguous_vendors(tracker_df: DataFrame, vendors_df: DataFrame) -> DataFrame:
    """Return the award numbers that matched more than one vendor in the tracker's vendor lookup."""
    marked_awards_df = count_by(
        tracker_df.where(F.col("tbd_flag") == status.MARKED_TBD),
        ["award_number"],
        "tracker_rows",
    )
    vendor_counts_df = count_by(vendors_df, ["award_number"], "vendors")
    return lookup(marked_awards_df, vendor_counts_df, ["award_number"]).where(
        "vendors > 1"
    )


def _current_with_approved_totals(plan_df: DataFrame) -> DataFrame:
    """Return one row per current line, with the count and total amount of its matching approved lines."""
    current_df = filter_plan_versions(plan_df, "current").withColumnRenamed(
        "amount", "op_current"
    )
    approved_df = (
        filter_plan_versions(plan_df, "approved")
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("approved_matches"), F.sum("amount").alias("op_approved")
        )
    )
    return clean_identifiers(lookup(current_df, approved_df, LINE_KEY))


def _count_statuses(rows: DataFrame, key_cols: Sequence[str], prefix: str) -> DataFrame:
    """Count total rows and settled rows (no status column contains TBD) per key."""
    has_tbd = status.any_column_contains(
        status.TBD, *(name for name in status.STATUS_COLUMNS if name in rows.columns)
    )
    return rows.groupBy(*key_cols).agg(
        F.count("*").alias(f"{prefix}_matches"),
        F.count_if(~has_tbd).alias(f"{prefix}_settled"),
    )


def _fanout_factor_expr(*count_cols: str) -> str:
    """Build a SQL product of match counts, treating null as 1 because a left join keeps unmatched rows."""
    return " * ".join(f"coalesce({column}, 1)" for column in count_cols)
