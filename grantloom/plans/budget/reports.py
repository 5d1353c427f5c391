"""Budget reports that avoid join fan-out, so no line is double-counted."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.aggregates import (
    MONEY_TOTAL_TYPE,
    n_distinct,
    share,
    sole_value,
    strict_sum,
    total,
)
from grantloom.functions.logic import first_match
from grantloom.operators.columns import move_columns
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.graph import connected_components
from grantloom.operators.grouping import first_per_key
from grantloom.operators.joins import lookup
from grantloom.operators.reshape import pivot
from grantloom.operators.similarity import similarity_join, words
from grantloom.plans.budget.matrix import (
    AREA_COLUMNS,
    FUNDING_COLUMN,
    IMPLEMENTING_RECORD_TYPE,
    PARTNER_TYPE_KEY,
    TBD_PARTNER,
    is_tbd,
    filter_report_lines,
)
from grantloom.workspace import materialize

# Placeholder values entered when a partner's DUNS number is unknown.
PLACEHOLDER_PARTNER_NUMBERS = ("", "000000000")

# The planning cycles to pivot on, mapped to their output column names.
CYCLE_COLUMNS = {f"{year} COP": f"cop_{year}" for year in range(2018, 2024)}

NAME_SIMILARITY_THRESHOLD = Fraction(7, 10)


def compute_area_funding(budget: DataFrame) -> DataFrame:
    """Unpivot the area columns into funding per cycle, unit and area.

    The columns are aggregated in wide format, so only the final totals are exploded into rows.
    """
    group_cols = ("planning_cycle", "operating_unit")
    mechanisms = (
        filter_report_lines(budget)
        .groupBy(*group_cols, "mechanism_id")
        .agg(
            *(F.expr(f"sum({area}) AS {area}") for area in AREA_COLUMNS),
            *(F.expr(f"count_if({area} > 0) AS {area}_lines") for area in AREA_COLUMNS),
        )
    )
    area_structs = (
        F.struct(
            F.lit(area).alias("area"),
            F.expr(f"CAST(sum({area}) AS {MONEY_TOTAL_TYPE}) AS amount"),
            F.expr(f"sum({area}_lines) AS funded_lines"),
            F.expr(f"count_if({area}_lines > 0) AS funded_mechanisms"),
        )
        for area in AREA_COLUMNS
    )
    return (
        mechanisms.groupBy(*group_cols)
        .agg(F.array(*area_structs).alias("areas"))
        .select(*group_cols, F.inline("areas"))
    )


def roll_up_funding(budget: DataFrame, units: DataFrame) -> DataFrame:
    """Roll up planned and TBD funding by cycle, unit type and unit, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal row from a null key.
    """
    mechanisms = (
        filter_report_lines(budget)
        .groupBy("planning_cycle", "operating_unit", "mechanism_id")
        .agg(
            total(FUNDING_COLUMN).alias("funding"),
            total(FUNDING_COLUMN, where=is_tbd()).alias("tbd_funding"),
            F.count_if(F.isnull(FUNDING_COLUMN)).alias("missing_amounts"),
        )
    )
    unit_types = first_per_key(units, ["operating_unit"], ["line_id"]).select(
        "operating_unit", "ou_type"
    )
    rollup_cols = ("planning_cycle", "ou_type", "operating_unit")
    subtotals = (
        lookup(mechanisms, unit_types, ["operating_unit"])
        .rollup(*map(F.col, rollup_cols))
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            total("funding").alias("funding"),
            total("tbd_funding").alias("tbd_funding"),
            F.sum("missing_amounts").alias("missing_amounts"),
            n_distinct("mechanism_id").alias("mechanisms"),
        )
    )
    return move_columns(subtotals, ["depth"])


def local_share(budget: DataFrame, partner_types: DataFrame) -> DataFrame:
    """Compute how much mechanism funding goes, or is expected to go, to local partners per cycle and unit.

    A mechanism with conflicting partner types counts as unclassified.
    """
    resolved_types = (
        drop_null_rows(partner_types, "partner_type")
        .groupBy(*PARTNER_TYPE_KEY)
        .agg(sole_value("partner_type").alias("partner_type"))
    )
    mechanisms = (
        filter_report_lines(budget)
        .where(F.col("record_type") == IMPLEMENTING_RECORD_TYPE)
        .groupBy(*PARTNER_TYPE_KEY)
        .agg(F.sum(FUNDING_COLUMN).alias("amount"))
    )
    partner_type = F.col("partner_type")
    return (
        lookup(mechanisms, resolved_types, PARTNER_TYPE_KEY)
        .groupBy("planning_cycle", "operating_unit")
        .agg(
            total("amount").alias("funding"),
            total("amount", where=partner_type == "Local").alias("local_funding"),
            total("amount", where=partner_type == "TBD Local").alias(
                "expected_local_funding"
            ),
            total("amount", where=F.isnull(partner_type)).alias("unclassified_funding"),
        )
        .withColumn("local_share", share("local_funding", "funding"))
    )


def compute_cycle_changes(budget: DataFrame) -> DataFrame:
    """Compute the cycle-over-cycle changes in each mechanism's funding and partner."""
    cycle_totals = (
        drop_null_rows(filter_report_lines(budget), "mechanism_id")
        .groupBy("mechanism_id", "planning_cycle")
        .agg(
            strict_sum(FUNDING_COLUMN).alias("funding"),
            sole_value("partner_name").alias("partner_name"),
        )
    )
    # Each window partition has one row per planning cycle, regardless of how many lines the mechanism has.
    cycle_window = Window.partitionBy("mechanism_id").orderBy("planning_cycle")
    previous_row = F.lag(F.struct("planning_cycle", "funding", "partner_name")).over(
        cycle_window
    )
    previous_partner = F.col("previous.partner_name")
    current_partner = F.col("partner_name")
    partner_event = first_match(
        (F.isnull("previous"), "new"),
        (F.isnull(previous_partner) | F.isnull(current_partner), "unclear"),
        (
            (previous_partner == TBD_PARTNER) & (current_partner == TBD_PARTNER),
            "still_tbd",
        ),
        (previous_partner == TBD_PARTNER, "named"),
        (current_partner == TBD_PARTNER, "reopened"),
        (previous_partner != current_partner, "replaced"),
        default="same",
    )
    return cycle_totals.withColumn("previous", previous_row).select(
        *cycle_totals.columns,
        F.expr("previous.planning_cycle AS previous_cycle"),
        F.expr(
            f"CAST(funding - previous.funding AS {MONEY_TOTAL_TYPE}) AS funding_change"
        ),
        partner_event.alias("partner_event"),
    )


def group_linked_partners(budget: DataFrame) -> DataFrame:
    """Group partner names that are transitively linked by shared DUNS numbers, and sum each group's funding."""
    name_duns_totals = materialize(
        filter_report_lines(budget)
        .where(F.col("partner_name") != TBD_PARTNER)
        .groupBy("partner_name", "prime_partner_duns")
        .agg(F.sum(FUNDING_COLUMN).alias("funding"))
    )
    with_valid_duns = name_duns_totals.where(
        ~F.col("prime_partner_duns").isin(*PLACEHOLDER_PARTNER_NUMBERS)
    )
    # Linking each name to the minimum name per DUNS number gives the same components as linking all pairs.
    anchors = with_valid_duns.groupBy("prime_partner_duns").agg(
        F.min("partner_name").alias("anchor")
    )
    edges = lookup(with_valid_duns, anchors, ["prime_partner_duns"])
    components = connected_components(edges, "partner_name", "anchor")

    name_totals = name_duns_totals.groupBy("partner_name").agg(
        F.sum("funding").alias("funding")
    )
    members = lookup(name_totals, components, {"partner_name": "node"}).selectExpr(
        "partner_name", "coalesce(component, partner_name) AS group_name", "funding"
    )
    group_totals = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"), total("funding").alias("group_funding")
    )
    return lookup(members.drop("funding"), group_totals, ["group_name"])


def pivot_funding_by_cycle(
    budget: DataFrame,
    cycle_columns: Mapping[str, str] = CYCLE_COLUMNS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Pivot each unit's planned funding to one column per declared cycle, plus a total.

    Lines from any other cycle are summed and counted in separate columns, or fail the query if ``strict``
    is set. Sums ignore null amounts, and are null if there are no non-null amounts.
    """
    measures = {"funding": F.sum(FUNDING_COLUMN), "lines": F.count("planning_cycle")}
    other_prefix = None if strict else "other"
    pivoted = pivot(
        filter_report_lines(budget),
        ["operating_unit"],
        "planning_cycle",
        cycle_columns,
        measures,
        other=other_prefix,
    )
    if strict:
        pivoted = pivoted.withColumns(
            {
                "other_funding": F.lit(None).cast(MONEY_TOTAL_TYPE),
                "other_lines": F.lit(None),
            }
        )
    cycle_sums = [
        F.col(f"{name}_funding").alias(name)
        for name in dict.fromkeys(cycle_columns.values())
    ]
    cycle_sums.append(F.col("other_funding").alias("other_cycles"))
    total_funding = F.when(
        F.coalesce(*cycle_sums).isNotNull(), sum(map(F.zeroifnull, cycle_sums))
    ).cast(MONEY_TOTAL_TYPE)
    other_lines = F.expr("coalesce(other_lines, 0L) AS other_lines")
    return pivoted.select(
        "operating_unit", *cycle_sums, other_lines, total_funding.alias("total_funding")
    )


def match_partners_to_vendors(
    budget: DataFrame,
    award_register: DataFrame,
    threshold: Fraction = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Match each non-TBD partner to all registered vendors whose name has a Jaccard similarity of at least ``threshold``.

    Word order, case and punctuation are ignored. An unmatched partner appears once, with null match columns.
    """
    partners = (
        filter_report_lines(budget)
        .where(F.col("partner_name") != TBD_PARTNER)
        .select("partner_name")
        .distinct()
    )
    vendors = award_register.select("vendor_name").distinct()
    tokens = words("partner_name"), words("vendor_name")
    matches = similarity_join(
        materialize(partners),
        materialize(vendors),
        *tokens,
        threshold,
        keep_unmatched=True,
    )
    return matches.withColumnRenamed("shared", "shared_words")
