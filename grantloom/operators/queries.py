"""Small queries that each apply one table operator to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions.text import format_list
from grantloom.operators import columns, filters, grouping, joins, ordering, reshape
from grantloom.sources.tables import Inputs


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the subaward assignment columns from the baseline."""
    baseline = Inputs(spark, data_dir).table("subaward_baseline")
    return columns.keep(
        baseline, ["aor_office", "contract_piid", "subaward_number", "subawardee_name"]
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the narrative and metrics columns from the plan lines."""
    return columns.drop(
        Inputs(spark, data_dir).table("plan_lines"), ["im_narrative", "metrics"]
    )


def select_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the range of budget columns that describe a line's mechanism."""
    budget = Inputs(spark, data_dir).table("budget_lines")
    return columns.keep_span(budget, "planning_cycle", "is_indigenous_partner")


def drop_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the budget's area amount columns to produce the partner export."""
    return columns.drop_span(
        Inputs(spark, data_dir).table("budget_lines"), "circ", "se"
    )


def drop_columns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all programme area columns from the obligations."""
    return columns.drop_columns_containing(
        Inputs(spark, data_dir).table("obligations"), "Area"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the award register's columns so that it can be joined with the obligations."""
    column_mapping = {
        "award_number": "document_number",
        "vendor_name": "registered_vendor",
    }
    return columns.rename(
        Inputs(spark, data_dir).table("award_register"), column_mapping
    )


def relocate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the status history so the mechanism number comes first and the two status columns are adjacent."""
    history = columns.move_columns(
        Inputs(spark, data_dir).table("status_history"), ["im_number"]
    )
    return columns.move_columns(history, ["status_2020_2022"], after="status_all_hp")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each trip's destination and add an adjacent flag for whether it is the benefiting country."""
    destination = F.trim("destination")
    derived_columns = {
        "destination": destination,
        "in_country": destination == F.col("benefitting_country"),
    }
    return columns.derive(
        Inputs(spark, data_dir).table("trips"), derived_columns, after="destination"
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to positive obligations whose programme area equals their equivalent area code."""
    obligations = Inputs(spark, data_dir).table("obligations")
    return obligations.where(
        "obligated_amount > 0 AND program_area = equivalent_area_code"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the status history to rows with a non-null mechanism number and amount."""
    history = Inputs(spark, data_dir).table("status_history")
    return filters.drop_null_rows(history, "im_number", "fy2022_op_current")


def filter_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to subawards managed by an office of the health bureau."""
    subawards = Inputs(spark, data_dir).table("subawards")
    return filters.filter_contains(subawards, "managing_organization", "GH/")


def drop_report_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop footer and spacer rows from the budget."""
    return filters.drop_footer(
        Inputs(spark, data_dir).table("budget_lines"), "planning_cycle"
    )


def join_left_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the partner type to budget lines, joining on all shared columns."""
    inputs = Inputs(spark, data_dir)
    lines = columns.keep_span(inputs.table("budget_lines"), "line_id", "partner_name")
    return joins.lookup(lines, inputs.table("partner_types").distinct())


def join_left_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the area's entity to plan lines, producing one row per match in the lookup table."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("plan_lines").select("line_id", "spsd_area", "amount")
    return joins.lookup(lines, inputs.tab("areas").drop("line_id"), ["spsd_area"])


def join_left_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join subawards to the award register to show both the reported and the registered vendor."""
    inputs = Inputs(spark, data_dir)
    reported = inputs.table("subawards").select(
        "document_number", "subaward_number", "vendor_name"
    )
    registered = (
        inputs.table("award_register").select("award_number", "vendor_name").distinct()
    )
    joined = joins.lookup(reported, registered, {"document_number": "award_number"})
    return columns.rename(
        joined,
        {"vendor_name.x": "reported_vendor", "vendor_name.y": "registered_vendor"},
    )


def join_conditional_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registered vendor for current plan lines only; approved lines are kept with a null vendor."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("plan_lines").select("line_id", "plan_version", "award_number")
    vendors = (
        inputs.table("award_register").select("award_number", "vendor_name").distinct()
    )
    return joins.lookup(
        lines, vendors, ["award_number"], only_where=F.col("plan_version") == "current"
    )


def join_override_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each status history row's entity by cross-bureau mechanism, falling back to its area."""
    inputs = Inputs(spark, data_dir)
    return joins.lookup_with_fallback(
        inputs.table("status_history").select("line_id", "im_number", "spsd_area"),
        inputs.tab("cross_bureau").selectExpr(
            "im_number", "managing_gh_entity AS entity"
        ),
        inputs.tab("areas").selectExpr("spsd_area", "spsd_area_entity AS entity"),
        value="entity",
        flag="overridden",
    )


def join_anti_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget lines with no match in the partner types table."""
    inputs = Inputs(spark, data_dir)
    lines = columns.keep_span(inputs.table("budget_lines"), "line_id", "partner_name")
    return joins.anti_join(lines, inputs.table("partner_types"))


def join_anti_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award register rows with no matching obligation."""
    inputs = Inputs(spark, data_dir)
    register = inputs.table("award_register")
    obligations = inputs.table("obligations")
    return joins.anti_join(register, obligations, {"award_number": "document_number"})


def attach_scalar_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report time from the parameters tab to every award register row."""
    inputs = Inputs(spark, data_dir)
    parameters = inputs.tab("parameters").agg(
        F.min_by("as_of_text", "line_id").alias("as_of_text")
    )
    return joins.cross_join_single_row(inputs.table("award_register"), parameters)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the obligation lines per managing organisation and fiscal year."""
    obligations = Inputs(spark, data_dir).table("obligations")
    return grouping.count_by(obligations, ["managing_organization", "original_fy"])


def ordered_string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct area entities of each operating unit, in plan line order."""
    inputs = Inputs(spark, data_dir)
    areas = columns.rename(inputs.tab("areas"), {"line_id": "area_line"})
    lines = joins.lookup(inputs.table("plan_lines"), areas, ["spsd_area"])
    entities_by_unit = grouping.collect_distinct_ordered(
        lines, ["operating_unit"], "spsd_area_entity", ["line_id", "area_line"]
    )
    return entities_by_unit.select(
        "operating_unit", format_list("values").alias("entities")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the budget lines, keeping the first occurrence of each."""
    return grouping.deduplicate_rows(
        Inputs(spark, data_dir).table("budget_lines"), "line_id"
    )


def distinct_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct award and vendor pairs in the award register."""
    register = Inputs(spark, data_dir).table("award_register")
    return columns.keep(register, ["award_number", "vendor_name"]).distinct()


def collapse_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts of each operating unit and plan version, each with the unit's total amount."""
    plan_lines = Inputs(spark, data_dir).table("plan_lines")
    unit_keys = ["plan_version", "operating_unit"]
    return grouping.collapse_with_total(
        plan_lines, [*unit_keys, "account"], "amount", total_by=unit_keys
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first obligation line for each award."""
    obligations = Inputs(spark, data_dir).table("obligations")
    return grouping.first_per_key(obligations, ["document_number"], ["line_id"])


def flag_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag field survey responses with a duplicate mechanism and account key."""
    responses = Inputs(spark, data_dir).table("tbd_survey")
    return grouping.flag_duplicates(responses, ["im_number", "account"], "dup")


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the budget by unit, cycle and mechanism with nulls last, breaking ties by source order."""
    budget = columns.keep_span(
        Inputs(spark, data_dir).table("budget_lines"), "line_id", "mechanism_name"
    )
    return ordering.sort_rows(
        budget, ["operating_unit", "planning_cycle", "mechanism_id", "line_id"]
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the subaward feed and the baseline by name; their columns partly differ and are ordered differently."""
    inputs = Inputs(spark, data_dir)
    return reshape.stack(inputs.table("subawards"), inputs.table("subaward_baseline"))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the obligation extracts, keeping first occurrences and preferring extract HL."""
    obligations = Inputs(spark, data_dir).table("obligations")
    extracts = obligations.where("source_extract = 'HL'"), obligations.where(
        "source_extract <> 'HL'"
    )
    return reshape.stack_distinct(
        [extract.drop("source_extract") for extract in extracts], "line_id"
    )


def unpivot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the area amounts of each budget line into one row per area."""
    budget = Inputs(spark, data_dir).table("budget_lines")
    amounts = columns.drop_span(budget, "planning_cycle", "total_planned_funding")
    return reshape.unpivot_column_range(amounts, "circ", "se")


def positive_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the area columns with a positive amount per cycle and unit, ordered by first funded line."""
    budget = Inputs(spark, data_dir).table("budget_lines")
    labels = {name: name for name in columns.span(budget, "circ", "se")}
    unit_keys = ["planning_cycle", "operating_unit"]
    return reshape.collect_positive_tags(
        budget, unit_keys, labels, position="line_id", name="areas"
    )
