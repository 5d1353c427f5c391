"""Build the award master: one row per award, with its owning entities and assigned office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import is_multi_valued, sole_value
from grantloom.functions.convert import report_date
from grantloom.functions.logic import first_match, in_set
from grantloom.functions.text import (
    LIST_SEPARATOR,
    MISSING_TEXT,
    contains_pattern,
    contains_column_pattern,
    format_list,
    remove_patterns,
)
from grantloom.operators.grouping import (
    first_per_key,
    flag_duplicates,
    collect_distinct_ordered,
)
from grantloom.operators.joins import cross_join_single_row, repartition_by_keys, lookup
from grantloom.plans.awards.obligations import (
    area_key,
    filter_award_lines,
    is_secondary_extract,
)

# Award attributes taken from the award's first obligation line.
ATTRIBUTE_COLUMNS = (
    "vendor_name",
    "managing_organization",
    "cor_aor_name",
    "contact",
    "header_description",
)

# Organisation paths of the health bureau and its infectious-disease office, and that office's programme codes.
HEALTH_BUREAU = "GH/"
DISEASE_OFFICE = "GH/ID"
DISEASE_PROGRAMME_PATTERN = "pmi|tb|ntd|ghs"

# These offices work across programme areas, so their codes are exempt from the entity check.
CROSS_CUTTING_CODES = ("CII", "PPP", "OCS", "OHS", "PDMS")


def get_as_of_date(parameters: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``as_of_date`` parsed from the first row of the parameters tab."""
    first_row = parameters.agg(F.min_by("as_of_text", "line_id").alias("as_of_text"))
    return first_row.select(report_date("as_of_text").alias("as_of_date"))


def build_master(
    obligations: DataFrame, areas: DataFrame, as_of: DataFrame
) -> DataFrame:
    """Aggregate obligation lines to one row per award, cross joined with the single-row ``as_of`` DataFrame.

    Attributes come from the award's first line, and entities from all lines that share its description.
    Two known defects are preserved to match the output users expect: an unmapped area counts as an entity,
    and the substring ``NA`` is removed even inside a name. :func:`repair_entities` fixes both.
    """
    grouped_lines = (
        filter_award_lines(obligations)
        .groupBy(
            "document_number", *ATTRIBUTE_COLUMNS, area_key(), is_secondary_extract()
        )
        .agg(F.min("line_id").alias("line_id"))
    )
    # Append the attributes to the unique sort key so they can be read from first_row without a join.
    entities_by_description = collect_distinct_ordered(
        lookup(
            repartition_by_keys(grouped_lines, ["document_number"]),
            _get_entity_lookup(areas),
            ["spsd_area"],
        ),
        by=["document_number", "header_description"],
        value="entity",
        order_by=["trailing", "line_id", "area_line", *ATTRIBUTE_COLUMNS],
    )
    entities = remove_patterns(
        format_list("values"), LIST_SEPARATOR + MISSING_TEXT, MISSING_TEXT
    )
    awards = first_per_key(
        entities_by_description, ["document_number"], ["first_row"]
    ).select(
        "document_number",
        *(f"first_row.{name}" for name in ATTRIBUTE_COLUMNS),
        (F.size("values") > 1).alias("multiple_entities"),
        entities.alias("entities"),
    )
    return cross_join_single_row(awards, as_of)


def repair_entities(obligations: DataFrame, areas: DataFrame) -> DataFrame:
    """List the mapped entities and count the unmapped lines per award and description."""
    group_keys = ("document_number", "header_description")
    grouped_lines = (
        filter_award_lines(obligations)
        .groupBy(*group_keys, area_key(), is_secondary_extract())
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("lines"))
    )
    entity_counts = (
        lookup(
            grouped_lines,
            _get_entity_lookup(areas).where("entity IS NOT NULL"),
            ["spsd_area"],
        )
        .groupBy(*group_keys, "entity")
        .agg(
            F.min(F.struct("trailing", "line_id", "area_line")).alias("first"),
            F.sum("lines").alias("lines"),
        )
    )
    # collect_list is bounded: at most one row per entity in the area lookup, plus one for unmapped lines.
    ordered_entities = F.sort_array(F.collect_list(F.struct("first", "entity")))[
        "entity"
    ]
    return entity_counts.groupBy(*group_keys).agg(
        format_list(F.array_compact(ordered_entities)).alias("entities"),
        F.expr("count(entity) > 1 AS multiple_entities"),
        F.expr("sum(IF(entity IS NULL, lines, 0)) AS unmapped_lines"),
    )


def find_attribute_conflicts(obligations: DataFrame) -> DataFrame:
    """Find attributes with conflicting values within an award, and report the first and most frequent value."""
    grouped_lines = (
        filter_award_lines(obligations)
        .groupBy("document_number", *ATTRIBUTE_COLUMNS, is_secondary_extract())
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("lines"))
    )
    value_counts = (
        grouped_lines.unpivot(
            ["document_number", "trailing", "line_id", "lines"],
            None,
            "attribute",
            "value",
        )
        .groupBy("document_number", "attribute", "value")
        .agg(
            F.min(F.struct("trailing", "line_id")).alias("first"),
            F.sum("lines").alias("lines"),
        )
    )
    return (
        value_counts.groupBy("document_number", "attribute")
        .agg(
            F.count("*").alias("n_values"),
            F.min_by("value", "first").alias("first_value"),
            F.min_by("value", F.struct(F.negate("lines"), "first")).alias("top_value"),
            F.max("lines").alias("top_lines"),
            F.sum("lines").alias("all_lines"),
        )
        .where("n_values > 1")
    )


def get_assigned_offices(baseline: DataFrame) -> DataFrame:
    """Return each baseline award's office if it is unique, and flag awards with multiple offices."""
    return baseline.groupBy("contract_piid").agg(
        is_multi_valued("aor_office").alias("multiple_gh_offices"),
        sole_value("aor_office").alias("gh_office"),
    )


def with_offices(awards: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left join the office assignment; awards missing from the baseline get null, not false."""
    return lookup(
        awards, get_assigned_offices(baseline), {"document_number": "contract_piid"}
    )


def audit_coding(awards: DataFrame, register: DataFrame) -> DataFrame:
    """Flag manual codings that do not match the award's entities or managing organisation.

    Each coding is used as a regex pattern. Matching against an invalid pattern yields a null flag.
    """
    codings = register.select("award_number", "original_coding").distinct()
    code = F.col("original_coding")
    organization = F.col("managing_organization")
    entity_flag = first_match(
        (in_set(code, [None, *CROSS_CUTTING_CODES]), False),
        default=~contains_column_pattern("entities", code),
    )
    organization_flag = first_match(
        (~organization.contains(HEALTH_BUREAU), False),
        (
            organization.contains(DISEASE_OFFICE),
            ~contains_pattern(code, DISEASE_PROGRAMME_PATTERN, ignore_case=True),
        ),
        default=~contains_column_pattern(organization, code),
    )
    return lookup(awards, codings, {"document_number": "award_number"}).withColumns(
        {"entity_flag": entity_flag, "organization_flag": organization_flag}
    )


def get_vendor_pairs(summaries: DataFrame) -> DataFrame:
    """Return distinct award-vendor pairs from the award summaries, flagging awards with multiple vendors."""
    pairs = summaries.groupBy("award_number", "vendor_name").agg(
        F.count_distinct("file_id").alias("files")
    )
    return flag_duplicates(pairs, ["award_number"], "ambiguous")


def _get_entity_lookup(areas: DataFrame) -> DataFrame:
    return areas.selectExpr(
        "spsd_area", "spsd_area_entity AS entity", "line_id AS area_line"
    )
