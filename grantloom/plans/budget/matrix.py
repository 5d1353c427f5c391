"""The budget matrix and its roll-up to mechanisms.

Lookup joins fan out a line once per match, and the totals include those duplicates, consistent with how the
published tables have always been computed. :mod:`grantloom.plans.budget.reports` counts every line once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, strict_sum
from grantloom.functions.logic import first_match
from grantloom.operators.columns import columns_except, keep
from grantloom.operators.filters import drop_footer
from grantloom.operators.grouping import count_by
from grantloom.operators.joins import PinnedPartitioner, lookup, semi_join
from grantloom.operators.ordering import sort_rows
from grantloom.operators.reshape import (
    first_positive_position,
    collect_positive_tags,
    sort_tags_by_position,
)
from grantloom.workspace import materialize

# Values of the export's record type and partner name columns.
IMPLEMENTING_RECORD_TYPE = "Implementing Mechanism"
MANAGEMENT_RECORD_TYPE = "Management and Operations"
TBD_PARTNER = "TBD"

# Default filters for the TBD mechanism counts: the agency to include and the cycle to exclude.
COUNTED_AGENCY = "USAID"
EXCLUDED_CYCLE = "2021 COP"

# The area columns used to tag a mechanism, mapped to their labels.
AREA_LABELS = {
    "agyw": "AGYW",
    "gbv": "GBV",
    "gender_equality": "Gender equality",
    "msm_tg_key_pops": "MSM and TG key pops",
    "sw_key_pops": "SW key pops",
    "se": "SE",
}
AREA_COLUMNS = ("circ", *AREA_LABELS)

FUNDING_COLUMN = "total_planned_funding"
PROFILED_COLUMNS = ("prime_partner_duns", "funding_category")
PARTNER_TYPE_KEY = (
    "operating_unit",
    "planning_cycle",
    "mechanism_id",
    "funding_agency",
    "partner_name",
)

_FUNDING_TOTAL_KEY = ("planning_cycle", "mechanism_id", "partner_name")
_SORT_COLUMNS = ("operating_unit", "planning_cycle", "mechanism_id")
_UNIT_LOOKUP_COLUMNS = ("operating_unit", "ou_type", "ou_designation")
_UNIT_COLUMNS = ("planning_cycle", *_UNIT_LOOKUP_COLUMNS, "funding_agency")
_PARTNER_COLUMNS = (
    "prime_partner_duns",
    "partner_name",
    "partner_org_type",
    "is_indigenous_partner",
)
_MECHANISM_COLUMNS = (
    "mechanism_id",
    "mechanism_areas",
    "mechanism_name",
    "award_number",
)
_LINE_COLUMNS = (
    "initiative",
    "funding_category",
    "applied_carryover_amount",
    FUNDING_COLUMN,
)

_LookupFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def filter_report_lines(budget: DataFrame) -> DataFrame:
    """Return the data rows of a budget export, excluding the footer."""
    return drop_footer(budget, "planning_cycle")


def is_tbd() -> Column:
    """Flag implementing mechanisms whose partner is TBD; the flag is null if their partner name is null."""
    return (F.col("partner_name") == TBD_PARTNER) & (
        F.col("record_type") == IMPLEMENTING_RECORD_TYPE
    )


def build_partner_view(
    budget: DataFrame,
    units: DataFrame,
    partner_types: DataFrame,
    *,
    place: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Enrich the narrow partner export with unit attributes, the TBD flag and the partner type.

    ``place`` lists the lineage columns that identify the source of each line.
    """
    enriched = _with_lookups(
        filter_report_lines(budget), units, partner_types
    ).withColumn("tbd_flag", is_tbd())
    mechanism_cols = ("mechanism_id", "mechanism_name", "record_type", "award_number")
    return keep(
        enriched,
        [
            *place,
            *_UNIT_COLUMNS,
            *mechanism_cols,
            *_LINE_COLUMNS,
            *_PARTNER_COLUMNS,
            "tbd_flag",
            "partner_type",
        ],
    )


def build_value_profile(
    budget: DataFrame, units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """Count the rows of the partner view per DUNS number and per funding category."""
    line_counts = (
        filter_report_lines(budget)
        .groupBy(*PARTNER_TYPE_KEY, *PROFILED_COLUMNS)
        .count()
    )
    return (
        _with_lookups(line_counts, units, partner_types)
        .unpivot("count", list(PROFILED_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("n"))
    )


def build_matrix(
    budget: DataFrame, units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """Enrich budget lines as in the partner view, and replace their area amounts with area tags.

    The partner type join and the tag join share a single shuffle of the lines by mechanism. If a mechanism
    is too large for one partition, each join instead splits its lines across tasks to handle the skew.
    """
    lines = filter_report_lines(budget)
    tags = collect_positive_tags(
        lines, ["mechanism_id"], AREA_LABELS, position="line_id", name="mechanism_areas"
    )
    partitioned, lookup_fn = _partition_by_mechanism(lines)
    enriched = _with_lookups(partitioned, units, partner_types, lookup_fn)
    tagged = lookup_fn(enriched, tags, ["mechanism_id"]).withColumn(
        "tbd_flag", is_tbd()
    )
    output_cols = [
        *_UNIT_COLUMNS,
        *_MECHANISM_COLUMNS,
        *_PARTNER_COLUMNS,
        "record_type",
        *_LINE_COLUMNS,
        "tbd_flag",
        "partner_type",
    ]
    return keep(tagged, ["line_id", *output_cols])


def build_mechanisms(
    budget: DataFrame, units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """Roll the matrix up to mechanisms, with their total funding and a final partner type.

    Funding is summed per cycle, mechanism and partner, and is null if any line has a null amount.
    The rows are sorted by unit, cycle and mechanism.
    """
    record_type = F.col("record_type")
    partner_type = F.col("partner_type")
    # Labels for the published table; a confirmed type such as "Local" needs no label and maps to null.
    final_type = first_match(
        (record_type == MANAGEMENT_RECORD_TYPE, "N/A (Management and Operations)"),
        (F.isnull("partner_name") & (record_type == IMPLEMENTING_RECORD_TYPE), "Check"),
        (partner_type == "TBD Local", "TBD - Expected Local NGO"),
        (partner_type == "TBD", "TBD - Unknown"),
    )
    variants = _aggregate_mechanism_variants(
        filter_report_lines(budget), units, partner_types
    )
    totals = variants.groupBy(*_FUNDING_TOTAL_KEY).agg(
        strict_sum("subtotal").cast(MONEY_TOTAL_TYPE).alias(FUNDING_COLUMN)
    )
    sorted_areas = sort_tags_by_position(
        {label: F.min(area) for area, label in AREA_LABELS.items()}
    )
    tags = variants.groupBy("mechanism_id").agg(sorted_areas.alias("mechanism_areas"))
    partitioned, lookup_fn = _partition_by_mechanism(variants)
    tagged = lookup_fn(
        lookup_fn(partitioned, totals, _FUNDING_TOTAL_KEY), tags, ["mechanism_id"]
    ).withColumn("tbd_flag", is_tbd())
    output_cols = [
        *_UNIT_COLUMNS,
        *_MECHANISM_COLUMNS,
        *_PARTNER_COLUMNS,
        "record_type",
        "tbd_flag",
        FUNDING_COLUMN,
        "partner_type",
    ]
    return sort_rows(
        keep(tagged, output_cols).withColumn("partner_type_final", final_type),
        _SORT_COLUMNS,
    )


def count_tbd_mechanisms(
    budget: DataFrame,
    units: DataFrame,
    partner_types: DataFrame,
    *,
    agency: str = COUNTED_AGENCY,
    excluded_cycle: str = EXCLUDED_CYCLE,
) -> DataFrame:
    """Count the agency's funded mechanisms with a TBD partner, per cycle."""
    # Both columns are part of the grouping key, so filtering before the aggregation does not affect the totals.
    candidates = filter_report_lines(budget).where(
        (F.col("partner_name") == TBD_PARTNER)
        & (F.col("planning_cycle") != excluded_cycle)
    )
    funded = _compute_funding_totals(candidates, units, partner_types).where(
        F.col(FUNDING_COLUMN) > 0
    )
    agency_lines = candidates.where(is_tbd() & F.col("funding_agency").contains(agency))
    return count_by(
        semi_join(funded, agency_lines.select(*_FUNDING_TOTAL_KEY).distinct()),
        ["planning_cycle"],
    )


def _partition_by_mechanism(rows: DataFrame) -> tuple[DataFrame, _LookupFn]:
    """Repartition rows by mechanism, and return them with a lookup function that co-partitions its right side.

    If one mechanism is too large for a partition, return the rows unchanged with a skew-aware lookup instead.
    """
    partition_key = F.col("mechanism_id").try_cast("long")
    partitioner = PinnedPartitioner.for_rows(rows, partition_key)
    if partitioner is None:
        return rows, partial(lookup, skewed_like=rows)
    return partitioner.deal(rows, partition_key), partial(
        lookup, bring=partial(partitioner.bring, group=partition_key)
    )


def _with_lookups(
    rows: DataFrame,
    units: DataFrame,
    partner_types: DataFrame,
    lookup_fn: _LookupFn = lookup,
) -> DataFrame:
    with_units = lookup(rows, units.select(*_UNIT_LOOKUP_COLUMNS), ["operating_unit"])
    return _with_partner_types(with_units, partner_types, lookup_fn)


def _with_partner_types(
    rows: DataFrame, partner_types: DataFrame, lookup_fn: _LookupFn = lookup
) -> DataFrame:
    distinct_types = partner_types.select(*PARTNER_TYPE_KEY, "partner_type").distinct()
    return lookup_fn(rows, distinct_types, PARTNER_TYPE_KEY)


def _aggregate_mechanism_variants(
    lines: DataFrame, units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """Aggregate the lines to the distinct rows of the roll-up in a single pass, and materialize the result.

    Each row holds the ``subtotal`` of the matrix rows it represents. Each area column holds the ID of the
    first line that funds that area.
    """
    variants = lines.groupBy(
        *columns_except(lines, ["line_id", *_LINE_COLUMNS, *AREA_COLUMNS])
    ).agg(
        strict_sum(FUNDING_COLUMN).alias("subtotal"),
        *(first_positive_position(area, "line_id").alias(area) for area in AREA_LABELS),
    )
    with_units = lookup(
        variants, count_by(units, _UNIT_LOOKUP_COLUMNS, "repeats"), ["operating_unit"]
    )
    with_units = with_units.withColumn(
        "subtotal", F.expr("subtotal * int(coalesce(repeats, 1))")
    )
    return materialize(_with_partner_types(with_units, partner_types))


def _compute_funding_totals(
    lines: DataFrame, units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """Total the funding, pre-aggregating before the joins since a subtotal fans out exactly as its lines would."""
    funding_sum = (
        strict_sum(FUNDING_COLUMN).cast(MONEY_TOTAL_TYPE).alias(FUNDING_COLUMN)
    )
    subtotals = lines.groupBy(*PARTNER_TYPE_KEY).agg(funding_sum)
    return (
        _with_lookups(subtotals, units, partner_types)
        .groupBy(*_FUNDING_TOTAL_KEY)
        .agg(funding_sum)
    )
