"""Check and extend the coverage of manually maintained lookups against the keys used in the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.errors import DataQualityError
from grantloom.operators.joins import anti_join
from grantloom.operators.reshape import stack
from grantloom.plans.awards.obligations import area_key, filter_award_lines
from grantloom.plans.budget.matrix import filter_report_lines
from grantloom.plans.lookups import LOOKUPS_TABLE, VENDORS, read_tab
from grantloom.plans.operating_plan.tracker import filter_plan_versions
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs

FINDINGS = "lookup_findings"


def find_coverage_gaps(lookups: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return the referenced keys that are missing or duplicated in their lookup, with affected line counts.

    ``lookups`` maps a lookup name to two single-column DataFrames: the line keys and the lookup keys.
    """
    all_keys = stack(
        *(
            keys.toDF("lookup_key").withColumns(
                {"lookup_name": F.lit(name), "is_line": F.lit(is_line)}
            )
            for name, (line_keys, lookup_keys) in lookups.items()
            for keys, is_line in ((line_keys, True), (lookup_keys, False))
        )
    )
    return (
        all_keys.groupBy("lookup_name", "lookup_key")
        .agg(
            F.expr("count_if(NOT is_line) AS matches"),
            F.expr("count_if(is_line) AS line_count"),
        )
        .where("line_count > 0 AND matches <> 1")
    )


def check_lookups(inputs: Inputs, store: TableStore, *, strict: bool = False) -> None:
    """Publish the coverage gaps of the unit, area and vendor lookups.

    With ``strict``, raise :class:`DataQualityError` after publishing if a duplicate key causes join fan-out.
    """
    budget = filter_report_lines(inputs.table("budget_lines"))
    obligations = filter_award_lines(inputs.table("obligations"))
    plan = filter_plan_versions(inputs.table("plan_lines"), "current")
    units = read_tab(inputs, store, "units").select("operating_unit")
    areas = read_tab(inputs, store, "areas").select("spsd_area")
    vendors = (
        read_tab(inputs, store, VENDORS)
        .select("award_number", "vendor_name")
        .distinct()
    )
    gaps = find_coverage_gaps(
        {
            "budget_unit": (budget.select("operating_unit"), units),
            "obligation_area": (obligations.select(area_key()), areas),
            "plan_area": (plan.select("spsd_area"), areas),
            "plan_vendor": (
                plan.select("award_number"),
                vendors.select("award_number"),
            ),
        }
    )
    store.replace(FINDINGS, gaps)
    if strict and (
        duplicate_count := store.read(FINDINGS).where("matches > 1").count()
    ):
        raise DataQualityError(
            f"{duplicate_count} lookup keys match more than once; see {FINDINGS}"
        )


def add_missing_areas(inputs: Inputs, store: TableStore) -> None:
    """Add a row with a null entity for each obligation area missing from the stored area lookup."""
    areas = read_tab(inputs, store, "areas")
    referenced_areas = (
        filter_award_lines(inputs.table("obligations")).select(area_key()).distinct()
    )
    store.document(LOOKUPS_TABLE).replace(
        "areas", stack(areas, anti_join(referenced_areas, areas, ["spsd_area"]))
    )
