"""Cross-domain queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators.reshape import stack
from grantloom.plans.lookups import LOOKUPS_TABLE, import_tabs
from grantloom.plans.portfolio import coverage, handover, reconcile, refresh
from grantloom.sinks.csv_store import CsvStore
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE, set_up_trial_run

_LOOKUP_COLUMNS = {
    "units": ("operating_unit", "ou_type"),
    "areas": ("spsd_area", "spsd_area_entity"),
    "cross_bureau": ("im_number", "managing_gh_entity"),
}


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial refresh, resume it to completion, and return the manifest."""
    inputs, store = set_up_trial_run(spark, data_dir)
    refresh.run_refresh(
        inputs, store, TRIAL_DATE, postpone=["plan_tracker_publish", "travel_job"]
    )
    refresh.run_refresh(inputs, store, TRIAL_DATE)
    return store.read(refresh.MANIFEST)


def published_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables, export them to CSV with their published headings, and return row and value counts."""
    inputs, store = set_up_trial_run(spark, data_dir)
    refresh.run_refresh(inputs, store, TRIAL_DATE)
    return handover.hand_over(store, CsvStore.scratch(spark), TRIAL_DATE)


def reference_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the lookups, add the missing areas, and return all stored keys and values."""
    inputs, store = set_up_trial_run(spark, data_dir)
    inputs.require("obligations")
    import_tabs(inputs, store, _LOOKUP_COLUMNS)
    coverage.add_missing_areas(inputs, store)
    lookup_store = store.document(LOOKUPS_TABLE)
    return stack(
        *(
            lookup_store.read(tab).selectExpr(
                f"'{tab}' AS tab",
                "line_id",
                f"string({key}) AS lookup_key",
                f"{value} AS lookup_value",
            )
            for tab, (key, value) in _LOOKUP_COLUMNS.items()
        )
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lookups for missing and duplicate keys and return the stored findings."""
    inputs, store = set_up_trial_run(spark, data_dir)
    coverage.check_lookups(inputs, store)
    return store.read(coverage.FINDINGS)


def award_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each award across obligations, budget, plan, subawards and the award register."""
    table_names = (
        "obligations",
        "budget_lines",
        "plan_lines",
        "subawards",
        "award_register",
    )
    return reconcile.trace_awards(*map(Inputs(spark, data_dir).table, table_names))


def unit_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per operating unit summarising its 2022 budget, plan, subawards and travel."""
    table_names = ("budget_lines", "plan_lines", "subawards", "trips")
    return reconcile.summarise_units(
        *map(Inputs(spark, data_dir).table, table_names), cycle="2022 COP"
    )
