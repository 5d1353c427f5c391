"""Budget queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.plans.budget import jobs, matrix, reports
from grantloom.sinks.staging import stage
from grantloom.sources import exports
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE, set_up_trial_run
from grantloom.workspace import materialize


def budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the budget job on the raw workbooks and return the published mechanisms."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_budget_job(inputs, store, TRIAL_DATE)
    return store.read(jobs.MECHANISMS_TABLE)


def budget_partner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partner job on the raw workbooks and return the published partner view."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_partner_job(inputs, store, TRIAL_DATE)
    return store.read(jobs.PARTNER_VIEW_TABLE)


def budget_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered budget workbook and return the staged rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    return stage(store, jobs.LOADED, exports.load_budget(inputs.deliveries("budget")))


def budget_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the budget into accepted and quarantined lines and return the stored validation results."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.validate_lines(inputs, store)
    validated = store.read(jobs.ACCEPTED_LINES_TABLE).unionByName(
        store.read(jobs.QUARANTINE_TABLE)
    )
    return validated.select("line_id", "verdict", "repeat_of")


def budget_partner_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner export with unit attributes, TBD flag and partner type."""
    return matrix.build_partner_view(*_read_budget_and_lookups(spark, data_dir))


def budget_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for DUNS numbers and funding categories, to spot placeholders and misspellings."""
    return matrix.build_value_profile(*_read_budget_and_lookups(spark, data_dir))


def budget_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched budget lines with area tags in place of the area amounts."""
    return matrix.build_matrix(*_read_budget_and_lookups(spark, data_dir))


def budget_matrix_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix and return it, including its internal columns."""
    _, store = set_up_trial_run(spark, data_dir)
    matrix_df = materialize(budget_matrix(spark, data_dir))
    jobs.write_matrix(store, matrix_df)
    return matrix_df


def budget_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget rolled up to mechanisms, sorted by unit, cycle and mechanism."""
    return matrix.build_mechanisms(*_read_budget_and_lookups(spark, data_dir))


def budget_mechanisms_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mechanisms and return the stored table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_mechanisms(inputs, store)
    return store.read(jobs.MECHANISMS_TABLE)


def budget_tbd_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funded mechanisms with a TBD partner, per cycle."""
    return matrix.count_tbd_mechanisms(*_read_budget_and_lookups(spark, data_dir))


def budget_area_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the funding per cycle, unit and area."""
    return reports.compute_area_funding(Inputs(spark, data_dir).table("budget_lines"))


def budget_funding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planned and TBD funding by cycle, unit type and unit, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return reports.roll_up_funding(inputs.table("budget_lines"), inputs.tab("units"))


def local_partner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of funding that goes to local partners per cycle and unit."""
    inputs = Inputs(spark, data_dir)
    return reports.local_share(
        inputs.table("budget_lines"), inputs.table("partner_types")
    )


def mechanism_cycle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle-over-cycle changes in each mechanism's funding and partner."""
    return reports.compute_cycle_changes(Inputs(spark, data_dir).table("budget_lines"))


def partner_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the partner names that resolve to the same organisation."""
    return reports.group_linked_partners(Inputs(spark, data_dir).table("budget_lines"))


def budget_cycle_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each unit's planned funding to one column per cycle, plus one for all undeclared cycles."""
    return reports.pivot_funding_by_cycle(Inputs(spark, data_dir).table("budget_lines"))


def partner_vendor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match budget partners to registered vendors by the token similarity of their names."""
    inputs = Inputs(spark, data_dir)
    return reports.match_partners_to_vendors(
        inputs.table("budget_lines"), inputs.table("award_register")
    )


def _read_budget_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return (
        inputs.table("budget_lines"),
        inputs.tab("units"),
        inputs.table("partner_types"),
    )
