"""Award and obligation queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.plans.awards import jobs, ledger, master, obligations, profiles
from grantloom.plans.lookups import LOOKUPS_TABLE, VENDORS, import_tabs
from grantloom.sinks.staging import stage
from grantloom.sources import exports
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE, set_up_trial_run


def award_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the award job on the raw obligation workbooks and return the published award list."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_award_job(inputs, store, TRIAL_DATE)
    return store.document(LOOKUPS_TABLE).read(jobs.AWARDS_TABLE)


def obligation_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered obligation workbook and return the staged rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    return stage(
        store,
        jobs.LOADED_ROWS_TABLE,
        exports.load_obligations(inputs.deliveries("obligations")),
    )


def workbook_as_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export date of each obligation workbook."""
    return exports.read_report_dates(Inputs(spark, data_dir).deliveries("obligations"))


def obligations_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate the two extracts, and return the published table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_merged_obligations(inputs, store)
    return store.read(jobs.MERGED_OBLIGATIONS_TABLE)


def award_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per award, with its owning entities and the as-of date of the extracts."""
    inputs = Inputs(spark, data_dir)
    as_of = master.get_as_of_date(inputs.tab("parameters"))
    return master.build_master(inputs.table("obligations"), inputs.tab("areas"), as_of)


def award_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office assigned to each baseline award, or null if it has multiple offices."""
    return master.get_assigned_offices(
        Inputs(spark, data_dir).table("subaward_baseline")
    )


def prime_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award master with its office assignment."""
    baseline = Inputs(spark, data_dir).table("subaward_baseline")
    return master.with_offices(award_master(spark, data_dir), baseline)


def prime_awards_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the award list to the same store as its lookups, and return the published table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    inputs.require("obligations", "reference_tabs", "subaward_baseline")
    import_tabs(inputs, store, ["areas"])
    jobs.publish_awards(inputs, store)
    return store.document(LOOKUPS_TABLE).read(jobs.AWARDS_TABLE)


def award_coding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag awards whose manual coding conflicts with the obligation data."""
    register = Inputs(spark, data_dir).table("award_register")
    return master.audit_coding(prime_awards(spark, data_dir), register)


def award_entities_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrected owning entities per award and description."""
    inputs = Inputs(spark, data_dir)
    return master.repair_entities(inputs.table("obligations"), inputs.tab("areas"))


def award_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attribute conflicts between an award's lines, which are not visible in the award master."""
    return master.find_attribute_conflicts(Inputs(spark, data_dir).table("obligations"))


def award_vendor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vendor lookup from the award summary workbooks and return the published table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_vendors(inputs, store)
    return store.document(LOOKUPS_TABLE).read(VENDORS)


def award_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each fiscal year into the running award table and return its final state."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.merge_fiscal_years(inputs, store)
    return store.read(jobs.RUNNING_AWARDS_TABLE).drop("years")


def award_officer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's officer history as validity periods."""
    return obligations.build_officer_periods(
        Inputs(spark, data_dir).table("obligations")
    )


def obligations_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum obligations per award and fiscal year after deduplicating the overlapping extracts."""
    return obligations.compute_fiscal_year_totals(
        Inputs(spark, data_dir).table("obligations")
    )


def obligation_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the award's running balance at each merged obligation line, and flag negative balances."""
    return ledger.compute_running_balances(Inputs(spark, data_dir).table("obligations"))


def deobligation_later_subawards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the subawards made under the same award in the 90 days after each de-obligation."""
    inputs = Inputs(spark, data_dir)
    return ledger.summarise_subawards_after_deobligations(
        inputs.table("obligations"), inputs.table("subawards")
    )


def subaward_funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each subaward to the obligation lines that fund it in FIFO order, and report uncovered amounts."""
    inputs = Inputs(spark, data_dir)
    return ledger.allocate_funding_sources(
        inputs.table("obligations"), inputs.table("subawards")
    )


def obligation_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 100 obligation lines per managing organisation, weighted by absolute amount."""
    return ledger.audit_sample(Inputs(spark, data_dir).table("obligations"), TRIAL_DATE)


def obligation_audit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organisation's net obligations with its audit sample estimate, and report the estimate's error."""
    return ledger.compute_audit_estimates(
        Inputs(spark, data_dir).table("obligations"), TRIAL_DATE
    )


def entity_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten vendors by net obligations per owning entity and fiscal year."""
    inputs = Inputs(spark, data_dir)
    return obligations.rank_top_vendors(
        inputs.table("obligations"), inputs.tab("areas")
    )


def obligation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of each obligation extract."""
    return profiles.profile_text_columns(Inputs(spark, data_dir).table("obligations"))


def approx_obligation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of obligation amounts per programme area and fiscal year."""
    return profiles.estimate_size_quantiles(
        Inputs(spark, data_dir).table("obligations")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the awards, vendors and officers that appear in at least 1% of the obligation lines."""
    return profiles.find_hot_keys(Inputs(spark, data_dir).table("obligations"))
