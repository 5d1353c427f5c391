"""Travel queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.plans.travel import jobs, trips
from grantloom.sources.tables import Inputs
from grantloom.trial import set_up_trial_run


def travel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the travel job on the raw workbooks and return the published table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.run_travel_job(inputs, store)
    return store.read(jobs.TRAVEL)


def travel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with their extract date added as ``update_date``."""
    return trips.with_update_date(Inputs(spark, data_dir).table("trips"))


def travel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per extract and benefiting country."""
    return trips.count_by_country(travel_load(spark, data_dir))


def travel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-conference trips whose destination differs from the benefiting country."""
    return trips.count_mismatches(travel_load(spark, data_dir))


def travel_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that were added, removed or changed between consecutive extracts."""
    return trips.diff_extracts(travel_load(spark, data_dir))


def travel_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trip costs per fiscal year and country, deduplicating trips across extracts."""
    return trips.aggregate_yearly_spend(travel_load(spark, data_dir))
