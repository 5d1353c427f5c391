"""Intake queries that run against the raw deliveries in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.plans.intake import checks, hand_kept, jobs
from grantloom.sources.tables import Inputs
from grantloom.trial import set_up_trial_run


def export_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file and return the stored manifest."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.check_deliveries(inputs, store)
    return store.read(jobs.MANIFEST_TABLE)


def raw_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all deliveries by file name and day, and return an index built from the archived content."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.archive_deliveries(inputs, store)
    return jobs.build_archive_index(store)


def hand_kept_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the six manually maintained tables from their valid saved workbooks, and return the union of the stored rows."""
    inputs, store = set_up_trial_run(spark, data_dir)
    hand_kept.import_saved_copies(inputs, store, skip_rejected=True)
    return hand_kept.read_imported_rows(store)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all workbooks into a table of typed cells and return the stored table."""
    inputs, store = set_up_trial_run(spark, data_dir)
    jobs.publish_cells(inputs, store)
    return store.read(jobs.CELLS_TABLE)


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column types of the obligation and travel workbooks, and flag type conflicts."""
    return checks.profile_column_types(
        Inputs(spark, data_dir).deliveries("obligations", "travel")
    )
