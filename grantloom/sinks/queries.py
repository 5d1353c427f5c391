"""Queries that each write an input table using one of the four write modes and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.sinks.archive import archive_by_day
from grantloom.sinks.history import read_snapshot, write_snapshot
from grantloom.sources.deliveries import with_checksum
from grantloom.sources.tables import SCHEMAS
from grantloom.trial import TRIAL_DATE, set_up_trial_run


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partner classification, then overwrite it with a deduplicated copy of itself."""
    inputs, store = set_up_trial_run(spark, data_dir)
    store.replace("partner_types", inputs.table("partner_types"))
    store.replace("partner_types", store.read("partner_types").distinct())
    return store.read("partner_types")


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the baseline subawards to the log, then the feed's, which have a different column order."""
    inputs, store = set_up_trial_run(spark, data_dir)
    for table in (inputs.table("subaward_baseline"), inputs.table("subawards")):
        store.append(
            "subaward_log",
            table.select(*(c for c in table.columns if c.startswith("subaward"))),
        )
    return store.read("subaward_log")


def sink_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field survey answers as a dated snapshot with a null ``reply`` column."""
    inputs, store = set_up_trial_run(spark, data_dir)
    template = {**SCHEMAS["tbd_survey"], "reply": "string"}
    write_snapshot(
        store, "field_answers", inputs.table("tbd_survey"), TRIAL_DATE, template
    )
    return read_snapshot(store, "field_answers", TRIAL_DATE)


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest copy of each file under the run date, and return the stored sizes and checksums."""
    inputs, store = set_up_trial_run(spark, data_dir)
    archive_by_day(store, "archive", inputs.table("export_files"), TRIAL_DATE)
    archived = with_checksum(store.read("archive"))
    return archived.select("folder", "archive_name", "file_id", "size_bytes", "sha256")
