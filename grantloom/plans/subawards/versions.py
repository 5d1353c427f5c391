"""Select and diff the current versions of subawards, which are reported again whenever they are amended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.filters import drop_null_rows

SUBAWARD_KEY = ("contract_piid", "subaward_number")

# A subaward's current version is its last row when sorted ascending by these columns, nulls first.
VERSION_COLUMNS = ("subaward_action_date", "subaward_amount", "subawardee_name")


def rename_to_baseline_key(feed: DataFrame) -> DataFrame:
    """Rename the feed's award number column to match the baseline."""
    return feed.withColumnRenamed("document_number", "contract_piid")


def filter_incomplete_keys(rows: DataFrame) -> DataFrame:
    """Return the rows with a null in any subaward key column."""
    return rows.where(" OR ".join(f"{name} IS NULL" for name in SUBAWARD_KEY))


def get_current_versions(rows: DataFrame, output_column: str) -> DataFrame:
    """Return each subaward's key, with its current version in the struct column ``output_column``."""
    return (
        drop_null_rows(rows, *SUBAWARD_KEY)
        .groupBy(*SUBAWARD_KEY)
        .agg(F.max(F.struct(*VERSION_COLUMNS)).alias(output_column))
    )


def get_current_amounts(feed: DataFrame) -> DataFrame:
    """Return each subaward in the feed with the amount of its current version."""
    key = ("document_number", "subaward_number")
    current_version = F.max(F.struct("subaward_action_date", "subaward_amount"))
    return (
        drop_null_rows(feed, *key)
        .groupBy(*key)
        .agg(current_version["subaward_amount"].alias("subaward_amount"))
    )


def diff_against_baseline(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """List the subawards that were added, withdrawn or changed since the baseline."""
    return (
        get_current_versions(baseline, "old")
        .join(
            get_current_versions(rename_to_baseline_key(feed), "new"),
            list(SUBAWARD_KEY),
            "full",
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "contract_piid AS document_number",
            "subaward_number",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn'
                ELSE 'changed' END AS change_type""",
            "old.subaward_amount AS old_amount",
            "new.subaward_amount AS new_amount",
            "old.subaward_action_date AS old_action_date",
            "new.subaward_action_date AS new_action_date",
            "old.subawardee_name AS old_subawardee_name",
            "new.subawardee_name AS new_subawardee_name",
        )
    )


def keyed_baseline(baseline: DataFrame) -> DataFrame:
    """Deduplicate the baseline to one row per subaward, with its current version and assigned office."""
    return (
        drop_null_rows(baseline, *SUBAWARD_KEY)
        .groupBy(*SUBAWARD_KEY)
        .agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("current"),
            F.min("aor_office").alias("aor_office"),
        )
        .selectExpr(*SUBAWARD_KEY, "current.*", "aor_office", "'kept' AS outcome")
    )


def get_rows_to_upsert(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows to upsert into the keyed baseline ``target``: new subawards and strictly newer versions."""
    existing_versions = target.select(
        *SUBAWARD_KEY, F.struct(*VERSION_COLUMNS).alias("old"), "aor_office"
    )
    return (
        get_current_versions(rename_to_baseline_key(feed), "new")
        .join(existing_versions, list(SUBAWARD_KEY), "left")
        .where("old IS NULL OR new > old")
        .selectExpr(
            *SUBAWARD_KEY,
            "new.*",
            "aor_office",
            "IF(old IS NULL, 'inserted', 'updated') AS outcome",
        )
    )
