"""Point-in-time joins of subawards to their award's history, as of the action date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.filters import drop_null_rows
from grantloom.operators.temporal import as_of_join
from grantloom.plans.awards.obligations import build_officer_periods
from grantloom.workspace import materialize

# An obligation funds subawards dated on the same day or up to this many days later.
FUNDING_LOOKBACK_DAYS = 365

# Feed rows that match on these columns are duplicates of one action; an amendment is a separate action.
ACTION_COLUMNS = (
    "document_number",
    "subaward_number",
    "subaward_action_date",
    "subaward_amount",
    "subawardee_name",
)
ACTION_DAY_KEY = ("document_number", "subaward_action_date")
FUNDING_DAY_KEY = ("document_number", "obligation_date")


def with_officer_in_force(feed: DataFrame, obligations: DataFrame) -> DataFrame:
    """Add the award's officer as of each row's action date, and flag rows where the feed names a different one.

    Officer periods include their start date, and an award's last period is open-ended. The officer is
    null for rows that have no award number or date, or that predate the award's first officer.
    """
    periods = build_officer_periods(obligations).selectExpr(
        "document_number",
        "cor_aor_name AS officer_in_force",
        "valid_from AS officer_since",
    )
    actions = feed.select(*ACTION_COLUMNS, "cor_aor_name")
    actions = as_of_join(
        actions,
        materialize(periods),
        ["document_number"],
        at="subaward_action_date",
        since="officer_since",
    )
    return actions.withColumn(
        "officer_differs", F.col("officer_in_force") != F.col("cor_aor_name")
    )


def filter_funding_lines(obligations: DataFrame) -> DataFrame:
    """Filter batch or streaming obligations to lines with an award number, a date and a positive amount."""
    return drop_null_rows(obligations, *FUNDING_DAY_KEY).where("obligated_amount > 0")


def with_last_funding(actions: DataFrame, funding_dates: DataFrame) -> DataFrame:
    """Add ``last_funded_on``: the latest of the stored ``funding_dates`` in each action's lookback window, or null."""
    funding_lookup = funding_dates.selectExpr(
        "document_number", "obligation_date AS last_funded_on"
    )
    return as_of_join(
        actions,
        funding_lookup,
        ["document_number"],
        at="subaward_action_date",
        since="last_funded_on",
        tolerance=FUNDING_LOOKBACK_DAYS,
    )


def flag_unfunded(feed: DataFrame, obligations: DataFrame) -> DataFrame:
    """Deduplicate dated actions and flag each as ``unfunded`` if its award received no funding in the preceding year."""
    actions = drop_null_rows(feed, *ACTION_DAY_KEY).select(*ACTION_COLUMNS).distinct()
    funding_dates = (
        filter_funding_lines(obligations).select(*FUNDING_DAY_KEY).distinct()
    )
    return with_last_funding(
        materialize(actions), materialize(funding_dates)
    ).withColumn("unfunded", F.isnull("last_funded_on"))
