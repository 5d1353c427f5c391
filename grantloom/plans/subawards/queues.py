"""Review queues of the health bureau's subawards and awards that are missing from the baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import strict_max, total
from grantloom.operators.filters import filter_contains
from grantloom.operators.joins import lookup, anti_join
from grantloom.operators.reshape import stack
from grantloom.plans.awards.master import HEALTH_BUREAU

AWARD_COLUMNS = (
    "cor_aor_name",
    "managing_organization",
    "document_number",
    "header_description",
    "vendor_name",
)
QUEUE_COLUMNS = (
    *AWARD_COLUMNS,
    "subaward_number",
    "subaward_amount",
    "subaward_action_date",
    "subawardee_name",
    "subaward_description",
)

# A subaward counts as reviewed if a baseline row matches on these columns, regardless of award.
REVIEWED_SUBAWARD_KEY = (
    "subaward_number",
    "subawardee_name",
    "subawardee_country_name",
    "subaward_pop_country_name",
)
KNOWN_AWARD_KEY = ("contract_piid",)


def filter_bureau_rows(feed: DataFrame) -> DataFrame:
    """Filter the feed to awards managed by an office of the health bureau."""
    return filter_contains(feed, "managing_organization", HEALTH_BUREAU)


def find_unreviewed_subawards(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the new subawards that need a manual office assignment because their award has multiple offices."""
    return build_subaward_queue(feed, get_reviewed_keys(baseline))


def get_reviewed_keys(baseline: DataFrame) -> DataFrame:
    """Return the distinct keys of the reviewed subawards in the baseline."""
    return baseline.select(*REVIEWED_SUBAWARD_KEY).distinct()


def build_subaward_queue(feed: DataFrame, reviewed_keys: DataFrame) -> DataFrame:
    """Build the subaward queue from the output of :func:`get_reviewed_keys`, which can be reused across feeds."""
    multi_office_rows = filter_bureau_rows(feed).where("multiple_gh_offices")
    return anti_join(
        multi_office_rows, reviewed_keys, REVIEWED_SUBAWARD_KEY, is_distinct=True
    ).select(*QUEUE_COLUMNS)


def aggregate_reported_awards(feed: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming feed to the bureau's awards, with their latest fiscal year and row count."""
    latest_fy = strict_max("original_fy").alias("latest_fy")
    row_count = F.count("*").alias("feed_rows")
    return filter_bureau_rows(feed).groupBy(*AWARD_COLUMNS).agg(latest_fy, row_count)


def get_known_awards(baseline: DataFrame) -> DataFrame:
    """Return the distinct award numbers in the baseline."""
    return baseline.select(*KNOWN_AWARD_KEY).distinct()


def exclude_known_awards(awards: DataFrame, known_awards: DataFrame) -> DataFrame:
    """Anti-join the awards against the output of :func:`get_known_awards`."""
    return anti_join(
        awards, known_awards, {"document_number": "contract_piid"}, is_distinct=True
    )


def find_new_awards(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the bureau's awards that are missing from the baseline, with their latest fiscal year."""
    return exclude_known_awards(
        aggregate_reported_awards(feed), get_known_awards(baseline)
    ).drop("feed_rows")


def summarise_officer_workload(
    feed: DataFrame, baseline: DataFrame, run_date: date
) -> DataFrame:
    """Summarise the size, amount and age of each officer's backlog across both queues."""
    subawards = (
        find_unreviewed_subawards(feed, baseline)
        .distinct()
        .withColumn("queue", F.lit("subaward"))
    )
    awards = (
        find_new_awards(feed, baseline)
        .select("cor_aor_name", "document_number")
        .distinct()
    )
    oldest_action_date = F.min("subaward_action_date")
    return (
        stack(subawards, awards.withColumn("queue", F.lit("award")))
        .groupBy("cor_aor_name")
        .agg(
            F.expr("count_if(queue = 'subaward') AS new_subawards"),
            total("subaward_amount").alias("amount"),
            oldest_action_date.alias("oldest_action_date"),
            F.datediff(F.lit(run_date), oldest_action_date).alias("days_waiting"),
            F.expr("count_if(queue = 'award') AS new_awards"),
        )
    )


def refresh_feed(feed: DataFrame, awards: DataFrame) -> DataFrame:
    """Update the award details on reported subawards from the published award list.

    The result keeps the feed's columns and has one row per input row. Details missing from the list
    fall back to their reported values. Three added columns hold whether the award is listed, its sole
    office, and whether the list overrode the reported multi-office flag, which determines what is queued.
    """
    detail_columns = [
        name
        for name in (*AWARD_COLUMNS, "multiple_gh_offices")
        if name != "document_number"
    ]
    award_details = awards.select(
        "document_number", F.struct(*detail_columns, "gh_office").alias("listed")
    )
    return lookup(feed, award_details, ["document_number"]).selectExpr(
        *(
            f"coalesce(listed.{c}, {c}) AS {c}" if c in detail_columns else c
            for c in feed.columns
        ),
        "listed IS NOT NULL AS award_listed",
        "listed.gh_office",
        "NOT coalesce(listed.multiple_gh_offices, multiple_gh_offices) <=> multiple_gh_offices"
        " AS flag_corrected",
    )
