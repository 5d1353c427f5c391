"""Analyses of the amounts and organisations in the subaward feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import share, total
from grantloom.functions.convert import fiscal_year
from grantloom.functions.text import ascii_lower, remove_patterns
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.graph import breadth_first_search
from grantloom.operators.joins import lookup
from grantloom.operators.ordering import with_group_median
from grantloom.operators.reshape import stack
from grantloom.operators.spelling import match_within_one_edit
from grantloom.plans.awards.master import get_assigned_offices, with_offices
from grantloom.plans.awards.obligations import deduplicate_lines
from grantloom.plans.subawards.queues import (
    filter_bureau_rows,
    find_unreviewed_subawards,
)
from grantloom.plans.subawards.versions import (
    SUBAWARD_KEY,
    VERSION_COLUMNS,
    get_current_amounts,
    keyed_baseline,
    rename_to_baseline_key,
)
from grantloom.workspace import materialize


def pass_through(obligations: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each award's total subaward amount with its total obligated amount."""
    deduplicated_obligations = deduplicate_lines(
        obligations, "document_number", "obligated_amount"
    )
    return (
        stack(deduplicated_obligations, get_current_amounts(feed))
        .groupBy("document_number")
        .agg(
            total("obligated_amount").alias("obligated"),
            total("subaward_amount").alias("subawarded"),
            F.count("subaward_number").alias("subaward_count"),
        )
        .withColumn("pass_through", share("subawarded", "obligated"))
        .withColumn("exceeds", F.expr("subawarded > greatest(obligated, 0)"))
    )


def local_share(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the share of subaward funding that goes to local organisations, per office and fiscal year.

    A subawardee is local if its country matches the place of performance. Only the latest version of each
    subaward is counted. It is attributed to its assigned office, falling back to its award's sole office.
    """
    subawardee_country = F.col("subawardee_country_name")
    performance_country = F.col("subaward_pop_country_name")
    latest_version = F.max(
        F.struct(*VERSION_COLUMNS, subawardee_country, performance_country)
    ).alias("newest")
    current = (
        drop_null_rows(rename_to_baseline_key(feed), *SUBAWARD_KEY)
        .groupBy(*SUBAWARD_KEY)
        .agg(latest_version)
        .select(*SUBAWARD_KEY, "newest.*")
    )
    assigned = current.join(
        keyed_baseline(baseline).select(*SUBAWARD_KEY, "aor_office"),
        list(SUBAWARD_KEY),
        "left",
    )
    return (
        lookup(assigned, get_assigned_offices(baseline), ["contract_piid"])
        .groupBy(
            F.coalesce("aor_office", "gh_office").alias("office"),
            fiscal_year("subaward_action_date").alias("fiscal_year"),
        )
        .agg(
            F.count("*").alias("subaward_count"),
            total("subaward_amount").alias("amount"),
            total(
                "subaward_amount", where=subawardee_country == performance_country
            ).alias("local_amount"),
            total(
                "subaward_amount",
                where=F.isnull(subawardee_country == performance_country),
            ).alias("unplaced_amount"),
        )
        .withColumn("local_share", share("local_amount", "amount"))
    )


def office_attribution(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each of the bureau's subawards with its current amount, ``office`` and attribution ``basis``.

    The basis is ``reviewed`` if a reviewer assigned the office, or ``inherited`` if it is the award's sole office.
    A subaward without an office is ``queued`` if it appears in a review queue, and ``missed`` otherwise.
    """
    join_keys = ["document_number", "subaward_number"]
    reviewed = (
        baseline.groupBy(*SUBAWARD_KEY)
        .agg(F.min("aor_office"))
        .toDF(*join_keys, "aor_office")
    )
    unreviewed = (
        find_unreviewed_subawards(feed, baseline)
        .select(*join_keys, F.lit(True).alias("is_waiting"))
        .distinct()
    )
    subawards = (
        get_current_amounts(filter_bureau_rows(feed))
        .join(reviewed, join_keys, "left")
        .join(unreviewed, join_keys, "left")
    )
    # An award missing from the baseline has a null multiple_gh_offices flag and is in the new-awards queue.
    return with_offices(subawards, baseline).selectExpr(
        *join_keys,
        "subaward_amount",
        "coalesce(aor_office, gh_office) AS office",
        """CASE WHEN aor_office IS NOT NULL THEN 'reviewed' WHEN gh_office IS NOT NULL THEN 'inherited'
            WHEN is_waiting OR multiple_gh_offices IS NULL THEN 'queued' ELSE 'missed' END AS basis""",
    )


def find_amount_outliers(
    feed: DataFrame, *, factor: int = 100, min_peers: int = 5
) -> DataFrame:
    """Find the subawards above ``factor`` times the median of their award's positive amounts."""
    positive_amounts = get_current_amounts(feed).where("subaward_amount > 0")
    with_medians = with_group_median(
        positive_amounts,
        ["document_number"],
        "subaward_amount",
        median="median_amount",
        size="peers",
    )
    return with_medians.where(
        f"peers >= {min_peers} AND subaward_amount > {factor} * median_amount"
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name, remove commas and periods, collapse spaces and strip a trailing "ltd"."""
    cleaned = F.trim(
        F.regexp_replace(remove_patterns(ascii_lower(name), "[,.]"), " +", " ")
    )
    return remove_patterns(cleaned, r" ltd\z")


def fuzzy_match_names(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Match subawardee names missing from the baseline to baseline names within one edit after normalization."""
    feed_names, baseline_names = (
        drop_null_rows(df, "subawardee_name")
        .selectExpr("subawardee_name AS name")
        .distinct()
        for df in (feed, baseline)
    )
    normalized_name = normalize_name(F.col("name"))
    new_names = feed_names.join(baseline_names.hint("merge"), "name", "left_anti")
    matches = match_within_one_edit(
        new_names.withColumn("form", normalized_name),
        baseline_names.withColumn("form", normalized_name),
    )
    return matches.toDF("subawardee_name", "baseline_name", "edits", "candidates")


def find_downstream_subawardees(feed: DataFrame) -> DataFrame:
    """Find all organisations reachable from the vendor with the most subawardees, with their depth as ``tier``."""
    pairs = feed.where("vendor_name <> subawardee_name").select(
        "vendor_name", "subawardee_name"
    )
    edges = materialize(pairs.distinct())
    top_vendor = (
        edges.groupBy("vendor_name")
        .count()
        .orderBy(F.desc("count"), "vendor_name")
        .limit(1)
    )
    reachable = breadth_first_search(
        edges, "vendor_name", "subawardee_name", top_vendor.select("vendor_name")
    )
    return reachable.toDF("organization", "tier", "reached_from")
