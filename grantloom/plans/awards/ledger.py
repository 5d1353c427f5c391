"""Obligation ledger: running balances, funding allocation, subawards after de-obligations, and audit sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import total
from grantloom.functions.folds import Aggregator
from grantloom.functions.logic import first_match
from grantloom.operators.allocation import AllocationQueue, allocate_in_order
from grantloom.operators.joins import lookup
from grantloom.operators.reshape import stack
from grantloom.operators.running import with_running_aggregates
from grantloom.operators.sampling import PrioritySampler
from grantloom.operators.temporal import interval_join
from grantloom.plans.awards.obligations import deduplicate_lines_with_id
from grantloom.plans.subawards.versions import (
    get_current_versions,
    rename_to_baseline_key,
)
from grantloom.workspace import materialize

FOLLOW_UP_DAYS = 90
AUDIT_SAMPLE_SIZE = 100

_LEDGER_COLUMNS = ("document_number", "obligation_date", "obligated_amount")
_OFFICE_KEY = ("managing_organization",)


def compute_running_balances(obligations: DataFrame) -> DataFrame:
    """Add a line number and running balance within each award, ordered by ``line_id``.

    A null amount leaves the balance unchanged. A line is ``overdrawn`` when its balance is negative.
    """
    aggregators = {
        "line_no": Aggregator.count(),
        "balance": Aggregator.sum("obligated_amount"),
    }
    ledger = with_running_aggregates(
        materialize(deduplicate_lines_with_id(obligations, *_LEDGER_COLUMNS)),
        ["document_number"],
        ["line_id"],
        aggregators,
    )
    return ledger.withColumn("overdrawn", F.col("balance") < 0)


def summarise_subawards_after_deobligations(
    obligations: DataFrame, feed: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """For each de-obligation, count and sum the subawards made under the same award in the next ``days`` days.

    The de-obligation date itself is excluded. Each subaward uses the date and amount of its current
    version, and is counted once for every de-obligation whose interval contains it.
    """
    deobligations = materialize(
        deduplicate_lines_with_id(
            obligations.where("obligated_amount < 0"), *_LEDGER_COLUMNS
        )
    )
    return interval_join(
        deobligations,
        get_current_versions(rename_to_baseline_key(feed), "current"),
        {"document_number": "contract_piid"},
        {
            "subaward_count": Aggregator.count(),
            "subawarded": Aggregator.sum(F.col("current.subaward_amount")),
        },
        at=F.col("current.subaward_action_date"),
        first=F.date_add("obligation_date", 1),
        last=F.date_add("obligation_date", days),
    )


def allocate_funding_sources(obligations: DataFrame, feed: DataFrame) -> DataFrame:
    """Allocate each subaward across its award's obligation lines in FIFO order.

    Current subaward versions and de-obligations consume funds in date order, with de-obligations first
    within a day and null dates last. Only subawards with a positive amount are returned.

    Each row holds the amount ``drawn`` from one line. ``funding`` is ``in advance`` if that line is dated
    after the subaward, ``uncovered`` for any unfunded remainder, and ``covered`` otherwise.
    """
    lines = materialize(
        deduplicate_lines_with_id(
            obligations.where("obligated_amount <> 0"), *_LEDGER_COLUMNS, "original_fy"
        )
    )
    deobligations = lines.where("obligated_amount < 0").selectExpr(
        "document_number",
        "obligation_date AS day",
        "line_id AS deobligation",
        "-obligated_amount AS amount",
    )
    subawards = get_current_versions(
        rename_to_baseline_key(feed), "current"
    ).selectExpr(
        "contract_piid AS document_number",
        "current.subaward_action_date AS day",
        "subaward_number",
        "current.subaward_amount AS amount",
    )
    outflows = stack(deobligations, materialize(subawards)).withColumn(
        "draws_last", F.isnull("day")
    )
    inflows = lines.withColumn("pays_last", F.isnull("obligation_date"))
    allocations = allocate_in_order(
        AllocationQueue(
            outflows, "amount", ["draws_last", "day", "subaward_number", "deobligation"]
        ),
        AllocationQueue(
            inflows, "obligated_amount", ["pays_last", "obligation_date", "line_id"]
        ),
        ["document_number"],
        "drawn",
    )
    funding_status = first_match(
        (F.isnull("line_id"), "uncovered"),
        (F.col("obligation_date") > F.col("day"), "in advance"),
        default="covered",
    )
    return allocations.where("subaward_number IS NOT NULL").select(
        "document_number",
        "subaward_number",
        F.col("day").alias("subaward_action_date"),
        F.col("amount").alias("subaward_amount"),
        "line_id",
        "obligation_date",
        "original_fy",
        "drawn",
        funding_status.alias("funding"),
    )


def audit_sample(
    obligations: DataFrame, run_date: date, sample_size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Sample ``sample_size`` lines per managing organisation, weighted by amount and seeded by ``run_date``.

    The sum of an organisation's ``estimated_amount`` is an unbiased estimate of its net total, and is
    exact if all its lines were sampled.
    """
    sampler = _build_audit_sampler(run_date, sample_size)
    return sampler.draw(sampler.summarize(_get_auditable_lines(obligations)))


def compute_audit_estimates(
    obligations: DataFrame, run_date: date, sample_size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Join each organisation's exact net total with its audit sample estimate, to show the estimate's accuracy."""
    sampler = _build_audit_sampler(run_date, sample_size)
    lines = materialize(_get_auditable_lines(obligations))
    exact_totals = lines.groupBy(*_OFFICE_KEY).agg(
        F.count("*").alias("line_count"), total("obligated_amount").alias("net_amount")
    )
    return lookup(
        exact_totals,
        sampler.estimate(sampler.draw(sampler.summarize(lines)), _OFFICE_KEY),
        _OFFICE_KEY,
    )


def _get_auditable_lines(obligations: DataFrame) -> DataFrame:
    return deduplicate_lines_with_id(
        obligations.where("obligated_amount <> 0"),
        *_OFFICE_KEY,
        "document_number",
        "obligated_amount",
    )


def _build_audit_sampler(run_date: date, sample_size: int) -> PrioritySampler:
    return PrioritySampler(
        _OFFICE_KEY, "line_id", "obligated_amount", sample_size, run_date.isoformat()
    )
