"""Build the plan tracker: current plan lines with their approved amount, managing entity, statuses and vendor.

Every lookup join emits one row per match, consistent with the published tracker.
:mod:`grantloom.plans.operating_plan.audits` measures the resulting fan-out.

Plan lines are wide, and those with a null mechanism number match every null-mechanism status for the same
unit, account and area. They are therefore shuffled once, before any fan-out, and the lookups are
co-partitioned with them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.convert import to_integer
from grantloom.functions.logic import nullify
from grantloom.operators.columns import derive, keep
from grantloom.operators.filters import drop_footer, drop_null_rows
from grantloom.operators.joins import PinnedPartitioner, lookup, lookup_with_fallback
from grantloom.plans.operating_plan import status
from grantloom.sources.tables import Inputs

# Manually entered placeholders that mean "no award" or "no support needed".
NO_AWARD_PLACEHOLDERS = ("N/A", "Not Applicable")
NO_SUPPORT_PLACEHOLDERS = (
    "N/A",
    "NA",
    "n/a this award is on hold until further notice due to the non-permissive operating environment",
    "Not at the moment",
)
NO_SUPPORT_PATTERN = "None"

# Join key between current and approved lines, compared as raw text before any cleaning.
LINE_KEY = (
    "operating_unit",
    "spsd_area",
    "account",
    "bureau",
    "im_number",
    "im_name",
    "award_number",
    "prime_partner",
    "metrics",
)
STATUS_KEY = ("operating_unit", "account", "im_number", "spsd_area")
ANSWER_KEY = ("im_number", "account")

_MECHANISM_COLUMNS = (
    "im_number",
    "im_name",
    "im_narrative",
    "award_number",
    "prime_partner",
)
_PRIOR_STATUS_COLUMNS = (
    "staffing_or_operations",
    "status_all_hp",
    "staff_signed",
    "status_2020_2022",
)
_ANSWER_COLUMNS = (
    "status_april_2023",
    "signed_off",
    "support_needed",
    "additional_comments",
)
_AMOUNT_COLUMNS = ("op_current", "op_approved")

# Callback that receives each tracker stage's name and output, and returns the DataFrame to pass downstream.
StageObserver = Callable[[str, DataFrame], DataFrame]


def _noop_observer(stage: str, rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class RuleWords:
    """Keywords used by the tracker's rules, configurable per run.

    Attributes:
        staffing_names: Substrings of a mechanism name that classify it as staffing or operations.
        non_answers: Support requests that exactly match one of these placeholders are set to null.
        non_answer_pattern: Support requests that contain a match for this regex are also set to null.
    """

    staffing_names: Collection[str] = status.STAFFING_NAMES
    non_answers: Collection[str] = NO_SUPPORT_PLACEHOLDERS
    non_answer_pattern: str | None = NO_SUPPORT_PATTERN


@dataclass(frozen=True)
class Lookups:
    """Cleaned lookup tables for enriching plan lines, each reduced to its join keys and value columns."""

    cross_bureau: DataFrame
    areas: DataFrame
    statuses: DataFrame
    answers: DataFrame
    vendors: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> Lookups:
        """Load and clean all lookups from the input tables."""
        table_names = ("status_history", "tbd_survey", "award_register")
        return cls.clean(
            inputs.tab("cross_bureau"),
            inputs.tab("areas"),
            *map(inputs.table, table_names),
        )

    @classmethod
    def clean(
        cls,
        cross_bureau: DataFrame,
        areas: DataFrame,
        status_history: DataFrame,
        answers: DataFrame,
        award_register: DataFrame,
        words: RuleWords = RuleWords(),
    ) -> Lookups:
        """Reduce the raw input tables to the rows and columns that the tracker needs."""
        return cls(
            cross_bureau=cross_bureau.select("im_number", "managing_gh_entity"),
            areas=areas.selectExpr(
                "spsd_area", "spsd_area_entity AS managing_gh_entity"
            ),
            statuses=filter_funded_statuses(status_history).select(
                *STATUS_KEY, *_PRIOR_STATUS_COLUMNS
            ),
            answers=clean_answers(answers, words),
            vendors=award_register.select("award_number", "vendor_name").distinct(),
        )


@dataclass(frozen=True)
class _JoinStrategy:
    """Functions that co-partition the current lines and each large lookup. Defaults to Spark's own shuffle."""

    current: Callable[[DataFrame], DataFrame] = lambda rows: rows
    approved: Callable[[DataFrame], DataFrame] | None = None
    statuses: Callable[[DataFrame], DataFrame] | None = None
    answers: Callable[[DataFrame], DataFrame] | None = None
    vendors: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def by_mechanism(cls, plan: DataFrame) -> _JoinStrategy:
        """Partition by mechanism number, or by unit, account and area if it is null (never in cleaned answers)."""
        im_number = F.col("im_number").try_cast("long")
        fallback_key = F.xxhash64("operating_unit", "account", "spsd_area")
        raw_key = F.coalesce(to_integer("im_number"), fallback_key)
        cleaned_key = F.coalesce(im_number, fallback_key)
        current = filter_plan_versions(plan, "current")
        partitioner = PinnedPartitioner.for_rows(current, raw_key)
        if partitioner is None:
            return cls()
        return cls(
            current=partial(partitioner.deal, group=raw_key),
            approved=partial(partitioner.bring, group=raw_key),
            statuses=partial(partitioner.bring, group=cleaned_key),
            answers=partial(partitioner.bring, group=im_number),
            vendors=partial(
                partitioner.bring_wanted,
                rows=clean_identifiers(current),
                group=cleaned_key,
                keys=["award_number"],
            ),
        )


def filter_funded_statuses(status_history: DataFrame) -> DataFrame:
    """Keep the historical statuses with a non-null FY2022 amount, then drop that column."""
    return drop_null_rows(status_history, "fy2022_op_current").drop("fy2022_op_current")


def clean_answers(answers: DataFrame, words: RuleWords = RuleWords()) -> DataFrame:
    """Drop survey answers without a mechanism number and set placeholder support requests to null."""
    support_needed = nullify(
        "support_needed", words.non_answers, words.non_answer_pattern
    )
    return drop_null_rows(answers, "im_number").withColumn(
        "support_needed", support_needed
    )


def filter_plan_versions(plan: DataFrame, *versions: str) -> DataFrame:
    """Return the lines of the given plan versions, excluding footer rows."""
    return drop_footer(plan, "operating_unit").where(
        F.col("plan_version").isin(*versions)
    )


def clean_identifiers(lines: DataFrame) -> DataFrame:
    """Convert the mechanism number to an integer and set placeholder award numbers to null."""
    return lines.withColumns(
        {
            "im_number": to_integer("im_number"),
            "award_number": nullify("award_number", NO_AWARD_PLACEHOLDERS),
        }
    )


def consolidate_plan(
    plan: DataFrame, watch: StageObserver = _noop_observer
) -> DataFrame:
    """Left join approved amounts onto the current lines; approved lines without a match are dropped."""
    dimension_columns = ("operating_unit", "spsd_area", "account", "bureau")
    return keep(
        _join_approved_amounts(plan, watch, _JoinStrategy()),
        [
            "line_id",
            "approved_line_id",
            *dimension_columns,
            *_MECHANISM_COLUMNS,
            *_AMOUNT_COLUMNS,
        ],
    )


def _join_approved_amounts(
    plan: DataFrame, watch: StageObserver, strategy: _JoinStrategy
) -> DataFrame:
    current = watch(
        "current",
        filter_plan_versions(plan, "current").withColumnRenamed("amount", "op_current"),
    )
    approved = filter_plan_versions(plan, "approved").selectExpr(
        *LINE_KEY, "line_id AS approved_line_id", "amount AS op_approved"
    )
    lines = lookup(
        strategy.current(current),
        approved,
        LINE_KEY,
        fans_out=True,
        bring=strategy.approved,
    )
    return watch("approved", clean_identifiers(lines))


def apply_lookups(
    lines: DataFrame,
    lookups: Lookups,
    watch: StageObserver = _noop_observer,
    strategy: _JoinStrategy = _JoinStrategy(),
) -> DataFrame:
    """Join all lookups onto lines with cleaned identifiers and add the TBD flag.

    The vendor is only populated for lines that are marked TBD despite having an award number, as
    evidence that the TBD marker is stale.
    """
    lines = lookup_with_fallback(
        lines,
        lookups.cross_bureau,
        lookups.areas,
        value="managing_gh_entity",
        flag="cross_bureau_im",
        between=partial(watch, "cross_bureau"),
    )
    lines = watch("areas", lines)
    lines = watch(
        "statuses",
        lookup(
            lines, lookups.statuses, STATUS_KEY, fans_out=True, bring=strategy.statuses
        ),
    )
    lines = watch(
        "survey",
        lookup(
            lines, lookups.answers, ANSWER_KEY, fans_out=True, bring=strategy.answers
        ),
    )
    flagged = lines.withColumn("tbd_flag", status.tbd_flag())
    is_marked_tbd = F.col("tbd_flag") == status.MARKED_TBD
    join_options = {
        "only_where": is_marked_tbd,
        "fans_out": True,
        "bring": strategy.vendors,
    }
    return watch(
        "vendors", lookup(flagged, lookups.vendors, ["award_number"], **join_options)
    )


def enrich_plan(
    plan: DataFrame, lookups: Lookups, watch: StageObserver = _noop_observer
) -> DataFrame:
    """Enrich each current line with its managing entity, statuses, survey answers, TBD flag and vendor."""
    owner_columns = (
        "bureau",
        "operating_unit",
        "spsd_area",
        "managing_gh_entity",
        "cross_bureau_im",
    )
    detail_columns = (
        "account",
        *_MECHANISM_COLUMNS,
        *_PRIOR_STATUS_COLUMNS,
        *_ANSWER_COLUMNS,
        *_AMOUNT_COLUMNS,
    )
    strategy = _JoinStrategy.by_mechanism(plan)
    lines = apply_lookups(
        _join_approved_amounts(plan, watch, strategy), lookups, watch, strategy
    )
    return keep(
        lines, ["line_id", *owner_columns, *detail_columns, "tbd_flag", "vendor_name"]
    )


def build_tracker(
    plan: DataFrame,
    lookups: Lookups,
    *,
    words: RuleWords = RuleWords(),
    keep_unflagged: bool = False,
    watch: StageObserver = _noop_observer,
) -> DataFrame:
    """Return the enriched lines with their final status; see :func:`status.derive_final_status`."""
    lines = enrich_plan(plan, lookups, watch).withColumn(
        "reconciled", status.reconcile_status(words.staffing_names)
    )
    final_status = status.derive_final_status(
        F.col("reconciled"), keep_unflagged=keep_unflagged
    )
    return derive(
        lines, {"status_final": final_status}, after="status_april_2023"
    ).drop("reconciled")
