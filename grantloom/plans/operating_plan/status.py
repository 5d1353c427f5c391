"""Rules for reconciling a plan line's three manually entered statuses into one."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.logic import first_match, is_true
from grantloom.functions.text import contains_pattern

STATUS_COLUMNS = ("status_all_hp", "status_2020_2022", "status_april_2023")

# Literal values used for award numbers, statuses and flags in the plan and the tracker.
TBD = "TBD"
TBD_SPELLED_OUT = "To be Determined"
TBD_UNKNOWN = "TBD - Unknown"
TBD_EXPECTED = "TBD - Expected"
MARKED_TBD = "Award Number not blank, marked as TBD"
OTHER = "Other"
STAFFING = "USAID Staffing/Operations"

# A mechanism whose name contains one of these funds staffing or operations rather than a partner.
STAFFING_NAMES = (
    "Foreign Service Limited",
    "Personal Services Contractor",
    "STAR",
    "TAMS",
    "Administration and Oversight",
)


def any_column_contains(substring: str, *columns: str) -> Column:
    """Check whether any of the columns contains ``substring``. The result is never null."""
    return F.concat_ws("\n", *columns).contains(substring)


def award_is_tbd() -> Column:
    """Check whether the award number is a TBD placeholder. The result is never null."""
    award_number = F.col("award_number")
    return is_true(award_number.contains(TBD) | (award_number == TBD_SPELLED_OUT))


def tbd_flag() -> Column:
    """Derive the TBD flag from the award number, falling back to the status columns."""
    return first_match(
        (award_is_tbd(), TBD), (any_column_contains(TBD, *STATUS_COLUMNS), MARKED_TBD)
    )


def reconcile_status(staffing_names: Collection[str] = STAFFING_NAMES) -> Column:
    """Return the reconciled status, or null if the sources conflict or contain "Other".

    The staffing rule takes precedence. If both earlier sources are "TBD - Unknown", the latest may refine them
    to "TBD - Expected". Otherwise, the first source must match at least one other source and conflict with none.
    """
    first, second, latest = map(F.col, STATUS_COLUMNS)
    is_overhead = contains_pattern("im_name", "program", ignore_case=True) & (
        first.contains(OTHER) | (latest == OTHER)
    )
    is_refined = (
        (first == TBD_UNKNOWN) & (second == TBD_UNKNOWN) & latest.contains(TBD_EXPECTED)
    )
    is_confirmed = (first == F.least(second, latest)) & (
        first == F.greatest(second, latest)
    )
    return first_match(
        (
            reduce(or_, map(F.col("im_name").contains, staffing_names), is_overhead),
            STAFFING,
        ),
        (any_column_contains(OTHER, *STATUS_COLUMNS), None),
        (is_refined, latest),
        (is_confirmed, first),
    )


def derive_final_status(status: Column, *, keep_unflagged: bool = False) -> Column:
    """Prefix a reconciled status with "TBD - Expected" if the award number is TBD and the status is not.

    The published tracker populates the status only for lines with a TBD flag. Set ``keep_unflagged`` to
    populate it for all lines.
    """
    flag = F.col("tbd_flag")
    return first_match(
        (F.isnull(flag), status if keep_unflagged else None),
        (
            (flag == TBD) & ~status.contains(TBD),
            F.concat(F.lit(f"{TBD_EXPECTED} "), status),
        ),
        default=status,
    )
