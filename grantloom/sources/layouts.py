"""Export file layouts. Headers and sheet names match the source files exactly, including typos."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from itertools import takewhile

from grantloom.sources.loads import Field
from grantloom.sources.tables import SCHEMAS
from grantloom.sources.workbooks import CellRange, HeaderMode, SheetLayout


def _fields(table: str, headers: Mapping[str, str]) -> tuple[Field, ...]:
    """Build fields from a column-to-header mapping, taking data types from the input table's schema."""
    return tuple(
        Field(name, SCHEMAS[table][name], header) for name, header in headers.items()
    )


BUDGET = SheetLayout(
    _fields(
        "budget_lines",
        {
            "planning_cycle": "Planning Cycle",
            "operating_unit": "Operating Unit",
            "funding_agency": "Funding Agency",
            "record_type": "Record Type",
            "mechanism_id": "Mechanism ID",
            "mechanism_name": "Mechanism Name",
            "award_number": "Award Number",
            "prime_partner_duns": "Prime Partner DUNS",
            "partner_name": "Partner Name",
            "partner_org_type": "Partner Org Type",
            "is_indigenous_partner": "Is Indigenous Partner?",
            "initiative": "Initiative",
            "funding_category": "Funding Category",
            "applied_carryover_amount": "Applied Carryover Amount",
            "total_planned_funding": "Total Planned Funding",
            "circ": "CIRC",
            "agyw": "Prevention among Adolescent Girls & Young Women",
            "gbv": "Gender: Preventing and Responding to Gender-based Violence (GBV)",
            "gender_equality": "Gender: Gender Equality",
            "msm_tg_key_pops": "Key Populations: MSM and TG",
            "sw_key_pops": "Key Populations: SW",
            "se": "SE",
        },
    ),
    CellRange(first_row=9),
    HeaderMode.FIRST_FILLED_ROW,
)

# The partner export is a budget workbook that may omit the area columns (``circ`` onward).
PARTNER_EXPORT = replace(
    BUDGET, fields=tuple(takewhile(lambda field: field.name != "circ", BUDGET.fields))
)

REPORT_TIME_CELL = CellRange.parse("Parameters!B7")

OBLIGATIONS = SheetLayout(
    _fields(
        "obligations",
        {
            "document_number": "Document Number",
            "vendor_name": "Vendor Name",
            "program_area": "Program Area",
            "program_area_name": "Program Area Name",
            "managing_organization": "Managing Organization",
            "cor_aor_name": "COR/AOR Name",
            "contact": "Contact",
            "header_description": "Obligation Header Description",
            "equivalent_area_code": "Equivalent SPSD Area Code",
            "original_fy": "Original FY",
            "obligation_date": "Obligation Date",
            "obligated_amount": "Obligated Amount",
        },
    ),
    allow_missing=True,
    note=REPORT_TIME_CELL,
)

_PLAN_FIELDS = tuple(
    Field(name, data_type)
    for name, data_type in SCHEMAS["plan_lines"].items()
    if name not in ("line_id", "plan_version")
)
CURRENT_PLAN = SheetLayout(_PLAN_FIELDS, CellRange(first_row=12), HeaderMode.NONE)
APPROVED_PLAN = SheetLayout(
    tuple(field for field in _PLAN_FIELDS if field.name != "im_narrative"),
    CellRange(first_row=12),
    HeaderMode.NONE,
)

STATUS = SheetLayout(
    _fields(
        "status_history",
        {
            "operating_unit": "Operating Unit",
            "account": "Account",
            "im_number": "IM Number",
            "staffing_or_operations": "Staffing or Operations",
            "spsd_area": "SPSD Area",
            "fy2022_op_current": "FY 2022 OP Current",
            "status_all_hp": "Mechansim Status \n(All Health Programming)",
            "staff_signed": "Staff Signed\n(All Health Programming)",
            "status_2020_2022": "Mechansim Status \n(All Health Programming 2020-2022)",
        },
    ),
    CellRange.parse("'upd w/Bureau & PA'!A3:W5172"),
)

AWARD_VENDORS = SheetLayout(
    _fields(
        "award_register", {"award_number": "Award Number", "vendor_name": "Vendor Name"}
    ),
    CellRange(sheet="Data"),
)
AWARD_SUMMARY = SheetLayout(
    (
        *AWARD_VENDORS.fields,
        Field("released", "date", "Released"),
        Field("active", "boolean", "Active?"),
    ),
    AWARD_VENDORS.cells,
)

TRAVEL = SheetLayout(
    _fields(
        "trips",
        {
            "trip_number": "Trip Number",
            "benefitting_country": "Benefitting Country",
            "destination": "Destination",
            "purpose_category": "Purpose Category",
            "departure_date": "Departure Date",
            "trip_cost": "Trip Cost",
        },
    )
)

SUBAWARD_FEED = _fields(
    "subawards",
    {
        "cor_aor_name": "COR/AOR Name",
        "managing_organization": "Managing Organization",
        "document_number": "Document Number",
        "header_description": "Obligation Header Description",
        "vendor_name": "Vendor Name",
        "multiple_gh_offices": "Multiple GH offices/divisions",
        "original_fy": "ORIGINAL_FY",
        "subaward_number": "SUBAWARD_NUMBER",
        "subaward_amount": "SUBAWARD_AMOUNT",
        "subaward_action_date": "SUBAWARD_ACTION_DATE",
        "subawardee_name": "SUBAWARDEE_NAME",
        "subaward_description": "SUBAWARD_DESCRIPTION",
        "subawardee_country_name": "SUBAWARDEE_COUNTRY_NAME",
        "subaward_pop_country_name": "SUBAWARD_POP_COUNTRY_NAME",
    },
)


def _build_sheet_layout(
    sheet_name: str, table: str, headers: Mapping[str, str]
) -> SheetLayout:
    return SheetLayout(_fields(table, headers), CellRange(sheet=sheet_name))


# Layouts of the manually maintained sheets, keyed by their table name in the store.
MANUAL_LAYOUTS = {
    "subaward_baseline": _build_sheet_layout(
        "Export Worksheet",
        "subaward_baseline",
        {
            **{name: name.upper() for name in SCHEMAS["subaward_baseline"]},
            "aor_person_id": "CTO_AOR_PERSON_ID",
            "aor_person_name": "CTO_AOR_PERSON_NM",
            "aor_office": "CTO_AOR_PERSON_ID_PA_OFFICE",
        },
    ),
    "tbd_survey": _build_sheet_layout(
        "TBDs",
        "tbd_survey",
        {
            "im_number": "IM Number",
            "account": "Account",
            "status_april_2023": "Mechanism Status (as of April 2023)",
            "signed_off": "Signed off by Mission by June 16th (include initials)",
            "support_needed": "What kind of localization support do you need from GH Bureau?",
            "additional_comments": "Additional Comments",
        },
    ),
    "partner_types": _build_sheet_layout(
        "Partner / COP matrix Data",
        "partner_types",
        {
            "operating_unit": "Operating Unit",
            "planning_cycle": "Planning Cycle",
            "mechanism_id": "Mechanism ID",
            "funding_agency": "Funding Agency",
            "partner_name": "Partner Name",
            "partner_type": "Partner Type",
        },
    ),
    "units": _build_sheet_layout(
        "OUs",
        "reference_tabs",
        {
            "operating_unit": "Operating Unit",
            "ou_type": "OU Type",
            "ou_designation": "OU Designation",
        },
    ),
    "areas": _build_sheet_layout(
        "SPSD area",
        "reference_tabs",
        {"spsd_area": "SPSD Area", "spsd_area_entity": "SPSD Area Entity"},
    ),
    "cross_bureau": _build_sheet_layout(
        "Cross-bureau funded IMs",
        "reference_tabs",
        {
            "im_number": "IM Number",
            "mechanism": "MECHANISM",
            "managing_gh_entity": "Managing GH Entity",
        },
    ),
}
