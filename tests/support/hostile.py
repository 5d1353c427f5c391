"""Adversarial synthetic input tables that satisfy only the schema constraints.

Values are sampled from small pools to cause duplicate keys, sort ties and join fan-out. About 25% of
nullable values are null; the rest include empty and padded strings, negative IDs and very large amounts.
"""

import random
from datetime import date, datetime

from grantloom.operators.filters import REPORT_FOOTER
from grantloom.plans.travel.trips import CONFERENCE_PURPOSE
from grantloom.sources.tables import MONEY, SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "source_extract",
    "plan_version",
    "source_file",
    "tab",
    "folder",
    "file_name",
    "received_at",
}

_VALUES_BY_TYPE = {
    "string": ["a", "A", "a ", "", "😀", "\ufffd"],
    "bigint": [1, 5, -5],
    "int": [2021, 2022, -1],
    "boolean": [True, True, False],
    "date": [date(2021, 1, 1), date(2023, 1, 31), date(2023, 4, 3), date(2024, 2, 29)],
    "timestamp_ntz": [
        datetime(2023, 3, 26, 2, 30),
        datetime(2023, 3, 26, 23, 59),
        datetime(2023, 3, 27),
    ],
    "binary": [b"", b"one", b"two"],
    MONEY: [0, "0.01", "0.01", 1, 1, -1, 101, "9999999999999999.99"],
}

_AWARDS = ["A1", "A1", "A1", " a1", "B2", "é", "TBD", "N/A", "To be Determined", ""]
_NAMES = ["TBD", "Ana Ltd", "ana", "Anna, Ltd.", "An", "", "😀", "\ufffd"]
_STATUSES = [
    "Local",
    "Local",
    "Other",
    "TBD - Unknown",
    "TBD - Unknown",
    "TBD - Expected Local NGO",
]
_UNITS = ["North", "North", "South", "", REPORT_FOOTER]
_VALUES_BY_COLUMN = {
    **dict.fromkeys(["document_number", "award_number"], _AWARDS),
    **dict.fromkeys(["vendor_name", "partner_name", "subawardee_name"], _NAMES),
    **dict.fromkeys(
        ["status_all_hp", "status_2020_2022", "status_april_2023"], _STATUSES
    ),
    **dict.fromkeys(["operating_unit", "benefitting_country", "destination"], _UNITS),
    "contract_piid": ["A1", "B2", "gone"],
    "source_extract": ["HL", "GH", "hl", "ZZ"],
    "program_area": ["1", "2", "NA"],
    "program_area_name": ["Care", "NA"],
    "spsd_area": ["1 Care", "2 Care", "1 NA", "NA NA"],
    "spsd_area_entity": ["TB", "NAT", "NA", "SANA", ""],
    "managing_organization": ["GH/ID", "X/GH/TB", "gh/id"],
    "original_coding": ["TB", "pmi", "OHS", "T.|AT", "(", ""],
    "planning_cycle": ["2021 COP", "2022 COP", "2022 COP", "", REPORT_FOOTER],
    "funding_agency": ["USAID/WCF", "usaid"],
    "record_type": [
        "Implementing Mechanism",
        "Implementing Mechanism",
        "Management and Operations",
    ],
    "prime_partner_duns": ["000000000", ""] * 20 + ["1", "2"],
    "partner_type": ["Local", "International", "TBD", "TBD Local"],
    "plan_version": ["current", "current", "approved", "draft"],
    "account": ["a"],
    "im_name": ["A PROGRAM", "RESTART", "Clinic", "Clinic"],
    "staffing_or_operations": ["Yes", "No", "yes"],
    "support_needed": ["NA", "N/A ", "Nonetheless", "none"],
    "source_file": [
        "t_2023-01-31.xlsx",
        "u_2023-01-31",
        "t.1_2023-02-28.x",
        "t_2023-02-30.x",
        "2023-04-01.",
    ],
    "departure_date": ["44834", "44835.5", "-1", "99999999999", "soon"],
    "trip_cost": ["1.005", "-2", "pending", "1e3", "1,000"],
    "purpose_category": [CONFERENCE_PURPOSE, "a"],
    "tab": ["units", "areas", "areas", "cross_bureau", "parameters", "other"],
    "as_of_text": ["7/3/2023 1:05:09 PM", "07/04/2023 13:05:09", "2/30/2023 1:00:00"],
    "folder": ["travel", "subawards"],
}
_NUMERIC_STRINGS = ["1", " 1.9 ", "5", "-50e-1", "pending", "3000000000"]


def generate_adversarial_rows(table_name, seed):
    """Generate random rows, many of which duplicate an earlier row exactly or differ in one column."""
    rng = random.Random(f"{table_name} {seed}")
    column_types = SCHEMAS[table_name]
    n_rows = {"reference_tabs": 18, "tbd_survey": 26, "award_register": 26}.get(
        table_name, 160
    )

    def sample_value(column):
        if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.25:
            return None
        if column == "im_number" and column_types[column] == "string":
            return rng.choice(_NUMERIC_STRINGS)
        return rng.choice(
            _VALUES_BY_COLUMN.get(column, _VALUES_BY_TYPE[column_types[column]])
        )

    rows = []
    for row_id in rng.sample(range(-n_rows, n_rows), n_rows):
        if rows and rng.random() < 0.5:
            mutated_column = rng.choice(
                [list(column_types)[1], rng.choice(list(column_types))]
            )
            row = {**rng.choice(rows), mutated_column: sample_value(mutated_column)}
        else:
            row = {column: sample_value(column) for column in column_types}
        rows.append(
            row
            | {
                key: row_id * 2**54
                for key in ("line_id", "file_id")
                if key in column_types
            }
        )
    return rows
