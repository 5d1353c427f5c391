"""Tests for business rules against hand-computed expected results."""

from datetime import date

from grantloom.plans.awards import master, obligations
from grantloom.plans.budget import matrix
from grantloom.plans.operating_plan import audits
from grantloom.plans.operating_plan.status import MARKED_TBD, STAFFING
from grantloom.plans.operating_plan.tracker import (
    Lookups,
    build_tracker,
    consolidate_plan,
)
from grantloom.plans.subawards import analysis, queues
from grantloom.plans.travel import trips
from grantloom.sources.tables import Inputs
from tests.support.build import make_df, table, write_inputs
from tests.support.compare import assert_same_rows

UNKNOWN = "TBD - Unknown"
EXPECTED = "TBD - Expected Local NGO"
EXPECTED_STAFFING = f"TBD - Expected {STAFFING}"

# Inputs: name, award number and three statuses. Expected: TBD flag, published status and status with keep_unflagged.
STATUS_CASES = [
    ("PROGRAM Support", "A1", "Other", None, None, None, None, STAFFING),
    ("Program", "TBD", None, None, "Other - see comments", "TBD", None, None),
    (
        "Foreign Service Limited",
        "TBD",
        None,
        None,
        None,
        "TBD",
        EXPECTED_STAFFING,
        EXPECTED_STAFFING,
    ),
    (
        "Personal Services Contractor",
        "A3",
        UNKNOWN,
        None,
        None,
        MARKED_TBD,
        STAFFING,
        STAFFING,
    ),
    ("JUMPSTART", "A4", "Local", "Local", "Local", None, None, STAFFING),
    (
        "TAMS",
        "To be Determined",
        None,
        None,
        None,
        "TBD",
        EXPECTED_STAFFING,
        EXPECTED_STAFFING,
    ),
    ("Clinic", "TBD", "Local", "Other", None, "TBD", None, None),
    ("Clinic", "N/A", UNKNOWN, UNKNOWN, EXPECTED, MARKED_TBD, EXPECTED, EXPECTED),
    (
        None,
        "TBD-1",
        "Local",
        "Local",
        "Local",
        "TBD",
        "TBD - Expected Local",
        "TBD - Expected Local",
    ),
    ("Clinic", "A9", "Local", "Local", None, None, None, "Local"),
    ("Clinic", "TBD", UNKNOWN, None, UNKNOWN, "TBD", UNKNOWN, UNKNOWN),
    ("Clinic", "TBD", None, "Local", "Local", "TBD", None, None),
    ("Clinic", "TBD", "Local", None, None, "TBD", None, None),
    ("Clinic", "TBD", "Local", "Local", "International", "TBD", None, None),
]


def make_plan_line(version="current", **values):
    return {"plan_version": version, "operating_unit": "Unit", **values}


def test_statuses_are_reconciled(spark, tmp_path):
    cases = list(enumerate(STATUS_CASES))
    history_row = {"operating_unit": "Unit", "fy2022_op_current": 0}
    input_dir = write_inputs(
        tmp_path,
        plan_lines=[
            make_plan_line(im_number=str(i), im_name=c[0], award_number=c[1])
            for i, c in cases
        ],
        status_history=[
            {
                **history_row,
                "im_number": i,
                "status_all_hp": c[2],
                "status_2020_2022": c[3],
            }
            for i, c in cases
        ],
        tbd_survey=[{"im_number": i, "status_april_2023": c[4]} for i, c in cases],
    )
    inputs = Inputs(spark, input_dir)
    plan_df = inputs.table("plan_lines")
    lookups = Lookups.read(inputs)
    for keep_unflagged, status_index in ((False, 6), (True, 7)):
        tracker_df = build_tracker(plan_df, lookups, keep_unflagged=keep_unflagged)
        expected = [(i, case[5], case[status_index]) for i, case in cases]
        assert_same_rows(
            tracker_df.select("im_number", "tbd_flag", "status_final"), expected
        )


def test_plan_versions_are_joined_before_keys_are_normalized(spark):
    lines = [
        make_plan_line(im_number="12.0", award_number="N/A", amount=1),
        make_plan_line("approved", im_number="12", award_number="N/A", amount=2),
        make_plan_line("approved", im_number="12.0", award_number=None, amount=3),
        make_plan_line("approved", im_number="12.0", award_number="N/A", amount=4),
    ]
    result_df = consolidate_plan(table(spark, "plan_lines", lines))
    assert_same_rows(
        result_df.select("im_number", "award_number", "op_approved"), [(12, None, 4)]
    )


def test_audits_count_billions_of_tracker_rows_without_materializing_them(
    spark, tmp_path
):
    history_row = {"operating_unit": "Unit", "im_number": 1, "fy2022_op_current": 0}
    input_dir = write_inputs(
        tmp_path,
        plan_lines=[make_plan_line(im_number="1", amount=1)]
        + [make_plan_line("approved", im_number="1")] * 1000,
        status_history=[history_row] * 999
        + [{**history_row, "status_all_hp": UNKNOWN}],
        tbd_survey=[{"im_number": 1}] * 2000,
        award_register=[{"vendor_name": name} for name in ("One", "Two", None)],
    )
    inputs = Inputs(spark, input_dir)
    sources = (inputs.table("plan_lines"), Lookups.read(inputs))
    row_count = 1000 * (999 + 3) * 2000
    assert_same_rows(
        audits.find_fanout_lines(*sources),
        [(1, row_count, 1000, 1000, 2000, 2, 1, row_count - 1)],
    )
    assert_same_rows(
        audits.compute_status_totals(*sources),
        [(None, None, None, row_count, row_count, 0)],
    )


def test_published_and_repaired_entity_lists(spark):
    area_rows = [
        {"spsd_area": f"{entity} NA", "spsd_area_entity": entity}
        for entity in ("TB", "NAT")
    ]
    areas_df = table(spark, "reference_tabs", area_rows)
    areas_by_award = {
        "a": ["TB", "?"],
        "b": ["?", "TB", "?"],
        "c": ["?"],
        "d": ["TB", "NAT"],
    }
    obligations_df = table(
        spark,
        "obligations",
        [
            {"source_extract": "HL", "document_number": award, "program_area": area}
            for award, area_codes in areas_by_award.items()
            for area in area_codes
        ],
    )
    published_df = master.build_master(
        obligations_df, areas_df, master.get_as_of_date(areas_df.limit(0))
    )
    assert_same_rows(
        published_df.select(
            "document_number", "multiple_entities", "entities", "as_of_date"
        ),
        [
            ("a", True, "TB", None),
            ("b", True, "; TB", None),
            ("c", False, "", None),
            ("d", True, "TBT", None),
        ],
    )
    assert_same_rows(
        master.repair_entities(obligations_df, areas_df).drop("header_description"),
        [
            ("a", "TB", False, 1),
            ("b", "TB", False, 2),
            ("c", None, False, 1),
            ("d", "TB; NAT", True, 0),
        ],
    )


def test_coding_audit(spark):
    # Inputs: organization, entities and coding. Expected: entity flag and organization flag.
    cases = [
        ("AFR/SD", "PMI", "TB", True, False),
        ("GH/ID", "PMI; TB", "TB", False, False),
        ("GH/ID", "PMI", "OHS", False, True),
        ("GH/ID", "PMI", "pmi", True, False),
        ("GH/OHA", "OHA", "O.A", False, False),
        ("GH/OHA", "OHA", "PRH", True, True),
        ("GH/OHA", "OHA", "TB (old", None, None),
        ("GH/ID", "PMI", None, False, None),
        (None, None, "TB", None, None),
    ]
    schema = dict.fromkeys(
        ["document_number", "managing_organization", "entities"], "string"
    )
    awards_df = make_df(
        spark, schema, [(str(i), *case[:2]) for i, case in enumerate(cases)]
    )
    register_df = table(
        spark,
        "award_register",
        [(str(i), None, case[2]) for i, case in enumerate(cases)],
    )
    assert_same_rows(
        master.audit_coding(awards_df, register_df).drop("document_number"), cases
    )


def test_returning_officer_starts_new_period(spark):
    officer_days = [(1, "X"), (2, "X"), (3, "X"), (3, "Y"), (9, "X"), (4, "Y")]
    lines = [
        {
            "document_number": "a",
            "obligation_date": date(2023, 1, day),
            "cor_aor_name": officer,
        }
        for day, officer in officer_days
    ]
    jan_1, jan_3, jan_9 = (date(2023, 1, day) for day in (1, 3, 9))
    assert_same_rows(
        obligations.build_officer_periods(table(spark, "obligations", lines)),
        [
            ("a", 1, "X", jan_1, jan_3, 2),
            ("a", 2, "Y", jan_3, jan_9, 2),
            ("a", 3, "X", jan_9, None, 1),
        ],
    )


def test_mechanism_totals_include_lookup_fanout_and_propagate_nulls(spark):
    line = {
        "planning_cycle": "2022 COP",
        "record_type": matrix.IMPLEMENTING_RECORD_TYPE,
    }
    budget_lines = [
        {
            **line,
            "mechanism_id": 1,
            "partner_name": "TBD",
            matrix.FUNDING_COLUMN: 10,
            "se": 1,
        },
        {
            **line,
            "mechanism_id": 1,
            "partner_name": "TBD",
            matrix.FUNDING_COLUMN: 5,
            "agyw": 1,
            "circ": 1,
        },
        {**line, matrix.FUNDING_COLUMN: 7},
        line,
    ]
    partner_types = [
        (None, "2022 COP", 1, None, "TBD", partner_type)
        for partner_type in ("TBD", "TBD", "TBD Local")
    ]
    mechanisms_df = matrix.build_mechanisms(
        table(spark, "budget_lines", budget_lines),
        table(spark, "reference_tabs", []),
        table(spark, "partner_types", partner_types),
    )
    assert_same_rows(
        mechanisms_df.select(
            "mechanism_areas", "tbd_flag", matrix.FUNDING_COLUMN, "partner_type_final"
        ),
        [
            ("SE; AGYW", True, 30, UNKNOWN),
            ("SE; AGYW", True, 30, EXPECTED),
            (None, None, None, "Check"),
        ],
    )


def test_null_award_number_is_new_only_if_baseline_has_no_null_key(spark):
    feed_df = table(
        spark, "subawards", [{"managing_organization": "X/GH/ID", "original_fy": 2021}]
    )
    for known_award, expected in (("a", 1), (None, 0)):
        baseline_df = table(
            spark, "subaward_baseline", [{"contract_piid": known_award}]
        )
        assert queues.find_new_awards(feed_df, baseline_df).count() == expected


def test_outliers_use_lower_median_of_current_positive_amounts(spark):
    amounts_by_award = {
        "six": [1, 1, 2, 3, 200, "200.01", 0, -5],
        "four": [1, 1, 1, 999, None],
    }
    feed = [
        {
            "document_number": award,
            "subaward_number": str(number),
            "subaward_amount": amount,
        }
        for award, amounts in amounts_by_award.items()
        for number, amount in enumerate(amounts)
    ]
    revisions = [
        {**feed[0], "subaward_amount": 9999},
        {**feed[0], "subaward_action_date": date(2023, 1, 1)},
    ]
    outliers_df = analysis.find_amount_outliers(
        table(spark, "subawards", feed + feed + revisions)
    )
    assert_same_rows(outliers_df.drop("subaward_amount"), [("six", "5", 2, 6)])


def test_fuzzy_match_ignores_case_punctuation_and_one_suffix(spark):
    def make_names_df(table_name, *names):
        return table(spark, table_name, [{"subawardee_name": name} for name in names])

    baseline_df = make_names_df(
        "subaward_baseline", "Santé Trust", "Sante Trust, Ltd.", None
    )
    feed_df = make_names_df(
        "subawards",
        "Santé Trust",
        " SANTE  TRUST ",
        "SANTÉ TRUST",
        "Santé Trust Ltd Ltd",
        None,
    )
    assert_same_rows(
        analysis.fuzzy_match_names(feed_df, baseline_df),
        [
            (" SANTE  TRUST ", "Sante Trust, Ltd.", 0, 2),
            ("SANTÉ TRUST", "Sante Trust, Ltd.", 1, 2),
            ("Santé Trust Ltd Ltd", None, None, 0),
        ],
    )


def test_trips_are_diffed_as_row_sets_between_consecutive_extracts(spark):
    extracts = {
        "2023-01-31": [("gone", None), ("same", None), ("split", "A")],
        "2023-02-28": [("same", None), ("same", None), ("split", "A"), ("split", "B")],
        "2023-02-30": [("undated", None)],
        "2023-04-30": [("gone", None), ("same", None), ("split", "B"), ("split", "A")],
    }
    rows = [
        {
            "source_file": f"trips_{extract_date}.xlsx",
            "trip_number": trip,
            "destination": destination,
        }
        for extract_date, extract_rows in extracts.items()
        for trip, destination in extract_rows
    ]
    january = date(2023, 1, 31)
    february = date(2023, 2, 28)
    april = date(2023, 4, 30)
    assert_same_rows(
        trips.diff_extracts(trips.with_update_date(table(spark, "trips", rows))),
        [
            (february, "gone", january, "removed"),
            (february, "split", january, "changed"),
            (april, "gone", february, "added"),
        ],
    )
