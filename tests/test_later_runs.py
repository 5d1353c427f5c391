"""Tests for rerunning a job after its input has changed."""

import os
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from grantloom.errors import DataQualityError, SchemaError
from grantloom.models import segments
from grantloom.plans import lookups
from grantloom.plans.awards import jobs as awards
from grantloom.plans.awards import sql as awards_sql
from grantloom.plans.budget import jobs as budget
from grantloom.plans.intake import hand_kept
from grantloom.plans.operating_plan import jobs as plan
from grantloom.plans.operating_plan.status import STAFFING
from grantloom.plans.operating_plan.tracker import RuleWords
from grantloom.plans.subawards import baseline
from grantloom.plans.subawards import jobs as subawards
from grantloom.sources import layouts
from grantloom.sources.tables import Inputs
from tests.support.build import make_delivery, workbook, write_inputs, write_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, to_multiset
from tests.support.settings import stopping_at

RUN_DATE = date(2023, 7, 3)
NEXT_RUN_DATE = RUN_DATE + timedelta(days=1)
SHARED_AWARD = {
    "document_number": "A1",
    "managing_organization": "GH/ID",
    "multiple_gh_offices": True,
}


@pytest.fixture
def inputs_with(spark, tmp_path):
    input_dirs = (tmp_path / f"inputs{i}" for i in count())
    return lambda **tables: Inputs(spark, write_inputs(next(input_dirs), **tables))


def headings(layout):
    return [field.heading for field in layout.fields]


def make_manual_workbook(**tables):
    layout_by_name = layouts.MANUAL_LAYOUTS
    return workbook(
        {
            layout_by_name[name].cells.sheet: [headings(layout_by_name[name]), *rows]
            for name, rows in tables.items()
        }
    )


def test_merge_fiscal_years_picks_up_late_arriving_lines(inputs_with, store):
    def make_line(award, year, vendor):
        return {
            "source_extract": "HL",
            "document_number": award,
            "original_fy": year,
            "vendor_name": vendor,
        }

    lines = [
        make_line("A", 2022, "Old"),
        make_line("A", 2023, "Current"),
        make_line("C", None, "Unchanged"),
    ]
    awards.merge_fiscal_years(inputs_with(obligations=lines), store)
    updated_inputs = inputs_with(
        obligations=[*lines, make_line("A", 2022, "Late"), make_line("B", 2023, None)]
    )
    awards.merge_fiscal_years(updated_inputs, store)
    assert_matches_sql(
        store.read(awards.RUNNING_AWARDS_TABLE).drop("years"),
        awards_sql.RUNNING_AWARDS,
        updated_inputs.root,
    )
    awards.merge_fiscal_years(updated_inputs, store)
    assert len(store.labels(awards.RUNNING_AWARDS_TABLE)) == 5


def test_as_of_date_comes_from_extract_not_imported_tabs(inputs_with, store):
    def make_extract(as_of_text):
        lines = [{"source_extract": "HL", "document_number": "A"}]
        return inputs_with(
            obligations=lines,
            reference_tabs=[{"tab": "parameters", "as_of_text": as_of_text}],
        )

    lookups.import_tabs(make_extract("7/3/2023 9:00:00"), store)
    awards.publish_awards(make_extract("10/2/2023 9:00:00"), store)
    assert store.document(lookups.LOOKUPS_TABLE).read(
        awards.AWARDS_TABLE
    ).first().as_of_date == date(2023, 10, 2)


def test_corrected_feed_appends_to_daily_log_and_reports_corrections(
    inputs_with, store
):
    def log_awards(**year_by_award):
        feed = [
            {**SHARED_AWARD, "document_number": award, "original_fy": year}
            for award, year in year_by_award.items()
        ]
        inputs = inputs_with(subawards=feed)
        subawards.log_new_awards(
            store,
            inputs.table("subawards"),
            inputs.table("subaward_baseline"),
            RUN_DATE,
        )

    log_awards(B=2021)
    log_awards(A=2020, B=2023)
    log_awards(A=2020, B=2023)
    log_df = store.read(subawards.AWARD_LOG).select(
        "document_number", "latest_fy", "sort_position"
    )
    assert_same_rows(log_df, [("B", 2021, 1), ("A", 2020, 2)])
    corrections_df = store.read(subawards.LOG_CORRECTIONS).select(
        "document_number", "logged_fy", "latest_fy"
    )
    assert_same_rows(corrections_df, [("B", 2021, 2023)])


def test_files_stay_ordered_by_name_when_mtime_changes(spark, tmp_path):
    (tmp_path / "obligations").mkdir()
    inputs = Inputs(spark, "unused", str(tmp_path))
    for mtime in (1_000, 2_000):
        for name in "fbdeac":
            (tmp_path / "obligations" / name).write_text(name)
            os.utime(tmp_path / "obligations" / name, (mtime, mtime))
        files_df = inputs.deliveries("obligations")
        lines_df = inputs.with_line_ids(
            files_df.selectExpr("file_id", "file_name", "1 AS row_no"), files_df
        )
        assert [row.file_name for row in lines_df.orderBy("line_id").collect()] == list(
            "abcdef"
        )


def test_missing_column_in_second_file_fails_before_any_write(inputs_with, store):
    inputs = inputs_with()
    table_path = Path(inputs.path("budget_lines"))
    table_path.unlink()
    write_rows(
        table_path / "0.parquet", "budget_lines", [{"planning_cycle": "2022 COP"}]
    )
    write_rows(
        table_path / "1.parquet", "partner_types", [{"planning_cycle": "2023 COP"}]
    )
    with pytest.raises(SchemaError, match="budget_lines lacks"):
        budget.publish_matrix(inputs, store)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("after", [False, True])
def test_review_cycle_interrupted_during_baseline_merge_does_not_lose_or_duplicate_rows(
    inputs_with, store, after
):
    reviewed = [{"contract_piid": "A1", "subaward_number": "1", "aor_office": "TB"}]
    feed = [{**SHARED_AWARD, "subaward_number": number} for number in "122"]
    inputs = inputs_with(subawards=feed, subaward_baseline=reviewed)
    with stopping_at(baseline.BASELINE, version=2, after=after):
        subawards.run_review_cycle(inputs, store, RUN_DATE)
    subawards.run_review_cycle(inputs, store, RUN_DATE)
    previous_baseline = to_multiset(baseline.read_baseline(inputs, store))

    subawards.run_review_cycle(
        inputs_with(subawards=[*feed, {**feed[0], "subaward_number": "3"}]),
        store,
        NEXT_RUN_DATE,
    )
    queue_df = store.read(subawards.QUEUE).select("run_date", "subaward_number")
    assert_same_rows(
        queue_df,
        [(str(RUN_DATE), "2"), (str(RUN_DATE), "2"), (str(NEXT_RUN_DATE), "3")],
    )
    assert (
        to_multiset(baseline.read_baseline(inputs, store)) - previous_baseline
    ).total() == 1


def test_merged_feed_is_not_queued_and_preserves_award_office(inputs_with, store):
    inputs = inputs_with(
        subawards=[{**SHARED_AWARD, "subaward_number": "2"}],
        subaward_baseline=[
            {"contract_piid": "A1", "subaward_number": "1", "aor_office": "TB"}
        ],
        obligations=[{"source_extract": "HL", "document_number": "A1"}],
    )
    subawards.merge_into_baseline(inputs, store)
    subawards.run_review_cycle(inputs, store, RUN_DATE)
    awards.publish_awards(inputs, store)
    assert store.read(subawards.QUEUE).isEmpty()
    assert (
        store.document(lookups.LOOKUPS_TABLE)
        .read(awards.AWARDS_TABLE)
        .first()
        .gh_office
        == "TB"
    )


def test_tracker_reruns_from_published_lookups_with_custom_keywords(inputs_with, store):
    status_rows = [
        [],
        [],
        headings(layouts.STATUS),
        ["Unit", None, 7, None, None, 0, "TBD", None, "TBD"],
    ]
    files = [
        make_delivery(workbook({layouts.STATUS.cells.sheet: status_rows}), "status"),
        make_delivery(
            workbook({"Data": [headings(layouts.AWARD_VENDORS), ["A1", "Vendor"]]}),
            "award_summary",
        ),
    ]
    line = {
        "plan_version": "current",
        "operating_unit": "Unit",
        "im_number": "7",
        "award_number": "A1",
    }
    tables = {
        "plan_lines": [{**line, "im_name": "C++ desk"}],
        "tbd_survey": [{"im_number": 7, "support_needed": "no"}],
    }
    output_cols = ("status_final", "vendor_name", "support_needed")

    plan.publish_tracker(
        inputs_with(export_files=files, **tables), store, raw_lookups=True
    )
    assert_same_rows(
        store.read(plan.TRACKER_TABLE).select(*output_cols), [("TBD", "Vendor", "no")]
    )
    plan.publish_tracker(
        inputs_with(**tables),
        store,
        words=RuleWords(staffing_names=["C++ d"], non_answers=["no"]),
    )
    assert_same_rows(
        store.read(plan.TRACKER_TABLE).select(*output_cols),
        [(STAFFING, "Vendor", None)],
    )


def test_narrow_partner_export_uses_last_valid_imported_workbook(inputs_with, store):
    lookups_workbook = make_manual_workbook(
        units=[["North", "Bilateral", None]],
        partner_types=[["North", "2022 COP", 5, "Agency", "Ana", "Local"]],
    )
    initial_files = [
        make_delivery(lookups_workbook, hand_kept.FOLDER),
        make_delivery(workbook([["Other"]]), hand_kept.FOLDER, "other.xlsx"),
    ]
    hand_kept.import_hand_kept(inputs_with(export_files=initial_files), store)
    incomplete_file = make_delivery(
        workbook({"OUs": [["Operating Unit"], ["North"]]}), hand_kept.FOLDER, day=2
    )
    hand_kept.import_hand_kept(
        inputs_with(export_files=[*initial_files, incomplete_file]), store
    )
    rejected_df = store.read(hand_kept.REJECTED_TABLE).select("file_id", "reason")
    assert_same_rows(rejected_df, [(2, "missing_sheet"), (3, "missing_heading")])

    line = [
        "2022 COP",
        "North",
        "Agency",
        None,
        5,
        None,
        None,
        "123",
        "Ana",
        None,
        None,
        None,
        "Care",
        None,
        10,
    ]
    narrow_export = make_delivery(
        workbook([[]] * 8 + [headings(layouts.BUDGET)[:15], line, line]), "budget"
    )
    budget.run_partner_job(inputs_with(export_files=[narrow_export]), store, RUN_DATE)
    view_df = store.read(budget.PARTNER_VIEW_TABLE).select(
        "row_no", "ou_type", "partner_type", "total_planned_funding"
    )
    assert_same_rows(
        view_df, [(10, "Bilateral", "Local", 10), (11, "Bilateral", "Local", 10)]
    )
    expected_counts = [
        ("prime_partner_duns", "123", 2),
        ("funding_category", "Care", 2),
    ]
    assert_same_rows(store.read(budget.PARTNER_PROFILE_TABLE), expected_counts)


def test_unconverged_segments_are_not_published(spark, data_root, store):
    with pytest.raises(DataQualityError, match="settled"):
        segments.segment_mechanisms(
            Inputs(spark, str(data_root / "sf0.01")), store, patience=1
        )
    assert not store.exists(segments.SEGMENT_PROFILES_TABLE)


def test_strict_funding_by_cycle_rejects_undeclared_cycle_and_keeps_existing_table(
    inputs_with, store
):
    lines = [
        {"planning_cycle": "2023 COP", "total_planned_funding": 5},
        {"planning_cycle": "2024 COP"},
    ]
    budget.publish_funding_by_cycle(
        inputs_with(budget_lines=lines[:1]), store, strict=True
    )
    with pytest.raises(Exception, match="undeclared planning_cycle '2024 COP'"):
        budget.publish_funding_by_cycle(
            inputs_with(budget_lines=lines), store, strict=True
        )
    assert store.read(budget.FUNDING_BY_CYCLE_TABLE).collect() == [
        (*[None] * 6, 5, None, 0, 5)
    ]


def test_backfilled_tracker_recomputes_changes_for_next_snapshot(inputs_with, store):
    def make_inputs(*units):
        return inputs_with(
            plan_lines=[
                {"plan_version": "current", "operating_unit": unit} for unit in units
            ]
        )

    plan.track_changes(make_inputs("North", "South"), store, NEXT_RUN_DATE)
    plan.track_changes(make_inputs("North"), store, RUN_DATE)
    changes_df = store.read(plan.TRACKER_CHANGES_TABLE).select(
        "run_date", "operating_unit", "change_type"
    )
    assert changes_df.collect() == [(str(NEXT_RUN_DATE), "South", "added")]
