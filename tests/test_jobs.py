"""Test job outputs in the table store: side tables, idempotent reruns and recovery after interruption."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantloom.errors import DataQualityError, SchemaError
from grantloom.plans import lookups
from grantloom.plans.awards import jobs as awards
from grantloom.plans.awards import sql as awards_sql
from grantloom.plans.budget import jobs as budget
from grantloom.plans.budget import sql as budget_sql
from grantloom.plans.intake import jobs as intake
from grantloom.plans.operating_plan import jobs as plan
from grantloom.plans.operating_plan import sql as plan_sql
from grantloom.plans.portfolio import coverage, refresh
from grantloom.plans.subawards import jobs as subawards
from grantloom.plans.travel import jobs as travel
from grantloom.sinks.store import TableStore
from grantloom.sources import layouts
from grantloom.sources.tables import Inputs
from tests.support.build import make_delivery, workbook, write_inputs, write_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, to_multiset
from tests.support.settings import stopping_at

RUN_DATE = date(2023, 7, 3)


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


def read_published_tables(store):
    """Return the rows of every published table as sorted strings, keyed by table name."""
    table_dirs = {
        file.parents[1] for file in Path(store.root).rglob("_versions/*.json")
    }
    tables = {
        path.name: TableStore(store.spark, str(path.parent)).read(path.name)
        for path in table_dirs
    }
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def run_travel_job(inputs, store, _):
    travel.run_travel_job(inputs, store)


@pytest.mark.parametrize(
    ("job", "stop_at", "side_tables"),
    [
        (
            awards.run_award_job,
            awards.AWARDS_TABLE,
            {awards.ARCHIVE_TABLE, f"{awards.LOADED_ROWS_TABLE}_rejected"},
        ),
        (
            budget.run_budget_job,
            budget.MECHANISMS_TABLE,
            {budget.ARCHIVE, f"{budget.LOADED}_rejected"},
        ),
        (
            plan.run_plan_job,
            plan.LOADED,
            {plan.ARCHIVE, f"{plan.LOADED}_rejected", plan.AMBIGUOUS_VENDORS_TABLE},
        ),
        (
            subawards.run_review_job,
            subawards.QUEUE,
            {subawards.AWARD_LOG, f"{subawards.LOADED_ROWS}_malformed"},
        ),
        (run_travel_job, travel.TRAVEL, {travel.ARCHIVE, f"{travel.TRAVEL}_rejected"}),
    ],
)
def test_rerun_after_interruption_matches_clean_run(
    inputs, store, job, stop_at, side_tables
):
    clean_store = store.document("clean")
    resumed_store = store.document("resumed")
    job(inputs, clean_store, RUN_DATE)
    with stopping_at(stop_at):
        job(inputs, resumed_store, RUN_DATE)
    job(inputs, resumed_store, RUN_DATE)
    expected_tables = read_published_tables(clean_store)
    assert side_tables <= expected_tables.keys()
    assert read_published_tables(resumed_store) == expected_tables


@pytest.mark.parametrize(
    ("job", "broken"),
    [
        (awards.run_award_job, "subaward_baseline"),
        (budget.run_budget_job, "partner_types"),
        (plan.run_plan_job, "award_register"),
        (subawards.run_review_job, "subaward_baseline"),
        (refresh.run_refresh, "tbd_survey"),
    ],
)
def test_missing_column_fails_job_before_any_write(spark, store, tmp_path, job, broken):
    input_dir = write_inputs(tmp_path / "inputs")
    write_rows(f"{input_dir}/{broken}.parquet", "trips", [])
    with pytest.raises(SchemaError, match=broken):
        job(Inputs(spark, input_dir), store, RUN_DATE)
    assert not Path(store.root).exists()


def test_rejected_delivery_does_not_fall_back_to_older_delivery(spark, store, tmp_path):
    valid_workbook = workbook(
        [[field.heading for field in layouts.TRAVEL.fields], ["T1"]]
    )
    # The truncated download is synthetic test data.
    files = [
        make_delivery(valid_workbook),
        make_delivery(valid_workbook[:99], day=2),
        make_delivery(valid_workbook, file_name="b_2023-06-30.xlsx"),
    ]
    travel.run_travel_job(
        Inputs(spark, write_inputs(tmp_path / "inputs", export_files=files)), store
    )
    trips_df = store.read(travel.TRAVEL).select("trip_number", "update_date")
    assert_same_rows(trips_df, [("T1", date(2023, 6, 30))])
    assert_same_rows(
        store.read("travel_rejected").select("file_id", "reason"), [(2, "unreadable")]
    )
    assert_same_rows(
        store.read(travel.ARCHIVE).select("content"),
        [(valid_workbook[:99],), (valid_workbook,)],
    )


def test_resumed_refresh_skips_completed_tables_without_duplicating_log_rows(
    inputs, store
):
    with stopping_at(subawards.AWARD_LOG, after=True):
        refresh.run_refresh(inputs, store, RUN_DATE, postpone=["travel_job"])
    log_rows = to_multiset(store.read(subawards.AWARD_LOG))
    matrix_files = store.read(budget.MATRIX_TABLE).inputFiles()
    assert log_rows and not store.exists(travel.TRAVEL)

    refresh.run_refresh(inputs, store, RUN_DATE)
    assert to_multiset(store.read(subawards.AWARD_LOG)) == log_rows
    assert store.read(budget.MATRIX_TABLE).inputFiles() == matrix_files
    assert_same_rows(
        store.read(refresh.MANIFEST).select("job"), [(job,) for job in refresh.STEPS]
    )


def test_budget_tables_are_stored_with_expected_columns_and_sort_order(inputs, store):
    budget.publish_matrix(inputs, store)
    budget.publish_mechanisms(inputs, store)
    columns = store.read(budget.MATRIX_TABLE).columns
    assert (columns[0], columns[-1], len(columns)) == ("planning_cycle", "tbd_flag", 19)

    sort_columns = ["operating_unit", "planning_cycle", "mechanism_id"]
    files = sorted(Path(store.path(budget.MECHANISMS_TABLE)).glob("*/*.parquet"))
    stored_rows = [
        row
        for file in files
        for row in pq.ParquetFile(file).read(sort_columns).to_pylist()
    ]
    assert stored_rows == sorted(
        stored_rows,
        key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
    )


def test_validation_routes_each_line_unchanged_to_accepted_or_quarantine(inputs, store):
    budget.validate_lines(inputs, store)
    accepted_df = store.read(budget.ACCEPTED_LINES_TABLE)
    quarantined_df = store.read(budget.QUARANTINE_TABLE)
    assert (
        accepted_df.where("verdict <> 'ok'").isEmpty()
        and quarantined_df.where("verdict = 'ok'").isEmpty()
    )
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("verdict", "repeat_of"),
        inputs.table("budget_lines"),
    )


def test_tracker_reports_awards_with_ambiguous_vendor_matches(spark, store, tmp_path):
    line = {"plan_version": "current", "operating_unit": "Unit"}
    input_dir = write_inputs(
        tmp_path / "inputs",
        plan_lines=[
            {**line, "im_number": n, "award_number": a} for n, a in ("1a", "1b", "2c")
        ],
        tbd_survey=[{"im_number": 1, "status_april_2023": "TBD"}],
        award_register=[
            (award, vendor, None)
            for award, vendor in ("ax", "ay", "bx", "bx", "cx", "cy")
        ],
    )
    plan.publish_tracker(Inputs(spark, input_dir), store)
    assert_same_rows(
        store.read(plan.AMBIGUOUS_VENDORS_TABLE).select("award_number", "vendors"),
        [("a", 2)],
    )


def test_tracker_loads_statuses_and_vendors_from_workbooks(spark, store, tmp_path):
    def make_status_workbook(status):
        header = [field.heading for field in layouts.STATUS.fields]
        row = ["Unit", None, 7, None, None, 0, status, None, status]
        return workbook({layouts.STATUS.cells.sheet: [[], [], header, row]})

    files = [
        make_delivery(
            workbook([[]] * 11 + [["Unit", None, None, None, 7, None, None, "A1"]]),
            "plan_current",
        ),
        make_delivery(make_status_workbook("Superseded"), "status"),
        make_delivery(make_status_workbook("TBD - Unknown"), "status", day=2),
        make_delivery(
            workbook({"Data": [["Award Number", "Vendor Name"], ["A1", "Vendor"]]}),
            "award_summary",
        ),
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", export_files=files))
    plan.run_plan_job(inputs, store, RUN_DATE, raw_lookups=True)
    tracker_df = store.read(plan.TRACKER_TABLE).select("status_final", "vendor_name")
    assert_same_rows(tracker_df, [("TBD - Unknown", "Vendor")])


def write_sample_with_overrides(output_dir, sample, **overrides):
    """Write the override tables to ``output_dir``, symlink the other sample tables and return the directory."""
    for name, df in overrides.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    for path in Path(sample).glob("*.parquet"):
        if path.stem not in overrides:
            (output_dir / path.name).symlink_to(path)
    return output_dir


def test_tracker_treats_published_lookups_like_input_tables(
    spark, sample, store, tmp_path
):
    plan.publish_tracker(Inputs(spark, sample), store, raw_lookups=True)
    statuses_df, vendors_df = map(
        store.document(lookups.LOOKUPS_TABLE).read, (lookups.STATUSES, lookups.VENDORS)
    )
    input_dir = write_sample_with_overrides(
        tmp_path / "tables",
        sample,
        status_history=statuses_df,
        award_register=vendors_df,
    )
    assert not statuses_df.isEmpty() and not vendors_df.isEmpty()
    assert_matches_sql(store.read(plan.TRACKER_TABLE), plan_sql.TRACKER, input_dir)


def test_partner_job_builds_partner_view_from_loaded_rows(
    spark, sample, store, tmp_path
):
    def add_line_id(df):
        return df.selectExpr(
            "file_id * 100000 + row_no AS line_id", "* EXCEPT (file_id, row_no)"
        )

    budget.run_partner_job(Inputs(spark, sample), store, RUN_DATE)
    input_dir = write_sample_with_overrides(
        tmp_path / "tables",
        sample,
        budget_lines=add_line_id(store.read(budget.PARTNER_ROWS_TABLE)),
    )
    assert not store.read(budget.PARTNER_VIEW_TABLE).isEmpty()
    assert_matches_sql(
        add_line_id(store.read(budget.PARTNER_VIEW_TABLE)),
        budget_sql.PARTNER_VIEW,
        input_dir,
    )


def test_prepared_feed_queues_subaward_despite_stale_multi_office_flag(
    spark, store, tmp_path
):
    award = {"document_number": "A1", "managing_organization": "GH/ID"}
    input_dir = write_inputs(
        tmp_path / "inputs",
        obligations=[{**award, "source_extract": "HL", "cor_aor_name": "Successor"}],
        subaward_baseline=[
            {"contract_piid": "A1", "aor_office": office} for office in ("X", "Y")
        ],
        subawards=[
            {
                **award,
                "cor_aor_name": "Former",
                "multiple_gh_offices": False,
                "subaward_number": "1",
            }
        ],
    )
    inputs = Inputs(spark, input_dir)
    awards.publish_awards(inputs, store)
    subawards.publish_feed(inputs, store)
    subawards.review_prepared_feed(inputs, store, RUN_DATE)
    assert_same_rows(
        store.read(subawards.QUEUE).select("cor_aor_name"), [("Successor",)]
    )


def test_award_log_is_idempotent_per_run_date(inputs, store):
    source_dfs = inputs.table("subawards"), inputs.table("subaward_baseline")
    for run_date in (RUN_DATE, RUN_DATE, RUN_DATE + timedelta(days=1)):
        subawards.log_new_awards(store, *source_dfs, run_date)
    (_, first_count), (_, second_count) = (
        store.read(subawards.AWARD_LOG).groupBy("date_added").count().collect()
    )
    assert first_count == second_count > 0


def test_fiscal_year_merge_resumes_after_interruption_and_is_idempotent(inputs, store):
    with stopping_at(awards.RUNNING_AWARDS_TABLE, version=3):
        awards.merge_fiscal_years(inputs, store)
    assert len(store.labels(awards.RUNNING_AWARDS_TABLE)) == 2
    awards.merge_fiscal_years(inputs, store)
    awards.merge_fiscal_years(inputs, store)
    assert_matches_sql(
        store.read(awards.RUNNING_AWARDS_TABLE).drop("years"),
        awards_sql.RUNNING_AWARDS,
        inputs.root,
    )


def test_baseline_merge_is_atomic_and_idempotent(inputs, store):
    with stopping_at(subawards.KEYED_BASELINE, version=2):
        subawards.merge_into_baseline(inputs, store)
    assert_same_rows(
        store.read(subawards.KEYED_BASELINE).select("outcome").distinct(), [("kept",)]
    )
    subawards.merge_into_baseline(inputs, store)
    merged_tables = read_published_tables(store)
    subawards.merge_into_baseline(inputs, store)
    assert (
        read_published_tables(store) == merged_tables
        and merged_tables[subawards.KEYED_BASELINE_QUARANTINE]
    )


def test_incremental_subawardee_summaries_match_full_load(inputs, store):
    feed_df = inputs.table("subawards")
    full_load_store = store.document("whole")
    subawards.summarise_subawardees(full_load_store, feed_df, "all")
    for batch in ("true", "false", "NULL", "true"):
        subawards.summarise_subawardees(
            store, feed_df.where(f"multiple_gh_offices <=> {batch}"), batch
        )
    assert_same_rows(
        subawards.estimate_subawardees(store),
        subawards.estimate_subawardees(full_load_store),
    )


def test_archive_counts_replaced_deliveries_across_runs(spark, store, tmp_path):
    first = {**make_delivery(b"one"), "file_id": 1}
    second = {**make_delivery(b"second", hour=10), "file_id": 2}
    for run, files in enumerate([[first], [second], [first, second]]):
        intake.archive_deliveries(
            Inputs(spark, write_inputs(tmp_path / str(run), export_files=files)), store
        )
    assert_same_rows(
        intake.build_archive_index(store).select("file_id", "size_bytes", "replaced"),
        [(2, 6, 1)],
    )


def test_add_missing_areas_is_idempotent_and_does_not_rewrite_other_tabs(inputs, store):
    lookups.import_tabs(inputs, store)
    lookup_store = store.document(lookups.LOOKUPS_TABLE)
    unit_files = lookup_store.read("units").inputFiles()
    initial_area_count = lookup_store.read("areas").count()
    coverage.add_missing_areas(inputs, store)
    updated_areas = to_multiset(lookup_store.read("areas"))
    coverage.add_missing_areas(inputs, store)
    assert (
        to_multiset(lookup_store.read("areas")) == updated_areas
        and updated_areas.total() > initial_area_count
    )
    assert lookup_store.read("units").inputFiles() == unit_files


def test_strict_lookup_check_raises_after_publishing_findings(inputs, store):
    with pytest.raises(DataQualityError):
        coverage.check_lookups(inputs, store, strict=True)
    assert not store.read(coverage.FINDINGS).where("matches > 1").isEmpty()
