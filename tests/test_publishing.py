"""Tests for control totals, bucketing, CSV exports and storage cleanup."""

import csv
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantloom import cli
from grantloom.errors import DataQualityError
from grantloom.filesystem import OwnedDirectory
from grantloom.operators.controls import ControlTotals
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.operating_plan import jobs as plan
from grantloom.plans.portfolio import handover, refresh
from grantloom.plans.subawards import baseline, index, queues
from grantloom.sinks import csv_store
from grantloom.sinks.csv_store import CsvStore
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import MONEY, Inputs
from grantloom.workspace import materialize, temporary_scratch
from tests.support.build import make_df, table, write_inputs
from tests.support.compare import assert_same_rows
from tests.support.settings import counting_jobs, spark_settings, stopping_at

RUN_DATE = date(2023, 7, 3)


def records(exports, name):
    (export_dir,) = exports.folders(name)
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.reader(file)


def test_tracker_control_totals_trigger_no_extra_spark_jobs(
    spark, store, data_root, monkeypatch
):
    original_report = ControlTotals.report

    def report_without_jobs(controls):
        with counting_jobs(spark) as job_count:
            report_df = original_report(controls)
        assert job_count() == 0
        return report_df

    monkeypatch.setattr(ControlTotals, "report", report_without_jobs)
    plan.publish_tracker(
        Inputs(spark, str(data_root / "sf0.001")), store, control_totals=True
    )
    final_stage_df = (
        plan.read_control_totals(store)
        .where("stage_no = 7")
        .select("row_count", "op_current")
    )
    assert_same_rows(
        final_stage_df,
        store.read(plan.TRACKER_TABLE).agg(F.count("*"), F.sum("op_current")),
    )


def test_control_totals_are_recomputed_when_tasks_rerun(spark):
    controls = ControlTotals("id")
    observed_df = controls.watch("all", spark.range(0, 10, 1, 2))
    # Simulate executor loss: a Cartesian product reruns one side's tasks for each partition of the other side.
    observed_df.hint("shuffle_replicate_nl").join(spark.range(0, 3, 1, 3)).collect()
    assert controls._stages["all"][1].get["rows"] == 30
    assert controls.report().collect() == [(1, "all", 10, 45, 0, 0, 0)]


def test_stale_control_totals_are_never_returned(spark, store, tmp_path):
    def make_inputs(*amounts):
        lines = [
            {"plan_version": "current", "operating_unit": "North", "amount": amount}
            for amount in amounts
        ]
        return Inputs(
            spark, write_inputs(tmp_path / str(len(amounts)), plan_lines=lines)
        )

    plan.publish_tracker(make_inputs(1), store, control_totals=True)
    updated_inputs = make_inputs(2, None)
    with stopping_at(plan.CONTROL_TOTALS_TABLE):
        plan.publish_tracker(updated_inputs, store)
    with pytest.raises(FileNotFoundError):
        plan.read_control_totals(store)
    plan.publish_tracker(updated_inputs, store)
    assert {row[2:] for row in plan.read_control_totals(store).collect()} == {
        (2, 2, 1, 0, 0)
    }


def test_subsequent_review_runs_do_not_shuffle_indexed_baseline(spark, store, tmp_path):
    reviewed = [
        {"contract_piid": "A", "subaward_number": "1"},
        {"contract_piid": None, "subaward_number": "2"},
    ]
    index.index_baseline(
        Inputs(spark, write_inputs(tmp_path / "inputs", subaward_baseline=reviewed)),
        store,
    )
    numbers = ["1", "3", "4", None]
    feed_df = table(
        spark,
        "subawards",
        [{"managing_organization": "GH/ID", "subaward_number": n} for n in numbers],
    )
    baseline.fold_in(store, feed_df.where("subaward_number = '3'"), RUN_DATE)
    index.update_index(store)
    assert store.document(LOOKUPS_TABLE).part_count(index.INDEX) == 2

    # Simulate a new session's empty catalog. Dropping a table leaves its data files in place.
    for catalog_entry in spark.sql("SHOW TABLES LIKE 'grantloom_*'").collect():
        spark.sql(f"DROP TABLE {catalog_entry.tableName}")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with spark_settings(spark, settings):
        known_keys_df = index.lookup_known_keys(
            store, feed_df, queues.REVIEWED_SUBAWARD_KEY, date(2023, 7, 4)
        ).select("subaward_number")
        assert_same_rows(known_keys_df, [("1",), ("3",)])
        physical_plan = (
            known_keys_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
    assert (
        physical_plan.count("Bucketed: true") == 2
        and len(re.findall("Exchange hash", physical_plan)) == 1
    )
    assert (
        index.lookup_known_keys(
            store, feed_df, queues.REVIEWED_SUBAWARD_KEY, RUN_DATE
        ).count()
        == 1
    )

    baseline.replace_reviewed_rows(
        store, table(spark, "subaward_baseline", [{"subaward_number": None}])
    )
    index.update_index(store)
    assert_same_rows(
        index.lookup_known_keys(
            store, feed_df, queues.REVIEWED_SUBAWARD_KEY, RUN_DATE
        ).select("subaward_number"),
        [(None,)],
    )


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " padded ",
        "007",
        "",
        None,
        "#1",
        "\\",
        'x\\"',
        "é😀",
        "NA",
    ]
    df = make_df(
        spark,
        {"Partner, or vendor?": "string", "Amount (USD)": MONEY},
        [(text, "0.10") for text in texts],
    )
    exports = CsvStore(spark, str(tmp_path))
    exports.export("partners", df.coalesce(1))
    assert list(records(exports, "partners")) == [
        df.columns,
        *([text or "", "0.10"] for text in texts),
    ]
    assert_same_rows(
        exports.read("partners"), [(text, Decimal("0.10")) for text in texts]
    )

    exports.export("partners", df.limit(0))
    assert list(records(exports, "partners")) == [df.columns]


def test_lossy_export_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(csv_store._CSV_OPTIONS, "ignoreLeadingWhiteSpace", True)
    exports = CsvStore(spark, str(tmp_path))
    with pytest.raises(DataQualityError):
        exports.export("names", spark.range(1).selectExpr("id", "' padded' AS name"))
    assert not exports.exists("names")


@pytest.mark.parametrize(
    ("rows", "filled"),
    [
        ([], (0, 0)),
        ([(None, None)] * 2, (0, 0)),
        ([("a\nb", 1), ("a\nb", 1), ("", None), (None, None)], (3, 2)),
    ],
)
def test_export_receipt_counts_edge_case_rows_without_rereading_files(
    spark, store, tmp_path, monkeypatch, rows, filled
):
    store.replace(
        "awards", make_df(spark, {"gh_office": "string", "latest_fy": "int"}, rows)
    )
    monkeypatch.setattr(
        handover, "_PUBLISHED", {"awards": lambda store, _: store.read("awards")}
    )
    receipts_df = handover.hand_over(
        store, CsvStore(spark, str(tmp_path / "exports")), RUN_DATE
    )
    assert receipts_df.collect() == [
        ("awards", "gh_office", "GH office/division", len(rows), filled[0]),
        ("awards", "latest_fy", "Latest Obligation FY", len(rows), filled[1]),
    ]
    assert receipts_df.dtypes[-2:] == [("row_count", "bigint"), ("filled", "bigint")]
    assert not receipts_df.inputFiles()


def test_every_refreshed_table_is_fully_exported(spark, store, data_root, tmp_path):
    refresh.run_refresh(Inputs(spark, str(data_root / "sf0.001")), store, RUN_DATE)
    exports = CsvStore(spark, str(tmp_path / "exports"))
    receipts = handover.hand_over(store, exports, RUN_DATE).collect()
    assert {row[:1] + row[3:4] for row in receipts} == {
        row[::2] for row in store.read(refresh.MANIFEST).collect()
    }
    for job, read_table in handover._PUBLISHED.items():
        job_receipts, stored_rows = [
            row for row in receipts if row.job == job
        ], read_table(store, RUN_DATE).collect()
        assert next(records(exports, job)) == [row.heading for row in job_receipts]
        assert all(
            row.filled
            == sum(
                stored_row[row.column_name] is not None for stored_row in stored_rows
            )
            for row in job_receipts
        )
    assert {row.column_name for row in receipts if row.heading == row.column_name} == {
        "update_date"
    }
    assert next(records(exports, "new_awards_log"))[-3:] == [
        "Vendor Name",
        "Latest Obligation FY",
        "Date added",
    ]
    assert next(records(exports, "plan_tracker_publish"))[-3:] == [
        "OP Approved",
        "TBD flag",
        "GLAAS Vendor Name",
    ]


def test_clean_removes_unreferenced_parts_and_resumes_after_interruption(
    spark, store, monkeypatch
):
    document = store.document("lookups")
    for num_rows in (1, 2, 3):
        document.replace("table", spark.range(num_rows))
        store.replace_part("snapshots", spark.range(num_rows), label=str(num_rows % 2))
        store.append("log", spark.range(num_rows))
    with stopping_at("log"):
        store.append("log", spark.range(9))
    tables = [(document, "table"), (store, "snapshots"), (store, "log")]
    assert all(table_store.sizes(name)[0] > 0 for table_store, name in tables)

    original_remove = OwnedDirectory.remove

    def remove_and_interrupt(directory):
        original_remove(directory)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedDirectory, "remove", remove_and_interrupt)
        store.clean()
    unused_bytes = sum(table_store.sizes(name)[0] for table_store, name in tables)
    assert (store.clean(), store.clean()) == (unused_bytes, 0)
    assert [table_store.read(name).count() for table_store, name in tables] == [3, 5, 6]
    assert not any(table_store.unused_parts(name) for table_store, name in tables)
    assert store.sizes("log") == (
        0,
        sum(file.stat().st_size for file in Path(store.path("log")).rglob("*.parquet")),
    )


def test_clean_skips_in_progress_writes_and_parts_from_other_writers(spark, store):
    TableStore(spark, store.root).replace("table", spark.range(1))
    store.replace("table", spark.range(2), audit=lambda written_df: store.clean())
    assert store.clean() == 0
    assert store.read("table").count() == 2 and len(store.unused_parts("table")) == 1


def test_temporary_scratch_removes_only_directories_created_in_scope(spark):
    outer_df = materialize(spark.range(2))
    with temporary_scratch():
        (scratch_file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert (
        not Path(scratch_file.removeprefix("file:")).parent.exists()
        and outer_df.count() == 2
    )


def test_cli_applies_count_filters_and_lists_unused_parts(
    spark, store, tmp_path, capsys
):
    line = {
        "record_type": "Implementing Mechanism",
        "partner_name": "TBD",
        "total_planned_funding": 1,
    }
    lines = [
        {**line, "planning_cycle": cycle, "funding_agency": "Corps"}
        for cycle in ("2021 COP", "2022 COP")
    ]
    run_args = [
        "run",
        "count-tbd",
        "--input",
        write_inputs(tmp_path / "inputs", budget_lines=lines),
        "--output",
        store.root,
    ]
    assert cli.main(run_args) == 0 and store.read("budget_tbd_counts").isEmpty()
    assert (
        cli.main(
            [*run_args, "--agency", "Corps", "--excluded-cycle", "2022 COP", "--clean"]
        )
        == 0
    )
    assert store.read("budget_tbd_counts").collect() == [("2021 COP", 1)]
    assert cli.main(["unused", "budget_tbd_counts", "--store", store.root]) == 0
    assert Path(capsys.readouterr().out.strip()).name.startswith("store_part=00000001")
