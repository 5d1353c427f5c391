"""End-to-end CLI tests, from a folder of raw files to an exported table."""

import csv

import pytest

from grantloom import cli
from grantloom.sources import layouts
from tests.support.build import workbook

pytestmark = pytest.mark.usefixtures("spark")


def test_publishes_and_exports_table_from_raw_files(store, tmp_path):
    path = tmp_path / "raw" / "travel" / "trips + partners_2023-06-30.xlsx"
    path.parent.mkdir(parents=True)
    path.write_bytes(
        workbook([[field.heading for field in layouts.TRAVEL.fields], ["T1", 'A, "B"']])
    )

    path_args = [
        "--input",
        str(tmp_path),
        "--deliveries",
        str(tmp_path / "raw"),
        "--output",
        store.root,
    ]
    assert cli.main(["run", "travel", *path_args]) == 0
    export_args = [
        "export",
        "travel",
        "--store",
        store.root,
        "--to",
        str(tmp_path / "csv"),
    ]
    assert cli.main(export_args) == 0
    assert cli.main(export_args) == 1, "an existing folder is never overwritten"

    files = (tmp_path / "csv").glob("*.csv")
    (row,) = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    assert (row["benefitting_country"], row["update_date"]) == ('A, "B"', "2023-06-30")


def test_run_date_is_passed_to_job(store, data_root):
    path_args = ["--input", str(data_root / "sf0.001"), "--output", store.root]
    assert (
        cli.main(
            ["run", "review", *path_args, "--run-date", "2024-02-29", "--only-once"]
        )
        == 0
    )
    assert store.labels("subaward_queue") == ["2024-02-29"]


def test_query_command_publishes_result(store, data_root):
    path_args = ["--input", str(data_root / "sf0.001"), "--output", store.root]
    assert cli.main(["query", "award_offices", *path_args]) == 0
    assert not store.read("award_offices").isEmpty()


def test_missing_input_is_reported_without_traceback(store, tmp_path, capsys):
    assert (
        cli.main(["run", "budget", "--input", str(tmp_path), "--output", store.root])
        == 1
    )
    assert "reference_tabs.parquet" in capsys.readouterr().err


def test_streaming_job_requires_directory_source(store, data_root, capsys):
    assert cli.main(
        [
            "run",
            "follow-trips",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            store.root,
        ]
    )
    assert "must be a folder" in capsys.readouterr().err


def test_rejects_flag_not_supported_by_job(store, tmp_path):
    with pytest.raises(SystemExit, match="budget does not take --only-once"):
        cli.main(
            [
                "run",
                "budget",
                "--input",
                str(tmp_path),
                "--output",
                store.root,
                "--only-once",
            ]
        )


def test_list_command_describes_every_job_and_query(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 + len(cli.JOBS) + len(
        cli.discover_queries()
    )
