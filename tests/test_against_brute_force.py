"""Compare queries that read raw files with plain Python reference readers of the same files.

End-to-end jobs are tested by writing the reference reader's rows as an input table and running the
published table's SQL against it.
"""

from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq

from grantloom.functions import queries as functions
from grantloom.plans.awards import queries as awards
from grantloom.plans.awards import sql as awards_sql
from grantloom.plans.budget import queries as budget
from grantloom.plans.budget import sql as budget_sql
from grantloom.plans.intake import queries as intake
from grantloom.plans.operating_plan import queries as plan
from grantloom.plans.operating_plan import sql as plan_sql
from grantloom.plans.portfolio import queries as portfolio
from grantloom.plans.subawards import queries as subawards
from grantloom.plans.subawards import sql as subawards_sql
from grantloom.plans.travel import queries as travel
from grantloom.sources import layouts
from grantloom.sources import queries as sources
from tests.support import brute_force as plain
from tests.support.build import write_inputs
from tests.support.compare import assert_matches_sql, assert_same_rows, connect


def budget_sheet_rows(file):
    cells = plain.read_sheet(file) or {}
    header_row = min(
        (row for (row, _), cell in cells.items() if row > 8 and plain.typed(cell)),
        default=0,
    )
    return plain.extract_rows_by_header(cells, header_row, layouts.BUDGET.fields)


def budget_rows(files):
    rows = [
        (file["file_id"], *row) for file in files for row in budget_sheet_rows(file)
    ]
    return [row for row in rows if row[2] not in (None, plain.FOOTER)]


def obligation_rows(files):
    return [
        (file["file_id"], row_no, plain.stem(file)[-2:], *values)
        for file in files
        for row_no, *values in plain.extract_rows_by_header(
            plain.read_sheet(file), 1, layouts.OBLIGATIONS.fields, True
        )
    ]


def parse_report_time(file):
    cell = (plain.read_sheet(file, "Parameters") or {}).get((7, 2))
    text = plain.typed(cell) if cell and cell[0] == "text" else None
    formats = [
        f"%m/%d/{year} {time}"
        for year in ("%Y", "%y")
        for time in ("%H:%M:%S", "%I:%M:%S %p")
    ]
    return text, plain.parse_date(text and text.replace("-", "/"), *formats)


def plan_sheet_rows(file):
    fields = (
        layouts.CURRENT_PLAN
        if file["folder"] == "plan_current"
        else layouts.APPROVED_PLAN
    ).fields
    cells = plain.read_sheet(file) or {}
    if any(
        row > 11 and column > len(fields) and plain.typed(c)
        for (row, column), c in cells.items()
    ):
        return []
    return plain.extract_rows(cells, 11, range(1, 12), fields)


def plan_rows(files):
    rows = []
    for file in files:
        version = file["folder"].removeprefix("plan_")
        for row_no, *values in plan_sheet_rows(file):
            if version == "approved":
                values.insert(6, None)
            rows.append((file["file_id"], row_no, version, *values))
    return rows


def status_sheet_rows(file):
    cells = plain.read_sheet(file, "upd w/Bureau & PA") or {}
    cells_in_range = {
        (row, column): c
        for (row, column), c in cells.items()
        if 3 <= row <= 5172 and column <= 23
    }
    return plain.extract_rows_by_header(cells_in_range, 3, layouts.STATUS.fields)


def feed_rows(files):
    return [
        row
        for file in files
        for row in plain.read_csv_rows(file, layouts.SUBAWARD_FEED)
    ]


def read_travel_rows(data_dir):
    return [
        (file["file_name"], *row, plain.parse_date(plain.stem(file)[-10:], "%Y-%m-%d"))
        for file in plain.newest(plain.deliveries(data_dir, "travel"))
        for row in plain.extract_rows_by_header(
            plain.read_sheet(file), 1, layouts.TRAVEL.fields
        )
    ]


def assign_line_ids(rows):
    """Replace ``file_id`` and ``row_no`` with a sequential ``line_id`` ordered by those columns."""
    return [
        (line_id, *row[2:])
        for line_id, row in enumerate(sorted(rows, key=lambda row: row[:2]))
    ]


def scan_deliveries(data_dir, folder, read_rows):
    files = plain.deliveries(data_dir, folder)
    return [
        (file["file_id"], file["file_name"], *row)
        for file in files
        for row in read_rows(file)
    ]


def test_workbook_scans(spark, sample):
    def read_summary_rows(file):
        return plain.extract_rows_by_header(
            plain.read_sheet(file, "Data"), 1, layouts.AWARD_SUMMARY.fields
        )

    def read_text_rows(file):
        return plain.extract_rows_by_header(
            plain.read_sheet(file), 1, layouts.OBLIGATIONS.as_text().fields, True
        )

    for query, folder, read_rows in [
        (sources.scan_workbook, "award_summary", read_summary_rows),
        (sources.scan_skip_banner, "budget", budget_sheet_rows),
        (sources.scan_positional_names, "plan_approved", plan_sheet_rows),
        (sources.scan_cell_range, "status", status_sheet_rows),
        (sources.scan_all_text, "obligations", read_text_rows),
    ]:
        expected = scan_deliveries(sample, folder, read_rows)
        assert expected
        assert_same_rows(query(spark, sample), expected)


def test_budget_load(spark, sample):
    expected = budget_rows(plain.deliveries(sample, "budget"))
    assert_same_rows(budget.budget_workbook_load(spark, sample), expected)


def test_obligation_load(spark, sample):
    expected = obligation_rows(plain.deliveries(sample, "obligations"))
    assert_same_rows(awards.obligation_workbook_load(spark, sample), expected)


def test_report_times(spark, sample):
    files = plain.deliveries(sample, "obligations")
    expected = [
        (file["file_id"], file["file_name"], *parse_report_time(file)) for file in files
    ]
    assert_same_rows(awards.workbook_as_of_dates(spark, sample), expected)
    assert_same_rows(
        functions.parse_mdy_date(spark, sample),
        Counter(row[3] for row in expected).items(),
    )


def test_plan_load(spark, sample):
    expected = plan_rows(plain.deliveries(sample, "plan_current", "plan_approved"))
    assert_same_rows(plan.plan_workbook_load(spark, sample), expected)


def test_status_load(spark, sample):
    rows = scan_deliveries(sample, "status", status_sheet_rows)
    expected = [(row[0], *row[2:]) for row in rows if isinstance(row[8], Decimal)]
    assert_same_rows(plan.status_range_load(spark, sample), expected)


def test_feed_load(spark, sample):
    expected = feed_rows(plain.deliveries(sample, "subawards"))
    assert_same_rows(subawards.subaward_csv_load(spark, sample), expected)
    assert_same_rows(sources.scan_csv(spark, sample), expected)


def test_vendor_load(spark, sample):
    pair_counts = Counter()
    for file in plain.deliveries(sample, "award_summary"):
        rows = plain.extract_rows_by_header(
            plain.read_sheet(file, "Data"), 1, layouts.AWARD_VENDORS.fields
        )
        pair_counts.update({row[1:] for row in rows})
    vendor_counts = Counter(award for award, _ in pair_counts)
    expected = [
        (award, vendor, file_count, vendor_counts[award] > 1)
        for (award, vendor), file_count in pair_counts.items()
    ]
    assert_same_rows(awards.award_vendor_load(spark, sample), expected)


def test_workbook_cells(spark, sample):
    expected = [
        (
            file["file_id"],
            sheet_no,
            sheet_name,
            *position,
            cell_type,
            str(plain.parse_serial_date(value)) if cell_type == "date" else value,
        )
        for file in plain.deliveries(sample)
        if file["folder"] != "subawards"
        for sheet_no, (sheet_name, cells) in enumerate(
            (plain.sheets(file["content"]) or {}).items(), 1
        )
        for position, (cell_type, value) in cells.items()
    ]
    assert_same_rows(intake.workbook_cells(spark, sample), expected)


def test_column_types(spark, sample):
    type_precedence = ["empty", "boolean", "date", "number", "text"]
    file_counts, cell_counts = Counter(), Counter()
    for file in plain.deliveries(sample, "obligations", "travel"):
        cells = plain.read_sheet(file) or {}
        text_cells = {
            position: cell for position, cell in cells.items() if cell[0] == "text"
        }
        for header, column in plain.headings(text_cells, 1).items():
            cell_types = [
                cell[0]
                for (r, c), cell in cells.items()
                if r > 1 and c == column and plain.typed(cell)
            ]
            key = (
                file["folder"],
                header,
                max(cell_types, key=type_precedence.index, default="empty"),
            )
            file_counts[key] += 1
            cell_counts[key] += len(cell_types)
    type_counts = Counter(key[:2] for key in file_counts if key[2] != "empty")
    expected = [
        (*key, file_counts[key], cell_counts[key], type_counts[key[:2]] > 1)
        for key in file_counts
    ]
    assert_same_rows(intake.workbook_column_types(spark, sample), expected)


def test_intake_validation_statuses(spark, sample):
    required_sheets = {
        "obligations": "Parameters",
        "status": "upd w/Bureau & PA",
        "award_summary": "Data",
    }
    files = plain.deliveries(sample)
    latest_file_ids = {file["file_id"] for file in plain.newest(files)}
    expected = []
    for file in files:
        content, is_csv = file["content"] or b"", file["folder"] == "subawards"
        sheets = None if is_csv else plain.sheets(content)
        if not content:
            status = "empty"
        elif not (
            content.removeprefix(b"\xef\xbb\xbf").startswith(b"COR/AOR Name,")
            if is_csv
            else sheets
        ):
            status = "unreadable"
        elif (
            file["folder"] in required_sheets
            and required_sheets[file["folder"]] not in sheets
        ):
            status = "missing_sheet"
        elif file["file_id"] not in latest_file_ids:
            status = "superseded"
        elif any(
            other["file_id"] < file["file_id"] and other["content"] == content
            for other in files
        ):
            status = "repeat"
        else:
            status = "ok"
        file_key = file["folder"], file["file_name"]
        expected.append(
            (file["file_id"], *file_key, status, len(content), sheets and len(sheets))
        )
    assert_same_rows(intake.export_intake_check(spark, sample), expected)


def test_award_job(spark, sample, tmp_path):
    files = plain.newest(plain.deliveries(sample, "obligations"))
    as_of = max(
        filter(
            None,
            (
                parse_report_time(file)[1]
                for file in files
                if plain.stem(file).endswith("HL")
            ),
        )
    )
    input_dir = write_inputs(
        tmp_path, like=sample, obligations=assign_line_ids(obligation_rows(files))
    )
    statement = f"SELECT * REPLACE (DATE '{as_of}' AS as_of_date) FROM ({awards_sql.PRIME_AWARDS})"
    assert_matches_sql(awards.award_job(spark, sample), statement, input_dir)


def test_budget_job(spark, sample, tmp_path):
    rows = budget_rows(plain.newest(plain.deliveries(sample, "budget")))
    input_dir = write_inputs(tmp_path, like=sample, budget_lines=assign_line_ids(rows))
    assert_matches_sql(
        budget.budget_job(spark, sample), budget_sql.MECHANISMS, input_dir
    )


def test_plan_job(spark, sample, tmp_path):
    rows = plan_rows(
        plain.newest(plain.deliveries(sample, "plan_current", "plan_approved"))
    )
    input_dir = write_inputs(tmp_path, like=sample, plan_lines=assign_line_ids(rows))
    statement = f"SELECT * EXCLUDE (line_id) FROM ({plan_sql.TRACKER})"
    assert_matches_sql(plan.plan_job(spark, sample), statement, input_dir)


def test_plan_history_job(spark, sample, tmp_path):
    def read_lines_as_of(run_date):
        files = plain.deliveries(sample, "plan_current", "plan_approved")
        return assign_line_ids(
            plan_rows(
                plain.newest(
                    [
                        file
                        for file in files
                        if str(file["received_at"].date()) <= run_date
                    ]
                )
            )
        )

    changes_df = plan.plan_history_job(spark, sample)
    assert changes_df.where("run_date = '2023-03-01'").isEmpty()
    for old, new in pairwise(["2023-03-01", "2023-05-01", "2023-07-03"]):
        input_dir = write_inputs(
            tmp_path / new,
            like=sample,
            plan_lines=read_lines_as_of(old),
            plan_lines_later=read_lines_as_of(new),
        )
        assert_matches_sql(
            changes_df.where(f"run_date = '{new}'").drop("run_date"),
            plan_sql.TRACKER_CHANGES,
            input_dir,
        )


def test_manual_files_import(spark, sample):
    files = plain.newest(pq.read_table(f"{sample}/hand_kept_files.parquet").to_pylist())
    imported_rows = intake.hand_kept_files_import(spark, sample).collect()
    assert imported_rows
    for name, layout in layouts.MANUAL_LAYOUTS.items():
        sheets = (plain.read_sheet(file, layout.cells.sheet) for file in files)
        assert_same_rows(
            [
                [row[field.name] for field in layout.fields]
                for row in imported_rows
                if row.table_name == name
            ],
            [
                row[1:]
                for cells in sheets
                for row in plain.extract_rows_by_header(cells, 1, layout.fields)
            ],
        )


def test_review_job(spark, sample, tmp_path):
    rows = feed_rows(plain.newest(plain.deliveries(sample, "subawards")))
    input_dir = write_inputs(tmp_path, like=sample, subawards=[row[1:] for row in rows])
    statement = f"""
        SELECT 'subaward' AS queue, * FROM ({subawards_sql.QUEUE_SNAPSHOT}) UNION ALL BY NAME
        SELECT 'award' AS queue, * RENAME (date_added AS run_date) FROM ({subawards_sql.NEW_AWARDS})
    """
    assert_matches_sql(subawards.review_job(spark, sample), statement, input_dir)


def test_travel_job(spark, sample):
    assert_same_rows(travel.travel_job(spark, sample), read_travel_rows(sample))


def test_full_refresh(spark, sample):
    statements = {
        "budget_matrix_publish": budget_sql.MATRIX,
        "budget_mechanisms_publish": budget_sql.MECHANISMS,
        "prime_awards_publish": awards_sql.PRIME_AWARDS,
        "new_subawards_snapshot": subawards_sql.QUEUE_SNAPSHOT,
        "new_awards_log": subawards_sql.AWARD_LOG,
        "plan_tracker_publish": plan_sql.TRACKER,
    }
    with connect(sample) as connection:
        counts = {
            job: len(connection.sql(statement)) for job, statement in statements.items()
        }
    counts["travel_job"] = len(read_travel_rows(sample))
    expected = [(job, "2023-07-03", count) for job, count in counts.items()]
    assert_same_rows(portfolio.full_refresh_run(spark, sample), expected)
