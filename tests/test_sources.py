"""Tests for loading workbooks, CSV files and folders. The corrupt files are synthetic."""

import os
import subprocess
import sys
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from grantloom.errors import SchemaError
from grantloom.plans.intake import checks
from grantloom.sources import delimited, deliveries, workbooks, xlsx
from grantloom.sources.delimited import load_csv, read_csv
from grantloom.sources.loads import Field
from grantloom.sources.tables import MONEY, Inputs
from grantloom.sources.workbooks import (
    CellRange,
    HeaderMode,
    SheetLayout,
    load_workbooks,
)
from tests.support.build import (
    RawCell,
    make_delivery,
    sheet_xml,
    table,
    workbook,
    write_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

NAME_AND_AMOUNT_FIELDS = (
    Field("name", "string", "Name"),
    Field("amount", MONEY, "Amount"),
)


def files(spark, *contents):
    return table(
        spark, "export_files", [make_delivery(content) for content in contents]
    )


def load_contents(spark, layout, *contents):
    result = load_workbooks(files(spark, *contents), layout)
    return result.rows.drop("file_name"), result.findings["rejected"].select(
        "file_id", "reason"
    )


def test_decodes_all_cell_types(spark):
    cases = {
        RawCell('t="s"><v>0</v>'): ("text", " rich & text"),
        RawCell('t="s"><v>1</v>'): ("text", "a\rb _x0041_ 😀"),
        RawCell('t="s"><v>9</v>'): ("error", "#VALUE!"),
        RawCell('t="str"><f>A1</f><v>result</v>'): ("text", "result"),
        RawCell("><f>1+1</f><v>2.50</v>"): ("number", "2.50"),
        RawCell('t="e"><v>#N/A</v>'): ("error", "#N/A"),
        RawCell('t="b"><v>0</v>'): ("boolean", "FALSE"),
        RawCell('s="1"><v>44986.99</v>'): ("date", "2023-03-01"),
        RawCell('s="2"><v>1</v>'): ("date", "1899-12-31"),
        RawCell('s="1"><v>1E+30</v>'): ("number", "1E+30"),
        RawCell('s="3"><v>7</v>'): ("number", "7"),
        RawCell('t="d"><v>2023-03-01T10:00:00</v>'): ("date", "2023-03-01"),
        RawCell('s="1">'): None,
        RawCell('t="inlineStr"><is><t></t></is>'): None,
    }
    shared_strings = [
        '<r><t xml:space="preserve"> rich </t></r><r><t>&amp; text</t></r><rPh><t>guide</t></rPh>',
        "<t>a_x000D_b _x005F_x0041_ _xD83D__xDE00_</t>",
    ]
    book = workbook(
        {"Cover": [], "Data": [[], [None] * 26 + list(cases)]}, shared_strings
    )
    expected = [
        (1, 2, "Data", 2, col_no, *cell)
        for col_no, cell in enumerate(cases.values(), 27)
        if cell
    ]
    assert_same_rows(workbooks.load_cells(files(spark, book)).rows, expected)


def test_handles_missing_cell_references_and_1904_date_system(spark):
    sheet = sheet_xml(
        '<row><c><v>1</v></c><c s="1"><v>1</v></c></row><row><c r="C2"/><c><v>2</v></c></row>'
    )
    book = workbook(
        [],
        properties='<workbookPr date1904="1"/>',
        parts={"xl/worksheets/sheet1.xml": sheet},
    )
    cells = workbooks.load_cells(files(spark, book)).rows.select(
        "row_no", "col_no", "value"
    )
    assert_same_rows(cells, [(1, 1, "1"), (1, 2, "1904-01-02"), (2, 4, "2")])


def test_cells_incompatible_with_column_type_become_null(spark):
    dtypes = ["string", MONEY, "int", "bigint", "double", "date", "boolean"]
    day = date(2023, 3, 1)
    cases = [
        (" 12 ", ["12", None, None, None, None, None, None]),
        (Decimal("-2.675"), ["-2.675", Decimal("-2.68"), -2, -2, -2.675, None, None]),
        (Decimal("1E+17"), ["1E+17", None, None, 10**17, 1e17, None, None]),
        (
            RawCell("><v>1E-999999999</v>"),
            ["1E-999999999", None, None, None, None, None, None],
        ),
        (day, ["44986", None, None, None, None, day, None]),
        (True, ["TRUE", None, None, None, None, None, True]),
    ]
    layout = SheetLayout(
        tuple(Field(f"c{i}", dtype) for i, dtype in enumerate(dtypes)),
        header=HeaderMode.NONE,
    )
    blank_rows = [["  "], [RawCell('t="e"><v>#REF!</v>')]]
    rows, _ = load_contents(
        spark,
        layout,
        workbook([[cell] * len(dtypes) for cell, _ in cases] + blank_rows),
    )
    assert_same_rows(
        rows, [(1, row_no, *values) for row_no, (_, values) in enumerate(cases, 1)]
    )


def test_invalid_files_are_rejected_entirely_without_failing_the_load(spark):
    valid_book = workbook(
        {"Data": [["Amount", "Other", " Name ", "Name"], [5, 0, "left", "right"]]}
    )
    truncated_sheet = sheet_xml('<row><c t="inlineStr"><is><t>Name</t></is></c></row>')[
        :-20
    ]
    external_entity_sheet = '<!DOCTYPE worksheet SYSTEM "other.dtd">' + sheet_xml(
        "&other;"
    )
    cases = {
        None: "empty",
        b"": "empty",
        b"<html>Session expired</html>": "unreadable",
        valid_book[:-30]: "unreadable",
        workbook(
            {"Data": []}, parts={"xl/worksheets/sheet1.xml": truncated_sheet}
        ): "unreadable",
        workbook({"Data": []}, parts={"xl/worksheets/sheet1.xml": None}): "unreadable",
        workbook(
            {"Data": []}, parts={"xl/worksheets/sheet1.xml": external_entity_sheet}
        ): "unreadable",
        workbook({"data": []}): "missing_sheet",
        workbook({"Data": []}): "missing_heading",
        workbook({"Data": [["Name", "amount"], ["x", 1]]}): "missing_heading",
        workbook({"Data": [[], ["Name", "Amount"], ["x", 1]]}): "missing_heading",
    }
    rows, rejected = load_contents(
        spark,
        SheetLayout(NAME_AND_AMOUNT_FIELDS, CellRange("Data")),
        valid_book,
        *cases,
    )
    assert_same_rows(rows, [(1, 2, "left", 5)])
    assert_same_rows(rejected, enumerate(cases.values(), 2))


def test_allow_missing_reports_missing_and_unknown_headers(spark):
    book = workbook([["Note", "Name"], ["only a note"], [None, "x"]])
    result = load_workbooks(
        files(spark, book), SheetLayout(NAME_AND_AMOUNT_FIELDS, allow_missing=True)
    )
    assert_same_rows(result.rows.drop("file_name"), [(1, 3, "x", None)])
    assert result.findings["headings"].drop("file_name").collect() == [
        (1, ["Amount"], ["Note"])
    ]


def test_long_sheet_uses_header_below_banner_and_blank_rows(spark):
    data_rows = [[f"line {i}", i] for i in range(6000)]
    book = workbook(
        [
            ["Name", "Amount"],
            [],
            [" ", RawCell('t="e"><v>#N/A</v>')],
            ["Name", "Amount"],
            *data_rows,
        ]
    )
    layout = SheetLayout(
        NAME_AND_AMOUNT_FIELDS, CellRange(first_row=2), HeaderMode.FIRST_FILLED_ROW
    )
    assert_same_rows(
        load_contents(spark, layout, book)[0],
        [(1, i + 5, *row) for i, row in enumerate(data_rows)],
    )


def test_one_extra_value_rejects_entire_long_headerless_sheet(spark):
    narrow_book = workbook([["banner", 1, "wide"], ["x", 1, " "]])
    wide_book = workbook([["x", 1]] * 1200 + [["x", 1, None, 0]])
    layout = SheetLayout(
        NAME_AND_AMOUNT_FIELDS, CellRange(first_row=2), HeaderMode.NONE
    )
    rows, rejected = load_contents(spark, layout, narrow_book, wide_book)
    assert_same_rows(rows, [(1, 2, "x", 1)])
    assert_same_rows(rejected, [(2, "too_wide")])


def test_ignores_cells_outside_range(spark):
    sheet = [
        ["scratch"],
        ["Name", "Name", "Amount"],
        ["outside", "inside", 1, 9],
        [None, "below", 2],
    ]
    layout = SheetLayout(NAME_AND_AMOUNT_FIELDS, CellRange.parse("'it''s a/b'!B2:C3"))
    assert_same_rows(
        load_contents(spark, layout, workbook({"it's a/b": sheet}))[0],
        [(1, 3, "inside", 1)],
    )


def test_read_text_cell_returns_null_for_non_text_values(spark):
    books = [
        workbook({"P": [["label", value]]}) for value in (" 7/3/2023 ", 45110, None)
    ]
    texts = workbooks.read_text_cell(
        files(spark, *books, None), CellRange.parse("P!B1"), "text"
    )
    assert_same_rows(
        texts.drop("file_name"), [(1, "7/3/2023"), (2, None), (3, None), (4, None)]
    )


def test_column_of_whitespace_and_errors_is_inferred_as_empty(spark):
    book = workbook(
        [
            ["Blank", "Mixed", "Blank", 7],
            [" ", True, "x", "x"],
            [RawCell('t="e"><v>#N/A</v>'), 1],
        ]
    )
    kinds = workbooks.infer_column_kinds(files(spark, book)).select(
        "heading", "kind", "cells"
    )
    assert_same_rows(kinds, [("Blank", "empty", 0), ("Mixed", "number", 2)])


def test_infers_layout_from_all_files(spark):
    day = date(2023, 3, 1)
    files_df = files(
        spark,
        workbook([["Cost ($)", "When?", "Code", "Unused"], [1.5, day, 7]]),
        workbook(
            [["Cost ($)", "When?", "Code", "Unused", "v1.2"], [2, None, "x", " ", True]]
        ),
    )
    rows = load_workbooks(files_df, workbooks.infer_layout(files_df)).rows.drop(
        "file_name", "row_no"
    )
    assert [dtype for _, dtype in rows.dtypes[1:]] == [
        "double",
        "date",
        "string",
        "string",
        "boolean",
    ]
    assert_same_rows(
        rows, [(1, 1.5, day, "7", None, None), (2, 2.0, None, "x", None, True)]
    )


def test_pickled_decoder_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((xlsx.decode, xlsx.Workbook, workbook({"Data": []})))
    script = (
        "import pickle, sys; sys.modules['grantloom'] = None; "
        "_, open_workbook, content = pickle.load(sys.stdin.buffer); assert open_workbook(content).sheets"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_csv_handles_quoting_line_endings_and_malformed_records(spark):
    long_text = 'say ""hi"",\n' * 50_000
    text = (
        '\ufeff\r\nName,"Amount"\r\n"a, ""b""\r\nc",1.005\n\n\t007 ," -2 "\r\nNA,\n"",NA\n5" pipe,"1,000"\n'
        f'short\nlong,1,2\n"{long_text}.",1e3'
    )
    result = load_csv(
        files(spark, text.encode(), b"Amount,Name\n1,x", b"", None),
        NAME_AND_AMOUNT_FIELDS,
    )
    expected = [
        ('a, "b"\r\nc', Decimal("1.01")),
        ("007", -2),
        (None, None),
        (None, None),
        ('5" pipe', None),
        (long_text.replace('""', '"') + ".", None),
    ]
    assert_same_rows(result.rows, [(1, *row) for row in expected])
    rejected = result.findings["rejected"].select("file_id", "reason")
    assert_same_rows(rejected, [(2, "wrong_header"), (3, "empty"), (4, "empty")])
    assert_same_rows(
        result.findings["malformed"].select("file_id", "record"),
        [(1, "short"), (1, "long,1,2")],
    )
    assert_same_rows(result.findings["unparsable"], [("name", 0), ("amount", 2)])


def test_csv_type_parsing_is_strict(spark):
    fields = [Field("b", "boolean"), Field("i", "int"), Field("d", "date"), Field("t")]
    content = b"b,i,d,t\ntRuE,+07,2024-02-29,x\nyes,1.0,2023-02-29,\xff\n0,99999999999,2023-7-3,x"
    expected = [
        (True, 7, date(2024, 2, 29), "x"),
        (None, None, None, "\ufffd"),
        (None, None, None, "x"),
    ]
    assert_same_rows(
        load_csv(files(spark, content), fields).rows, [(1, *row) for row in expected]
    )


def test_read_csv_applies_same_parsing_rules_to_files_on_disk(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        b'\xef\xbb\xbfName,Amount\r\n"a ""b""\nc", 1.005 \r\n NA ,x\r\n'
    )
    (tmp_path / "swapped.csv").write_text("Amount,Name\n1,x\n")
    rows = read_csv(
        spark, str(tmp_path / "good.csv"), NAME_AND_AMOUNT_FIELDS, line_breaks=True
    )
    assert_same_rows(rows, [('a "b"\nc', Decimal("1.01")), (None, None)])
    assert_same_rows(
        read_csv(spark, str(tmp_path / "swapped.csv"), NAME_AND_AMOUNT_FIELDS),
        [("x", 1)],
    )
    with pytest.raises(SchemaError):
        read_csv(spark, str(tmp_path / "good.csv"), [Field("other")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), NAME_AND_AMOUNT_FIELDS, line_breaks=True
        ).collect()


def test_manually_maintained_input_can_be_csv(spark, tmp_path):
    text = 'note,vendor_name,award_number,original_coding\nchecked,"Two\nlines",007,\n'
    (tmp_path / "award_register.csv").write_text(text, encoding="utf-8-sig")
    register = Inputs(spark, str(tmp_path)).table("award_register")
    assert_same_rows(register, [("007", "Two\nlines", None)])
    assert_same_rows(register.select("award_number"), [("007",)])


def test_csv_input_without_multiline_records_is_split_across_partitions(
    spark, tmp_path
):
    (tmp_path / "award_register.csv").write_text(
        "award_number,vendor_name,original_coding\n" + "A1,Ana,TB\n" * 500
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        register = Inputs(spark, str(tmp_path), split_csv=True).table("award_register")
        partition_ids = [
            row.task
            for row in register.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        ]
    assert len(partition_ids) == 500 and len(set(partition_ids)) > 3


def test_read_folder_preserves_file_names_and_ignores_session_time_zone(
    spark, tmp_path
):
    path = tmp_path / "travel" / "a + b (100% résumé) %20.v1.xlsx"
    path.parent.mkdir()
    path.write_bytes(b"bytes")
    os.utime(path, (86_400, 86_400))
    with spark_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        actual = deliveries.read_folder(spark, str(tmp_path)).drop("file_id").collect()
    assert actual == [("travel", path.name, datetime(1970, 1, 2), b"bytes")]


def test_selects_latest_delivery_even_if_empty(spark):
    rows = [
        make_delivery(b"late", day=2),
        make_delivery(None, day=2),
        make_delivery(b"early"),
        make_delivery(b"x", "other"),
    ]
    assert_same_rows(
        deliveries.newest(table(spark, "export_files", rows)).select("file_id"),
        [(2,), (4,)],
    )


def test_missing_input_or_declared_column_raises(spark, tmp_path):
    write_rows(tmp_path / "trips.parquet", "award_register", [])
    with pytest.raises(SchemaError, match="trips lacks the columns"):
        Inputs(spark, str(tmp_path)).table("trips")
    with pytest.raises(FileNotFoundError):
        Inputs(spark, str(tmp_path)).table("subawards")


@pytest.mark.parametrize("broken_file", [0, 1, 2])
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda arrow_table: arrow_table.drop_columns("vendor_name"),
            "lacks the columns",
        ),
        (
            lambda arrow_table: arrow_table.set_column(1, "vendor_name", pa.array([7])),
            "unfit types",
        ),
    ],
)
def test_validates_schema_of_every_parquet_file(
    spark, tmp_path, broken_file, damage, complaint
):
    paths = [
        tmp_path / "award_register.parquet" / f"part [{i}] 100%.parquet"
        for i in range(3)
    ]
    for path in paths:
        write_rows(path, "award_register", [("A1", "Vendor", None)])
    assert Inputs(spark, str(tmp_path)).table("award_register").count() == 3
    pq.write_table(damage(pq.read_table(paths[broken_file])), paths[broken_file])
    with pytest.raises(
        SchemaError, match=rf"{complaint}.*vendor_name.*part \[{broken_file}\]"
    ):
        Inputs(spark, str(tmp_path)).table("award_register")


def test_validates_schema_of_every_csv_file(spark, tmp_path):
    (tmp_path / "award_register.csv").mkdir()
    (tmp_path / "award_register.csv" / "a.csv").write_text(
        "award_number,vendor_name,original_coding\n1,2,3\n"
    )
    (tmp_path / "award_register.csv" / "b.csv").write_text(
        "award_number,vendor_name\n1,2\n"
    )
    with pytest.raises(SchemaError, match="original_coding.*b.csv"):
        Inputs(spark, str(tmp_path)).require("award_register")


def test_validates_empty_and_hidden_files_on_disk(spark, tmp_path):
    contents = {
        "a.xlsx": workbook([[1]]),
        "_b.xlsx": workbook([[2]]),
        ".c": b"junk",
        "d.xlsx": b"",
    }
    for folder in ("travel", "_inbox/travel", "nothing"):
        (tmp_path / folder).mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "travel" / name).write_bytes(content)
    (tmp_path / "_inbox" / "travel" / "e.xlsx").write_bytes(workbook([[3]]))
    results = checks.validate_files(
        checks.inspect_files(deliveries.read_folder(spark, str(tmp_path)))
    )
    expected = {
        "a.xlsx": "ok",
        "_b.xlsx": "ok",
        ".c": "unreadable",
        "d.xlsx": "empty",
        "e.xlsx": "ok",
    }
    assert_same_rows(results.select("file_name", "verdict"), expected.items())


def test_exponent_limit_ignores_leading_zeros(spark):
    book = workbook(
        [
            ["Name", "Amount"],
            *([n, RawCell(f"><v>{n}</v>")] for n in ("1E+0003", "5E-0001", "1E+01000")),
        ]
    )
    rows, _ = load_contents(spark, SheetLayout(NAME_AND_AMOUNT_FIELDS), book)
    assert_same_rows(
        rows,
        [
            (1, 2, "1E+0003", 1000),
            (1, 3, "5E-0001", Decimal("0.5")),
            (1, 4, "1E+01000", None),
        ],
    )


@pytest.mark.parametrize("records", [1, 2, 3])
def test_csv_chunks_split_on_record_boundaries_not_quoted_newlines(
    spark, monkeypatch, records
):
    monkeypatch.setattr(delimited, "CHUNK_RECORDS", records)
    content = b'Name,Amount\n"a\nb",1\r\n\r\n"\nc"",\n",2\nshort\n\xef\xbb\xbfd,4\n'
    files_df = files(spark, content, b"Wrong\n1\n2\n3\n4", b"\xef\xbb\xbf")
    result = load_csv(files_df, NAME_AND_AMOUNT_FIELDS)
    assert_same_rows(
        result.rows, [(1, "a\nb", 1), (1, '\nc",\n', 2), (1, "\ufeffd", 4)]
    )
    assert_same_rows(
        result.findings["malformed"].select("record_no", "record"), [(3, "short")]
    )
    assert_same_rows(
        result.findings["rejected"].select("file_id", "reason"),
        [(2, "wrong_header"), (3, "wrong_header")],
    )
    assert all(
        len(row.chunk) < len(content)
        for row in delimited._split_into_chunks(files_df).collect()
    )
