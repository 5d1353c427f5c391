"""Simple, unoptimised reference readers for delivered files. They share no code with the Spark loaders."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

FOOTER = "Office of U.S. Foreign Assistance Resources"
CENT = Decimal("0.01")


@cache
def deliveries(data_dir, *folders):
    files = pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
    return [file for file in files if not folders or file["folder"] in folders]


def newest(files):
    sorted_files = sorted(
        files, key=lambda file: (file["received_at"], file["file_id"])
    )
    return list(
        {(file["folder"], file["file_name"]): file for file in sorted_files}.values()
    )


def stem(file):
    return file["file_name"].rsplit(".", 1)[0]


def parse_date(text, *formats):
    for pattern in formats:
        try:
            return datetime.strptime(text or "", pattern).date()
        except ValueError:
            pass
    return None


def _extract_text(element, tag):
    runs = (
        "".join(node.data for node in text_element.childNodes)
        for text_element in element.getElementsByTagName(tag)
    )
    return "".join(
        re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), run)
        for run in runs
    )


@cache
def sheets(content):
    """Return ``{sheet name: {(row, column): (cell type, value)}}``, or None for an unreadable file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        try:
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )
        except (KeyError, ExpatError):
            return []

    shared_strings = [
        _extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    date_format_ids = {"14"} | {
        custom_format.getAttribute("numFmtId")
        for custom_format in find_elements("styles.xml", "numFmt")
        if "yy" in custom_format.getAttribute("formatCode")
    }
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
    }

    workbook = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = workbook[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                26**power * (ord(c) - 64) for power, c in enumerate(letters[::-1])
            )
            storage_type = cell.getAttribute("t")
            value = _extract_text(cell, "v") or _extract_text(cell, "t")
            cell_type = {
                "s": "text",
                "str": "text",
                "inlineStr": "text",
                "b": "boolean",
                "e": "error",
            }.get(
                storage_type,
                (
                    "date"
                    if format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids
                    else "number"
                ),
            )
            if value and storage_type in ("s", "b"):
                value = (shared_strings if storage_type == "s" else ["FALSE", "TRUE"])[
                    int(value)
                ]
            if value:
                cells[int(row), column] = cell_type, value
    return workbook


def read_sheet(file, name=None):
    workbook = sheets(file["content"])
    return workbook and workbook.get(name or next(iter(workbook)))


def parse_serial_date(serial):
    return date(1899, 12, 30) + timedelta(days=int(Decimal(serial)))


def typed(cell, data_type="string"):
    cell_type, value = cell or ("error", None)
    if data_type == "string":
        return None if cell_type == "error" else value.strip(" ") or None
    if data_type == cell_type == "date":
        return parse_serial_date(value)
    if data_type == cell_type == "boolean":
        return value == "TRUE"
    if cell_type != "number" or data_type in ("date", "boolean"):
        return None
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 10**16)
    if abs(Decimal(value)) >= limit:
        return None
    return (
        int(Decimal(value))
        if "int" in data_type
        else Decimal(value).quantize(CENT, ROUND_HALF_UP)
    )


def headings(cells, header_row):
    """Map each header name to the index of the leftmost column with that name."""
    header_cells = sorted(
        ((c, typed(cell)) for (r, c), cell in cells.items() if r == header_row),
        reverse=True,
    )
    return {heading: column for column, heading in header_cells if heading}


def extract_rows(cells, after_row, columns, fields):
    """Return ``(row number, values...)`` for each row below ``after_row`` with at least one non-null value."""
    rows = (
        (
            row,
            *(
                typed(cells.get((row, column)), field.data_type)
                for column, field in zip(columns, fields)
            ),
        )
        for row in sorted({row for row, _ in cells if row > after_row})
    )
    return [row for row in rows if any(value is not None for value in row[1:])]


def extract_rows_by_header(cells, header_row, fields, allow_missing=False):
    column_by_heading = headings(cells or {}, header_row)
    columns = [column_by_heading.get(field.heading) for field in fields]
    if not cells or (None in columns and not allow_missing):
        return []
    return extract_rows(cells, header_row, columns, fields)


def parse_csv_value(text, data_type):
    text = text.strip(" \t")
    if text in ("", "NA"):
        return None
    if data_type == "boolean":
        return {"TRUE": True, "FALSE": False}.get(text.upper())
    if data_type == "int":
        return int(text) if re.fullmatch(r"[+-]?\d{1,9}", text) else None
    if data_type == "date":
        return parse_date(text, "%Y-%m-%d") if len(text) == 10 else None
    if data_type == "string":
        return text
    return (
        Decimal(text).quantize(CENT, ROUND_HALF_UP)
        if re.fullmatch(r"[+-]?\d+(\.\d*)?", text)
        else None
    )


def read_csv_rows(file, fields):
    text = (file["content"] or b"").decode("utf-8-sig", "replace")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    if header != [field.heading for field in fields]:
        return []
    return [
        (
            file["file_id"],
            *(
                parse_csv_value(text, field.data_type)
                for text, field in zip(record, fields)
            ),
        )
        for record in records
        if len(record) == len(fields)
    ]
