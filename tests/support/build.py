"""Builders for small test inputs. All data is synthetic."""

import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from grantloom.sources.tables import MONEY, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    MONEY: pa.decimal128(18, 2),
}


def _to_arrow_table(column_types, rows):
    """Convert rows to an Arrow table. Each row is a tuple of all values or a dict of the non-null values."""
    rows = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= column_types.keys() for row in rows)
    columns = {}
    for name, data_type in column_types.items():
        is_auto_increment = name in ("line_id", "file_id")
        values = [
            row.get(name, index if is_auto_increment else None)
            for index, row in enumerate(rows, 1)
        ]
        if data_type == MONEY:
            values = [
                value if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark, column_types, rows):
    """Return a DataFrame with the given ``{column: type}`` schema."""
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )
    return spark.createDataFrame(_to_arrow_table(column_types, rows), schema)


def table(spark, name, rows):
    """Return an input table as a DataFrame; ``line_id`` and ``file_id`` default to the 1-based row number."""
    return make_df(spark, SCHEMAS[name], rows)


def write_inputs(folder, like=None, **tables):
    """Write all input tables to ``folder``. Omitted tables are empty, or symlinked from ``like`` if it is set."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    for name, column_types in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if like and name not in tables:
            path.symlink_to(Path(like) / path.name)
        else:
            write_rows(path, name, tables.get(name, []))
    return str(folder)


def write_rows(path, name, rows):
    """Write rows of an input table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path)


def make_delivery(content, folder="travel", file_name="report.xlsx", day=1, hour=9):
    received_at = datetime(2023, 6, day, hour)
    return {
        "folder": folder,
        "file_name": file_name,
        "received_at": received_at,
        "content": content,
    }


class RawCell(str):
    """Raw cell XML that is written verbatim: the attributes, then ``>``, then the element content."""


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="d\\-mmm\\-yy"/>\
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>\
<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def _links(*targets):
    relationships_xml = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'


def _cell(value):
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    return f"><v>{value}</v>"


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def _rows_to_sheet_xml(rows):
    body = "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{_column_letters(i)}{row_no}" {_cell(v)}</c>'
            for i, v in enumerate(row)
            if v is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row
    )
    return sheet_xml(body)


def sheet_xml(rows):
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"


def workbook(sheets, shared_strings=(), properties="", parts=None):
    """Build an XLSX workbook as bytes from a list of rows or from ``{sheet name: rows}``.

    ``shared_strings`` holds the XML of each shared string, and ``parts`` overrides entire files in the archive.
    Worksheet files are numbered in reverse order to simulate a workbook whose sheets were reordered.
    """
    sheets = sheets if isinstance(sheets, dict) else {"Sheet1": sheets}
    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    archive_entries = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheet_elements}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            *(("worksheet", path) for path in sheet_paths),
            ("styles", "styles.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        **{
            f"xl/{path}": _rows_to_sheet_xml(rows)
            for path, rows in zip(sheet_paths, sheets.values())
        },
        **(parts or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in archive_entries.items():
            if text is not None:
                archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
