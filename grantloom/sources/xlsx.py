"""Parse .xlsx bytes into raw cells, the only ingestion step with no built-in Spark function.

This code runs inside Spark tasks and only extracts cells. Column resolution, type casting and file validation
are DataFrame operations in :mod:`grantloom.sources.workbooks`. The module imports nothing from the
package, so it can be serialized with its tasks and need not be installed on the executors.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

Cell = tuple[str, str]
Row = tuple[int, dict[int, Cell]]

_BLOCK_ROWS = 500
_BATCH_ROWS = 5_000

# IDs of the built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_FORMAT_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_EXCEL_EPOCH = date(1899, 12, 30)
_EPOCH_1904_OFFSET_DAYS = 1462


@dataclass(frozen=True)
class CellSelection:
    """The cell range to read from one sheet (by name or position) or from all sheets (``None``).

    If ``measure`` is set, blocks also include the sheet's ``width``, which requires a second pass over long sheets.
    If ``note`` is set, they also include the cell at that sheet, row and column.
    """

    sheet: int | str | None
    rows: range
    columns: range
    measure: bool = False
    note: tuple[int | str, int, int] | None = None


def decode(
    batches: Iterable[pa.RecordBatch], block_type: pa.StructType, wanted: CellSelection
) -> Iterator[pa.RecordBatch]:
    """Expand the ``content`` column into one record per parsed block, passing the other columns through."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        source_indices, blocks, buffered_rows = [], [], 0
        for index, content in enumerate(batch["content"]):
            for block in _iter_blocks(content.as_py(), wanted):
                source_indices.append(index)
                blocks.append(block)
                buffered_rows += len(block.get("rows", ()))
                if buffered_rows >= _BATCH_ROWS:
                    yield _build_record_batch(
                        passthrough.take(source_indices), pa.array(blocks, block_type)
                    )
                    source_indices, blocks, buffered_rows = [], [], 0
        if blocks:
            yield _build_record_batch(
                passthrough.take(source_indices), pa.array(blocks, block_type)
            )


def _build_record_batch(
    passthrough: pa.RecordBatch, blocks: pa.StructArray
) -> pa.RecordBatch:
    names = [*passthrough.schema.names, *(field.name for field in blocks.type)]
    return pa.record_batch([*passthrough.columns, *blocks.flatten()], names=names)


def _iter_blocks(content: bytes | None, wanted: CellSelection) -> Iterator[dict]:
    """Split the selected sheets into blocks of rows. Every file yields at least one block."""
    if not content:
        yield {"reason": "empty"}
        return
    try:
        workbook = Workbook(content)
    except Exception as error:
        # A corrupt file can raise zip, zlib, XML, lookup or Unicode errors.
        yield {"reason": "unreadable", "detail": ascii(error)}
        return
    sheet_names = [name for name, _ in workbook.sheets]
    sheet_numbers = [
        number
        for number, name in enumerate(sheet_names, 1)
        if wanted.sheet in (None, number, name)
    ]
    file_metadata = {
        "sheet_names": sheet_names,
        "note": wanted.note and workbook.cell_at(*wanted.note),
    }
    if not sheet_numbers:
        yield {**file_metadata, "reason": "missing_sheet", "detail": str(wanted.sheet)}
    for sheet_no in sheet_numbers if wanted.sheet is None else sheet_numbers[:1]:
        name, part = workbook.sheets[sheet_no - 1]
        rows = workbook.rows(part, wanted)
        block = list(islice(rows, _BLOCK_ROWS))
        bounds = _find_sheet_bounds(
            block if len(block) < _BLOCK_ROWS else workbook.rows(part, wanted),
            wanted.measure,
        )
        sheet_metadata = {
            **file_metadata,
            "sheet_no": sheet_no,
            "sheet_name": name,
            **bounds,
        }
        yield {**sheet_metadata, "rows": block}
        while block := list(islice(rows, _BLOCK_ROWS)):
            yield {**sheet_metadata, "rows": block}


def _find_sheet_bounds(rows: Iterable[Row], measure: bool) -> dict:
    """Find the first populated row and, with ``measure``, the last populated column, ignoring spaces and errors."""
    first_row, width = None, 0
    for row in rows:
        populated_cols = [
            col_no
            for col_no, (kind, value) in row[1].items()
            if kind != "error" and value.strip(" ")
        ]
        if populated_cols and not measure:
            return {"head": row}
        if populated_cols:
            first_row = first_row or row
            width = max(width, *populated_cols)
    return {"head": first_row, "width": width}


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: A is 1 and AB is 28."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """An .xlsx reader. Every sheet is validated on open, so a corrupt workbook is never partially read."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        root = self._parse(workbook_part)
        relationships = self._links(workbook_part)
        self.sheets: list[tuple[str, str]] = []
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            self.sheets.append((sheet.attrib["name"], relationships[rel_id][1]))
            self._verify(relationships[rel_id][1])
        if not self.sheets:
            raise ValueError("the workbook has no sheets")

        parts = dict(relationships.values())
        self._strings = (
            list(self._shared_strings(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )

    def rows(self, part: str, wanted: CellSelection) -> Iterator[Row]:
        """Stream a sheet's selected cells as ``(row, {column: (kind, value)})``."""
        row_no = 0
        with self._zip.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if not element.tag.endswith("}row"):
                    continue
                row_ref = element.get("r", "")
                row_no = (
                    int(row_ref)
                    if row_ref.isdecimal() and len(row_ref) < 10
                    else row_no + 1
                )
                namespace, cells, col_no = element.tag.removesuffix("row"), {}, 0
                for cell in element:
                    letters = cell.get("r", "").rstrip("0123456789")
                    col_no = column_number(letters) if letters else col_no + 1
                    try:
                        kind, value = self._cell(cell, namespace)
                    except (ValueError, IndexError):
                        kind, value = "error", "#VALUE!"
                    if value and col_no in wanted.columns:
                        cells[col_no] = (kind, value)
                element.clear()
                if cells and row_no in wanted.rows:
                    yield row_no, cells

    def cell_at(self, sheet: int | str, row_no: int, col_no: int) -> Cell | None:
        """Return one cell from a sheet given by name or position, or ``None`` if the sheet or cell is missing."""
        parts = [
            part
            for sheet_no, (name, part) in enumerate(self.sheets, 1)
            if sheet in (sheet_no, name)
        ]
        selection = CellSelection(
            sheet, range(row_no, row_no + 1), range(col_no, col_no + 1)
        )
        return next(
            (
                cells[col_no]
                for part in parts[:1]
                for _, cells in self.rows(part, selection)
            ),
            None,
        )

    def _shared_strings(self, part: str) -> Iterator[str]:
        with self._zip.open(part) as stream:
            events = ElementTree.iterparse(stream, ("start", "end"))
            _, root = next(events)
            for event, element in events:
                if event == "end" and element.tag.endswith("}si"):
                    yield _join_text_runs(element)
                    root.clear()

    def _cell(self, cell: ElementTree.Element, namespace: str) -> Cell:
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            return "text", "".join(map(_join_text_runs, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v", "")
        if cell_type == "str" or not value:
            return "text", _unescape(value)
        if cell_type == "s":
            return "text", self._strings[int(value)]
        if cell_type == "b":
            return "boolean", "TRUE" if value.strip() in ("1", "true") else "FALSE"
        if cell_type == "e":
            return "error", value
        if cell_type == "d":
            return "date", str((date.fromisoformat(value[:10]) - _EXCEL_EPOCH).days)
        if cell.get("s", "0") not in self._date_styles:
            return "number", value
        return "date", (
            f"{float(value) + _EPOCH_1904_OFFSET_DAYS:.15g}"
            if self._from_1904
            else value
        )

    def _verify(self, part: str) -> None:
        """Raise if a part is malformed XML or declares a DOCTYPE, which valid workbooks never do."""

        def reject_doctype(*_: object) -> None:
            raise ValueError(f"{part} declares a document type")

        parser = expat.ParserCreate(namespace_separator="}")
        parser.StartDoctypeDeclHandler = reject_doctype
        with self._zip.open(part) as stream:
            parser.ParseFile(stream)

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target path."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic runs."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    return _unescape(
        "".join(
            node.text or ""
            for run in runs
            for node in run.iter()
            if node.tag.endswith("}t")
        )
    )


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which encode UTF-16 code units that XML cannot represent."""
    if "_x" not in text:
        return text
    return _ESCAPE_PATTERN.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            _FORMAT_DATE_CODE.search(format_code)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }
