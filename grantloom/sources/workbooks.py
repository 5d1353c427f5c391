"""Load Excel workbooks into a single typed DataFrame.

Executors decode the workbooks into blocks of raw rows. Each block includes its sheet's first non-empty row,
so column resolution, file validation and type casting all run per block without a further shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from grantloom.errors import SchemaError
from grantloom.functions.names import quote_identifier
from grantloom.operators.columns import derive_column_once, require_distinct_names
from grantloom.sources import xlsx
from grantloom.sources.loads import REJECTION_COLUMNS, Field, LoadResult

cloudpickle.register_pickle_by_value(xlsx)

MAX_COLUMNS = 16_384
_MAX_ROW = 2**31 - 1

# Maps cell kinds to Spark types, from narrowest to widest. A mixed column takes the widest kind present.
KIND_TYPES = {
    "boolean": "boolean",
    "date": "date",
    "number": "double",
    "text": "string",
}

_CELL_TYPE = "struct<kind: string, value: string>"
_ROW_TYPE = f"struct<row_no: int, cells: map<int, {_CELL_TYPE}>>"
_BLOCK_SCHEMA = (
    "reason string, detail string, sheet_names array<string>, sheet_no int, sheet_name string, "
    f"head {_ROW_TYPE}, width int, rows array<{_ROW_TYPE}>, note {_CELL_TYPE}"
)
_A1_RANGE = re.compile(r"(?:'(.+)'!|(.+)!)?([A-Z]+)(\d+)(?::([A-Z]+)(\d+))?")


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range. ``sheet`` is a name, a 1-based index, or ``None`` for all sheets."""

    sheet: int | str | None = 1
    first_row: int = 1
    last_row: int = _MAX_ROW
    first_column: int = 1
    last_column: int = MAX_COLUMNS

    @classmethod
    def parse(cls, text: str) -> CellRange:
        """Parse A1 notation such as ``B7`` or ``'My sheet'!A3:W99``."""
        match = _A1_RANGE.fullmatch(text)
        if not match:
            raise ValueError(f"{text!r} is not a cell range")
        quoted_sheet, unquoted_sheet, left, top, right, bottom = match.groups()
        sheet = quoted_sheet.replace("''", "'") if quoted_sheet else unquoted_sheet or 1
        first_column = xlsx.column_number(left)
        last_column = xlsx.column_number(right or left)
        return cls(sheet, int(top), int(bottom or top), first_column, last_column)


_NO_SHEET = CellRange(sheet=0)


class HeaderMode(Enum):
    """Location of the header row within a cell range."""

    FIRST_ROW = auto()
    FIRST_FILLED_ROW = auto()
    NONE = auto()


@dataclass(frozen=True)
class SheetLayout:
    """The schema and location of a table within a workbook.

    With a header row, columns are matched by name in any order, using the leftmost of any duplicates.
    A file with a missing column is rejected, unless ``allow_missing`` is set, which fills it with nulls.
    Without a header row, fields are mapped by position and files with extra columns are rejected.
    ``note`` is an optional metadata cell anywhere in the workbook, whose text is read along with the table.
    """

    fields: tuple[Field, ...]
    cells: CellRange = CellRange()
    header: HeaderMode = HeaderMode.FIRST_ROW
    allow_missing: bool = False
    note: CellRange | None = None

    def as_text(self) -> SheetLayout:
        """Return a copy of the layout that reads every column as a string."""
        return replace(
            self, fields=tuple(replace(f, data_type="string") for f in self.fields)
        )


def load_workbooks(files: DataFrame, layout: SheetLayout) -> LoadResult:
    """Load workbooks into rows of ``file_id``, ``file_name``, ``row_no`` and the layout's fields.

    Strings are trimmed. Empty strings, error cells and values that cannot be cast become null,
    and all-null rows are dropped. Invalid files are reported as rejected and never fail the load.
    """
    is_headerless = layout.header is HeaderMode.NONE
    blocks = _scan(files, layout.cells, measure=is_headerless, note=layout.note)
    if is_headerless:
        resolved_blocks = _locate_by_position(blocks, layout, _names(layout.fields))
        findings = {"rejected": _rejected(resolved_blocks)}
    else:
        resolved_blocks = _locate_by_heading(blocks, layout)
        findings = {
            "rejected": _rejected(resolved_blocks),
            "headings": _find_heading_mismatches(resolved_blocks),
        }
    if layout.note:
        findings["notes"] = blocks.selectExpr(
            "file_id", "file_name", f"{_text_cell_expr('note')} AS note"
        ).distinct()
    return LoadResult(
        _to_typed_rows(resolved_blocks, layout.fields, "file_name"), findings, (blocks,)
    )


def load_by_folder(files: DataFrame, layouts: Mapping[str, SheetLayout]) -> LoadResult:
    """Load headerless workbooks in a single pass, using a separate layout for each folder.

    Rows contain ``file_id``, ``folder``, ``row_no`` and the union of all layouts' fields. Fields missing
    from a file's layout are null. Files in other folders are ignored.
    """
    cell_ranges = {layout.cells for layout in layouts.values()}
    if len(cell_ranges) != 1 or any(
        layout.header is not HeaderMode.NONE for layout in layouts.values()
    ):
        raise ValueError("the layouts must be headerless and share one cell range")
    cell_range = cell_ranges.pop()
    fields = list(
        dict.fromkeys(field for layout in layouts.values() for field in layout.fields)
    )
    source_columns = F.coalesce(
        *(
            F.when(F.col("folder") == folder, _names(layout.fields))
            for folder, layout in layouts.items()
        )
    )
    blocks = _scan(
        files.where(F.col("folder").isin(*layouts)), cell_range, measure=True
    )
    resolved_blocks = _locate_by_position(
        blocks, SheetLayout(tuple(fields), cell_range), source_columns
    )
    return LoadResult(
        _to_typed_rows(resolved_blocks, fields, "folder"),
        {"rejected": _rejected(resolved_blocks)},
        (blocks,),
    )


def load_cells(
    files: DataFrame, cell_range: CellRange = CellRange(sheet=None)
) -> LoadResult:
    """Load workbooks as one row per populated cell, with its coordinates, ``kind`` and ``value``.

    Strings are not trimmed and numbers keep their stored precision. Dates are formatted as ``yyyy-MM-dd``;
    out-of-range dates are returned as numbers.
    """
    blocks = _scan(files, cell_range)
    sheet_columns = ("file_id", "sheet_no", "sheet_name")
    rows = (
        blocks.selectExpr(*sheet_columns, "inline(rows)")
        .selectExpr(*sheet_columns, "row_no", "explode(cells) AS (col_no, cell)")
        .selectExpr("*", f"CAST({_cast_cell_expr('cell', 'date')} AS string) AS day")
        .selectExpr(
            *sheet_columns,
            "row_no",
            "col_no",
            "IF(cell.kind = 'date' AND day IS NULL, 'number', cell.kind) AS kind",
            "coalesce(day, cell.value) AS value",
        )
    )
    return LoadResult(rows, {"rejected": _rejected(blocks)}, (blocks,))


def read_text_cell(files: DataFrame, cell: CellRange, output_column: str) -> DataFrame:
    """Return the trimmed text of one cell for each file, or null if the cell contains no text."""
    text_expr = f"{_text_cell_expr('note')} AS {quote_identifier(output_column)}"
    return _scan(files, _NO_SHEET, note=cell).selectExpr(
        "file_id", "file_name", text_expr
    )


def with_sheet_names(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``sheet_names``, which is null if the file is not a valid workbook."""
    return _scan(files, _NO_SHEET).select(*files.drop("content").columns, "sheet_names")


def infer_column_kinds(
    files: DataFrame,
    cell_range: CellRange = CellRange(),
    header_mode: HeaderMode = HeaderMode.FIRST_ROW,
) -> DataFrame:
    """Return the inferred ``kind`` and the count of non-empty ``cells`` for each file and text header.

    The kind is the widest of :data:`KIND_TYPES` found in the column, or ``empty`` if it has no values.
    """
    kinds_expr = f"array({', '.join(map(repr, ['empty', *KIND_TYPES]))})"
    has_value = f"{_cast_cell_expr('cell', 'string')} IS NOT NULL"
    widest_kind_index = (
        f"CAST(max(IF({has_value}, array_position({kinds_expr}, cell.kind), 1)) AS int)"
    )
    group_keys = ("file_id", "folder", "col_no", "heading")
    return (
        _with_header(_scan(files, cell_range), cell_range, header_mode)
        .withColumn(
            "header",
            F.expr("map_filter(header, (at, _) -> head.cells[at].kind = 'text')"),
        )
        .selectExpr("*", "explode(header) AS (col_no, heading)")
        .where(f"col_no = {_heading_position_expr('heading')}")
        .selectExpr(*group_keys, "header_row", "inline(rows)")
        .selectExpr(*group_keys, "IF(row_no > header_row, cells[col_no], NULL) AS cell")
        .groupBy(*group_keys)
        .agg(
            F.expr(f"element_at({kinds_expr}, {widest_kind_index}) AS kind"),
            F.expr(f"count_if({has_value}) AS cells"),
        )
    )


def infer_layout(
    files: DataFrame,
    cell_range: CellRange = CellRange(),
    header_mode: HeaderMode = HeaderMode.FIRST_ROW,
) -> SheetLayout:
    """Infer a layout from a full scan of all files, for exports with no declared layout.

    Columns are named after their headers, and columns missing from a file are filled with nulls.
    """
    headers = (
        infer_column_kinds(files, cell_range, header_mode)
        .groupBy("heading")
        .agg(F.min("col_no").alias("col_no"), F.collect_set("kind").alias("kinds"))
        .orderBy("col_no", "heading")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(headers) <= MAX_COLUMNS:
        raise SchemaError(
            f"the files must have between 1 and {MAX_COLUMNS} different headings"
        )
    require_distinct_names(row.heading for row in headers)

    def get_widest_type(kinds: list[str]) -> str:
        return next(
            (KIND_TYPES[kind] for kind in reversed(KIND_TYPES) if kind in kinds),
            "string",
        )

    fields = tuple(
        Field(row.heading, get_widest_type(row.kinds), row.heading) for row in headers
    )
    return SheetLayout(fields, cell_range, header_mode, allow_missing=True)


def _scan(
    files: DataFrame,
    cell_range: CellRange,
    *,
    measure: bool = False,
    note: CellRange | None = None,
) -> DataFrame:
    """Decode ``content`` into blocks of rows from the cell range, or a rejection ``reason`` on failure."""
    block_schema = StructType.fromDDL(_BLOCK_SCHEMA)
    row_range = range(cell_range.first_row, cell_range.last_row + 1)
    note_position = note and (note.sheet, note.first_row, note.first_column)
    selection = xlsx.CellSelection(
        cell_range.sheet,
        row_range,
        range(cell_range.first_column, cell_range.last_column + 1),
        measure,
        note_position,
    )
    decode = partial(
        xlsx.decode, block_type=to_arrow_type(block_schema), wanted=selection
    )
    output_schema = StructType([*files.drop("content").schema, *block_schema])
    # Decoding costs far more than shuffling the compressed bytes, so repartition first to balance the work.
    return files.repartition("file_id").mapInArrow(decode, output_schema)


def _with_header(
    blocks: DataFrame, cell_range: CellRange, header_mode: HeaderMode
) -> DataFrame:
    """Add ``header``, a map of column number to header text, and its row number as ``header_row``."""
    is_header = (
        "true"
        if header_mode is HeaderMode.FIRST_FILLED_ROW
        else f"head.row_no = {cell_range.first_row}"
    )
    headers_expr = f"transform_values(head.cells, (_, cell) -> {_cast_cell_expr('cell', 'string')})"
    return blocks.selectExpr(
        "*",
        f"coalesce(IF({is_header}, {headers_expr}, NULL), map()) AS header",
        "head.row_no AS header_row",
    )


def _heading_position_expr(header_expr: str) -> str:
    return f"array_min(map_keys(map_filter(header, (_, text) -> text = {header_expr})))"


def _locate_by_heading(blocks: DataFrame, layout: SheetLayout) -> DataFrame:
    """Resolve the ``positions`` of the layout's columns by header name."""
    resolved_blocks = (
        _with_header(blocks, layout.cells, layout.header)
        .withColumn(
            "wanted", F.lit([field.heading or field.name for field in layout.fields])
        )
        .selectExpr(
            "*",
            f"transform(wanted, heading -> {_heading_position_expr('heading')}) AS positions",
            "array_except(wanted, map_values(header)) AS missing_headings",
            "array_except(array_compact(map_values(header)), wanted) AS unknown_headings",
        )
    )
    if layout.allow_missing:
        return resolved_blocks
    detail_expr = "array_join(missing_headings, '; ')"
    return _mark_rejected(
        resolved_blocks, "size(missing_headings) > 0", "missing_heading", detail_expr
    )


def _names(fields: Sequence[Field]) -> Column:
    return F.lit([field.name for field in fields])


def _locate_by_position(
    blocks: DataFrame, layout: SheetLayout, source_columns: Column
) -> DataFrame:
    """Resolve the layout's column ``positions`` from their order in ``source_columns``, offset by the range start."""
    column_offset = layout.cells.first_column - 1
    positions_expr = f"transform(wanted, name -> int(nullif(array_position(present, name), 0)) + {column_offset})"
    resolved_blocks = blocks.withColumns(
        {"wanted": _names(layout.fields), "present": source_columns}
    )
    resolved_blocks = resolved_blocks.selectExpr(
        "*", f"{positions_expr} AS positions", "0 AS header_row"
    )
    return _mark_rejected(
        resolved_blocks,
        f"width > {column_offset} + size(present)",
        "too_wide",
        "'a value lies in column ' || width",
    )


def _to_typed_rows(
    resolved_blocks: DataFrame, fields: Sequence[Field], lineage_column: str
) -> DataFrame:
    """Explode accepted blocks into rows of ``file_id``, ``lineage_column``, ``row_no`` and the typed fields."""
    metadata_columns = ("file_id", lineage_column, "row_no")
    raw_rows = (
        resolved_blocks.where("reason IS NULL")
        .selectExpr(
            "file_id", lineage_column, "positions", "header_row", "inline(rows)"
        )
        .where("row_no > header_row")
        .selectExpr(
            *metadata_columns,
            *(
                f"cells[positions[{index}]] AS cell_{index}"
                for index in range(len(fields))
            ),
        )
    )
    cast_exprs = (
        f"{_cast_cell_expr(f'cell_{index}', f.data_type)} AS {quote_identifier(f.name)}"
        for index, f in enumerate(fields)
    )
    return (
        derive_column_once(
            raw_rows, "typed", F.expr(f"struct({', '.join(cast_exprs)})")
        )
        .where(
            " OR ".join(
                f"typed.{quote_identifier(field.name)} IS NOT NULL" for field in fields
            )
        )
        .selectExpr(*metadata_columns, "typed.*")
    )


def _mark_rejected(
    blocks: DataFrame, condition: str, reason: str, detail_expr: str
) -> DataFrame:
    """Set ``reason`` and ``detail`` on blocks that match ``condition`` and are not already rejected."""
    should_reject = f"reason IS NULL AND {condition}"
    return blocks.selectExpr(
        "* EXCEPT (reason, detail)",
        f"IF({should_reject}, '{reason}', reason) AS reason",
        f"IF({should_reject}, {detail_expr}, detail) AS detail",
    )


def _find_heading_mismatches(resolved_blocks: DataFrame) -> DataFrame:
    return (
        resolved_blocks.where(
            "sheet_no IS NOT NULL AND size(missing_headings) + size(unknown_headings) > 0"
        )
        .select("file_id", "file_name", "missing_headings", "unknown_headings")
        .distinct()
    )


def _rejected(blocks: DataFrame) -> DataFrame:
    return blocks.where("reason IS NOT NULL").select(*REJECTION_COLUMNS).distinct()


def _text_cell_expr(cell: str) -> str:
    return f"IF({cell}.kind = 'text', {_cast_cell_expr(cell, 'string')}, NULL)"


def _cast_cell_expr(cell: str, data_type: str) -> str:
    """Return a SQL expression that casts a raw cell to ``data_type``."""
    kind, value = f"{cell}.kind", f"{cell}.value"
    # Treat exponents of 1000 or more as null: no spreadsheet produces them, and a decimal cast would expand every digit.
    numeric_value = f"IF({kind} = 'number' AND {value} NOT RLIKE '[eE][+-]?0*[1-9][0-9]{{3}}', {value}, NULL)"
    if data_type == "string":
        return f"IF({kind} = 'error' OR trim({value}) = '', NULL, trim({value}))"
    if data_type == "boolean":
        return f"IF({kind} = 'boolean', {value} = 'TRUE', NULL)"
    if data_type == "date":
        serial_days = f"floor(try_cast({value} AS double))"
        is_valid_date = f"{serial_days} BETWEEN -693593 AND 2958465 AND NOT isnan(try_cast({value} AS double))"
        return f"IF({kind} = 'date' AND {is_valid_date}, DATE '1899-12-30' + int({serial_days}), NULL)"
    if data_type in ("int", "bigint"):
        return f"try_cast(try_cast({numeric_value} AS decimal(38,19)) AS {data_type})"
    if data_type == "double":
        return f"nanvl(try_cast({numeric_value} AS double), NULL)"
    if data_type.startswith("decimal"):
        return f"try_cast({numeric_value} AS {data_type})"
    raise SchemaError(f"workbook cells cannot be read as {data_type}")
