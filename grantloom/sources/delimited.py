"""Readers for CSV files with a header row, from deliveries or from disk.

Both readers trim fields and treat an empty field or ``NA`` as null. A value that cannot be cast to
its column's type becomes null, and its row is kept.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from grantloom.errors import SchemaError
from grantloom.functions.logic import first_match
from grantloom.functions.names import quote_identifier, quote_identifiers
from grantloom.functions.text import MISSING_TEXT
from grantloom.operators.columns import derive_column_once, require_columns
from grantloom.sources.loads import REJECTION_COLUMNS, Field, LoadResult

# Spark's CSV source reads paths, not binary columns, so deliveries are tokenized with these regexes.
# All quantifiers are possessive, so matching takes linear time and constant stack for any field length.
_QUOTED_PATTERN = r'[ \t]*+"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

CHUNK_RECORDS = 1000
_BATCH_BYTES = 4 << 20

# Accepted formats per type; Spark's casts alone would also accept "yes" or "2023-7".
_TYPE_PATTERNS = {
    "boolean": r"(?i:TRUE|FALSE)",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def load_csv(files: DataFrame, fields: Sequence[Field]) -> LoadResult:
    """Parse CSV deliveries into rows with ``file_id`` and the given fields.

    Files whose header does not exactly match the fields' headings are ``rejected``. Records with the
    wrong field count are quarantined as ``malformed``, and ``unparsable`` counts the cast failures
    per column.
    """
    records = derive_column_once(
        _parse_records(files, fields), "fields", _split_fields(F.col("record"))
    )
    valid_records = records.where(f"size(fields) = {len(fields)}")
    raw_exprs = [f"fields[{index}]" for index in range(len(fields))]
    cast_failure_counts = valid_records.selectExpr(
        *map(_cast_failure_count_expr, raw_exprs, fields)
    )
    findings = {
        "rejected": records.where("reason IS NOT NULL").select(*REJECTION_COLUMNS),
        "malformed": records.where(
            f"reason IS NULL AND size(fields) <> {len(fields)}"
        ).selectExpr(
            "file_id", "file_name", "record_no", "size(fields) AS field_count", "record"
        ),
        "unparsable": cast_failure_counts.unpivot(
            [], None, "column_name", "unparsable_values"
        ),
    }
    return LoadResult(
        valid_records.selectExpr("file_id", *map(_cast_column_expr, raw_exprs, fields)),
        findings,
        (records,),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Read the given fields from CSV files on disk by header name; a malformed record fails the query.

    Suitable for files too large for one task, since Spark splits them. Setting ``line_breaks`` allows
    newlines in quoted fields but makes the files non-splittable.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        ignoreLeadingWhiteSpace=True,
        multiLine=line_breaks,
    )
    source_columns = [field.heading or field.name for field in fields]
    require_columns(raw_df, source_columns, path)
    return raw_df.selectExpr(
        *map(_cast_column_expr, quote_identifiers(source_columns), fields)
    )


def _parse_records(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per ``record`` after the header, or a single row with the ``reason`` for a rejected file."""
    header, chunk = (
        F.make_valid_utf8(F.col(name).cast("string")) for name in ("header", "chunk")
    )
    rejection_reason = first_match(
        (F.isnull("header"), "empty"),
        (
            _split_fields(header)
            != F.lit([field.heading or field.name for field in fields]),
            "wrong_header",
        ),
    )
    records = F.when(
        F.isnull("reason"),
        F.array_remove(F.regexp_extract_all(chunk, F.lit(_RECORD_PATTERN)), ""),
    )
    # Chunking is cheap but parsing is not, so rebalance first to spread a large file's chunks across tasks.
    return (
        _split_into_chunks(files)
        .hint("rebalance")
        .withColumn("reason", rejection_reason)
        .withColumn("detail", F.when(F.col("reason") == "wrong_header", header))
        .select(
            *REJECTION_COLUMNS,
            "first_record",
            F.posexplode_outer(records).alias("offset", "record"),
        )
        .selectExpr(
            *REJECTION_COLUMNS,
            "first_record + coalesce(offset, 0) AS record_no",
            "record",
        )
        .where("IF(reason IS NULL, record_no > 0, record_no = 0)")
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into chunks of up to :data:`CHUNK_RECORDS` whole records, each with the file's ``header``.

    A task holds the content of the current file and at most one batch of chunks in memory.
    """
    chunk_size = CHUNK_RECORDS
    record_pattern = re.sub(r"\((?!\?)", "(?:", _RECORD_PATTERN)
    header_regex = re.compile(record_pattern.encode())
    chunk_regex = re.compile(rf"(?!\Z)(?:{record_pattern}){{1,{chunk_size}}}+".encode())
    chunk_type = pa.struct(
        {"header": pa.binary(), "first_record": pa.int32(), "chunk": pa.binary()}
    )

    def iter_chunks(content: bytes | None) -> Iterator[tuple[bytes | None, int, bytes]]:
        if not content or content == BOM_UTF8:
            yield (b"" if content else None), 0, b""
            return
        start = len(BOM_UTF8) * content.startswith(BOM_UTF8)
        header = header_regex.match(content, start)[0].lstrip(b"\r\n")
        for index, chunk_match in enumerate(chunk_regex.finditer(content, start)):
            yield header, index * chunk_size, chunk_match[0]

    def build_batch(
        file_metadata: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        columns = [*file_metadata.columns, *pa.array(chunks, chunk_type).flatten()]
        return pa.record_batch(
            columns, names=[*file_metadata.schema.names, *chunk_type.names]
        )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.drop_columns("content")
            file_indices = []
            chunks = []
            buffered_bytes = 0
            for index, content in enumerate(batch["content"]):
                for chunk in iter_chunks(content.as_py()):
                    file_indices.append(index)
                    chunks.append(chunk)
                    buffered_bytes += len(chunk[-1])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(file_metadata.take(file_indices), chunks)
                        file_indices, chunks, buffered_bytes = [], [], 0
            if chunks:
                yield build_batch(file_metadata.take(file_indices), chunks)

    files = files.select("file_id", "folder", "file_name", "content")
    return files.mapInArrow(
        split_files,
        StructType([*files.drop("content").schema, *from_arrow_type(chunk_type)]),
    )


def _split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted, trimmed fields."""
    quote_char, whitespace = F.lit('"'), F.lit(" \t")

    def clean_field(field: Column) -> Column:
        trimmed = F.btrim(field, whitespace)
        unquoted = F.replace(
            F.regexp_replace(trimmed, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            quote_char,
        )
        return F.when(
            F.startswith(trimmed, quote_char), F.btrim(unquoted, whitespace)
        ).otherwise(trimmed)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
        ),
        clean_field,
    )


def _cast_failure_count_expr(raw: str, field: Field) -> str:
    return f"count({_cast_expr(raw, 'string')}) - count({_cast_expr(raw, field.data_type)}) AS {quote_identifier(field.name)}"


def _cast_column_expr(raw: str, field: Field) -> str:
    return f"{_cast_expr(raw, field.data_type)} AS {quote_identifier(field.name)}"


def _cast_expr(raw: str, data_type: str) -> str:
    """Return a SQL expression that casts a raw field to ``data_type``, yielding null if it is missing or invalid."""
    trimmed = rf"btrim({raw}, ' \t')"
    if data_type == "string":
        return f"IF({trimmed} IN ('', '{MISSING_TEXT}'), NULL, {trimmed})"
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0])
    if pattern is None:
        raise SchemaError(f"CSV fields cannot be read as {data_type}")
    return rf"IF({trimmed} RLIKE r'\A{pattern}\z', try_cast({trimmed} AS {data_type}), NULL)"
