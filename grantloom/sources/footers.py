"""Validate every file of an input table against the declared schema.

Spark infers a table's schema from one file and silently returns nulls for columns missing from the
others. To catch this, executors read every file's footer, and one file per distinct schema is validated.
If PyArrow cannot open the files, Spark's own readers are used to find mismatches. In both cases, the
number of Spark jobs is independent of the number of files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache, reduce
from io import BufferedReader
from operator import or_
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantloom.errors import SchemaError
from grantloom.filesystem import HadoopPath

# Maps each declared type to the other file types that Spark can read as that type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}

# One sentinel per type, chosen so that Parquet min/max statistics can usually rule it out.
_SENTINEL_VALUES = {
    "string": "'\U0010fffd'",
    "bigint": f"{2**63 - 1}L",
    "int": f"{2**31 - 1}",
    "decimal": "-9999999999999999.99",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30'",
    "boolean": "true",
}


def validate_file_schemas(
    spark: SparkSession, path: str, expected_schema: Mapping[str, str], table: str
) -> None:
    """Raise :class:`SchemaError` if a file at or under ``path`` has a missing column or an incompatible type."""
    is_csv = path.endswith(".csv")
    for file in (
        _sample_file_per_schema(spark, path, expected_schema, is_csv)
        if HadoopPath(spark, path).is_folder()
        else [path]
    ):
        file_schema = _read_file_schema(
            spark, file, is_csv, HadoopPath(spark, file).modified_at()
        )
        partition_columns = re.findall(r"/([^/=]+)=", file)
        if missing := [
            name
            for name in expected_schema
            if name not in file_schema and name not in partition_columns
        ]:
            raise SchemaError(
                f"the input table {table} lacks the columns {missing} in {file}"
            )
        incompatible = {
            name: file_schema[name]
            for name in expected_schema.keys() & file_schema
            if not _is_compatible_type(file_schema[name], expected_schema[name])
        }
        if incompatible and not is_csv:
            raise SchemaError(
                f"the input table {table} has the unfit types {incompatible} in {file}"
            )


def _sample_file_per_schema(
    spark: SparkSession, folder: str, expected_schema: Mapping[str, str], is_csv: bool
) -> list[str]:
    def read_fingerprint(path: str) -> bytes | None:
        try:
            filesystem, fs_path = fs.FileSystem.from_uri(
                quote(path, safe="/:@").replace("s3a:", "s3:", 1)
            )
            with filesystem.open_input_file(fs_path) as file:
                if is_csv:
                    return BufferedReader(file).readline()
                return (
                    parquet.read_schema(file).remove_metadata().serialize().to_pybytes()
                )
        except (OSError, pa.ArrowException):
            # PyArrow cannot access or parse this file, so fall back to Spark's readers.
            return None

    @F.arrow_udf("binary")
    def fingerprint_udf(paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_fingerprint(path) for path in paths.to_pylist()], pa.binary()
        )

    files = spark.read.format("binaryFile").load(folder).select("path")
    samples = (
        files.groupBy(fingerprint_udf("path").alias("layout"))
        .agg(F.min("path").alias("path"))
        .collect()
    )
    paths = {sample.path for sample in samples}
    if any(sample.layout is None for sample in samples):
        fallback_samples = (
            _sample_file_per_header(spark, folder)
            if is_csv
            else _find_file_missing_columns(spark, folder, expected_schema)
        )
        paths |= {unquote(row.path) for row in fallback_samples.dropna().collect()}
    return sorted(paths)


def _sample_file_per_header(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(folder).where("_metadata.file_block_start = 0")
    lines = lines.selectExpr(
        "_metadata.file_path AS path",
        "value",
        "monotonically_increasing_id() AS serial",
    )
    headers = lines.groupBy("path").agg(F.min_by("value", "serial").alias("header"))
    return headers.groupBy("header").agg(F.min("path").alias("path"))


def _find_file_missing_columns(
    spark: SparkSession, folder: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Return the ``path`` of a non-empty Parquet file missing an expected column, or null if there is none.

    Spark fills a missing column with its default value, so a column is missing if a sentinel matches only
    when set as the default. For files with all columns, predicate pushdown usually limits the read to the footer.
    """
    # Spark's reader does not support defaults for binary columns, but it can read them as strings.
    expected_schema = {
        name: data_type.replace("binary", "string")
        for name, data_type in expected_schema.items()
    }

    def find_matches(values: Mapping[str, str], as_defaults: bool) -> DataFrame:
        schema = StructType.fromDDL(
            ", ".join(f"{name} {expected_schema[name]}" for name in values)
        )
        for field in schema if as_defaults else ():
            field.metadata = {
                "CURRENT_DEFAULT": values[field.name],
                "EXISTS_DEFAULT": values[field.name],
            }
        predicates = [F.expr(f"{name} <=> {value}") for name, value in values.items()]
        rows = spark.read.schema(schema).parquet(folder).where(reduce(or_, predicates))
        return rows.select(
            F.col("_metadata.file_path").alias("path"),
            F.array(*predicates).alias("found"),
        )

    sentinels = {
        name: f"CAST({_SENTINEL_VALUES[data_type.partition('(')[0]]} AS {data_type})"
        for name, data_type in expected_schema.items()
    }
    # Booleans have no selective sentinel and would defeat data skipping, so scan these narrow columns separately.
    boolean_sentinels = {
        name: sentinels.pop(name)
        for name, data_type in expected_schema.items()
        if data_type == "boolean"
    }
    differences = (
        find_matches(values, True).subtract(find_matches(values, False))
        for values in (sentinels, boolean_sentinels)
        if values
    )
    return reduce(DataFrame.union, differences).agg(F.min("path").alias("path"))


@lru_cache(maxsize=1024)
def _read_file_schema(
    spark: SparkSession, file: str, is_csv: bool, modified_at: int
) -> dict[str, str]:
    """Return a file's column types. This triggers a Spark job, so results are cached until ``modified_at`` changes."""
    escaped_path = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file)
    return dict(
        (
            spark.read.csv(escaped_path, header=True)
            if is_csv
            else spark.read.parquet(escaped_path)
        ).dtypes
    )


def _is_compatible_type(actual_type: str, expected_type: str) -> bool:
    same_base_type = actual_type.partition("(")[0] == expected_type.partition("(")[0]
    return (
        same_base_type
        or actual_type == "void"
        or actual_type in _COMPATIBLE_TYPES.get(expected_type, ())
    )
