"""Raw deliveries: one row per received file, with its bytes in ``content``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.filesystem import HadoopPath
from grantloom.operators.ordering import number_rows
from grantloom.workspace import materialize, new_scratch_folder, task_count

FILE_KEY = ("folder", "file_name")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read every file under ``path`` as a delivery.

    ``folder`` is the name of the file's parent directory and ``received_at`` is its modification
    time in UTC. ``file_id`` is a hash of the path and modification time, so it is stable across
    runs until the file is redelivered.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = files.selectExpr(
        "path", "unix_millis(modificationTime) AS changed", "content"
    )
    # Listing paths on the driver is acceptable because Spark keeps its own file listing there too.
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(HadoopPath(spark, path).leaves(), pa.string())})
    )
    skipped_paths = listed_paths.join(files, "path", "left_anti")
    if not skipped_paths.isEmpty():
        files = files.unionByName(_read_skipped_files(skipped_paths))

    path_segments = F.split("path", "/")
    epoch_offset = "make_dt_interval(0, 0, 0, CAST(changed AS decimal(15)) / 1000)"
    return files.select(
        F.shiftrightunsigned(
            F.xxhash64("path", F.timestamp_millis("changed")), 1
        ).alias("file_id"),
        F.element_at(path_segments, -2).alias("folder"),
        F.element_at(path_segments, -1).alias("file_name"),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_offset}").alias("received_at"),
        "content",
    )


def _read_skipped_files(paths: DataFrame) -> DataFrame:
    """Read the files that Spark skips: empty files and hidden paths (names starting with a dot or underscore).

    Spark cannot be configured to read hidden paths, so tasks fetch them with PyArrow, one file at a time.
    """

    def fetch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"path": pa.string(), "changed": pa.int64(), "content": pa.binary()}
        )
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                filesystem, fs_path = fs.FileSystem.from_uri(
                    quote(path, safe="/:@").replace("s3a:", "s3:", 1)
                )
                with filesystem.open_input_file(fs_path) as file:
                    file_data = {
                        "content": file.read(),
                        "changed": filesystem.get_file_info(fs_path).mtime_ns // 10**6,
                    }
            except (OSError, pa.ArrowException):
                # The path is an empty directory, or a file that only Spark can access.
                file_data = {}
            yield pa.RecordBatch.from_pylist([{"path": path, **file_data}], schema)

    spark = paths.sparkSession
    repartitioned_paths = paths.repartition(task_count(spark), "path")
    fetched = materialize(
        repartitioned_paths.mapInArrow(
            fetch_files, "path string, changed long, content binary"
        )
    )
    files = fetched.where("changed IS NOT NULL")
    failed_paths = (
        HadoopPath(spark, row.path)
        for row in fetched.where("changed IS NULL").select("path").toLocalIterator()
    )
    if failed_files := [entry for entry in failed_paths if not entry.is_folder()]:
        return files.unionByName(_read_via_staging(spark, failed_files))
    return files


def _read_via_staging(spark: SparkSession, files: Sequence[HadoopPath]) -> DataFrame:
    """Copy files to a shared staging directory under non-hidden names, then read them with Spark."""
    staging_dir = new_scratch_folder(spark, "deliveries")
    records = [
        {"copy": str(index), "path": file.path, "changed": file.modified_at()}
        for index, file in enumerate(files)
    ]
    for record, file in zip(records, files):
        file.copy_to(HadoopPath(spark, f"{staging_dir}/{record['copy']}"))
    staged_files = (
        spark.read.format("binaryFile")
        .load(staging_dir)
        .selectExpr("_metadata.file_name AS copy", "content")
    )
    joined = spark.createDataFrame(pa.Table.from_pylist(records)).join(
        staged_files, "copy", "left"
    )
    return joined.selectExpr("path", "changed", "coalesce(content, X'') AS content")


def arrival_order() -> Column:
    """Return a sort key that orders deliveries from oldest to newest, with ``file_id`` as the tiebreaker."""
    return F.struct("received_at", "file_id")


def received_date() -> Column:
    """Return the date on which a file was received."""
    return F.col("received_at").cast("date")


def newest(files: DataFrame, by: Sequence[str] = FILE_KEY) -> DataFrame:
    """Return the latest delivery for each key, even if its content is missing or invalid.

    The latest file IDs are materialized without reading ``content``, then used to semi-join the full rows.
    """
    latest_ids = (
        files.groupBy(*by)
        .agg(F.max(arrival_order()).alias("newest"))
        .select("newest.file_id")
    )
    return files.join(materialize(latest_ids), "file_id", "left_semi")


def with_checksum(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` (0 for null content) and the ``sha256`` checksum of each file's content."""
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    return files.withColumns({"size_bytes": size, "sha256": F.sha2("content", 256)})


def with_line_ids(rows: DataFrame) -> DataFrame:
    """Replace ``file_id`` and ``row_no`` with a single ``line_id`` that preserves their sort order."""
    line_id = F.expr(f"CAST(file_id AS decimal(19)) * {2**31} + row_no")
    return rows.select(line_id.alias("line_id"), "*").drop("file_id", "row_no")


def with_file_order(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Replace each row's ``file_id`` with its file's rank when sorted by folder and file name."""
    file_ranks = number_rows(
        files.select("file_id", *FILE_KEY), [*FILE_KEY, "file_id"], "place"
    )
    return (
        rows.join(file_ranks.drop(*FILE_KEY), "file_id")
        .drop("file_id")
        .withColumnRenamed("place", "file_id")
    )
