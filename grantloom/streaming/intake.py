"""Archive raw files as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.operators.joins import lookup
from grantloom.sinks.archive import archive_by_name
from grantloom.sinks.store import TableStore
from grantloom.sources.deliveries import FILE_KEY, with_checksum
from grantloom.streaming.flows import build_append_flow, build_flow

ARCHIVE = "live_archive"
DELIVERY_LOG = "live_delivery_log"


def build_archive_flows(files: DataFrame, store: TableStore) -> list[DataStreamWriter]:
    """Archive the latest content for each file name and log every delivery, marking empty ones as ``failed``.

    Batches are compared with the dates in the archive, so no file is ever held in streaming state.
    """

    def archive_batch(batch: DataFrame, label: str) -> None:
        archive_by_name(store, ARCHIVE, batch, label=label)

    log_entries = (
        with_checksum(files).drop("content").selectExpr("*", "size_bytes = 0 AS failed")
    )
    return [
        build_flow(
            files.where("octet_length(content) > 0"), store, ARCHIVE, archive_batch
        ),
        build_append_flow(log_entries, store, DELIVERY_LOG),
    ]


def read_archive_index(store: TableStore) -> DataFrame:
    """Return each archived file's metadata, with counts of successful deliveries and distinct versions."""
    delivery_stats = (
        store.read(DELIVERY_LOG)
        .where("NOT failed")
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("sha256").alias("versions"),
        )
    )
    archived_files = with_checksum(store.read(ARCHIVE)).select(
        *FILE_KEY, "file_id", "size_bytes", "sha256"
    )
    return lookup(archived_files, delivery_stats, FILE_KEY)
