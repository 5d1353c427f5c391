"""Archives of raw deliveries, so that every published figure can be traced to its source file.

An archive is a keyed table with the file content in a binary column: billions of small files would
overwhelm a file system, and their names may not be valid paths. Rows are sorted by file name, so a
lookup by name can skip the other pages of each Parquet file.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.filesystem import HadoopPath
from grantloom.functions.text import file_stem
from grantloom.operators.joins import lookup
from grantloom.sinks.store import TableStore
from grantloom.sources.deliveries import FILE_KEY, arrival_order, received_date, newest
from grantloom.workspace import materialize

DATED_FILE_KEY = ("run_date", *FILE_KEY)


def archive_by_name(
    store: TableStore,
    name: str,
    files: DataFrame,
    label: str | None = None,
    *,
    are_newest: bool = False,
) -> None:
    """Upsert the latest copy of each file into the archive under its original name.

    Set ``are_newest`` to skip deduplication when ``files`` already has only the latest delivery per name.
    """
    copies = files.withColumn("archive_name", F.col("file_name"))
    updates = _filter_newer_copies(store, name, copies, FILE_KEY, are_newest)
    store.upsert(name, updates.sortWithinPartitions(*FILE_KEY), FILE_KEY, label=label)


def archive_by_day(
    store: TableStore,
    name: str,
    files: DataFrame,
    run_date: date | None = None,
    *,
    are_newest: bool = False,
) -> None:
    """Upsert the latest copy of each file under its stem and ``run_date``, which defaults to the received date.

    The archive is partitioned by ``run_date``, so filters on that column benefit from partition pruning.
    """
    archive_date = F.lit(run_date) if run_date else received_date()
    dated_name = F.concat_ws(" ", file_stem("file_name"), archive_date.cast("string"))
    copies = files.withColumns({"run_date": archive_date, "archive_name": dated_name})
    updates = _filter_newer_copies(
        store, name, copies, DATED_FILE_KEY, are_newest, run_date
    )
    if not run_date:
        # Rebalance so that tasks do not each write a small file to every date partition.
        updates = updates.hint("rebalance", "run_date")
    store.upsert(
        name,
        updates.sortWithinPartitions(*DATED_FILE_KEY),
        DATED_FILE_KEY,
        partition_by=["run_date"],
    )


def _filter_newer_copies(
    store: TableStore,
    name: str,
    files: DataFrame,
    key: Sequence[str],
    are_newest: bool,
    run_date: date | None = None,
) -> DataFrame:
    """Return the files that are not yet archived or are newer than the archived copy, so reruns rewrite no content.

    If ``run_date`` is given and the archive has no partition for it, the archive is not read.
    """
    copies = files.where("content IS NOT NULL")
    if not are_newest:
        copies = newest(copies, key)
    if not store.exists(name) or (
        run_date and not _has_day_partition(store, name, run_date)
    ):
        return copies
    archived = store.read(name).select(*key, arrival_order().alias("held"))
    updates = lookup(copies.drop("content"), archived, key).where(
        F.isnull("held") | (arrival_order() > F.col("held"))
    )
    return copies.join(materialize(updates.select("file_id")), "file_id", "left_semi")


def _has_day_partition(store: TableStore, name: str, run_date: date) -> bool:
    return any(
        HadoopPath(store.spark, f"{part}/run_date={run_date}").exists()
        for part in store.folders(name)
    )
