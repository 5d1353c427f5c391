"""Streaming sources, sinks and query execution.

A *flow* is a streaming query that writes to one table in a store. Its checkpoint is kept in that table's
directory and each batch is written under a unique label, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from grantloom.filesystem import HadoopPath
from grantloom.functions.identity import fingerprint
from grantloom.functions.names import quote_identifiers
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs, get_schema_ddl
from grantloom.workspace import new_scratch_folder

FILES_PER_BATCH = 10_000

# Number of similarly sized table parts that compaction merges into one.
MERGE_FACTOR = 16

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    inputs: Inputs, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in an input table's directory, after validating each file's columns."""
    inputs.require(table)
    if not HadoopPath(inputs.spark, inputs.path(table)).is_folder():
        raise NotADirectoryError(
            f"{inputs.path(table)} must be a folder in which new files can land"
        )
    return _read_parquet_stream(
        inputs.spark, inputs.path(table), table, files_per_batch
    )


def replay_table(inputs: Inputs, table: str, min_batches: int = 3) -> DataFrame:
    """Stream an existing input table in at least ``min_batches`` batches to backfill a flow.

    A table with too few Parquet files is first copied, with its rows unchanged, into enough files.
    """
    df, path = inputs.table(table), inputs.path(table)
    file_count = len(df.inputFiles())
    if file_count < max(min_batches, 2) or path.endswith(".csv"):
        path = new_scratch_folder(inputs.spark, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(path)
        file_count = len(HadoopPath(inputs.spark, path).names())
    return _read_parquet_stream(
        inputs.spark, path, table, min(file_count // min_batches or 1, FILES_PER_BATCH)
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(get_schema_ddl(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def deduplicate_stream(
    rows: DataFrame, content_columns: Sequence[str], wanted: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream on ``content_columns`` and select the ``wanted`` columns.

    Duplicates are dropped no matter how late they arrive. Only fingerprints are kept in state.
    """
    return (
        deduplicate_within_partitions(rows, content_columns, wanted)
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )


def deduplicate_within_partitions(
    rows: DataFrame, content_columns: Sequence[str], wanted: Sequence[str]
) -> DataFrame:
    """Select a ``fingerprint`` of ``content_columns`` plus the ``wanted`` columns, dropping local duplicates.

    Each task deduplicates its own Arrow batches before the shuffle, so a heavily duplicated row
    does not skew the partition that receives its fingerprint.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["fingerprint"].unique(), batch["fingerprint"])
            )

    fingerprinted = rows.select(
        fingerprint(content_columns), *quote_identifiers(wanted)
    )
    return fingerprinted.mapInArrow(deduplicate_batches, fingerprinted.schema)


def build_flow(
    rows: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    *,
    beside: Sequence[str] = (),
) -> DataStreamWriter:
    """Build an idempotent stream writer that calls ``write_batch(batch, label)`` for each micro-batch.

    ``write_batch`` must write table ``name`` last, under that label. ``beside`` lists the auxiliary
    tables that it writes first, under the same label.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if label in store.labels(name):
            # Already written before a restart. Spark only commits the batch's state if it is executed again.
            batch.write.format("noop").mode("append").save()
            return
        write_batch(batch, label)
        for table in (name, *beside):
            store.compact(
                table, _count_parts_to_compact(batch_id + 1), forget_labels=True
            )

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", get_checkpoint_path(store, name))


def get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return the checkpoint location of the flow that writes to a table."""
    return f"{store.path(name)}/_progress"


def _count_parts_to_compact(batch_count: int) -> int:
    """Return how many recent parts to merge. Compaction is size-tiered, so a row is rewritten only a few times."""
    part_count = 1
    while batch_count % MERGE_FACTOR == 0:
        batch_count = batch_count // MERGE_FACTOR
        part_count = part_count + MERGE_FACTOR - 1
    return part_count


def build_append_flow(
    rows: DataFrame, store: TableStore, name: str
) -> DataStreamWriter:
    """Build a flow that appends each batch to a table."""
    return build_flow(
        rows, store, name, lambda batch, label: store.append(name, batch, label=label)
    )


def build_upsert_flow(
    rows: DataFrame, store: TableStore, name: str, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a flow that upserts the groups updated by each batch of a streaming aggregation."""
    return build_flow(
        rows,
        store,
        name,
        lambda batch, label: store.upsert(name, batch, key_columns, label=label),
    )


def run_until_caught_up(spark: SparkSession, flows: Iterable[DataStreamWriter]) -> None:
    """Run flows concurrently until they have processed all available data, then stop them."""
    queries = []
    try:
        with _use_rocksdb_state_store(spark):
            for writer in flows:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store. State can hold a key per input row, so it must stay off-heap.

    A query copies these settings when it starts. Settings that the user has configured are not overridden.
    """
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
