"""Helpers for storing intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from grantloom.filesystem import OwnedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Lookups repeat long strings across rows. Snappy compresses each repeat to about 5%, Zstandard to almost nothing.
PARQUET_CODEC = "zstd"

# Stack of the scratch folders allocated in each active :func:`temporary_scratch` scope, innermost last.
_scratch_scopes: list[list[OwnedDirectory]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors.

    If none is configured, a local session falls back to a temporary folder. On a cluster that folder
    would exist on only one node, so a missing setting raises an error instead.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_folder()


@cache
def _create_local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="grantloom-")).as_uri()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = OwnedDirectory(
        spark, f"{get_shared_folder(spark).rstrip('/')}/grantloom", purpose
    )
    if _scratch_scopes:
        _scratch_scopes[-1].append(folder)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders this process created in the block. Publish all results before exiting."""
    _scratch_scopes.append([])
    try:
        yield
    finally:
        for folder in _scratch_scopes.pop():
            folder.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared folder and reading them back.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so downstream
    joins broadcast it exactly when it is small enough.
    """
    path = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=PARQUET_CODEC
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes, without scanning the data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(spark: SparkSession) -> int:
    """Return the target tasks per stage: the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse across several outputs and unpersist them on exit."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
