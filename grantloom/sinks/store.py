"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark writes each change to a new directory, called a *part*. The change is then committed by creating
a small version file that lists the table's parts::

    <root>/<table>/store_part=00000002-<random>/*.parquet
    <root>/<table>/_versions/00000002.json

A job that fails before creating its version file leaves the table unchanged, and a table can be
overwritten by a query that reads from it. Each table supports only one writer at a time.

Writes never delete data. :meth:`TableStore.clean` removes unreferenced parts written by the same store,
and :meth:`TableStore.unused_parts` lists those from earlier runs, for a retention policy to remove.
"""

from __future__ import annotations

import itertools
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.errors import ConcurrentWriteError, SchemaError
from grantloom.filesystem import HadoopPath, OwnedDirectory
from grantloom.functions.names import quote_identifier, quote_identifiers
from grantloom.operators import columns
from grantloom.operators.joins import lookup, semi_join, anti_join
from grantloom.workspace import (
    PARQUET_CODEC,
    materialize,
    new_scratch_folder,
    task_count,
)

_PART_COLUMN = "store_part"
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w -]*")


@dataclass
class TableVersion:
    """Metadata for one version of a table. ``parts`` maps each part directory to its write label."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    parts: dict[str, str | None] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0

    def schema(self) -> str:
        """Return the schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(column)} {data_type}"
            for column, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class TableStore:
    """A directory of named tables. Writing to one table never affects another."""

    spark: SparkSession
    root: str
    # (store, table name, part) for each completed or failed write through this store or its nested stores.
    _written: list[tuple[TableStore, str, OwnedDirectory]] = field(
        default_factory=list, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Return an empty store in the cluster's shared scratch directory, for a trial run of a job."""
        return cls(spark, new_scratch_folder(spark, "store"))

    def document(self, name: str) -> TableStore:
        """Return a nested store, whose tables are addressed by document and tab."""
        return type(self)(self.spark, self.path(name), self._written)

    def path(self, name: str) -> str:
        """Return the directory path of a table or document."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._version_files(name).exists(_version_file_name(1))

    def version(self, name: str) -> int:
        """Return the table's current version number, which equals its number of commits."""
        return self._latest(name).number

    def labels(self, name: str) -> list[str]:
        """Return the labels of the table's committed writes, oldest first."""
        return self._latest(name).labels

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """Read the latest version of a table, or only the part written under ``label``."""
        version = self._latest(name)
        parts = [
            part
            for part, part_label in version.parts.items()
            if label is None or part_label == label
        ]
        if not parts:
            raise FileNotFoundError(self.path(name) + (f" [{label}]" if label else ""))
        return self._read_parts(name, version, parts)

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows of a keyed table that match ``keys``, filtering before the parts are merged."""
        version = self._latest(name)
        return self._read_parts(
            name, version, list(version.parts), columns.keep(keys, version.key)
        )

    def appended_since(self, name: str, version_number: int) -> DataFrame | None:
        """Read the rows appended after a version, or return ``None`` if the changes were not append-only."""
        previous = self._version(name, version_number)
        latest = self._latest(name)
        if latest.key or not previous.parts.keys() <= latest.parts.keys():
            return None
        new_parts = [part for part in latest.parts if part not in previous.parts]
        return (
            self._read_parts(name, latest, new_parts)
            if new_parts
            else self.read(name).limit(0)
        )

    def folders(self, name: str) -> list[str]:
        """Return the part directories of the table's latest version."""
        return [f"{self.path(name)}/{part}" for part in self._latest(name).parts]

    def part_count(self, name: str) -> int:
        """Return the number of parts in the table's latest version."""
        return len(self._latest(name).parts)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        label: str | None = None,
        bucket_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Create the table, or overwrite its data and schema.

        Args:
            bucket_by: Columns to bucket the table and later appends by, with one bucket per task of the session.
                A plain equi-join on these columns then shuffles only the other side.
            audit: Callback that validates the written rows before the commit. If it raises, the table is unchanged.
        """
        num_buckets = task_count(self.spark) if bucket_by else 0
        version = TableVersion(
            self._latest(name).number, bucket_by=list(bucket_by), buckets=num_buckets
        )
        self._publish(name, version, rows, label, audit)

    def append(self, name: str, rows: DataFrame, *, label: str | None = None) -> None:
        """Append rows, matching columns by name. The write is skipped if ``label`` is already committed."""
        self._add(name, rows, key=(), partition_by=(), label=label)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Insert rows or replace those with the same ``key``, which must be unique in ``rows``.

        Uses merge-on-read: only ``rows`` are written, regardless of table size, and reads pick the latest
        row per key. The write is skipped if ``label`` is already committed.
        """
        columns.require_columns(rows, key)
        self._add(name, rows, key, partition_by, label)

    def replace_part(self, name: str, rows: DataFrame, *, label: str) -> None:
        """Overwrite only the rows written under ``label``, even if ``rows`` is empty."""
        version = self._latest(name)
        if version.key:
            raise SchemaError(
                f"{name} is keyed by {version.key}; upsert into it instead"
            )
        if label in version.labels and label not in version.parts.values():
            raise ValueError(
                f"the rows of {label!r} were compacted into the rest of {name}"
            )
        version.parts = {
            part: part_label
            for part, part_label in version.parts.items()
            if part_label != label
        }
        self._publish(name, version, rows, label)

    def compact(
        self, name: str, newest: int | None = None, *, forget_labels: bool = False
    ) -> None:
        """Compact the ``newest`` parts (all by default) into one without changing the data.

        ``forget_labels`` drops all labels but the last, so that version files do not grow with the table's
        history. It is only safe for writers that never retry anything but their last write.
        """
        version = self._latest(name)
        parts = list(version.parts)[-newest if newest else 0 :]
        if len(parts) > 1:
            rows = self._read_parts(name, version, parts)
            version.parts = {
                part: label
                for part, label in version.parts.items()
                if part not in parts
            }
            version.labels = version.labels[-1:] if forget_labels else version.labels
            self._publish(name, version, rows)

    def unused_parts(self, name: str) -> list[str]:
        """Return the directories of superseded and uncommitted writes, which the latest version does not reference."""
        folders = HadoopPath(self.spark, self.path(name)).names()
        active_parts = self._latest(name).parts
        return [
            f"{self.path(name)}/{folder}"
            for folder in folders
            if folder not in active_parts
        ]

    def sizes(self, name: str) -> tuple[int, int]:
        """Return the on-disk size in bytes of the table's unused parts and of all its parts."""
        unused_bytes, used_bytes = (
            sum(HadoopPath(self.spark, folder).size() for folder in folders)
            for folders in (self.unused_parts(name), self.folders(name))
        )
        return unused_bytes, unused_bytes + used_bytes

    def clean(self) -> int:
        """Delete superseded and uncommitted parts written through this store, and return the bytes freed.

        In-progress writes and parts written by other store instances or processes are skipped. A DataFrame
        that still references a deleted part will fail afterwards. Safe to retry if interrupted.
        """
        # Copy the list before reading versions: each part in it is either already committed or never will be.
        finished_writes = list(self._written)
        freed_bytes = 0
        tables = {(store, name) for store, name, _ in finished_writes}
        active_paths = {
            folder for store, name in tables for folder in store.folders(name)
        }
        for store, name, part in finished_writes:
            if part.path not in active_paths:
                freed_bytes += part.size()
                part.remove()
                self._written.remove((store, name, part))
        return freed_bytes

    def _scan(
        self, name: str, version: TableVersion, parts: Sequence[str]
    ) -> DataFrame:
        folders = [f"{self.path(name)}/{part}" for part in parts]
        if version.buckets:
            return reduce(
                DataFrame.union,
                (
                    self.spark.table(self._register(folder, version))
                    for folder in folders
                ),
            )
        reader = self.spark.read.schema(f"{version.schema()}, {_PART_COLUMN} string")
        return reader.option("basePath", self.path(name)).parquet(*folders)

    def _write(self, rows: DataFrame, folder: str, version: TableVersion) -> None:
        if version.buckets:
            writer = rows.repartition(
                version.buckets, *quote_identifiers(version.bucket_by)
            ).write.option("path", folder)
            writer = writer.bucketBy(version.buckets, version.bucket_by)
            writer.saveAsTable(
                _catalog_name(folder), "parquet", compression=PARQUET_CODEC
            )
        else:
            rows.write.parquet(
                folder,
                partitionBy=version.partition_by or None,
                compression=PARQUET_CODEC,
            )

    def _register(self, folder: str, version: TableVersion) -> str:
        """Register a bucketed part in the catalog and return its table name.

        Spark reads bucketing metadata only from the catalog, and a new session may not have the entry yet.
        """
        table = _catalog_name(folder)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({version.schema()}) USING parquet LOCATION '{location}' "
            f"CLUSTERED BY ({', '.join(quote_identifiers(version.bucket_by))}) INTO {version.buckets} BUCKETS"
        )
        return table

    def _read_parts(
        self,
        name: str,
        version: TableVersion,
        parts: Sequence[str],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        rows = self._scan(name, version, parts)
        if keys is not None:
            rows = semi_join(rows, keys, version.key)
        if version.key and len(parts) > 1:
            deduplicate = (
                _drop_superseded_rows
                if "binary" in version.columns.values()
                else _get_latest_values
            )
            rows = deduplicate(rows, version.key)
        return columns.keep(rows, list(version.columns))

    def _add(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        label: str | None,
    ) -> None:
        version = self._latest(name)
        if not version.number:
            version.key, version.partition_by = list(key), list(partition_by)
        if version.key != list(key):
            raise SchemaError(f"{name} is keyed by {version.key}, not by {list(key)}")
        if label not in version.labels:
            self._publish(name, version, rows, label)

    def _publish(
        self,
        name: str,
        version: TableVersion,
        rows: DataFrame,
        label: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write ``rows`` as a new part of ``version`` and commit the result as the next version."""
        incoming_schema = dict(rows.dtypes)
        version.columns = version.columns or incoming_schema
        if incoming_schema != version.columns:
            schema_diff = sorted(incoming_schema.items() ^ version.columns.items())
            raise SchemaError(
                f"the rows and the table {name} differ in the columns {schema_diff}"
            )

        version.number += 1
        part = OwnedDirectory(
            self.spark, self.path(name), f"{_PART_COLUMN}={version.number:08d}"
        )
        version.parts[part.name] = label
        if label is not None and label not in version.labels:
            version.labels.append(label)
        try:
            self._write(columns.keep(rows, list(version.columns)), part.path, version)
            if audit:
                audit(self._read_parts(name, version, [part.name]))
            self._commit(name, version)
        finally:
            self._written.append((self, name, part))

    def _commit(self, name: str, version: TableVersion) -> None:
        try:
            self._version_files(name).create_text(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{name} changed while it was being written"
            ) from error

    def _latest(self, name: str) -> TableVersion:
        """Return the latest version.

        Version numbers are contiguous from 1, so an exponential search avoids listing the directory.
        """
        versions_dir = self._version_files(name)

        def is_missing(number: int) -> bool:
            return not versions_dir.exists(_version_file_name(number))

        upper_bound = next(
            filter(is_missing, (1 << power for power in itertools.count()))
        )
        return self._version(
            name,
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1,
        )

    def _version(self, name: str, number: int) -> TableVersion:
        return (
            TableVersion(
                **json.loads(
                    self._version_files(name).read_text(_version_file_name(number))
                )
            )
            if number
            else TableVersion()
        )

    def _version_files(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path(name)}/_versions")


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _catalog_name(folder: str) -> str:
    return f"grantloom_{sha256(folder.encode()).hexdigest()[:32]}"


def _get_latest_values(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key, assuming keys are unique within each part.

    Using a separate aggregate per column preserves column pruning.
    """
    value_columns = quote_identifiers(columns.columns_except(rows, key))
    return rows.groupBy(*quote_identifiers(key)).agg(
        *(F.expr(f"max_by({c}, {_PART_COLUMN}) AS {c}") for c in value_columns)
    )


def _drop_superseded_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop superseded rows, identifying them from the key columns alone to avoid shuffling binary content.

    The superseded keys are materialized first, so Spark knows their size and can broadcast them if small enough.
    """
    key_parts = columns.keep(rows, [*key, _PART_COLUMN])
    latest_parts = key_parts.groupBy(*quote_identifiers(key)).agg(
        F.max(_PART_COLUMN).alias("_newest")
    )
    superseded = materialize(
        lookup(key_parts, latest_parts, key)
        .where(f"{_PART_COLUMN} < _newest")
        .drop("_newest")
    )
    return (
        rows if superseded.isEmpty() else anti_join(rows, superseded, is_distinct=True)
    )
