"""Index the stored baseline so that a review run shuffles only the feed, never the baseline.

The index is a bucketed table of the baseline's row, subaward and award fingerprints. Null-safe joins
cannot take advantage of bucketing, but fingerprints are never null, so a plain equi-join suffices.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.identity import fingerprint
from grantloom.operators.reshape import stack
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.subawards.baseline import (
    BASELINE,
    REPORTED_COLUMNS,
    append_feed_rows,
    to_baseline_rows,
    initialize_baseline,
)
from grantloom.plans.subawards.queues import (
    KNOWN_AWARD_KEY,
    REVIEWED_SUBAWARD_KEY,
    filter_bureau_rows,
)
from grantloom.plans.subawards.versions import rename_to_baseline_key
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.workspace import materialize

INDEX = "subaward_baseline_index"

_INDEX_KEYS = (REPORTED_COLUMNS, REVIEWED_SUBAWARD_KEY, KNOWN_AWARD_KEY)
_MAX_PARTS = 16


def index_baseline(inputs: Inputs, store: TableStore) -> None:
    """Initialize the stored baseline if needed and index it for subsequent review runs."""
    initialize_baseline(inputs, store)
    update_index(store)


def has_index(store: TableStore) -> bool:
    """Return whether the baseline index exists."""
    return store.document(LOOKUPS_TABLE).exists(INDEX)


def update_index(store: TableStore) -> None:
    """Update the index incrementally if the baseline has only had appends; otherwise rebuild it."""
    lookup_store = store.document(LOOKUPS_TABLE)
    version = str(lookup_store.version(BASELINE))
    indexed_versions = lookup_store.labels(INDEX)
    if version in indexed_versions:
        return
    appended_rows = (
        lookup_store.appended_since(BASELINE, int(indexed_versions[-1]))
        if indexed_versions
        else None
    )
    if appended_rows is None:
        lookup_store.replace(
            INDEX,
            _build_index_entries(lookup_store.read(BASELINE)),
            label=version,
            bucket_by=["fingerprint"],
        )
    else:
        lookup_store.append(INDEX, _build_index_entries(appended_rows), label=version)
    if lookup_store.part_count(INDEX) >= _MAX_PARTS:
        lookup_store.compact(INDEX, forget_labels=True)


def lookup_known_keys(
    store: TableStore, feed: DataFrame, key_columns: Sequence[str], run_date: date
) -> DataFrame:
    """Return the feed keys that were in the baseline before ``run_date``; they can replace the baseline in joins."""
    index = (
        store.document(LOOKUPS_TABLE)
        .read(INDEX)
        .where(F.isnull("queued_on") | (F.col("queued_on") < run_date))
    )
    feed_keys = _with_fingerprint(
        rename_to_baseline_key(filter_bureau_rows(feed))
        .select(*key_columns)
        .distinct(),
        key_columns,
    )
    # Materializing discards the keys' partitioning, so Spark cannot prefer it to the index's bucketing.
    return (
        materialize(feed_keys)
        .join(index, "fingerprint", "left_semi")
        .select(*key_columns)
    )


def fold_in(store: TableStore, feed: DataFrame, queued_on: date | None = None) -> None:
    """Append feed rows to the baseline if their fingerprint is not in the index."""
    update_index(store)
    rows = materialize(
        _with_fingerprint(to_baseline_rows(feed).distinct(), REPORTED_COLUMNS)
    )
    append_feed_rows(
        store,
        rows.join(
            store.document(LOOKUPS_TABLE).read(INDEX), "fingerprint", "left_anti"
        ),
        queued_on,
    )


def _build_index_entries(baseline: DataFrame) -> DataFrame:
    entries = (
        _with_fingerprint(baseline, key_columns).select("fingerprint", "queued_on")
        for key_columns in _INDEX_KEYS
    )
    return stack(*entries).distinct()


def _with_fingerprint(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a key fingerprint. Column names are hashed too, so different key types do not collide when all null."""
    return rows.withColumn("names", F.lit(list(key_columns))).select(
        "*", fingerprint(["names", *key_columns])
    )
