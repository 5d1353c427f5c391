"""Maintain the subaward baseline: manually reviewed subawards plus the feed rows appended since.

The baseline is a table in the shared lookup store. Appended rows are flagged ``from_feed``. If a review
run appended them, ``queued_on`` is the date of the run that first saw them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.identity import fingerprint
from grantloom.operators.joins import anti_join
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import SCHEMAS, Inputs

BASELINE = "subaward_baseline"

_COLUMNS = SCHEMAS[BASELINE]

# Maps each baseline column that also exists in the feed to its feed column name.
_BASELINE_TO_FEED_COLUMNS = {
    "contract_piid": "document_number",
    "aor_person_name": "cor_aor_name",
    **{name: name for name in _COLUMNS if name in SCHEMAS["subawards"]},
}
REPORTED_COLUMNS = tuple(_BASELINE_TO_FEED_COLUMNS)


def read_baseline(
    inputs: Inputs, store: TableStore, run_date: date | None = None
) -> DataFrame:
    """Read the stored baseline, falling back to the input table if none is stored yet.

    Rows queued on or after ``run_date``, if given, are excluded so that rerunning a date yields the same queue.
    """
    is_known = (
        F.lit(True)
        if run_date is None
        else F.isnull("queued_on") | (F.col("queued_on") < run_date)
    )
    return _read_stored_or_input(inputs, store).where(is_known).select(*_COLUMNS)


def read_assignments(inputs: Inputs, store: TableStore) -> DataFrame:
    """Read only the reviewed rows, so that the null office of a feed row is not counted as a second office."""
    return _read_stored_or_input(inputs, store).where("NOT from_feed").select(*_COLUMNS)


def initialize_baseline(inputs: Inputs, store: TableStore) -> None:
    """Create the stored baseline from the input table if it does not exist."""
    if not store.document(LOOKUPS_TABLE).exists(BASELINE):
        import_baseline(inputs, store)


def import_baseline(inputs: Inputs, store: TableStore) -> None:
    """Refresh the stored baseline's reviewed subawards and their offices from the input table."""
    replace_reviewed_rows(store, inputs.table(BASELINE))


def replace_reviewed_rows(store: TableStore, reviewed: DataFrame) -> None:
    """Overwrite the manually reviewed rows, preserving those appended from the feed."""
    lookup_store = store.document(LOOKUPS_TABLE)
    rows = _with_provenance(reviewed)
    if lookup_store.exists(BASELINE):
        rows = rows.unionByName(lookup_store.read(BASELINE).where("from_feed"))
    lookup_store.replace(BASELINE, rows)


def fold_in(store: TableStore, feed: DataFrame, queued_on: date | None = None) -> None:
    """Append feed rows missing from the stored baseline. This is insert-only, so office assignments are preserved."""
    row_fingerprint = fingerprint(REPORTED_COLUMNS)
    stored_fingerprints = (
        store.document(LOOKUPS_TABLE).read(BASELINE).select(row_fingerprint)
    )
    append_feed_rows(
        store,
        anti_join(
            to_baseline_rows(feed).select("*", row_fingerprint),
            stored_fingerprints,
            ["fingerprint"],
        ),
        queued_on,
    )


def to_baseline_rows(feed: DataFrame) -> DataFrame:
    """Conform feed rows to the baseline schema; columns not in :data:`REPORTED_COLUMNS` are null."""
    return feed.selectExpr(
        *(
            f"CAST({_BASELINE_TO_FEED_COLUMNS.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in _COLUMNS.items()
        )
    )


def append_feed_rows(
    store: TableStore, rows: DataFrame, queued_on: date | None
) -> None:
    """Deduplicate and append rows from :func:`to_baseline_rows`. The caller must exclude rows already stored."""
    store.document(LOOKUPS_TABLE).append(
        BASELINE, _with_provenance(rows, from_feed=True, queued_on=queued_on).distinct()
    )


def _read_stored_or_input(inputs: Inputs, store: TableStore) -> DataFrame:
    lookup_store = store.document(LOOKUPS_TABLE)
    return (
        lookup_store.read(BASELINE)
        if lookup_store.exists(BASELINE)
        else _with_provenance(inputs.table(BASELINE))
    )


def _with_provenance(
    rows: DataFrame, *, from_feed: bool = False, queued_on: date | None = None
) -> DataFrame:
    return rows.select(
        *_COLUMNS,
        F.lit(from_feed).alias("from_feed"),
        F.lit(queued_on).cast("date").alias("queued_on"),
    )
