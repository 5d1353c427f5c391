"""History tables: dated snapshots and append-only logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.functions.convert import format_run_date
from grantloom.functions.names import quote_identifier
from grantloom.operators.joins import anti_join
from grantloom.sinks.store import TableStore


def write_snapshot(
    store: TableStore,
    name: str,
    rows: DataFrame,
    run_date: date,
    template: Mapping[str, str],
) -> None:
    """Write ``rows`` as the snapshot for ``run_date``, overwriting only that date's rows.

    The snapshot schema is ``run_date`` followed by the template's columns and types. Columns missing
    from ``rows`` are set to null, to be filled in manually.
    """
    extra_columns = [column for column in rows.columns if column not in template]
    if extra_columns:
        raise SchemaError(
            f"the template of {name} has no place for the columns {extra_columns}"
        )
    cast_exprs = (
        F.expr(
            f"CAST({quote_identifier(column) if column in rows.columns else 'NULL'} AS {dtype}) AS {quote_identifier(column)}"
        )
        for column, dtype in template.items()
    )
    snapshot = rows.select(format_run_date(run_date).alias("run_date"), *cast_exprs)
    store.replace_part(name, snapshot, label=run_date.isoformat())


def read_snapshot(store: TableStore, name: str, run_date: date) -> DataFrame:
    """Read the snapshot for ``run_date`` without listing the files of other snapshots."""
    return store.read(name, label=run_date.isoformat())


def exclude_logged_rows(
    store: TableStore, name: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` is not yet in the log, so that appends are idempotent."""
    return anti_join(rows, store.read(name), key) if store.exists(name) else rows
