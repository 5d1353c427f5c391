"""Staging tables for a file load: the loaded rows, quarantined records and data quality reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from grantloom.sinks.store import TableStore
from grantloom.sources.loads import LoadResult
from grantloom.workspace import cached, run_concurrently


def stage(store: TableStore, name: str, load: LoadResult) -> DataFrame:
    """Overwrite the table ``name`` and one ``<name>_<finding>`` table per finding, and return the staged rows.

    The files are decoded only once. Downstream steps read the staged table, which supports column
    pruning and predicate pushdown.
    """
    finding_writers = (
        partial(store.replace, f"{name}_{finding}", df)
        for finding, df in load.findings.items()
    )
    with cached(*load.decoded):
        store.replace(name, load.rows)
        run_concurrently(store.spark, *finding_writers)
    return store.read(name)
