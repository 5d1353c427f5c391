"""The shared lookup document: units, areas, cross-bureau mechanisms and other manually maintained tables.

Lookups are delivered with the inputs. Once a lookup has been imported into the store, it is maintained
there and jobs read the stored copy. Some jobs also publish their own lookups to the same document.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from grantloom.sinks.store import TableStore
from grantloom.sources.tables import TABS, Inputs
from grantloom.workspace import run_concurrently

LOOKUPS_TABLE = "lookups"

# Lookups that jobs publish from workbooks, and the input table each falls back to until it is published.
VENDORS, STATUSES = "vendors", "statuses"
_FALLBACK_INPUT_TABLES = {VENDORS: "award_register", STATUSES: "status_history"}


def import_tabs(
    inputs: Inputs, store: TableStore, tabs: Iterable[str] = tuple(TABS)
) -> None:
    """Import tabs of the delivered lookup document as named tables, overwriting existing copies."""
    document = store.document(LOOKUPS_TABLE)
    run_concurrently(
        store.spark, *(partial(document.replace, tab, inputs.tab(tab)) for tab in tabs)
    )


def read_tab(inputs: Inputs, store: TableStore, tab: str) -> DataFrame:
    """Read a lookup from the store, falling back to the inputs if it has not been imported or published."""
    document = store.document(LOOKUPS_TABLE)
    if document.exists(tab):
        return document.read(tab)
    return (
        inputs.tab(tab)
        if tab in TABS
        else inputs.table(_FALLBACK_INPUT_TABLES.get(tab, tab))
    )
