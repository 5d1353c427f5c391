"""Job that publishes the travel table."""

from __future__ import annotations

from grantloom.sinks.archive import archive_by_name
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports
from grantloom.sources.deliveries import newest
from grantloom.sources.tables import Inputs
from grantloom.workspace import run_concurrently

ARCHIVE = "travel_archive"
TRAVEL = "travel"


def run_travel_job(inputs: Inputs, store: TableStore) -> None:
    """Publish the latest travel workbooks as one table of string columns, and archive them.

    The file names already contain a date, so the files are archived unchanged and the job needs no run date.
    """
    files = newest(inputs.deliveries("travel"))
    run_concurrently(
        store.spark,
        lambda: archive_by_name(store, ARCHIVE, files, are_newest=True),
        lambda: stage(store, TRAVEL, exports.load_travel(files)),
    )
