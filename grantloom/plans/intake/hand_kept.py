"""Import of manually maintained spreadsheet tables, identified by sheet name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.ordering import number_rows
from grantloom.operators.reshape import stack
from grantloom.plans.lookups import LOOKUPS_TABLE
from grantloom.plans.subawards import baseline
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources.deliveries import newest
from grantloom.sources.layouts import MANUAL_LAYOUTS
from grantloom.sources.tables import TABS, Inputs
from grantloom.sources.workbooks import load_workbooks, with_sheet_names
from grantloom.workspace import run_concurrently, materialize

FOLDER = "hand_kept"
STAGING_TABLE = "hand_kept_rows"
REJECTED_TABLE = "hand_kept_rejected"


def import_hand_kept(inputs: Inputs, store: TableStore) -> None:
    """Import the baseline, the survey, the partner types and the lookup tabs from their delivered workbooks."""
    import_workbooks(store, inputs.deliveries(FOLDER))


def import_saved_copies(
    inputs: Inputs, store: TableStore, *, skip_rejected: bool = False
) -> None:
    """Import the manually maintained tables from the saved workbooks in ``hand_kept_files``."""
    import_workbooks(
        store, inputs.table("hand_kept_files"), skip_rejected=skip_rejected
    )


def read_imported_rows(store: TableStore) -> DataFrame:
    """Union the stored rows of all manually maintained tables, labelled with their ``table_name``."""
    document = store.document(LOOKUPS_TABLE)

    def read_table(name: str) -> DataFrame:
        fields = MANUAL_LAYOUTS[name].fields
        null_cols = (
            F.lit(None).cast(field.data_type).alias(field.name) for field in fields
        )
        rows = (
            document.read(name)
            if document.exists(name)
            else store.spark.range(0).select(*null_cols)
        )
        return rows.select(
            F.lit(name).alias("table_name"), *(field.name for field in fields)
        )

    return stack(*map(read_table, MANUAL_LAYOUTS))


def import_workbooks(
    store: TableStore, files: DataFrame, *, skip_rejected: bool = False
) -> None:
    """Overwrite each manually maintained table with its sheet's rows from the latest version of every workbook.

    A workbook may contain several tables, and a table may span several workbooks. A table is left unchanged
    if no workbook has its sheet, or if any of its workbooks is missing a column header. Workbooks that are
    missing a header, are unreadable or have no known sheet are recorded as rejected, with the reason. With
    ``skip_rejected``, a table is overwritten with the rows from its valid workbooks, if there are any.
    """
    files = newest(files)
    workbooks = materialize(with_sheet_names(files))
    sheet_by_table = {
        name: layout.cells.sheet for name, layout in MANUAL_LAYOUTS.items()
    }
    workbooks_by_table = {
        name: workbooks.where(F.array_contains("sheet_names", sheet))
        for name, sheet in sheet_by_table.items()
    }
    files_by_table = {
        name: files.join(df, "file_id", "left_semi")
        for name, df in workbooks_by_table.items()
        if not df.isEmpty()
    }
    run_concurrently(
        store.spark,
        *(
            partial(_import_table, store, *item, skip_rejected)
            for item in files_by_table.items()
        ),
    )

    has_known_sheet = F.coalesce(
        F.arrays_overlap("sheet_names", F.lit(list(sheet_by_table.values()))),
        F.lit(False),
    )
    reason_expr = "IF(sheet_names IS NULL, 'unreadable', 'missing_sheet') AS reason"
    unrecognised = workbooks.where(~has_known_sheet).selectExpr(
        "file_id", "folder", "file_name", reason_expr, "string(NULL) AS detail"
    )
    store.replace(
        REJECTED_TABLE,
        stack(
            unrecognised,
            *(
                store.document(STAGING_TABLE).read(f"{name}_rejected")
                for name in files_by_table
            ),
        ),
    )


def _import_table(
    store: TableStore, name: str, files: DataFrame, skip_rejected: bool
) -> None:
    staging_store = store.document(STAGING_TABLE)
    rows = stage(staging_store, name, load_workbooks(files, MANUAL_LAYOUTS[name]))
    if not staging_store.read(f"{name}_rejected").isEmpty() and (
        not skip_rejected or rows.isEmpty()
    ):
        return
    if name == baseline.BASELINE:
        baseline.replace_reviewed_rows(store, rows)
    elif name in TABS:
        numbered = number_rows(rows, ["file_name", "row_no"], "line_id")
        store.document(LOOKUPS_TABLE).replace(name, numbered.select(*TABS[name]))
    else:
        store.document(LOOKUPS_TABLE).replace(
            name, rows.drop("file_id", "file_name", "row_no")
        )
