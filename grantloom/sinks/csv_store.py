"""Table store that publishes CSV files for spreadsheet users."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.errors import DataQualityError
from grantloom.functions.identity import fingerprint
from grantloom.functions.names import column
from grantloom.sinks.store import TableStore, TableVersion

# Spreadsheet applications are limited to just over a million rows per sheet.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportStats:
    """Row count (``records``) and non-null count per column (``filled``) of an export."""

    records: int
    filled: dict[str, int]


class CsvStore(TableStore):
    """A table store whose parts are directories of UTF-8 CSV files, each with a header row.

    Nulls are written as empty fields and empty strings as ``""``. An empty table still produces a file.
    """

    def export(self, name: str, rows: DataFrame) -> ExportStats:
        """Overwrite a table only if the written files round-trip to the same rows, and return their statistics.

        CSV parsing is expensive, so validation and statistics share a single pass over the files.
        """
        stats = None

        def validate_round_trip(written: DataFrame) -> None:
            nonlocal stats
            count_exprs = (F.count(column(col_name)) for col_name in written.columns)
            row_count, checksum, *non_null_counts = written.agg(
                *_checksum_aggregates(written), *count_exprs
            ).first()
            if (row_count, checksum) != tuple(
                rows.agg(*_checksum_aggregates(rows)).first()
            ):
                raise DataQualityError(
                    f"the CSV files of {name} do not read back as the rows that were exported"
                )
            stats = ExportStats(
                row_count, dict(zip(written.columns, non_null_counts, strict=True))
            )

        self.replace(name, rows, audit=validate_round_trip)
        return stats

    def read_text(self, name: str) -> DataFrame:
        """Read a table with every column as a string, taking column names from the header row."""
        return self._parse(self.folders(name))

    def _write(self, rows: DataFrame, folder: str, version: TableVersion) -> None:
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)

    def _scan(
        self, name: str, version: TableVersion, parts: Sequence[str]
    ) -> DataFrame:
        df = self._parse([f"{self.path(name)}/{part}" for part in parts])
        return df.select(
            *(
                column(col_name).cast(dtype).alias(col_name)
                for col_name, dtype in version.columns.items()
            )
        )

    def _parse(self, folders: list[str]) -> DataFrame:
        # Spark only distinguishes empty fields from quoted empty strings when nullValue is a non-empty sentinel.
        return self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        ).csv(folders)


def _checksum_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    checksum = F.sum(F.xxhash64(fingerprint(rows.columns)).cast("decimal(28)"))
    return F.count("*").alias("records"), checksum.alias("digest")
