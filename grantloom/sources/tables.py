"""Input table schemas and a reader that loads tables by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.filesystem import HadoopPath
from grantloom.sources.delimited import read_csv
from grantloom.sources.deliveries import with_file_order, read_folder, with_line_ids
from grantloom.sources.footers import validate_file_schemas
from grantloom.sources.loads import Field

TEXT = "string"
MONEY = "decimal(18,2)"

# ``line_id`` and ``file_id`` are unique and non-null. Row order is defined only by ``line_id``.
SCHEMAS: dict[str, dict[str, str]] = {
    "obligations": {
        "line_id": "bigint",
        "source_extract": TEXT,
        "document_number": TEXT,
        "vendor_name": TEXT,
        "program_area": TEXT,
        "program_area_name": TEXT,
        "managing_organization": TEXT,
        "cor_aor_name": TEXT,
        "contact": TEXT,
        "header_description": TEXT,
        "equivalent_area_code": TEXT,
        "original_fy": "int",
        "obligation_date": "date",
        "obligated_amount": MONEY,
    },
    "budget_lines": {
        "line_id": "bigint",
        "planning_cycle": TEXT,
        "operating_unit": TEXT,
        "funding_agency": TEXT,
        "record_type": TEXT,
        "mechanism_id": "bigint",
        "mechanism_name": TEXT,
        "award_number": TEXT,
        "prime_partner_duns": TEXT,
        "partner_name": TEXT,
        "partner_org_type": TEXT,
        "is_indigenous_partner": TEXT,
        "initiative": TEXT,
        "funding_category": TEXT,
        "applied_carryover_amount": MONEY,
        "total_planned_funding": MONEY,
        "circ": MONEY,
        "agyw": MONEY,
        "gbv": MONEY,
        "gender_equality": MONEY,
        "msm_tg_key_pops": MONEY,
        "sw_key_pops": MONEY,
        "se": MONEY,
    },
    "partner_types": {
        "operating_unit": TEXT,
        "planning_cycle": TEXT,
        "mechanism_id": "bigint",
        "funding_agency": TEXT,
        "partner_name": TEXT,
        "partner_type": TEXT,
    },
    "subawards": {
        "cor_aor_name": TEXT,
        "managing_organization": TEXT,
        "document_number": TEXT,
        "header_description": TEXT,
        "vendor_name": TEXT,
        "multiple_gh_offices": "boolean",
        "original_fy": "int",
        "subaward_number": TEXT,
        "subaward_amount": MONEY,
        "subaward_action_date": "date",
        "subawardee_name": TEXT,
        "subaward_description": TEXT,
        "subawardee_country_name": TEXT,
        "subaward_pop_country_name": TEXT,
    },
    "subaward_baseline": {
        "contract_piid": TEXT,
        "co_ao_name": TEXT,
        "aor_person_id": TEXT,
        "aor_person_name": TEXT,
        "vendor_name": TEXT,
        "obligated": MONEY,
        "subaward_number": TEXT,
        "subaward_amount": MONEY,
        "subaward_action_date": "date",
        "subawardee_name": TEXT,
        "subawardee_country_name": TEXT,
        "subaward_pop_country_name": TEXT,
        "subaward_description": TEXT,
        "aor_office": TEXT,
    },
    "award_register": {
        "award_number": TEXT,
        "vendor_name": TEXT,
        "original_coding": TEXT,
    },
    "plan_lines": {
        "line_id": "bigint",
        "plan_version": TEXT,
        "operating_unit": TEXT,
        "spsd_area": TEXT,
        "account": TEXT,
        "bureau": TEXT,
        "im_number": TEXT,
        "im_name": TEXT,
        "im_narrative": TEXT,
        "award_number": TEXT,
        "prime_partner": TEXT,
        "metrics": TEXT,
        "amount": MONEY,
    },
    "status_history": {
        "line_id": "bigint",
        "operating_unit": TEXT,
        "account": TEXT,
        "im_number": "bigint",
        "staffing_or_operations": TEXT,
        "spsd_area": TEXT,
        "fy2022_op_current": MONEY,
        "status_all_hp": TEXT,
        "staff_signed": TEXT,
        "status_2020_2022": TEXT,
    },
    "tbd_survey": {
        "im_number": "bigint",
        "account": TEXT,
        "status_april_2023": TEXT,
        "signed_off": TEXT,
        "support_needed": TEXT,
        "additional_comments": TEXT,
    },
    "trips": {
        "source_file": TEXT,
        "trip_number": TEXT,
        "benefitting_country": TEXT,
        "destination": TEXT,
        "purpose_category": TEXT,
        "departure_date": TEXT,
        "trip_cost": TEXT,
    },
    "reference_tabs": {
        "line_id": "bigint",
        "tab": TEXT,
        "operating_unit": TEXT,
        "ou_type": TEXT,
        "ou_designation": TEXT,
        "spsd_area": TEXT,
        "spsd_area_entity": TEXT,
        "im_number": "bigint",
        "mechanism": TEXT,
        "managing_gh_entity": TEXT,
        "as_of_text": TEXT,
    },
    "export_files": {
        "file_id": "bigint",
        "folder": TEXT,
        "file_name": TEXT,
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
}
# A later snapshot of the operating plan.
SCHEMAS["plan_lines_later"] = SCHEMAS["plan_lines"]
# Snapshots of the manually maintained workbooks.
SCHEMAS["hand_kept_files"] = SCHEMAS["export_files"]

# Columns for each tab of the shared lookup document. All tabs are unioned in ``reference_tabs``.
TABS = {
    "units": ("line_id", "operating_unit", "ou_type", "ou_designation"),
    "areas": ("line_id", "spsd_area", "spsd_area_entity"),
    "cross_bureau": ("line_id", "im_number", "mechanism", "managing_gh_entity"),
    "parameters": ("line_id", "as_of_text"),
}


def get_schema_ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored under ``root`` as ``<name>.parquet`` files or directories.

    Falls back to ``<name>.csv`` if there is no Parquet table. Each CSV file is read by a single task unless
    ``split_csv`` is set, which is only safe when no field contains a line break. If ``raw_folder`` is set,
    raw files are read from that directory instead of the ``export_files`` table.
    """

    spark: SparkSession
    root: str
    raw_folder: str | None = None
    split_csv: bool = False

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, failing if any file is missing a declared column."""
        if self._is_raw(table_name):
            return read_folder(self.spark, self.raw_folder)
        path = self._checked_path(table_name)
        if path.endswith(".csv"):
            fields = [Field(*column) for column in SCHEMAS[table_name].items()]
            return read_csv(self.spark, path, fields, line_breaks=not self.split_csv)
        return self.spark.read.schema(get_schema_ddl(table_name)).parquet(path)

    def tab(self, tab_name: str) -> DataFrame:
        """Read one tab of the shared lookup document."""
        return (
            self.table("reference_tabs")
            .where(F.col("tab") == tab_name)
            .select(*TABS[tab_name])
        )

    def deliveries(self, *folders: str) -> DataFrame:
        """Read the raw files in the given folders."""
        return self.table("export_files").where(F.col("folder").isin(*folders))

    def with_line_ids(self, rows: DataFrame, files: DataFrame) -> DataFrame:
        """Add a ``line_id`` to the rows loaded from ``files``, ordered by file and then by row position.

        Files from ``raw_folder`` are ordered by folder and name; otherwise they are ordered by ``file_id``.
        """
        return with_line_ids(with_file_order(rows, files) if self.raw_folder else rows)

    def require(self, *table_names: str) -> None:
        """Raise :class:`SchemaError` if any file in the given tables is missing a declared column.

        Spark would silently read the column as null, so jobs call this before writing any output.
        """
        for table_name in table_names:
            if not self._is_raw(table_name):
                self._checked_path(table_name)

    def path(self, table_name: str) -> str:
        """Return a table's path, preferring Parquet over CSV."""
        parquet_path, csv_path = (
            f"{self.root}/{table_name}.{extension}" for extension in ("parquet", "csv")
        )
        is_csv = (
            not HadoopPath(self.spark, parquet_path).exists()
            and HadoopPath(self.spark, csv_path).exists()
        )
        return csv_path if is_csv else parquet_path

    def _checked_path(self, table_name: str) -> str:
        path = self.path(table_name)
        validate_file_schemas(self.spark, path, SCHEMAS[table_name], table_name)
        return path

    def _is_raw(self, table_name: str) -> bool:
        return table_name == "export_files" and self.raw_folder is not None
