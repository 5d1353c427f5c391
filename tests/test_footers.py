"""Test per-file schema validation on a file system that only Spark can access."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from grantloom.errors import SchemaError
from grantloom.sources.tables import SCHEMAS, Inputs
from tests.support.build import write_rows
from tests.support.settings import counting_jobs


@pytest.fixture
def mounted(spark, tmp_path):
    """Return inputs that read ``tmp_path`` through a Hadoop ViewFs mount table."""
    mount_id = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{mount_id}.link./inputs", tmp_path.as_uri()
    )
    return Inputs(spark, f"viewfs://m{mount_id}/inputs")


def test_spark_job_count_is_independent_of_file_count(spark, mounted, tmp_path):
    def count_validation_jobs(num_files):
        for index in range(num_files):
            rows = [{"multiple_gh_offices": True, "original_fy": 2**31 - 1}, {}]
            write_rows(
                tmp_path / "subawards.parquet" / f"{index}.parquet", "subawards", rows
            )
        with counting_jobs(spark) as get_job_count:
            mounted.require("subawards")
        return get_job_count()

    assert count_validation_jobs(2) == count_validation_jobs(200)


@pytest.mark.parametrize(
    ("name", "lacking"),
    [
        *(
            ("subawards", column)
            for column in (
                "multiple_gh_offices",
                "subaward_amount",
                "subaward_action_date",
            )
        ),
        *(
            ("export_files", column)
            for column in ("file_id", "folder", "received_at", "content")
        ),
    ],
)
def test_detects_parquet_file_with_missing_column(mounted, tmp_path, name, lacking):
    paths = [
        tmp_path / f"{name}.parquet" / f"part {index}.parquet" for index in range(3)
    ]
    for path in paths:
        write_rows(path, name, [{}])
    pq.write_table(pq.read_table(paths[1]).drop_columns(lacking), paths[1])
    with pytest.raises(SchemaError, match=rf"{lacking}.*part 1\.parquet"):
        mounted.require(name)


def test_detects_csv_file_with_missing_column(mounted, tmp_path):
    csv_dir = tmp_path / "award_register.csv"
    columns = list(SCHEMAS["award_register"])
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(",".join(columns) + "\nA1,Vendor,TB\n")
    mounted.require("award_register")
    (csv_dir / "b.csv").write_text(",".join(columns[:2]) + "\nA1,Vendor\n")
    with pytest.raises(SchemaError, match=r"original_coding.*b\.csv"):
        mounted.require("award_register")
