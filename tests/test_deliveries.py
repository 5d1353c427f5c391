"""Test reading the hidden and empty delivered files that Spark's built-in readers skip."""

import os
from uuid import uuid4

import pytest

from grantloom.filesystem import HadoopPath
from grantloom.sources.deliveries import read_folder
from tests.support.compare import assert_same_rows

FILE_CONTENTS = {
    "plain.xlsx": b"plain",
    "_a + b (100% résumé) %20.gz": b"not packed",
    ".hidden": b"hidden",
    "empty": b"",
}
MODIFIED_AT_MILLIS = 86_400_123


@pytest.fixture
def inbox(tmp_path):
    for folder in ("travel", "nothing"):
        (tmp_path / folder).mkdir()
    for name, content in FILE_CONTENTS.items():
        (tmp_path / "travel" / name).write_bytes(content)
        os.utime(tmp_path / "travel" / name, ns=(0, MODIFIED_AT_MILLIS * 10**6))
    return tmp_path


def assert_all_delivered(files_df):
    epoch_millis_expr = (
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    rows = files_df.selectExpr("file_name", "content", epoch_millis_expr).collect()
    actual = [
        (name, bytes(content), modified_at) for name, content, modified_at in rows
    ]
    assert_same_rows(
        actual, [(*file, MODIFIED_AT_MILLIS) for file in FILE_CONTENTS.items()]
    )


def test_hidden_and_empty_files_are_read_on_executors(spark, inbox, monkeypatch):
    monkeypatch.delattr(HadoopPath, "copy_to")
    assert_all_delivered(read_folder(spark, str(inbox)))


def test_hidden_and_empty_files_are_copied_when_only_spark_can_access_filesystem(
    spark, inbox
):
    mount_id = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{mount_id}.link./inbox", inbox.as_uri()
    )
    assert_all_delivered(read_folder(spark, f"viewfs://m{mount_id}/inbox"))
