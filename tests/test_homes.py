"""Test that rows pinned to partitions pass through all lookup joins without another shuffle."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from grantloom.operators import joins
from grantloom.plans.operating_plan import queries as plan
from grantloom.plans.operating_plan import tracker
from grantloom.plans.portfolio import queries as portfolio
from grantloom.sources.tables import Inputs
from tests.support.build import table, write_inputs
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings


@pytest.mark.parametrize("hashed_bytes", [0, 1 << 30])
def test_copartitioned_lookup_matches_plain_lookup(spark, monkeypatch, hashed_bytes):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_HOME", hashed_bytes)
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 20, 0) AS k", "nullif(id % 7, 0) AS other"
    )
    group_lookup_df = spark.range(30).selectExpr(
        "nullif(id % 15, 0) AS k", "id AS first"
    )
    other_lookup_df = spark.range(10).selectExpr(
        "nullif(id % 5, 0) AS other", "id % 5 AS second"
    )
    partitioner = joins.PinnedPartitioner(5)
    partition_key = F.col("k")
    condition = F.expr("id % 3 > 0")

    pinned_df = joins.lookup(
        partitioner.deal(df, partition_key),
        group_lookup_df,
        ["k"],
        bring=lambda side: partitioner.bring(side, partition_key),
    )
    pinned_df = joins.lookup(
        pinned_df,
        other_lookup_df,
        ["other"],
        only_where=condition,
        bring=lambda side: partitioner.bring_wanted(side, df, partition_key, ["other"]),
    )
    expected_df = joins.lookup(
        joins.lookup(df, group_lookup_df, ["k"]),
        other_lookup_df,
        ["other"],
        only_where=condition,
    )
    assert_same_rows(pinned_df.drop(joins.PARTITION_ID_COLUMN), expected_df)


def test_pinning_is_skipped_when_group_exceeds_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    assert (
        joins.PinnedPartitioner.for_rows(spark.range(1_000), F.expr("id % 2")) is None
    )
    assert joins.PinnedPartitioner.for_rows(spark.range(1_000), F.col("id")) is not None


def test_tracker_shuffles_plan_lines_once_and_never_after_join_fan_out(spark):
    common_fields = {"operating_unit": "North", "account": "A", "spsd_area": "HL.1"}
    lines = [
        {**common_fields, "plan_version": "current", "im_number": number}
        for number in ("7", " 7.5", "soon", None)
    ]
    history = [
        {**common_fields, "im_number": number, "fy2022_op_current": 1}
        for number in (7, None, None, None)
    ]
    tabs_df = F.broadcast(
        table(spark, "reference_tabs", [{"im_number": 1, "spsd_area": "HL.1"}])
    )
    lookups = tracker.Lookups.clean(
        tabs_df,
        tabs_df,
        table(spark, "status_history", history),
        table(spark, "tbd_survey", [{"im_number": 7, "account": "A"}] * 2),
        table(spark, "award_register", [{"vendor_name": "Vendor"}]),
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tracker_df = tracker.build_tracker(
            table(spark, "plan_lines", lines), lookups
        ).select("im_number", "im_narrative")
        physical_plan = spark._jvm.PythonSQLUtils.explainString(
            tracker_df._jdf.queryExecution(), "formatted"
        )
        assert_same_rows(tracker_df, [(7, None)] * 4 + [(None, None)] * 6)
    assert len(re.findall(r"\) Exchange\nInput .*im_narrative", physical_plan)) == 1


@pytest.fixture
def line_shuffles(spark, tmp_path, monkeypatch):
    """Return a helper that runs a query and counts plan-line shuffles per tracker write, broadcasting only lookup tabs."""
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet
    original_tab = Inputs.tab

    def record_shuffles_and_write(writer, *args, **kwargs):
        physical_plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        shuffle_counts.append(
            len(re.findall(r"\) Exchange\nInput .*im_narrative", physical_plan))
        )
        original_parquet(writer, *args, **kwargs)

    def count_shuffles(query):
        lines = [
            {"plan_version": "current", "operating_unit": "North", "im_number": "7"}
        ]
        write_inputs(tmp_path, plan_lines=lines, plan_lines_later=lines)
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, str(tmp_path))
        return [count for count in shuffle_counts if count]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    monkeypatch.setattr(
        Inputs, "tab", lambda inputs, name: F.broadcast(original_tab(inputs, name))
    )
    return count_shuffles


def test_tracker_comparison_shuffles_plan_lines_once_per_tracker(line_shuffles):
    assert line_shuffles(plan.plan_tracker_changes) == [1, 1]


def test_export_shuffles_plan_lines_once(line_shuffles):
    assert line_shuffles(portfolio.published_tables_export) == [1]


def test_restarted_refresh_shuffles_plan_lines_once(line_shuffles):
    assert line_shuffles(portfolio.full_refresh_run) == [1]
