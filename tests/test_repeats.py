"""Tests that duplicate rows from join fan-out are stored compactly and diffed without being sorted or shuffled."""

import re

import pytest
from pyspark.sql import functions as F

from grantloom.operators import joins
from grantloom.plans.operating_plan.changes import diff_trackers
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings


def test_duplicate_strings_add_little_storage_overhead(spark, store):
    # Generate enough text to exceed the Parquet dictionary size limit.
    text_expr = "concat_ws(' ', transform(sequence(1, 8), part -> sha2(concat(id, '/', part), 256))) AS text"
    distinct_df = spark.range(0, 6_000, 1, 1).selectExpr(text_expr)
    store.replace("once", distinct_df)
    store.replace(
        "repeated", distinct_df.selectExpr("explode(array_repeat(text, 40)) AS text")
    )
    assert store.read("repeated").count() == 240_000
    assert store.sizes("repeated")[1] < 1.3 * store.sizes("once")[1]


@pytest.mark.parametrize("bytes_per_task", [0, 1 << 40])
def test_diff_trackers_runs_collect_set_only_after_final_shuffle(
    spark, monkeypatch, bytes_per_task
):
    def make_tracker_with_duplicates(award):
        return spark.range(0, 6_000, 1, 4).selectExpr(
            *(
                f"IF(id < 0, NULL, 'X') AS {name}"
                for name in ("operating_unit", "spsd_area", "account")
            ),
            "IF(id < 0, id, NULL) AS im_number",
            "id % 3 AS line_id",
            "CAST(5 AS decimal(18,2)) AS op_current",
            f"'{award}' AS award_number",
            "string(NULL) AS tbd_flag",
            "IF(id % 2 = 0, 'Local', 'International') AS status_final",
        )

    monkeypatch.setattr(joins, "BYTES_PER_TASK", bytes_per_task)
    changes_df = diff_trackers(
        make_tracker_with_duplicates("A1"), make_tracker_with_duplicates("A2")
    )
    after_shuffle, before_shuffle = (
        changes_df._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    )
    assert "collect_set" in after_shuffle and not re.search(
        "collect_set|Sort", before_shuffle
    )
    statuses = "International; Local"
    assert_same_rows(
        changes_df,
        [
            (
                "X",
                "X",
                "X",
                None,
                "award_changed",
                "A1",
                "A2",
                statuses,
                statuses,
                15,
                15,
            )
        ],
    )


def test_repartition_by_keys_does_not_colocate_skewed_key(spark, monkeypatch):
    def get_max_partitions_per_key(key_expr):
        df = spark.range(0, 8_000, 1, 8).selectExpr("id", f"{key_expr} AS k")
        repartitioned_df = joins.repartition_by_keys(df, ["k"])
        assert_same_rows(repartitioned_df, df)
        key_partitions_df = repartitioned_df.select(
            "k", F.spark_partition_id()
        ).distinct()
        return key_partitions_df.groupBy("k").count().agg(F.max("count")).first()[0]

    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    with spark_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert get_max_partitions_per_key("nullif(id % 500, 0)") == 1
        assert get_max_partitions_per_key("IF(id % 3 = 0, NULL, id)") == 8
