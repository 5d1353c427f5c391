import pytest
from pyspark.sql import functions as F

from grantloom.llm import joins
from grantloom.llm.joins import (
    is_broadcastable,
    null_safe_join,
    split_by_bloom_filter,
    skew_join,
)
from grantloom.workspace import materialize
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings


@pytest.fixture(scope="module")
def skewed(spark):
    left = spark.range(12_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id END AS key"
    )
    right = spark.range(9_000).selectExpr("nullif(id % 6000, 0) AS key", "id AS value")
    return materialize(left), materialize(right)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, without_broadcasts, how):
    assert_same_rows(
        skew_join(*skewed, ["key"], how), null_safe_join(*skewed, ["key"], how)
    )


def test_hot_key_is_spread_across_partitions(spark, skewed, without_broadcasts):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with spark_settings(spark, settings):
        partition_counts = (
            skew_join(*skewed, ["key"], "left_semi")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 2_500


def test_wide_rows_over_byte_limit_are_not_broadcastable(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert is_broadcastable(spark.range(3))
    assert not is_broadcastable(spark.range(3).selectExpr("sequence(0, 1000) AS wide"))


@pytest.mark.parametrize(
    ("max_blocks", "false_alarms"), [(1_000, range(300)), (2, range(20_000, 30_000))]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, false_alarms
):
    monkeypatch.setattr(joins, "_MAX_BLOCKS", max_blocks)
    df = spark.range(30_000).selectExpr("id", "nullif(id, 0) AS key")
    candidates, non_matches = split_by_bloom_filter(
        df, df.where("id % 10 = 0").select("key"), ["key"]
    )
    assert_same_rows(candidates.union(non_matches), df)
    assert non_matches.where("id % 10 = 0").isEmpty()
    assert candidates.where("id % 10 > 0").count() in false_alarms
