"""Test that a hot key with a third of the rows is split across tasks even without broadcast joins or AQE."""

import pytest
from pyspark.sql import functions as F

from grantloom.functions.folds import Aggregator
from grantloom.operators import graph, joins
from grantloom.operators.similarity import similarity_join, words
from grantloom.operators.temporal import interval_join
from grantloom.plans.budget import queries as budget
from grantloom.plans.budget import sql as budget_sql
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.settings import spark_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


def max_rows_per_task(rows):
    partition_stats_df = rows.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(F.to_json(F.struct("*")))
    )
    return max(partition.n for partition in partition_stats_df.collect())


@pytest.mark.parametrize("gate", [None, "`id.x` % 2 = 0"])
def test_salted_lookup_splits_hot_keys_without_changing_results(spark, gate):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS k"
    )
    lookup_df = spark.range(100).selectExpr("IF(id < 2, NULL, id) AS key", "id")
    options = {"on": {"k": "key"}, "only_where": F.expr(gate) if gate else None}
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        unsalted_df = joins.lookup(df, lookup_df, **options)
        salted_df = joins.lookup(df, lookup_df, skewed_like=df, **options)
        assert salted_df.dtypes == unsalted_df.dtypes
        assert_same_rows(salted_df, unsalted_df)
        assert (
            max_rows_per_task(salted_df)
            < 4_000
            < 10_000
            < max_rows_per_task(unsalted_df)
        )


def test_salted_lookup_handles_map_columns_and_empty_inputs(spark):
    df = spark.range(1_000).selectExpr("0L AS k", "map('id', id) AS details")
    lookup_df = spark.range(1).selectExpr("id AS k", "'found' AS value")
    assert (
        joins.lookup(df, lookup_df, skewed_like=df).where("value = 'found'").count()
        == 1_000
    )
    assert (
        joins.lookup(df, lookup_df.limit(0), skewed_like=df)
        .where("value IS NULL")
        .count()
        == 1_000
    )
    assert joins.lookup(df.limit(0), lookup_df, skewed_like=df.limit(0)).isEmpty()


def test_lookup_rejects_salting_both_sides(spark):
    with pytest.raises(ValueError, match="one side"):
        joins.lookup(
            spark.range(1), spark.range(1), fans_out=True, skewed_like=spark.range(1)
        )


def test_large_star_splits_hub_edges_across_tasks(spark):
    edges_df = spark.range(1, 30_001, 1, 8).selectExpr(
        "id AS high", "IF(id % 3 = 0, 0, id - 1) AS low"
    )
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert max_rows_per_task(graph._large_star(edges_df)) < 3_000


def test_connected_components_handles_hubs_with_lowest_and_highest_ids(spark):
    edges_df = spark.range(1, 3_000).selectExpr("id", "IF(id % 2 = 0, 0, 5000) AS hub")
    expected = [(5_000, 1), *((node, node % 2) for node in range(2, 3_000))]
    assert_same_rows(graph.connected_components(edges_df, "id", "hub"), expected)


def test_interval_join_splits_hot_interval_across_tasks(spark):
    intervals_df = spark.range(0, 9_000, 1, 8).selectExpr(
        "id", "'A' AS award", "IF(id % 3 = 0, 0, id) AS start"
    )
    events_df = spark.range(0, 9_000, 10).selectExpr("'A' AS award", "id AS time")
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        time_columns = {"at": "time", "first": "start", "last": F.col("start") + 999}
        joined_df = interval_join(
            intervals_df,
            events_df,
            ["award"],
            {"latest": Aggregator.max("time")},
            **time_columns,
        )
        assert joined_df.selectExpr(
            "count(*)", "count_if(latest = least((start + 999) DIV 10 * 10, 8990))"
        ).first() == (
            9_000,
            intervals_df.where("start <= 8990").count(),
        )
        assert max_rows_per_task(joined_df) < 1_500


def test_similarity_join_handles_tokens_shared_by_all_names(spark):
    names_df = spark.range(500).selectExpr("concat(id, ' Health Trust')")
    pairs_df = similarity_join(
        names_df.toDF("own"), names_df.toDF("other"), words("own"), words("other"), 0.7
    )
    assert_same_rows(
        pairs_df,
        [
            (f"{number} Health Trust", f"{number} Health Trust", 3, 1.0)
            for number in range(500)
        ],
    )


def test_salting_every_mechanism_does_not_change_budget_matrix(
    spark, sample, monkeypatch
):
    def mark_all_keys_hot(df, keys):
        return df.select(*keys).distinct().withColumn("_ways", F.lit(3))

    monkeypatch.setattr(joins, "_hot_keys", mark_all_keys_hot)
    assert_matches_sql(budget.budget_matrix(spark, sample), budget_sql.MATRIX, sample)
