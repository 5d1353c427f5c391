"""Tests that priority samples are mergeable and give unbiased estimates with accurate standard errors."""

from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from grantloom.operators.sampling import PrioritySampler
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings


@pytest.fixture
def payments(spark):
    """Return 1,000 groups with the same 200 skewed amounts, so each group is an independent sampling trial."""
    amount_expr = "CAST(IF(id % 200 % 7 = 0, -1, 1) * 100000 / (1 + id % 200) AS decimal(18,2)) AS v"
    return spark.range(200_000).selectExpr("id", "id DIV 200 AS draw", amount_expr)


@pytest.mark.parametrize("subset", ["true", "id % 2 = 1"])
def test_estimates_are_unbiased_and_standard_errors_match_observed_variance(
    payments, subset
):
    sampler = PrioritySampler(["draw"], "id", "v", 30, "any seed")
    exact_total = float(
        payments.where(f"draw = 0 AND {subset}").agg(F.sum("v")).first()[0]
    )
    rows = sampler.estimate(
        sampler.draw(sampler.summarize(payments)).where(subset), ["draw"]
    ).collect()
    estimates = [row.estimated_total for row in rows]
    assert len(rows) == 1000
    assert fmean(estimates) == pytest.approx(
        exact_total, abs=4 * (pvariance(estimates) / 1000) ** 0.5
    )
    assert fmean(row.standard_error**2 for row in rows) == pytest.approx(
        pvariance(estimates), rel=0.2
    )


def test_merged_summaries_of_overlapping_batches_match_full_dataset_sample(payments):
    sampler = PrioritySampler(["draw"], "id", "v", 10, "seed")
    df = payments.where("draw < 20")
    merged_df = sampler.summarize(df.where("id % 3 < 2")).unionByName(
        sampler.summarize(df.where("id % 3 > 0"))
    )
    assert_same_rows(
        sampler.draw(merged_df), sampler.draw(sampler.summarize(df.repartition(5)))
    )


def test_sample_is_unchanged_when_size_exceeds_window_group_limit_threshold(
    spark, payments
):
    sampler = PrioritySampler([], "id", "v", 50, "seed")
    expected = sampler.draw(sampler.summarize(payments)).collect()
    with spark_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_same_rows(sampler.draw(sampler.summarize(payments)), expected)


def test_different_seeds_sample_different_rows(payments):
    sample_a, sample_b = (
        PrioritySampler([], "id", "v", 20, seed).summarize(payments).collect()
        for seed in "ab"
    )
    assert {row.id for row in sample_a} != {row.id for row in sample_b}


def test_null_id_raises_instead_of_biasing_sample(payments):
    with pytest.raises(Exception, match="id is null"):
        PrioritySampler([], "id", "v", 1, "").summarize(
            payments.withColumn("id", F.nullif("id", F.lit(5)))
        ).collect()
