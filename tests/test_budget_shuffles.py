"""Check that both budget tables shuffle their wide rows only once for all lookup joins."""

import re

import pytest
from pyspark.sql import functions as F

from grantloom.operators import joins
from grantloom.plans.budget import matrix
from tests.support.build import table
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings


@pytest.fixture
def tables(spark):
    key_values = {"planning_cycle": "2022 COP", "operating_unit": "North"}
    lines = [
        {**key_values, "mechanism_id": 7, "gbv": 1},
        {**key_values, "se": 1},
        {**key_values, "mechanism_id": 8},
    ]
    partner_types = [
        {**key_values, "mechanism_id": 7, "partner_type": partner_type}
        for partner_type in ("Local", "TBD", "TBD")
    ]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield (
            table(spark, "budget_lines", lines),
            F.broadcast(table(spark, "reference_tabs", [{"operating_unit": "North"}])),
            table(
                spark,
                "partner_types",
                [*partner_types, {**key_values, "partner_type": "Local"}],
            ),
        )


@pytest.mark.parametrize("build", [matrix.build_matrix, matrix.build_mechanisms])
def test_rows_are_shuffled_once_for_all_lookups(spark, tables, build):
    result_df = build(*tables)
    physical_plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*mechanism_name.*\nArguments: (?!range)",
                physical_plan,
            )
        )
        == 1
    )
    expected = [
        (7, "GBV", "Local"),
        (7, "GBV", "TBD"),
        (None, "SE", "Local"),
        (8, None, None),
    ]
    assert_same_rows(
        result_df.select("mechanism_id", "mechanism_areas", "partner_type"), expected
    )


@pytest.mark.parametrize("build", [matrix.build_matrix, matrix.build_mechanisms])
def test_salting_skewed_mechanisms_does_not_change_results(tables, build, monkeypatch):
    def mark_all_keys_hot(df, keys):
        return df.select(*keys).distinct().withColumn("_ways", F.lit(3))

    expected = build(*tables)
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(joins, "_hot_keys", mark_all_keys_hot)
    assert_same_rows(build(*tables), expected)
