"""Compare FIFO allocation with a sequential reference implementation on hot keys and edge-case values."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.operators.allocation import AllocationQueue, allocate_in_order
from grantloom.plans.awards import jobs
from grantloom.sources.tables import Inputs
from tests.support.build import make_df, write_inputs
from tests.support.compare import assert_same_rows
from tests.support.plain_reports import allocate_fifo
from tests.support.settings import spark_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_allocations_match_sequential_fifo(spark):
    rng = random.Random(1)

    def generate_rows(keys):
        order_values = [None, *range(30)]
        amounts = [None, -3, 0, 1, 1, 2, 2, 3, 40]
        return [
            (rng.choice(keys), rng.choice(order_values), rng.choice(amounts))
            for _ in range(900)
        ]

    def build_fifo_queue(rows, key):
        key_rows = [row[1:] for row in rows if row[0] == key and row[2] is not None]
        return [
            (row, row[1])
            for row in sorted(
                key_rows, key=lambda row: (-1 if row[0] is None else row[0], row[1])
            )
        ]

    demands = generate_rows(["hot"] * 5 + [None] * 3 + ["unpaid"])
    supplies = generate_rows(["hot"] * 7 + [None, "unused"])
    expected = [
        (key, *demand, *(supply or (None, None)), allocated)
        for key in ("hot", None, "unpaid")
        for demand, supply, allocated in allocate_fifo(
            build_fifo_queue(demands, key), build_fifo_queue(supplies, key)
        )
    ]
    demands_df = make_df(
        spark, {"the key": "string", "a.turn": "int", "end": "int"}, demands
    )
    supplies_df = make_df(
        spark, {"the key": "string", "row": "int", "start": "int"}, supplies
    )
    allocations_df = allocate_in_order(
        AllocationQueue(demands_df, "end", ["a.turn"]),
        AllocationQueue(supplies_df, "start", ["row"]),
        ["the key"],
        "share",
    )
    assert allocations_df.columns == [
        "the key",
        "a.turn",
        "end",
        "row",
        "start",
        "share",
    ]
    assert_same_rows(allocations_df, expected)


def test_single_demand_spanning_all_supplies_is_distributed_across_partitions(spark):
    demands_df = spark.range(1).selectExpr("id AS demand", "150001L AS asked")
    supplies_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id AS supply", "3L AS offered"
    )
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        allocations_df = allocate_in_order(
            AllocationQueue(demands_df, "asked", ["demand"]),
            AllocationQueue(supplies_df, "offered", ["supply"]),
            [],
            "n",
        )
        partition_stats = (
            allocations_df.groupBy(F.spark_partition_id())
            .agg(F.sum("n"), F.count_if(F.isnull("supply")))
            .collect()
        )
    assert (
        sum(allocated for _, allocated, _ in partition_stats) == 150_001
        and sum(uncovered for *_, uncovered in partition_stats) == 1
    )
    assert max(allocated for _, allocated, _ in partition_stats) < 20_000


def test_rejects_inexact_amounts_mismatched_types_and_column_name_collisions(spark):
    def make_queue(amount_col, data_type, key="id"):
        return AllocationQueue(
            spark.range(1).selectExpr(
                f"{key} AS k", f"CAST(1 AS {data_type}) AS {amount_col}"
            ),
            amount_col,
            [amount_col],
        )

    invalid_cases = [
        (make_queue("a", "double"), make_queue("b", "double")),
        (make_queue("a", "decimal(38,18)"), make_queue("b", "decimal(38,18)")),
        (make_queue("a", "int"), make_queue("b", "decimal(18,2)")),
        (make_queue("a", "int"), make_queue("b", "int", key="'0'")),
        (make_queue("a", "int"), make_queue("a", "int")),
    ]
    for demands, supplies in invalid_cases:
        with pytest.raises(SchemaError):
            allocate_in_order(demands, supplies, ["k"], "share")


def test_deobligations_apply_before_same_day_subawards(spark, store, tmp_path):
    award = {"document_number": "A"}
    lines = [
        {
            **award,
            "source_extract": "HL",
            "obligation_date": day and date(2023, 1, day),
            "obligated_amount": amount,
        }
        for day, amount in [(None, 5), (1, 100), (1, 100), (10, -30), (20, 50)]
    ]
    feed = [
        {
            **award,
            "subaward_number": number,
            "subaward_action_date": date(2023, 1, day),
            "subaward_amount": amount,
        }
        for number, day, amount in [
            ("x", 2, 999),
            ("x", 10, 90),
            ("y", 20, 40),
            ("refund", 3, -7),
        ]
    ]
    jobs.trace_funding(
        Inputs(spark, write_inputs(tmp_path / "in", obligations=lines, subawards=feed)),
        store,
    )
    assert_same_rows(
        store.read(jobs.FUNDING_SOURCES_TABLE).select(
            "subaward_number", "line_id", "drawn", "funding"
        ),
        [
            ("x", 2, 70, "covered"),
            ("x", 5, 20, "in advance"),
            ("y", 5, 30, "covered"),
            ("y", 1, 5, "covered"),
            ("y", None, 5, "uncovered"),
        ],
    )
