"""Tests for running totals, as-of joins and interval joins against naive references, with skew and edge cases."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.functions.folds import Aggregator
from grantloom.operators.running import with_running_aggregates
from grantloom.operators.temporal import as_of_join, interval_join
from grantloom.plans.awards import ledger
from grantloom.plans.awards.queries import obligation_running_balance
from grantloom.plans.subawards import timeline
from grantloom.plans.subawards.queries import subaward_officer_as_of
from tests.support.build import make_df, table
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", ""]
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def randomly_null(rng, value):
    return None if rng.random() < 0.1 else value


def largest_task_share(rows):
    partition_sizes = [row["count"] for row in rows.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def with_partition_id(rows, result_col):
    """Add the partition ID, and stop the optimizer from pruning ``result_col`` or pushing a filter below it."""
    return rows.withColumn("task", F.spark_partition_id()).where(
        F.hash(result_col, "task") != 0
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("by", "descending"), [(["the key"], False), (["the key"], True), ([], False)]
)
def test_running_aggregates_match_naive_loop(spark, by, descending):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(KEYS),
            randomly_null(rng, rng.randrange(5)),
            serial,
            randomly_null(rng, rng.randint(-99, 99)),
        )
        for serial in rng.sample(range(-(10**6), 10**6), 1500)
    ]
    aggs = {
        "n": Aggregator.count(),
        "sum": Aggregator.sum("v"),
        "least": Aggregator.min("v"),
        "most": Aggregator.max("v"),
    }
    schema = {"the key": "string", "a.rank": "int", "serial": "bigint", "v": "int"}
    result = with_running_aggregates(
        make_df(spark, schema, rows),
        by,
        ["a.rank", "serial"],
        aggs,
        descending=descending,
    )

    expected, values_by_key = [], {}
    for row in sorted(
        rows,
        key=lambda row: (-1 if row[1] is None else row[1], row[2]),
        reverse=descending,
    ):
        values = values_by_key.setdefault(row[0] if by else (), [])
        values.append(row[3])
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                *row,
                len(values),
                sum(non_null),
                min(non_null, default=None),
                max(non_null, default=None),
            )
        )
    assert_same_rows(result, expected)


def test_running_total_spreads_skewed_key_across_partitions_in_one_shuffle(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS k", "id"
    )
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        result = with_running_aggregates(
            df, ["k"], ["id"], {"total": Aggregator.sum("id")}
        )
        assert get_executed_plan(result).count("Exchange hashpartitioning") == 1
        assert largest_task_share(with_partition_id(result, "total")) < 0.1
        assert (
            result.where("k = -1 AND total = id * (id DIV 3 + 1) DIV 2").count()
            == 100_000
        )


@pytest.mark.parametrize(
    ("query", "result"),
    [
        (obligation_running_balance, "balance"),
        (subaward_officer_as_of, "officer_since"),
    ],
)
def test_largest_award_is_spread_across_partitions(spark, data_root, query, result):
    data_dir = data_root / "sf0.1"
    largest_award = (
        spark.read.parquet(f"{data_dir}/obligations.parquet")
        .agg(F.mode("document_number"))
        .first()[0]
    )
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        df = with_partition_id(query(spark, str(data_dir)), result)
        assert (
            largest_task_share(df.where(F.col("document_number") == largest_award))
            < 0.5
        )


@pytest.mark.parametrize(
    ("forward", "inclusive", "tolerance"),
    [(False, True, None), (False, False, 3), (True, True, 3), (True, False, None)],
)
def test_as_of_join_matches_brute_force(spark, forward, inclusive, tolerance):
    rng = random.Random(2)
    rows = [
        (rng.choice([*KEYS, "unknown"]), randomly_null(rng, rng.randrange(-5, 90)))
        for _ in range(1200)
    ]
    history = [
        (rng.choice(KEYS), randomly_null(rng, 4 * rng.randrange(20)), rng.randrange(99))
        for _ in range(50)
    ]

    def find_expected_match(key, time):
        candidates = [
            entry[1:]
            for entry in history
            if entry[0] == key and None not in (time, entry[1])
        ]
        distances = {
            entry: entry[0] - time if forward else time - entry[0]
            for entry in candidates
        }
        in_tolerance = [
            entry
            for entry in candidates
            if (0 if inclusive else 1) <= distances[entry] <= (tolerance or 999)
        ]
        return (min if forward else max)(in_tolerance, default=(None, None))

    result = as_of_join(
        make_df(spark, {"k": "string", "t": "int"}, rows),
        make_df(spark, {"key": "string", "valid from": "int", "v": "int"}, history),
        {"k": "key"},
        at="t",
        since="valid from",
        forward=forward,
        inclusive=inclusive,
        tolerance=tolerance,
    )
    assert_same_rows(result, [(*row, *find_expected_match(*row)) for row in rows])


def test_as_of_join_propagates_match_to_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 90_000, 1, 30).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "timestamp_seconds(60) AS t"
    )
    history = spark.range(1).selectExpr(
        "-1L AS k", "timestamp_seconds(0) AS since", "'found' AS v"
    )
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        result = as_of_join(
            df, history, ["k"], at="t", since="since", tolerance=timedelta(minutes=1)
        )
        assert largest_task_share(with_partition_id(result, "v")) < 0.15
        assert result.where("v = 'found'").count() == 30_000


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)
    events = [
        (
            rng.choice(KEYS),
            randomly_null(rng, rng.randint(-70, 70)),
            randomly_null(rng, rng.randint(-9, 9)),
        )
        for _ in range(800)
    ]
    intervals = [
        ("hot", start, end) for start in range(-17, 18) for end in range(start - 1, 18)
    ]
    intervals += [
        (key, *bounds)
        for key in [*KEYS, "unknown"]
        for bounds in [(-(2**40), 2**40), (None, 5), (5, None), (9, -9)]
    ]

    def compute_expected_aggs(key, start, end):
        in_range = [
            v
            for k, time, v in events
            if k == key and None not in (start, time, end) and start <= time <= end
        ]
        non_null = [value for value in in_range if value is not None]
        return len(in_range), sum(non_null), max(non_null, default=None)

    result = interval_join(
        make_df(spark, {"k": "string", "first": "bigint", "last": "bigint"}, intervals),
        make_df(spark, {"key": "string", "t": "int", "v": "int"}, events),
        {"k": "key"},
        {
            "n": Aggregator.count(),
            "v": Aggregator.sum("v"),
            "most": Aggregator.max("v"),
        },
        at="t",
        first="first",
        last="last",
    )
    assert_same_rows(
        result, [(*row, *compute_expected_aggs(*row)) for row in intervals]
    )


def test_interval_join_on_single_key_avoids_cartesian_product(spark):
    events = spark.range(60_000).selectExpr("1 AS k", "timestamp_micros(id) AS t")
    intervals = events.selectExpr("k", "t AS first", "timestamp_micros(59999) AS last")
    result = interval_join(
        intervals,
        events,
        ["k"],
        {"n": Aggregator.count()},
        at="t",
        first="first",
        last="last",
    )
    assert not re.search("NestedLoop|Cartesian|Window", get_executed_plan(result))
    assert result.agg(F.sum("n")).first()[0] == 60_000 * 60_001 // 2


@pytest.mark.parametrize(("precision", "scale"), [(18, 8), (38, 18), (38, 30)])
def test_high_scale_decimal_sums_do_not_lose_precision(spark, precision, scale):
    df = spark.range(1, 200).selectExpr(
        "1 AS k", "id", f"CAST('1E-{scale}' AS decimal({precision},{scale})) AS v"
    )
    aggs = {"total": Aggregator.sum("v")}
    expected = [(count, Decimal(count).scaleb(-scale)) for count in range(1, 200)]
    assert_same_rows(
        with_running_aggregates(df, ["k"], ["id"], aggs).select("id", "total"), expected
    )
    cumulative_df = interval_join(
        df, df, ["k"], aggs, at="id", first=F.lit(0), last="id"
    )
    assert_same_rows(cumulative_df.select("id", "total"), expected)


def test_timestamp_ntz_comparison_ignores_dst_transition(spark):
    half_hourly_expr = "TIMESTAMP_NTZ '2023-03-26 00:00:00.000001' + make_dt_interval(0, 0, int(30 * id))"
    events = spark.range(10).selectExpr("1 AS k", "id", f"{half_hourly_expr} AS t")
    time_kwargs = {
        "at": "t",
        "first": "t",
        "last": F.expr("t + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"),
    }
    with spark_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        result = interval_join(
            events, events, ["k"], {"n": Aggregator.count()}, **time_kwargs
        )
        assert_same_rows(
            result.select("id", "n"), [(9, 1), *((i, 2) for i in range(9))]
        )


def test_incompatible_time_types_and_column_name_collisions_raise(spark):
    df = spark.range(1).select(
        "id", F.lit(date(2023, 1, 1)).alias("day"), F.lit("x").alias("text")
    )
    timestamp_df = spark.range(1).select(
        "id", F.lit(datetime(2023, 1, 1, tzinfo=UTC)).alias("moment")
    )
    aggs = {"n": Aggregator.count()}
    invalid_calls = [
        lambda: as_of_join(df, timestamp_df, ["id"], at="day", since="moment"),
        lambda: as_of_join(df, df, ["id"], at="day", since="day"),
        lambda: interval_join(
            df, timestamp_df, ["id"], aggs, at="moment", first="day", last="day"
        ),
        lambda: interval_join(
            df, df, ["id"], aggs, at="text", first="text", last="text"
        ),
        lambda: with_running_aggregates(
            df, ["id"], ["day"], {"text": Aggregator.count()}
        ),
    ]
    for call in invalid_calls:
        with pytest.raises(SchemaError):
            call()


START_DATE = date(2023, 1, 1)


def line(day_offset, amount, officer=None, extract="HL"):
    fields = {
        "obligation_date": START_DATE + timedelta(day_offset),
        "obligated_amount": amount,
        "cor_aor_name": officer,
    }
    return {"source_extract": extract, "document_number": "A", **fields}


def make_subaward_action(number, day_offset, amount=None, officer=None):
    fields = {
        "subaward_action_date": START_DATE + timedelta(day_offset),
        "subaward_amount": amount,
        "cor_aor_name": officer,
    }
    return {"document_number": "A", "subaward_number": number, **fields}


def test_officer_change_applies_from_its_effective_date(spark):
    obligations = table(
        spark,
        "obligations",
        [line(0, 1, "Ana"), line(10, 1, "Ana"), line(10, 1, "Ben"), line(20, 1, "Ben")],
    )
    actions = table(
        spark,
        "subawards",
        [
            make_subaward_action(str(day), day, officer="Ana")
            for day in (-1, 9, 10, 999)
        ],
    )
    assert_same_rows(
        timeline.with_officer_in_force(actions, obligations).select(
            "subaward_number", "officer_in_force", "officer_differs"
        ),
        [
            ("-1", None, None),
            ("9", "Ana", False),
            ("10", "Ben", True),
            ("999", "Ben", True),
        ],
    )


def test_ledger_keeps_duplicate_line_at_its_position_in_primary_extract(spark):
    obligations = [
        line(0, None),
        line(1, 100, extract="GH"),
        line(2, "-0.01"),
        line(1, 100),
    ]
    balances = ledger.compute_running_balances(table(spark, "obligations", obligations))
    assert_same_rows(
        balances.select("line_id", "line_no", "balance", "overdrawn"),
        [
            (1, 1, 0, False),
            (3, 2, Decimal("-0.01"), True),
            (4, 3, Decimal("99.99"), False),
        ],
    )


def test_counts_subawards_1_to_90_days_after_deobligation(spark):
    actions = [
        make_subaward_action("same", 0, 1),
        make_subaward_action("next", 1, 2),
        make_subaward_action("last", 90, -4),
        make_subaward_action("after", 91, 8),
    ]
    actions += [
        make_subaward_action("amended", 5, 16),
        make_subaward_action("amended", 95, 32),
        make_subaward_action("blank", 7),
        make_subaward_action("blank", 7),
    ]
    result = ledger.summarise_subawards_after_deobligations(
        table(spark, "obligations", [line(0, -5), line(0, 0)]),
        table(spark, "subawards", actions),
    )
    assert result.select("line_id", "subaward_count", "subawarded").collect() == [
        (1, 3, -2)
    ]
