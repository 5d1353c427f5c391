"""Tests for DataFrame operators, covering nulls, duplicates and special characters in column names."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.operators import (
    columns,
    filters,
    grouping,
    joins,
    ordering,
    reshape,
    sketches,
)
from grantloom.sources.tables import MONEY
from tests.support.build import make_df
from tests.support.compare import assert_same_rows

SPECIAL_CHARS_COLUMN = "Status \n(a.b) `c`?"


@pytest.fixture
def wide(spark):
    return make_df(
        spark,
        dict.fromkeys(["a", "Area B", SPECIAL_CHARS_COLUMN, "d"], "int"),
        [(1, 2, 3, 4)],
    )


@pytest.fixture
def left(spark):
    return make_df(
        spark, {"id": "int", "k": "string"}, [(1, "a"), (2, None), (3, "z"), (3, "z")]
    )


@pytest.fixture
def right(spark):
    return make_df(
        spark, {"v": "int", "k": "string"}, [(10, "a"), (11, "a"), (20, None)]
    )


def test_column_ranges_follow_schema_order(wide):
    assert columns.keep_span(wide, "Area B", "d").columns == [
        "Area B",
        SPECIAL_CHARS_COLUMN,
        "d",
    ]
    assert columns.keep_span(wide, SPECIAL_CHARS_COLUMN, "a").first() == (3, 2, 1)
    assert columns.drop_span(wide, "Area B", SPECIAL_CHARS_COLUMN).columns == ["a", "d"]
    assert columns.drop_columns_containing(wide, "AREA").columns == [
        "a",
        SPECIAL_CHARS_COLUMN,
        "d",
    ]


def test_moves_columns_to_front_or_next_to_anchor(wide):
    assert columns.move_columns(wide, ["d"]).first() == (4, 1, 2, 3)
    assert columns.move_columns(wide, ["d", "a"], after="Area B").first() == (
        2,
        4,
        1,
        3,
    )
    assert columns.move_columns(wide, ["a"], before="d").first() == (2, 3, 1, 4)
    assert columns.derive(
        wide, {"new": F.lit(9), "d": F.lit(0)}, after="a"
    ).first() == (1, 9, 2, 3, 0)


def test_rename_can_swap_column_names(wide):
    assert columns.rename(wide, {"a": "d", "d": "a"}).select("a", "d").first() == (4, 1)


@pytest.mark.parametrize(
    "mistake",
    [
        lambda df: columns.drop(df, ["A"]),
        lambda df: columns.rename(df, {"x": "y"}),
        lambda df: columns.rename(df, {"a": "D"}),
        lambda df: columns.move_columns(df, ["a"], after="a"),
        lambda df: joins.lookup(df.select("a"), df.select("d")),
        lambda df: reshape.stack(df, df.withColumn("a", F.lit("text"))),
    ],
)
def test_invalid_operations_that_spark_allows_raise_schema_error(wide, mistake):
    with pytest.raises(SchemaError):
        mistake(wide)


def test_drops_footer_and_blank_rows(spark):
    df = make_df(
        spark, {"cycle": "string"}, [("2022",), (filters.REPORT_FOOTER,), (None,)]
    )
    assert_same_rows(filters.drop_footer(df, "cycle"), [("2022",)])


def test_lookup_is_null_safe_fans_out_and_preserves_column_order(left, right):
    joined_df = joins.lookup(left, right)
    assert joined_df.columns == ["id", "k", "v"]
    assert_same_rows(
        joined_df,
        [(1, "a", 10), (1, "a", 11), (2, None, 20), (3, "z", None), (3, "z", None)],
    )


def test_lookup_on_mapped_keys_suffixes_conflicting_columns(wide):
    joined_df = joins.lookup(
        wide,
        columns.keep(wide, [SPECIAL_CHARS_COLUMN, "d"]),
        {"a": SPECIAL_CHARS_COLUMN},
    )
    assert joined_df.columns == ["a", "Area B", SPECIAL_CHARS_COLUMN, "d.x", "d.y"]
    assert joined_df.first() == (1, 2, 3, 4, None)


def test_conditional_lookup_does_not_fan_out_excluded_rows(left, right):
    joined_df = joins.lookup(left.distinct(), right, only_where=F.col("id") > 1)
    assert_same_rows(joined_df, [(1, "a", None), (2, None, 20), (3, "z", None)])


def test_unique_lookup_fails_on_duplicate_key(left, right):
    assert (
        joins.lookup(left, right.where("v > 10"), unique=True).where("v > 0").count()
        == 2
    )
    with pytest.raises(Exception, match='repeated lookup key {"k":"a"}'):
        joins.lookup(left, right, unique=True).collect()


def test_anti_join_is_null_safe_and_keeps_duplicates(left, right):
    assert_same_rows(joins.anti_join(left, right), [(3, "z"), (3, "z")])


def test_null_override_falls_back_to_default(spark, left):
    overrides_df = make_df(spark, {"id": "int", "v": "string"}, [(1, "own"), (2, None)])
    defaults_df = make_df(
        spark, {"k": "string", "v": "string"}, [("a", "usual"), (None, "blank")]
    )
    resolved_df = joins.lookup_with_fallback(
        left.distinct(), overrides_df, defaults_df, value="v", flag="own"
    )
    assert_same_rows(
        resolved_df,
        [(1, "a", "own", True), (2, None, "blank", False), (3, "z", None, False)],
    )


def test_cross_join_single_row_requires_at_most_one_row(left, right):
    assert {
        row.v
        for row in joins.cross_join_single_row(
            left, right.where("v = 20").select("v")
        ).collect()
    } == {20}
    assert (
        joins.cross_join_single_row(left, right.where("v = 0").select("v"))
        .where("v IS NULL")
        .count()
        == 4
    )
    with pytest.raises(Exception, match="(?i)more than one row"):
        joins.cross_join_single_row(left, right.select("v")).collect()


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        {"v": "string", "k": "string", "at": "int"},
        [("late", None, 2), (None, None, 1)],
    )
    assert_same_rows(grouping.first_per_key(df, ["k"], ["at"]), [(None, None, 1)])


def test_flags_every_row_with_duplicate_key(spark):
    df = make_df(spark, {"k": "string"}, [(None,), (None,), ("a",)])
    assert_same_rows(
        grouping.flag_duplicates(df, ["k"], "dup"),
        [(None, True), (None, True), ("a", False)],
    )


def test_collects_distinct_values_in_order_of_first_occurrence(spark):
    rows = [
        (0, value, position) for position, value in enumerate(["b", None, "a", "b"])
    ]
    df = make_df(spark, {"k": "int", "v": "string", "at": "int"}, rows[::-1])
    assert grouping.collect_distinct_ordered(df, ["k"], "v", ["at"]).first() == (
        0,
        ["b", None, "a"],
        (0,),
    )


def test_collapse_with_total_repeats_group_total_and_propagates_nulls(spark):
    rows = [
        ("m", "x", 1),
        ("m", "x", 2),
        ("m", "y", 4),
        (None, "x", 1),
        (None, "y", None),
    ]
    df = make_df(spark, {"k": "string", "name": "string", "amount": MONEY}, rows)
    collapsed_df = grouping.collapse_with_total(df, ["k", "name"], "amount", ["k"])
    assert_same_rows(
        collapsed_df,
        [("m", "x", 7), ("m", "y", 7), (None, "x", None), (None, "y", None)],
    )


def test_sorts_in_byte_order_with_nulls_last(spark):
    df = make_df(spark, {"k": "string"}, [("a",), (None,), ("é",), ("B",)])
    assert [row.k for row in ordering.sort_rows(df, ["k"]).collect()] == [
        "B",
        "a",
        "é",
        None,
    ]


def test_distinct_union_fills_missing_columns_and_prefers_first_table(spark):
    first_df = make_df(spark, {"at": "int", "v": "string"}, [(7, "x"), (8, None)])
    second_df = make_df(
        spark, {"v": "string", "w": "int", "at": "int"}, [("x", None, 1), ("x", 5, 2)]
    )
    merged_df = reshape.stack_distinct([first_df, second_df], "at")
    assert_same_rows(merged_df, [(7, "x", None), (8, None, None), (2, "x", 5)])


def test_unpivot_preserves_exact_column_names(wide):
    assert_same_rows(
        reshape.unpivot_column_range(wide, "Area B", SPECIAL_CHARS_COLUMN),
        [(1, 4, "Area B", 2), (1, 4, SPECIAL_CHARS_COLUMN, 3)],
    )


def test_tags_are_ordered_by_first_positive_row_then_column_order(spark):
    rows = [(1, 1, 0, 5), (1, 2, 3, 1), (2, 3, 1, 1), (3, 4, -1, None)]
    df = make_df(spark, dict.fromkeys(["k", "at", "x", "y"], "int"), rows)
    tags_df = reshape.collect_positive_tags(
        df, ["k"], {"x": "X", "y": "Y"}, position="at", name="tags"
    )
    assert_same_rows(tags_df, [(1, "Y; X"), (2, "X; Y"), (3, None)])


def test_quantiles_of_large_amounts_are_exact_input_values(spark):
    max_amount = Decimal("9999999999999999.99")
    df = make_df(
        spark,
        {"k": "string", "amount": MONEY},
        [(None, max_amount), (None, "0.01"), (None, None)],
    )
    quantiles_df = sketches.estimate_amount_quantiles(
        df, ["k"], "amount", {"low": 0.5, "high": 0.99}
    )
    assert_same_rows(quantiles_df, [(None, 2, Decimal("0.01"), max_amount)])


def test_finds_frequent_values_among_many_nulls_and_unique_values(spark):
    value_expr = "CASE WHEN id < 100 THEN 'early' WHEN id < 199 THEN 'rare' WHEN id < 10000 THEN string(id) END"
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        f"{value_expr} AS x", "string(NULL) AS y"
    )
    assert_same_rows(
        sketches.find_frequent_values(df, ["x", "y"], 100), [("x", "early", 100)]
    )


def test_pivot_groups_undeclared_labels_as_other_or_raises(spark):
    data = [
        ("a", "x", 1),
        ("a", "X", 2),
        ("a", "y ", 4),
        ("a", None, 8),
        (None, "y", 16),
    ]
    data = make_df(spark, {"the key": "string", "label": "string", "v": "int"}, data)
    pivot_args = (
        data,
        ["the key"],
        "label",
        {"x": "ex", "X": "ex", "y": "why", "z": "zed"},
        {"sum": F.sum("v")},
    )
    pivoted_df = reshape.pivot(*pivot_args, other="rest")
    assert pivoted_df.columns == ["the key", "ex_sum", "why_sum", "zed_sum", "rest_sum"]
    assert_same_rows(
        pivoted_df, [("a", 3, None, None, 12), (None, None, 16, None, None)]
    )
    with pytest.raises(Exception, match="undeclared label '(y |null)'"):
        reshape.pivot(*pivot_args).collect()
