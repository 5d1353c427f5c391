"""Test column functions on inputs where they differ from the Spark built-ins."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grantloom.functions import aggregates, convert, identity, logic, text
from grantloom.sources.tables import MONEY
from tests.support.build import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_func, cases, data_type="string"):
        df = make_df(spark, {"x": data_type}, [(value,) for value in cases])
        assert dict(df.select("x", column_func(F.col("x"))).collect()) == cases

    return assert_cases


def test_first_match_returns_first_matching_result_even_if_null(check):
    def apply_rules(x):
        return logic.first_match((x > 10, None), (x > 5, "high"), default="low")

    check(apply_rules, {11: None, 6: "high", 1: "low", None: "low"}, "int")


def test_if_else_returns_null_for_null_condition(check):
    check(
        lambda x: logic.if_else(x > 0, "yes", "no"),
        {1: "yes", 0: "no", None: None},
        "int",
    )


def test_in_set_never_returns_null(check):
    check(lambda x: logic.in_set(x, ["a"]), {"a": True, "A": False, None: False})
    check(lambda x: logic.in_set(x, ["a", None]), {"a": True, "A": False, None: True})


def test_nullify_matches_placeholders_exactly_and_patterns_as_substrings(check):
    cases = {
        "N/A": None,
        "n/a": "n/a",
        "N/A ": "N/A ",
        "Nonetheless": None,
        "none": "none",
        None: None,
    }
    check(lambda x: logic.nullify(x, ["N/A"], "None"), cases)


def test_contains_pattern_is_unanchored_and_supports_unicode_ignore_case(check):
    check(
        lambda x: text.contains_pattern(x, "STAR"),
        {"JUMPSTART": True, "star": False, None: None},
    )
    check(
        lambda x: text.contains_pattern(x, "santé|tb", ignore_case=True),
        {"SANTÉ": True, "Tb": True, "t b": False},
    )


def test_contains_column_pattern_returns_null_for_invalid_regex(check):
    cases = {
        "TB|PMI": True,
        "P.I": True,
        "pmi": False,
        "TB (old": None,
        "[": None,
        "": True,
        None: None,
    }
    check(lambda x: text.contains_column_pattern(F.lit("GH/PMI"), x), cases)


def test_concat_text_renders_nulls_as_na(check):
    check(
        lambda x: text.concat_text(F.lit("HL.1"), x),
        {"Care": "HL.1 Care", None: "HL.1 NA"},
    )


def test_ascii_case_conversion_preserves_non_ascii_characters(check):
    check(text.ascii_upper, {"éaß1": "éAß1"})
    check(text.ascii_lower, {"ÉAİ1": "Éaİ1"})


def test_to_integer_truncates_toward_zero(check):
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        " 7\t": 7,
        "+.5": 0,
        "5.": 5,
        "10025e-1": 1002,
    }
    boundary_cases = {
        "2147483647.9": 2147483647,
        "2147483648": None,
        "-2147483648": None,
        "1e999": None,
    }
    invalid_values = [
        "x",
        "",
        "12d",
        "12f",
        "0x1F",
        "NaN",
        "Infinity",
        "1 2",
        "1,000",
        "١٢",
        None,
    ]
    check(
        convert.to_integer, valid_cases | boundary_cases | dict.fromkeys(invalid_values)
    )


def test_report_date_requires_valid_date_and_time(check):
    july_3 = [
        "7/3/2023 1:05:09 PM",
        "07/03/2023 13:05:09",
        "7-3-23 0:00:00",
        "7/3/2023 12:00:00 AM",
    ]
    two_digit_years = {
        "1/1/68 1:00:00": date(2068, 1, 1),
        "1/1/69 1:00:00": date(1969, 1, 1),
    }
    invalid_values = [
        "2/30/2023 1:00:00",
        "13/1/2023 1:00:00",
        "7/3/2023",
        "7/3/2023 1:05",
        "7/3/2023 24:00:00",
        "7/3/2023 1:60:00",
        "7/3/2023 13:05:09 PM",
        "7/3/202 1:05:09",
        "7/3/0000 1:05:09",
        "7/3/2023 1:05:09\n",
        "",
        None,
    ]
    check(
        convert.report_date,
        dict.fromkeys(july_3, date(2023, 7, 3))
        | two_digit_years
        | dict.fromkeys(invalid_values),
    )


def test_file_date_parses_date_at_end_of_file_stem(check):
    valid_names = ["trips a + b_2023-06-30.xlsx", "v1.2 2023-06-30.xlsx", "2023-06-30"]
    invalid_names = [
        "a_2023-02-30.xlsx",
        "a_2023-06-30 (1).xlsx",
        "  2023-6-3.xlsx",
        "0000-01-01.xlsx",
        "",
        None,
    ]
    check(
        convert.file_date,
        dict.fromkeys(valid_names, date(2023, 6, 30)) | dict.fromkeys(invalid_names),
    )


def test_fiscal_year_of_serial_date_starts_in_october(check):
    cases = {
        "44834": 2022,
        "44835.5": 2023,
        "-1": None,
        "99999999999": None,
        "soon": None,
        None: None,
    }
    check(lambda x: convert.fiscal_year(convert.parse_serial_date(x)), cases)


def test_to_money_requires_plain_decimal(check):
    check(
        convert.to_money,
        {"-1.005": Decimal("-1.01"), "1,000": None, "pending": None, "9" * 17: None},
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    values = [None, "", "a", "aa", "null", 'a","y":"a']
    pairs = [(x, y) for x in values for y in values]
    df = make_df(spark, {"x": "string", "y": "string"}, pairs * 2)
    assert df.select(identity.fingerprint(["x", "y"])).distinct().count() == len(pairs)


@pytest.mark.parametrize(
    ("aggregate", "expected"),
    [
        (aggregates.strict_sum, [2, 3, None, None]),
        (aggregates.strict_max, [1, 2, None, None]),
        (aggregates.total, [2, 3, 1, 0]),
        (aggregates.n_distinct, [1, 2, 2, 1]),
        (aggregates.is_multi_valued, [False, True, True, False]),
        (aggregates.sole_value, [Decimal(1), None, None, None]),
    ],
)
def test_aggregates_on_equal_distinct_partially_null_and_all_null_groups(
    spark, aggregate, expected
):
    groups = [(1, 1), (1, 2), (1, None), (None, None)]
    df = make_df(
        spark,
        {"k": "int", "x": MONEY},
        [(k, x) for k, group in enumerate(groups) for x in group],
    )
    assert [
        row[1] for row in df.groupBy("k").agg(aggregate("x")).orderBy("k").collect()
    ] == expected
