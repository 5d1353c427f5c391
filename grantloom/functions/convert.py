"""Lenient parsers for manually entered text. Invalid values become null.

Each parser validates the format first, because Spark's built-in casts also accept values such as
``12d`` or ``2023-7``, which are typos in this data. None of them depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column
from grantloom.functions.text import file_stem, last_characters

_NUMBER_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_SMALL_INTEGER_PATTERN = r"\A\d{1,9}\z"
_MAX_INTEGER_DIGITS = 10
_INTEGER_LIMIT = 2**31
_AMOUNT_PATTERN = r"\A([+-]?\d+(?:\.\d+)?)\z"

_SERIAL_DATE_PATTERN = r"\A(\d{1,6})(?:\.\d+)?\z"
_ISO_DATE_PATTERN = r"\A((?!0000)\d{4}-\d{2}-\d{2})\z"

_TIME_24H_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_12H_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
_MDY_DATE_PATTERN = r"(\d{1,2})[/-](\d{1,2})[/-]((?!0000)\d{4}|\d{2})"
_REPORT_TIME_PATTERN = (
    rf"\A{_MDY_DATE_PATTERN} (?:{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN})\z"
)
_TWO_DIGIT_YEAR_PIVOT = "68"


def to_integer(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional sign and exponent, truncating toward zero.

    Results outside the 32-bit range are null. The return type is ``bigint`` to match the lookup keys.
    Digits are truncated as a string, because casting to double could round a long fraction up.
    """
    text = column(text)
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, frac_part), F.lit("0"))
    shift = F.coalesce(F.nullif(exponent, F.lit("")).cast("double"), F.lit(0))
    int_length = F.least(
        F.length(digits) - F.length(frac_part) + shift, F.lit(_MAX_INTEGER_DIGITS + 1)
    )
    magnitude = F.concat(
        F.lit("0"), F.rpad(digits, F.greatest(int_length, F.lit(0)).cast("int"), "0")
    ).cast("bigint")
    return F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN) & (magnitude < _INTEGER_LIMIT),
        magnitude * F.when(sign == "-", -1).otherwise(1),
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _extract_or_null(text, _ISO_DATE_PATTERN).try_cast("date")


def file_date(file_name: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM-dd`` date at the end of a file name, before the extension."""
    return parse_iso_date(last_characters(file_stem(file_name), 10))


def report_date(text: ColumnOrName) -> Column:
    """Read the date of a month-first report time such as ``7/3/2023 1:05:09 PM``.

    Two-digit years lie between 1969 and 2068.
    """
    month, day, year = (
        F.regexp_extract(column(text), _REPORT_TIME_PATTERN, group)
        for group in (1, 2, 3)
    )
    century = (
        F.when(F.length(year) != 2, "")
        .when(year <= _TWO_DIGIT_YEAR_PIVOT, "20")
        .otherwise("19")
    )
    return F.concat_ws("-", F.concat(century, year), month, day).try_cast("date")


def to_money(text: ColumnOrName) -> Column:
    """Parse a decimal amount with no thousands separators or exponent, rounding to the nearest cent."""
    return _extract_or_null(text, _AMOUNT_PATTERN).try_cast("decimal(18,2)")


def parse_serial_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date (days since 1899-12-30) that was loaded as a string."""
    return F.date_add(
        F.lit(date(1899, 12, 30)),
        _extract_or_null(text, _SERIAL_DATE_PATTERN).cast("int"),
    )


def fiscal_year(date_col: ColumnOrName) -> Column:
    """Return a date's fiscal year, which starts in October of the previous calendar year."""
    return F.year(F.add_months(column(date_col), 3))


def format_run_date(run_date: date) -> Column:
    """Return the run date as a ``yyyy-MM-dd`` string literal. The date is passed in so reruns are reproducible."""
    return F.lit(run_date.isoformat())


def _extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group, or return null if there is no match, because failed casts are very slow."""
    return F.nullif(F.regexp_extract(column(text), pattern, 1), F.lit(""))
