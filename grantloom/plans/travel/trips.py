"""Reports on the cumulative travel extracts, each dated by its file name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import total
from grantloom.functions.convert import (
    file_date,
    fiscal_year,
    parse_serial_date,
    to_money,
)
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.grouping import count_by
from grantloom.operators.joins import lookup

# The purpose category for which travelling to another country is expected.
CONFERENCE_PURPOSE = "B. Conference/Meeting/Workshop Attendance and Presenting"

_COMPARED_COLUMNS = (
    "benefitting_country",
    "destination",
    "purpose_category",
    "departure_date",
    "trip_cost",
)


def with_update_date(trips: DataFrame) -> DataFrame:
    """Add ``update_date`` from the source file name, or null if the name does not end in a date."""
    return trips.withColumn("update_date", file_date("source_file"))


def is_mismatch() -> Column:
    """Return a predicate for non-conference trips whose destination differs from the benefiting country."""
    countries_differ = F.col("benefitting_country") != F.col("destination")
    return countries_differ & (F.col("purpose_category") != CONFERENCE_PURPOSE)


def count_by_country(dated_trips: DataFrame) -> DataFrame:
    """Count each extract's trips per benefiting country."""
    return count_by(dated_trips, ["update_date", "benefitting_country"])


def count_mismatches(dated_trips: DataFrame) -> DataFrame:
    """Count each extract's mismatched trips per benefiting country and destination."""
    return count_by(
        dated_trips.where(is_mismatch()),
        ["update_date", "benefitting_country", "destination"],
    )


def aggregate_yearly_spend(dated_trips: DataFrame) -> DataFrame:
    """Sum trip costs by fiscal year of departure and benefiting country.

    The extracts are cumulative, so trips are deduplicated by ``trip_number``, keeping the latest record.
    Rows without a trip number are dropped.
    """
    latest_record = F.max(F.struct("update_date", *_COMPARED_COLUMNS)).alias("newest")
    trips = (
        drop_null_rows(dated_trips, "trip_number")
        .groupBy("trip_number")
        .agg(latest_record)
        .select("newest.*")
    )
    return (
        trips.withColumn("price", to_money("trip_cost"))
        .groupBy(
            fiscal_year(parse_serial_date("departure_date")).alias("fiscal_year"),
            "benefitting_country",
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.isnull("price")).alias("unpriced_trips"),
            total("price").alias("cost"),
            total("price", where=is_mismatch()).alias("mismatch_cost"),
        )
    )


def diff_extracts(dated_trips: DataFrame) -> DataFrame:
    """Return the trips that were added, removed or changed between consecutive extracts.

    Each row is compared against both the previous and the next extract. A trip differs if any combination
    of its compared values appears on only one side, which avoids collecting a trip's rows into an array.
    """
    trips = drop_null_rows(dated_trips, "trip_number").withColumnRenamed(
        "update_date", "extract"
    )
    comparison_key = ("update_date", "trip_number", "previous_date")
    presence_flags = (
        drop_null_rows(
            lookup(trips, _pair_consecutive_extracts(trips), ["extract"]), "update_date"
        )
        .groupBy(*comparison_key, *_COMPARED_COLUMNS)
        .agg(
            F.expr("any(extract = previous_date) AS before"),
            F.expr("any(extract = update_date) AS now"),
        )
    )
    change_type_expr = "CASE WHEN NOT any(before) THEN 'added' WHEN NOT any(now) THEN 'removed' ELSE 'changed' END"
    return (
        presence_flags.groupBy(*comparison_key)
        .agg(
            F.expr(f"{change_type_expr} AS change_type"),
            F.expr("any(before <> now) AS differs"),
        )
        .where("differs")
        .drop("differs")
    )


def _pair_consecutive_extracts(rows: DataFrame) -> DataFrame:
    """Pair consecutive extract dates, returning one row per ``extract`` in each pair.

    The collected array stays small because it holds at most one entry per calendar day.
    """
    return (
        rows.agg(F.sort_array(F.collect_set("extract")).alias("dates"))
        .selectExpr(
            "inline(transform(dates, (day, index) -> struct(day, get(dates, index - 1))))"
        )
        .toDF("update_date", "previous_date")
        .where("previous_date IS NOT NULL")
        .selectExpr("*", "explode(array(previous_date, update_date)) AS extract")
    )
