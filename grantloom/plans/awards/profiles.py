"""Profile the obligation extracts to assess data quality and set review thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.columns import span
from grantloom.operators.sketches import estimate_amount_quantiles, find_frequent_values

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_KEY_COLUMNS = ("document_number", "vendor_name", "cor_aor_name")


def profile_text_columns(obligations: DataFrame) -> DataFrame:
    """Return null, space-padded and distinct counts and the most frequent value per extract and text column."""
    text_columns = span(obligations, "document_number", "equivalent_area_code")
    value_counts = (
        obligations.unpivot("source_extract", text_columns, "column_name", "value")
        .groupBy("source_extract", "column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    return value_counts.groupBy("source_extract", "column_name").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS null_count"),
        F.expr("sum(IF(value <> trim(value), n, 0)) AS padded_count"),
        F.expr("count(*) AS distinct_count"),
        F.expr("min(IF(value IS NULL, NULL, struct(-n, value))).value AS top_value"),
        F.expr("max(IF(value IS NULL, 0, n)) AS top_count"),
    )


def estimate_size_quantiles(obligations: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive amounts per programme area and fiscal year."""
    positive_lines = obligations.where("obligated_amount > 0")
    return estimate_amount_quantiles(
        positive_lines, ["program_area", "original_fy"], "obligated_amount", _QUANTILES
    )


def find_hot_keys(
    obligations: DataFrame, frequency_denominator: int = 100
) -> DataFrame:
    """Find the awards, vendors and officers that appear in at least ``1 / frequency_denominator`` of the lines."""
    return find_frequent_values(
        obligations, _KEY_COLUMNS, frequency_denominator
    ).withColumnRenamed("n", "estimated_rows")
