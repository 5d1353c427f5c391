"""Ordering, deduplication and aggregation of obligation lines across the two extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, total
from grantloom.functions.identity import fingerprint
from grantloom.functions.names import ColumnOrName
from grantloom.functions.text import concat_text
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.grouping import first_per_key
from grantloom.operators.joins import lookup
from grantloom.operators.ordering import top_n_per_group
from grantloom.sources.tables import SCHEMAS

# This extract takes precedence when the extracts overlap or conflict.
PRIMARY_EXTRACT = "HL"

# Deduplication key: lines that match on all of these columns are duplicates.
LINE_CONTENT_COLUMNS = [
    name for name in SCHEMAS["obligations"] if name not in ("line_id", "source_extract")
]


def filter_award_lines(obligations: DataFrame) -> DataFrame:
    """Keep the lines that belong to an award (non-null ``document_number``)."""
    return drop_null_rows(obligations, "document_number")


def is_secondary_extract() -> Column:
    """Flag lines that are not from the primary extract. Lines sort by this flag, then by ``line_id``."""
    return (F.col("source_extract") != PRIMARY_EXTRACT).alias("trailing")


def area_key() -> Column:
    """Build the join key for the area lookup: the programme area code followed by its name."""
    return concat_text("program_area", "program_area_name").alias("spsd_area")


def deduplicate_lines(obligations: DataFrame, *wanted: ColumnOrName) -> DataFrame:
    """Deduplicate award lines within and across extracts, and return the ``wanted`` columns.

    The other columns are hashed into a fingerprint to avoid shuffling long text values.
    """
    lines = filter_award_lines(obligations).select(
        fingerprint(LINE_CONTENT_COLUMNS), *wanted
    )
    return lines.distinct().drop("fingerprint")


def deduplicate_lines_with_id(obligations: DataFrame, *wanted: str) -> DataFrame:
    """Like :func:`deduplicate_lines`, but also return the ``line_id`` that :func:`merge_extracts` keeps."""
    first_line_id = F.coalesce(
        F.min(F.when(~is_secondary_extract(), F.col("line_id"))), F.min("line_id")
    )
    lines = (
        filter_award_lines(obligations)
        .groupBy(fingerprint(LINE_CONTENT_COLUMNS), *wanted)
        .agg(first_line_id.alias("line_id"))
    )
    return lines.select("line_id", *wanted)


def merge_extracts(obligations: DataFrame) -> DataFrame:
    """Deduplicate award lines, keeping the first occurrence's ID and source and counting occurrences per extract."""
    first_occurrence = F.min(
        F.struct(is_secondary_extract(), "line_id", "source_extract")
    )
    return (
        filter_award_lines(obligations)
        .groupBy(*LINE_CONTENT_COLUMNS)
        .agg(
            first_occurrence.alias("first"),
            F.count_if(~is_secondary_extract()).alias("hl_copies"),
            F.count_if(is_secondary_extract()).alias("other_copies"),
        )
        .select(
            "first.line_id",
            "first.source_extract",
            *LINE_CONTENT_COLUMNS,
            "hl_copies",
            "other_copies",
        )
    )


def compute_fiscal_year_totals(obligations: DataFrame) -> DataFrame:
    """Sum obligations and de-obligations per award and fiscal year, with a cumulative net total."""
    amount = F.col("obligated_amount")
    yearly_totals = (
        deduplicate_lines(obligations, "document_number", "original_fy", amount)
        .groupBy("document_number", "original_fy")
        .agg(
            total(amount, where=amount > 0).alias("obligated"),
            total(amount, where=amount < 0).alias("deobligated"),
            F.count_if(F.isnull(amount)).alias("missing_amounts"),
        )
    )
    # Each window partition has one row per fiscal year, regardless of the award's line count.
    cumulative_window = Window.partitionBy("document_number").orderBy(
        F.asc_nulls_last("original_fy")
    )
    cumulative_net = F.sum(F.expr("obligated + deobligated")).over(cumulative_window)
    return yearly_totals.withColumn(
        "cumulative_net", cumulative_net.cast(MONEY_TOTAL_TYPE)
    )


def rank_top_vendors(
    obligations: DataFrame, areas: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` vendors by net obligations per owning entity and fiscal year.

    Areas duplicated in the lookup map to their first entity to avoid double counting.
    """
    entity_lookup = first_per_key(areas, ["spsd_area"], ["line_id"]).selectExpr(
        "spsd_area", "spsd_area_entity AS entity"
    )
    required_columns = ("vendor_name", "original_fy", "obligated_amount")
    lines = deduplicate_lines(
        drop_null_rows(obligations, *required_columns),
        "document_number",
        area_key(),
        *required_columns,
    )
    vendor_totals = (
        lookup(lines, entity_lookup, ["spsd_area"])
        .groupBy("entity", "original_fy", "vendor_name")
        .agg(
            total("obligated_amount").alias("net_amount"),
            F.count_distinct("document_number").alias("awards"),
        )
    )
    sort_order = [F.desc("net_amount"), F.asc("vendor_name")]
    ranked = top_n_per_group(
        vendor_totals, ["entity", "original_fy"], sort_order, top_n, "vendor_rank"
    )
    return ranked.select(
        "entity", "original_fy", "vendor_rank", "vendor_name", "net_amount", "awards"
    )


def build_officer_periods(obligations: DataFrame) -> DataFrame:
    """Build each award's officer history as contiguous, non-overlapping validity periods (SCD Type 2).

    If a date has multiple lines, the officer is taken from the one with the highest ``line_id``.
    """
    daily_officers = (
        drop_null_rows(
            obligations, "document_number", "obligation_date", "cor_aor_name"
        )
        .groupBy("document_number", F.col("obligation_date").alias("valid_from"))
        .agg(F.max_by("cor_aor_name", "line_id").alias("cor_aor_name"))
    )
    # Each window partition has at most one row per calendar day, and all windows share one shuffle.
    award_window = Window.partitionBy("document_number")
    date_window = award_window.orderBy("valid_from")
    period_starts = daily_officers.withColumns(
        {
            "predecessor": F.lag("cor_aor_name").over(date_window),
            "day_no": F.row_number().over(date_window),
            "all_days": F.count("*").over(award_window),
        }
    ).where("predecessor IS DISTINCT FROM cor_aor_name")
    next_day_no = F.coalesce(F.lead("day_no").over(date_window), F.expr("all_days + 1"))
    return period_starts.select(
        "document_number",
        F.row_number().over(date_window).alias("period_no"),
        "cor_aor_name",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        (next_day_no - F.col("day_no")).alias("booking_days"),
    )
