"""Tables maintained incrementally from obligation extracts, whose lines may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE, total
from grantloom.functions.text import format_list
from grantloom.operators.joins import lookup
from grantloom.plans.awards.obligations import (
    LINE_CONTENT_COLUMNS,
    area_key,
    filter_award_lines,
    is_secondary_extract,
)
from grantloom.sinks.store import TableStore
from grantloom.streaming.flows import (
    build_append_flow,
    deduplicate_stream,
    build_flow,
    build_upsert_flow,
)
from grantloom.workspace import materialize

LINES = "live_obligations"
AWARDS = "live_awards"
MONTHS = "live_monthly_obligations"
QUARANTINE = "live_monthly_obligations_quarantine"

_MONTH_KEY = ("month_start", "managing_organization")


def build_distinct_line_flows(
    obligations: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Append award lines, deduplicated across extracts and batches."""
    return [
        build_append_flow(
            deduplicate_stream(
                filter_award_lines(obligations),
                LINE_CONTENT_COLUMNS,
                LINE_CONTENT_COLUMNS,
            ),
            store,
            LINES,
        )
    ]


def build_current_award_flows(
    obligations: DataFrame, areas: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Upsert one row per award, with details from its first line and the entities from all its lines.

    State per award is one line plus a set of entities, whose size is bounded by the area lookup table.
    """
    detail_columns = (
        "line_id",
        "vendor_name",
        "managing_organization",
        "cor_aor_name",
        "header_description",
    )
    lines = filter_award_lines(obligations).select("*", area_key())
    awards = (
        lookup(lines, areas.select("spsd_area", "spsd_area_entity"), ["spsd_area"])
        .groupBy("document_number")
        .agg(
            F.min(F.struct(is_secondary_extract(), *detail_columns)).alias("first"),
            F.sort_array(F.collect_set("spsd_area_entity")).alias("owners"),
        )
        .select(
            "document_number",
            *(f"first.{name}" for name in detail_columns),
            format_list("owners").alias("entities"),
            F.expr("size(owners) > 1 AS multiple_entities"),
        )
    )
    return [build_upsert_flow(awards, store, AWARDS, ["document_number"])]


def build_monthly_total_flows(
    obligations: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Add deduplicated lines to the monthly totals, and quarantine lines missing an award or date."""
    has_award_and_date = F.expr(
        "document_number IS NOT NULL AND obligation_date IS NOT NULL"
    )

    def upsert_monthly_totals(lines: DataFrame, label: str) -> None:
        month_start = F.trunc("obligation_date", "month").alias("month_start")
        monthly_totals = lines.groupBy(month_start, "managing_organization").agg(
            F.count("*").alias("line_count"),
            total("obligated_amount").alias("net_amount"),
        )
        if store.exists(MONTHS):
            monthly_totals = materialize(monthly_totals)
            existing = store.read_keys(MONTHS, monthly_totals).selectExpr(
                *_MONTH_KEY, "struct(line_count, net_amount) AS old"
            )
            monthly_totals = lookup(monthly_totals, existing, _MONTH_KEY).selectExpr(
                *_MONTH_KEY,
                "line_count + coalesce(old.line_count, 0) AS line_count",
                f"CAST(net_amount + coalesce(old.net_amount, 0) AS {MONEY_TOTAL_TYPE}) AS net_amount",
            )
        store.upsert(MONTHS, monthly_totals, _MONTH_KEY, label=label)

    aggregation_columns = [
        "obligation_date",
        "managing_organization",
        "obligated_amount",
    ]
    new_lines = deduplicate_stream(
        obligations.where(has_award_and_date), LINE_CONTENT_COLUMNS, aggregation_columns
    )
    return [
        build_flow(new_lines, store, MONTHS, upsert_monthly_totals),
        build_append_flow(obligations.where(~has_award_and_date), store, QUARANTINE),
    ]
