"""Maintain the latest version of each trip from dated extracts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.logic import is_true
from grantloom.plans.travel.trips import is_mismatch, with_update_date
from grantloom.sinks.store import TableStore
from grantloom.streaming.flows import build_append_flow, build_upsert_flow

TRIPS = "live_trips"
QUARANTINE = "live_trips_quarantine"


def build_current_trip_flows(
    trips: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Build the flows that upsert each trip's latest row and quarantine rows missing a date or trip number."""
    dated_trips = with_update_date(trips)
    is_valid = F.expr("update_date IS NOT NULL AND trip_number IS NOT NULL")
    detail_columns = ("benefitting_country", "destination", "purpose_category")
    latest_trips = (
        dated_trips.where(is_valid)
        .groupBy("trip_number")
        .agg(
            F.max(F.struct("update_date", *detail_columns)).alias("latest"),
            F.min("update_date").alias("first_seen"),
        )
        .select(
            "trip_number",
            "latest.update_date",
            "first_seen",
            *(f"latest.{c}" for c in detail_columns),
        )
        .withColumn("mismatch", is_true(is_mismatch()))
    )
    return [
        build_upsert_flow(latest_trips, store, TRIPS, ["trip_number"]),
        build_append_flow(dated_trips.where(~is_valid), store, QUARANTINE),
    ]
