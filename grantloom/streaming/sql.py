"""DuckDB reference queries that define the expected final output of each streaming job in the tests."""

from grantloom.plans.awards.sql import DISTINCT_LINES, ORDERED_LINES
from grantloom.plans.subawards.sql import (
    AWARD_COLUMNS,
    LATEST_FY,
    NEW_SUBAWARDS,
    UNSEEN_AWARD_ROWS,
)
from grantloom.plans.travel.sql import DATED_TRIPS, IS_MISMATCH

SUBAWARD_QUEUE = f"SELECT DISTINCT * FROM ({NEW_SUBAWARDS})"

AWARD_QUEUE = f"""
SELECT {AWARD_COLUMNS}, {LATEST_FY}, count(*) AS feed_rows FROM ({UNSEEN_AWARD_ROWS}) GROUP BY {AWARD_COLUMNS}
"""

MERGED_LINES = DISTINCT_LINES

CURRENT_AWARDS = f"""
WITH lines AS ({ORDERED_LINES}),
owners AS (
    SELECT document_number,
        string_agg(DISTINCT spsd_area_entity, '; ' ORDER BY spsd_area_entity) AS entities,
        count(DISTINCT spsd_area_entity) > 1 AS multiple_entities
    FROM lines LEFT JOIN reference_tabs ON tab = 'areas' AND spsd_area = area GROUP BY ALL
)
SELECT document_number, line_id, vendor_name, managing_organization, cor_aor_name, header_description,
    entities, multiple_entities
FROM lines JOIN owners USING (document_number)
QUALIFY pos = min(pos) OVER (PARTITION BY document_number)
"""

MONTHLY_TOTALS = f"""
SELECT date_trunc('month', obligation_date)::DATE AS month_start, managing_organization,
    count(*) AS line_count, coalesce(sum(obligated_amount), 0)::DECIMAL(28,2) AS net_amount
FROM ({DISTINCT_LINES}) WHERE obligation_date IS NOT NULL GROUP BY ALL
"""

CURRENT_TRIPS = f"""
SELECT trip_number, update_date, min(update_date) OVER w AS first_seen, benefitting_country,
    destination, purpose_category, coalesce({IS_MISMATCH}, false) AS mismatch
FROM ({DATED_TRIPS}) WHERE update_date IS NOT NULL AND trip_number IS NOT NULL
WINDOW w AS (PARTITION BY trip_number)
QUALIFY row_number() OVER (w ORDER BY update_date DESC, benefitting_country DESC NULLS LAST,
    destination DESC NULLS LAST, purpose_category DESC NULLS LAST) = 1
"""

NEWEST_COPIES = """
SELECT folder, file_name, file_id, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    count(*) OVER w AS deliveries, count(DISTINCT content) OVER w AS versions
FROM export_files WHERE octet_length(content) > 0
WINDOW w AS (PARTITION BY folder, file_name)
QUALIFY row_number() OVER (w ORDER BY received_at DESC, file_id DESC) = 1
"""

BOOKING_BURSTS = f"""
WITH lines AS (FROM ({DISTINCT_LINES}) WHERE obligation_date IS NOT NULL),
gaps AS (
    SELECT *, obligation_date - lag(obligation_date) OVER (PARTITION BY document_number ORDER BY obligation_date) AS gap
    FROM lines
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY document_number ORDER BY obligation_date) AS burst FROM gaps
)
SELECT document_number, min(obligation_date) AS first_date, max(obligation_date) AS last_date, count(*) AS line_count,
    coalesce(sum(obligated_amount), 0)::DECIMAL(28,2) AS net_amount
FROM numbered GROUP BY document_number, burst
"""
