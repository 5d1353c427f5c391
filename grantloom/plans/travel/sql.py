"""DuckDB SQL reference implementations of the travel queries, used by the tests to validate the Spark jobs."""

DATED_TRIPS = r"""
SELECT *, try_strptime(
    regexp_extract(regexp_replace(source_file, '\.[^.]*$', ''), '\d{4}-\d\d-\d\d$'), '%Y-%m-%d'
)::DATE AS update_date
FROM trips
"""

IS_MISMATCH = """benefitting_country <> destination
    AND purpose_category <> 'B. Conference/Meeting/Workshop Attendance and Presenting'"""

TRIPS_BY_COUNTRY = f"""
SELECT update_date, benefitting_country, count(*) AS n FROM ({DATED_TRIPS}) GROUP BY ALL
"""

MISMATCHES = f"""
SELECT update_date, benefitting_country, destination, count(*) AS n
FROM ({DATED_TRIPS}) WHERE {IS_MISMATCH} GROUP BY ALL
"""

EXTRACT_CHANGES = f"""
WITH contents AS (
    SELECT update_date, trip_number, list_sort(list(DISTINCT
        [benefitting_country, destination, purpose_category, departure_date, trip_cost])) AS content
    FROM ({DATED_TRIPS}) WHERE update_date IS NOT NULL AND trip_number IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT update_date, lag(update_date) OVER (ORDER BY update_date) AS previous_date
    FROM (SELECT DISTINCT update_date FROM contents) QUALIFY previous_date IS NOT NULL
),
later AS (SELECT p.*, trip_number, content FROM pairs p JOIN contents USING (update_date)),
earlier AS (
    SELECT p.*, trip_number, content FROM pairs p JOIN contents c ON c.update_date = p.previous_date
)
SELECT update_date, trip_number, previous_date,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type
FROM later FULL JOIN earlier USING (update_date, previous_date, trip_number)
WHERE later.content IS DISTINCT FROM earlier.content
"""

YEARLY_SPEND = rf"""
WITH newest AS (
    SELECT *,
        DATE '1899-12-30' + try_cast(regexp_extract(departure_date, '^(\d{{1,6}})(\.\d+)?$', 1) AS INT)
            AS day,
        try_cast(regexp_extract(trip_cost, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18,2)) AS price
    FROM ({DATED_TRIPS}) WHERE trip_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_number ORDER BY update_date DESC NULLS LAST,
        benefitting_country DESC NULLS LAST, destination DESC NULLS LAST, purpose_category DESC NULLS LAST,
        departure_date DESC NULLS LAST, trip_cost DESC NULLS LAST) = 1
)
SELECT (year(day) + (month(day) >= 10)::INT)::INT AS fiscal_year, benefitting_country,
    count(*) AS trip_count, count(*) - count(price) AS unpriced_trips,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS cost,
    coalesce(sum(price) FILTER ({IS_MISMATCH}), 0)::DECIMAL(28,2) AS mismatch_cost
FROM newest GROUP BY ALL
"""
