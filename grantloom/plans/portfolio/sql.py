"""DuckDB SQL reference implementations of the cross-domain queries, used by the tests to verify the Spark jobs."""

from grantloom.plans.awards.sql import AREA_KEY
from grantloom.plans.budget.sql import REPORT_LINES
from grantloom.plans.operating_plan.sql import REAL_LINES

UPDATED_LOOKUPS = f"""
SELECT tab, line_id, operating_unit AS lookup_key, ou_type AS lookup_value
FROM reference_tabs WHERE tab = 'units'
UNION ALL SELECT tab, line_id, spsd_area, spsd_area_entity FROM reference_tabs WHERE tab = 'areas'
UNION ALL SELECT tab, line_id, im_number::VARCHAR, managing_gh_entity
FROM reference_tabs WHERE tab = 'cross_bureau'
UNION ALL SELECT 'areas', NULL, area, NULL FROM (
    SELECT {AREA_KEY} AS area FROM obligations WHERE document_number IS NOT NULL
    EXCEPT SELECT spsd_area FROM reference_tabs WHERE tab = 'areas'
)
"""

COVERAGE_GAPS = f"""
WITH plan AS (SELECT * FROM ({REAL_LINES}) WHERE plan_version = 'current'),
used(lookup_name, lookup_key) AS (
    SELECT 'budget_unit', operating_unit FROM ({REPORT_LINES})
    UNION ALL SELECT 'obligation_area', {AREA_KEY} FROM obligations WHERE document_number IS NOT NULL
    UNION ALL SELECT 'plan_area', spsd_area FROM plan
    UNION ALL SELECT 'plan_vendor', award_number FROM plan
),
held(lookup_name, lookup_key) AS (
    SELECT 'budget_unit', operating_unit FROM reference_tabs WHERE tab = 'units'
    UNION ALL SELECT unnest(['obligation_area', 'plan_area']), spsd_area
    FROM reference_tabs WHERE tab = 'areas'
    UNION ALL SELECT 'plan_vendor', award_number
    FROM (SELECT DISTINCT award_number, vendor_name FROM award_register)
)
SELECT * FROM (
    SELECT lookup_name, lookup_key,
        (SELECT count(*) FROM held h WHERE h.lookup_name = u.lookup_name
            AND h.lookup_key IS NOT DISTINCT FROM u.lookup_key) AS matches,
        line_count
    FROM (SELECT *, count(*) AS line_count FROM used GROUP BY ALL) u
) WHERE matches <> 1
"""

TRACED_AWARDS = """
WITH mentions(source, number) AS (
    SELECT 'obligation', document_number FROM obligations
    UNION ALL SELECT 'budget', award_number FROM budget_lines
    UNION ALL SELECT 'plan', award_number FROM plan_lines WHERE plan_version = 'current'
    UNION ALL SELECT 'subaward', document_number FROM subawards
    UNION ALL SELECT 'register', award_number FROM award_register
)
SELECT translate(trim(number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS award_key,
    count(*) FILTER (source = 'obligation') AS obligation_rows,
    count(*) FILTER (source = 'budget') AS budget_rows,
    count(*) FILTER (source = 'plan') AS plan_rows,
    count(*) FILTER (source = 'subaward') AS subaward_rows,
    count(*) FILTER (source = 'register') AS register_rows,
    CASE WHEN obligation_rows = 0 THEN 'not_obligated' WHEN register_rows = 0 THEN 'not_registered'
        WHEN budget_rows = 0 AND plan_rows = 0 THEN 'not_planned' ELSE 'ok' END AS finding
FROM mentions
WHERE award_key NOT IN ('', 'N/A', 'NOT APPLICABLE', 'TO BE DETERMINED') AND award_key NOT LIKE '%TBD%'
GROUP BY award_key
"""

UNIT_SUMMARIES = """
WITH budget AS (
    SELECT operating_unit, sum(total_planned_funding) AS funding, count(DISTINCT mechanism_id) AS n
    FROM budget_lines WHERE planning_cycle = '2022 COP' GROUP BY ALL
),
plan AS (
    SELECT operating_unit, sum(amount) AS funding FROM plan_lines WHERE plan_version = 'current' GROUP BY ALL
),
feed AS (
    SELECT subaward_pop_country_name AS operating_unit, count(DISTINCT subawardee_name) AS n
    FROM subawards GROUP BY ALL
),
travel AS (
    SELECT benefitting_country AS operating_unit, count(DISTINCT trip_number) AS n FROM trips GROUP BY ALL
)
SELECT operating_unit, coalesce(budget.funding, 0)::DECIMAL(28,2) AS budget_funding,
    coalesce(budget.n, 0) AS mechanisms, coalesce(plan.funding, 0)::DECIMAL(28,2) AS plan_funding,
    coalesce(feed.n, 0) AS subawardees, coalesce(travel.n, 0) AS trip_count
FROM budget FULL JOIN plan USING (operating_unit) FULL JOIN feed USING (operating_unit)
    FULL JOIN travel USING (operating_unit)
WHERE operating_unit <> 'Office of U.S. Foreign Assistance Resources'
"""
