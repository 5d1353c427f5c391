"""DuckDB SQL reference implementations of the budget queries, used by the tests to verify the Spark jobs."""

REPORT_LINES = """
SELECT * FROM budget_lines WHERE planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
"""

PARTNER_JOIN_CONDITION = """
    (t.operating_unit, t.planning_cycle, t.mechanism_id, t.funding_agency, t.partner_name)
    IS NOT DISTINCT FROM
    (l.operating_unit, l.planning_cycle, l.mechanism_id, l.funding_agency, l.partner_name)
"""

_ENRICHED = f"""
SELECT l.*, u.ou_type, u.ou_designation, t.partner_type,
    l.partner_name = 'TBD' AND l.record_type = 'Implementing Mechanism' AS tbd_flag
FROM ({REPORT_LINES}) l
LEFT JOIN (SELECT * FROM reference_tabs WHERE tab = 'units') u
    ON u.operating_unit IS NOT DISTINCT FROM l.operating_unit
LEFT JOIN (SELECT DISTINCT * FROM partner_types) t ON {PARTNER_JOIN_CONDITION}
"""

PARTNER_VIEW = f"""
SELECT line_id, planning_cycle, operating_unit, ou_type, ou_designation, funding_agency, mechanism_id,
    mechanism_name, record_type, award_number, initiative, funding_category, applied_carryover_amount,
    total_planned_funding, prime_partner_duns, partner_name, partner_org_type, is_indigenous_partner,
    tbd_flag, partner_type
FROM ({_ENRICHED})
"""

VALUE_PROFILE = f"""
SELECT column_name, value, count(*) AS n
FROM ({PARTNER_VIEW})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (prime_partner_duns, funding_category))
GROUP BY ALL
"""

AREA_TAGS = f"""
SELECT mechanism_id, string_agg(label, '; ' ORDER BY first_line, column_no)
    FILTER (first_line IS NOT NULL) AS mechanism_areas
FROM (
    SELECT mechanism_id, label, column_no, min(line_id) FILTER (amount > 0) AS first_line
    FROM (
        SELECT mechanism_id, line_id, unnest(range(6)) AS column_no,
            unnest([agyw, gbv, gender_equality, msm_tg_key_pops, sw_key_pops, se]) AS amount,
            unnest(['AGYW', 'GBV', 'Gender equality', 'MSM and TG key pops', 'SW key pops', 'SE'])
                AS label
        FROM ({REPORT_LINES})
    )
    GROUP BY ALL
)
GROUP BY ALL
"""

MATRIX = f"""
SELECT line_id, planning_cycle, operating_unit, ou_type, ou_designation, funding_agency,
    e.mechanism_id, mechanism_areas, mechanism_name, award_number, prime_partner_duns, partner_name,
    partner_org_type, is_indigenous_partner, record_type, initiative, funding_category,
    applied_carryover_amount, total_planned_funding, tbd_flag, partner_type
FROM ({_ENRICHED}) e LEFT JOIN ({AREA_TAGS}) a ON a.mechanism_id IS NOT DISTINCT FROM e.mechanism_id
"""

MECHANISMS = f"""
SELECT DISTINCT planning_cycle, operating_unit, ou_type, ou_designation, funding_agency, mechanism_id,
    mechanism_areas, mechanism_name, award_number, prime_partner_duns, partner_name, partner_org_type,
    is_indigenous_partner, record_type, tbd_flag,
    CASE WHEN count(*) OVER w = count(total_planned_funding) OVER w
        THEN sum(total_planned_funding) OVER w END::DECIMAL(28,2) AS total_planned_funding,
    partner_type,
    CASE WHEN record_type = 'Management and Operations' THEN 'N/A (Management and Operations)'
        WHEN partner_name IS NULL AND record_type = 'Implementing Mechanism' THEN 'Check'
        WHEN partner_type = 'TBD Local' THEN 'TBD - Expected Local NGO'
        WHEN partner_type = 'TBD' THEN 'TBD - Unknown' END AS partner_type_final
FROM ({MATRIX}) WINDOW w AS (PARTITION BY planning_cycle, mechanism_id, partner_name)
"""

TBD_COUNTS = f"""
SELECT planning_cycle, count(DISTINCT [mechanism_id]) AS n
FROM ({MECHANISMS})
WHERE tbd_flag AND planning_cycle <> '2021 COP' AND total_planned_funding > 0
    AND contains(funding_agency, 'USAID')
GROUP BY ALL
"""

LINE_VALIDATION_RESULTS = """
WITH compared AS (
    SELECT *, min(line_id) OVER (PARTITION BY planning_cycle, operating_unit, funding_agency,
        record_type, mechanism_id, mechanism_name, award_number, prime_partner_duns, partner_name,
        partner_org_type, is_indigenous_partner, initiative, funding_category,
        applied_carryover_amount, total_planned_funding, circ, agyw, gbv, gender_equality,
        msm_tg_key_pops, sw_key_pops, se) AS original
    FROM budget_lines
)
SELECT line_id,
    CASE WHEN planning_cycle = 'Office of U.S. Foreign Assistance Resources' THEN 'footer'
        WHEN planning_cycle IS NULL THEN 'no_cycle'
        WHEN original < line_id THEN 'repeat'
        WHEN mechanism_id IS NULL THEN 'no_mechanism'
        WHEN total_planned_funding IS NULL THEN 'no_amount'
        WHEN partner_name IS NULL AND record_type = 'Implementing Mechanism' THEN 'no_partner'
        WHEN NOT EXISTS (SELECT 1 FROM reference_tabs u WHERE u.tab = 'units'
            AND u.operating_unit IS NOT DISTINCT FROM c.operating_unit) THEN 'unknown_unit'
        ELSE 'ok' END AS verdict,
    CASE WHEN original < line_id AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
        THEN original END AS repeat_of
FROM compared c
"""

AREA_FUNDING = f"""
SELECT planning_cycle, operating_unit, area, sum(value)::DECIMAL(28,2) AS amount,
    count(*) FILTER (value > 0) AS funded_lines,
    count(DISTINCT [mechanism_id]) FILTER (value > 0) AS funded_mechanisms
FROM ({REPORT_LINES}) UNPIVOT INCLUDE NULLS
    (value FOR area IN (circ, agyw, gbv, gender_equality, msm_tg_key_pops, sw_key_pops, se))
GROUP BY ALL
"""

FUNDING_ROLLUP = f"""
WITH typed AS (
    SELECT l.*, (SELECT first(ou_type ORDER BY u.line_id) FROM reference_tabs u
        WHERE u.tab = 'units' AND u.operating_unit IS NOT DISTINCT FROM l.operating_unit) AS ou_type
    FROM ({REPORT_LINES}) l
)
SELECT (3 - grouping(planning_cycle) - grouping(ou_type) - grouping(operating_unit))::INT AS depth,
    planning_cycle, ou_type, operating_unit,
    coalesce(sum(total_planned_funding), 0)::DECIMAL(28,2) AS funding,
    coalesce(sum(total_planned_funding) FILTER (
        partner_name = 'TBD' AND record_type = 'Implementing Mechanism'), 0)::DECIMAL(28,2) AS tbd_funding,
    count(*) - count(total_planned_funding) AS missing_amounts,
    count(DISTINCT [mechanism_id]) AS mechanisms
FROM typed GROUP BY ROLLUP (planning_cycle, ou_type, operating_unit) HAVING count(*) > 0
"""

LOCAL_SHARE = f"""
WITH typed AS (
    SELECT planning_cycle, operating_unit, total_planned_funding AS amount,
        (SELECT CASE WHEN count(DISTINCT partner_type) = 1 THEN max(partner_type) END
            FROM partner_types t WHERE {PARTNER_JOIN_CONDITION}) AS kind
    FROM ({REPORT_LINES}) l WHERE record_type = 'Implementing Mechanism'
)
SELECT *, CASE WHEN funding > 0 THEN local_funding::DOUBLE / funding::DOUBLE END AS local_share
FROM (
    SELECT planning_cycle, operating_unit, coalesce(sum(amount), 0)::DECIMAL(28,2) AS funding,
        coalesce(sum(amount) FILTER (kind = 'Local'), 0)::DECIMAL(28,2) AS local_funding,
        coalesce(sum(amount) FILTER (kind = 'TBD Local'), 0)::DECIMAL(28,2) AS expected_local_funding,
        coalesce(sum(amount) FILTER (kind IS NULL), 0)::DECIMAL(28,2) AS unclassified_funding
    FROM typed GROUP BY ALL
)
"""

CYCLE_CHANGES = f"""
WITH cycles AS (
    SELECT mechanism_id, planning_cycle,
        CASE WHEN count(*) = count(total_planned_funding)
            THEN sum(total_planned_funding) END::DECIMAL(28,2) AS funding,
        CASE WHEN count(DISTINCT [partner_name]) = 1 THEN max(partner_name) END AS partner_name
    FROM ({REPORT_LINES}) WHERE mechanism_id IS NOT NULL GROUP BY mechanism_id, planning_cycle
)
SELECT *, lag(planning_cycle) OVER w AS previous_cycle,
    (funding - lag(funding) OVER w)::DECIMAL(28,2) AS funding_change,
    CASE WHEN row_number() OVER w = 1 THEN 'new'
        WHEN partner_name IS NULL OR lag(partner_name) OVER w IS NULL THEN 'unclear'
        WHEN partner_name = 'TBD' AND lag(partner_name) OVER w = 'TBD' THEN 'still_tbd'
        WHEN lag(partner_name) OVER w = 'TBD' THEN 'named'
        WHEN partner_name = 'TBD' THEN 'reopened'
        WHEN partner_name <> lag(partner_name) OVER w THEN 'replaced'
        ELSE 'same' END AS partner_event
FROM cycles WINDOW w AS (PARTITION BY mechanism_id ORDER BY planning_cycle)
"""

PARTNER_GROUPS = f"""
WITH RECURSIVE named AS (SELECT * FROM ({REPORT_LINES}) WHERE partner_name <> 'TBD'),
numbers AS (
    SELECT DISTINCT partner_name, prime_partner_duns FROM named
    WHERE prime_partner_duns NOT IN ('', '000000000')
),
reach(partner_name, other) AS (
    SELECT DISTINCT partner_name, partner_name FROM named
    UNION
    SELECT r.partner_name, b.partner_name
    FROM reach r
    JOIN numbers a ON a.partner_name = r.other
    JOIN numbers b ON b.prime_partner_duns = a.prime_partner_duns
),
funded AS (SELECT partner_name AS other, sum(total_planned_funding) AS funding FROM named GROUP BY ALL)
SELECT partner_name, min(other) AS group_name, count(*) AS group_size,
    coalesce(sum(funding), 0)::DECIMAL(28,2) AS group_funding
FROM reach JOIN funded USING (other) GROUP BY ALL
"""

_CYCLE_SUMS = ", ".join(
    f"(sum(total_planned_funding) FILTER (planning_cycle = '{year} COP'))::DECIMAL(28,2) AS cop_{year}"
    for year in range(2018, 2024)
)

FUNDING_BY_CYCLE = f"""
SELECT operating_unit, {_CYCLE_SUMS},
    (sum(total_planned_funding) FILTER (NOT declared))::DECIMAL(28,2) AS other_cycles,
    count(*) FILTER (NOT declared) AS other_lines, sum(total_planned_funding)::DECIMAL(28,2) AS total_funding
FROM (SELECT *, regexp_full_match(planning_cycle, '20(1[89]|2[0-3]) COP') AS declared FROM ({REPORT_LINES}))
GROUP BY operating_unit
"""

MATCHING_VENDORS = rf"""
WITH partners AS (
    SELECT partner_name, list_distinct(regexp_extract_all(lower(partner_name), '[\pL\pN]+')) AS own
    FROM (SELECT DISTINCT partner_name FROM ({REPORT_LINES}) WHERE partner_name <> 'TBD')
),
vendors AS (
    SELECT vendor_name, list_distinct(regexp_extract_all(lower(vendor_name), '[\pL\pN]+')) AS other
    FROM (SELECT DISTINCT vendor_name FROM award_register)
),
pairs AS (
    SELECT partner_name, vendor_name, count(*)::INT AS shared_words, len(own) + len(other) - count(*) AS either
    FROM (SELECT *, unnest(own) AS word FROM partners) JOIN (SELECT *, unnest(other) AS word FROM vendors) USING (word)
    GROUP BY partner_name, vendor_name, own, other
)
SELECT partner_name, vendor_name, shared_words, shared_words / either AS similarity
FROM partners LEFT JOIN (FROM pairs WHERE 10 * shared_words >= 7 * either) USING (partner_name)
"""
