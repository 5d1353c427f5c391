"""DuckDB SQL reference queries for the operator reports, used by the tests to verify the operators."""

ASSIGNMENTS = "SELECT aor_office, contract_piid, subaward_number, subawardee_name FROM subaward_baseline"

SHORT_PLAN_LINES = "SELECT * EXCLUDE (im_narrative, metrics) FROM plan_lines"

MECHANISM_COLUMNS = """
SELECT planning_cycle, operating_unit, funding_agency, record_type, mechanism_id, mechanism_name,
    award_number, prime_partner_duns, partner_name, partner_org_type, is_indigenous_partner
FROM budget_lines
"""

PARTNER_EXPORT = """
SELECT * EXCLUDE (circ, agyw, gbv, gender_equality, msm_tg_key_pops, sw_key_pops, se) FROM budget_lines
"""

OBLIGATIONS_WITHOUT_AREAS = """
SELECT * EXCLUDE (program_area, program_area_name, equivalent_area_code) FROM obligations
"""

RENAMED_REGISTER = """
SELECT award_number AS document_number, vendor_name AS registered_vendor, original_coding
FROM award_register
"""

REARRANGED_STATUSES = """
SELECT im_number, line_id, operating_unit, account, staffing_or_operations, spsd_area,
    fy2022_op_current, status_all_hp, status_2020_2022, staff_signed
FROM status_history
"""

IN_COUNTRY_TRIPS = """
SELECT source_file, trip_number, benefitting_country, trim(t.destination, ' ') AS destination,
    trim(t.destination, ' ') = benefitting_country AS in_country, purpose_category, departure_date,
    trip_cost
FROM trips t
"""

OWN_AREA_OBLIGATIONS = """
SELECT * FROM obligations WHERE obligated_amount > 0 AND program_area = equivalent_area_code
"""

COMPLETE_STATUSES = """
SELECT * FROM status_history WHERE im_number IS NOT NULL AND fy2022_op_current IS NOT NULL
"""

BUREAU_SUBAWARDS = "SELECT * FROM subawards WHERE managing_organization LIKE '%GH/%'"

BUDGET_WITHOUT_FOOTERS = """
SELECT * FROM budget_lines WHERE planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
"""

_LINE_PARTNER_COLUMNS = """l.line_id, l.planning_cycle, l.operating_unit, l.funding_agency, l.record_type,
    l.mechanism_id, l.mechanism_name, l.award_number, l.prime_partner_duns, l.partner_name"""

_PARTNER_JOIN_CONDITION = """
    (t.operating_unit, t.planning_cycle, t.mechanism_id, t.funding_agency, t.partner_name)
    IS NOT DISTINCT FROM
    (l.operating_unit, l.planning_cycle, l.mechanism_id, l.funding_agency, l.partner_name)
"""

LINES_WITH_PARTNER_TYPE = f"""
SELECT {_LINE_PARTNER_COLUMNS}, t.partner_type
FROM budget_lines l LEFT JOIN (SELECT DISTINCT * FROM partner_types) t ON {_PARTNER_JOIN_CONDITION}
"""

LINES_WITHOUT_PARTNER_TYPE = f"SELECT {_LINE_PARTNER_COLUMNS} FROM budget_lines l ANTI JOIN partner_types t ON {_PARTNER_JOIN_CONDITION}"

LINE_ENTITIES = """
SELECT p.line_id, p.spsd_area, p.amount, a.spsd_area_entity
FROM plan_lines p
LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area IS NOT DISTINCT FROM p.spsd_area
"""

_VENDORS = "SELECT DISTINCT award_number, vendor_name FROM award_register"

COMPARED_VENDORS = f"""
SELECT s.document_number, s.subaward_number, s.vendor_name AS reported_vendor,
    r.vendor_name AS registered_vendor
FROM subawards s LEFT JOIN ({_VENDORS}) r ON r.award_number IS NOT DISTINCT FROM s.document_number
"""

CURRENT_VENDORS = f"""
SELECT p.line_id, p.plan_version, p.award_number, r.vendor_name
FROM plan_lines p LEFT JOIN (SELECT *, 'current' AS plan_version FROM ({_VENDORS})) r
    ON r.plan_version = p.plan_version AND r.award_number IS NOT DISTINCT FROM p.award_number
"""

STATUS_ENTITIES = """
SELECT h.line_id, h.im_number, h.spsd_area,
    coalesce(x.managing_gh_entity, a.spsd_area_entity) AS entity,
    x.managing_gh_entity IS NOT NULL AS overridden
FROM status_history h
LEFT JOIN reference_tabs x ON x.tab = 'cross_bureau' AND x.im_number IS NOT DISTINCT FROM h.im_number
LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area IS NOT DISTINCT FROM h.spsd_area
"""

UNOBLIGATED_AWARDS = """
SELECT * FROM award_register ANTI JOIN obligations ON document_number IS NOT DISTINCT FROM award_number
"""

REGISTER_WITH_AS_OF_DATE = """
SELECT *, (SELECT as_of_text FROM reference_tabs WHERE tab = 'parameters' ORDER BY line_id LIMIT 1)
    AS as_of_text
FROM award_register
"""

LINE_COUNTS = "SELECT managing_organization, original_fy, count(*) AS n FROM obligations GROUP BY ALL"

UNIT_ENTITIES = """
SELECT operating_unit, string_agg(coalesce(entity, 'NA'), '; ' ORDER BY first_seen) AS entities
FROM (
    SELECT p.operating_unit, a.spsd_area_entity AS entity, min([p.line_id, a.line_id]) AS first_seen
    FROM plan_lines p
    LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area IS NOT DISTINCT FROM p.spsd_area
    GROUP BY ALL
)
GROUP BY ALL
"""

DEDUPLICATED_BUDGET_LINES = (
    "SELECT min(line_id) AS line_id, * EXCLUDE (line_id) FROM budget_lines GROUP BY ALL"
)

VENDOR_PAIRS = _VENDORS

ACCOUNTS_WITH_UNIT_TOTALS = """
SELECT DISTINCT plan_version, operating_unit, account,
    CASE WHEN count(*) OVER w = count(amount) OVER w THEN sum(amount) OVER w END::DECIMAL(28,2) AS amount
FROM plan_lines WINDOW w AS (PARTITION BY plan_version, operating_unit)
"""

FIRST_LINES = "SELECT * FROM obligations QUALIFY line_id = min(line_id) OVER (PARTITION BY document_number)"

FLAGGED_DUPLICATE_ANSWERS = "SELECT *, count(*) OVER (PARTITION BY im_number, account) > 1 AS dup FROM tbd_survey"

SORTED_BUDGET = """
SELECT line_id, planning_cycle, operating_unit, funding_agency, record_type, mechanism_id, mechanism_name
FROM budget_lines
ORDER BY operating_unit NULLS LAST, planning_cycle NULLS LAST, mechanism_id NULLS LAST, line_id
"""

FEED_AND_BASELINE = (
    "SELECT * FROM subawards UNION ALL BY NAME SELECT * FROM subaward_baseline"
)

MERGED_EXTRACTS = """
SELECT first(line_id ORDER BY source_extract <> 'HL', line_id) AS line_id,
    * EXCLUDE (line_id, source_extract)
FROM obligations GROUP BY ALL
"""

_AREAS = "circ, agyw, gbv, gender_equality, msm_tg_key_pops, sw_key_pops, se"

AREA_AMOUNTS = f"""
SELECT line_id, name, value FROM budget_lines UNPIVOT INCLUDE NULLS (value FOR name IN ({_AREAS}))
"""

FUNDED_AREAS = f"""
SELECT planning_cycle, operating_unit,
    string_agg(name, '; ' ORDER BY first_line, list_position(string_split('{_AREAS}', ', '), name))
        FILTER (first_line IS NOT NULL) AS areas
FROM (
    SELECT planning_cycle, operating_unit, name, min(line_id) FILTER (value > 0) AS first_line
    FROM budget_lines UNPIVOT INCLUDE NULLS (value FOR name IN ({_AREAS})) GROUP BY ALL
)
GROUP BY ALL
"""
