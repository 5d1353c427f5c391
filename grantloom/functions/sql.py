"""DuckDB reference SQL for the column function queries, used by the tests to compute expected results."""

MECHANISM_FUNDING = """
SELECT planning_cycle, mechanism_id,
    CASE WHEN count(*) = count(total_planned_funding)
        THEN sum(total_planned_funding) END::DECIMAL(28,2) AS funding
FROM budget_lines GROUP BY ALL
"""

LATEST_FISCAL_YEARS = """
SELECT document_number, CASE WHEN count(*) = count(original_fy) THEN max(original_fy) END AS latest_fy
FROM obligations GROUP BY ALL
"""

AWARDS_PER_OFFICER = """
SELECT cor_aor_name, count(*) AS awards
FROM (SELECT DISTINCT cor_aor_name, document_number FROM obligations) GROUP BY ALL
"""

MULTIPLE_VENDORS = """
SELECT award_number, count(*) > 1 AS multiple_vendors
FROM (SELECT DISTINCT award_number, vendor_name FROM award_register) GROUP BY ALL
"""

AGREED_PARTNER_TYPES = """
SELECT partner_name, CASE WHEN count(*) = 1 THEN max(partner_type) END AS partner_type
FROM (SELECT DISTINCT partner_name, partner_type FROM partner_types) GROUP BY partner_name
"""

STATUS_OUTCOMES = """
SELECT line_id,
    CASE WHEN staffing_or_operations = 'Yes' THEN 'staffing' WHEN status_all_hp LIKE '%Other%' THEN NULL
        WHEN status_all_hp LIKE '%TBD%' THEN 'open' WHEN status_all_hp IS NOT NULL THEN 'settled' END AS outcome
FROM status_history
"""

BOOKING_KINDS = """
SELECT line_id,
    CASE WHEN obligated_amount < 0 THEN 'de-obligation' WHEN obligated_amount >= 0 THEN 'obligation'
    END AS kind
FROM obligations
"""

SUBAWARD_COUNTRIES = """
SELECT document_number, subaward_number,
    coalesce(subaward_pop_country_name, subawardee_country_name) AS country
FROM subawards
"""

BUDGET_FLAGS = """
SELECT line_id, partner_name = 'TBD' AND total_planned_funding > 0 AS funded_tbd,
    partner_name = 'TBD' OR total_planned_funding <= 0 AS needs_attention
FROM budget_lines
"""

MISSING_VALUE_FLAGS = """
SELECT line_id, document_number IS NULL AS no_award, obligation_date IS NOT NULL AS dated FROM obligations
"""

DISEASE_CODINGS = """
SELECT *, coalesce(original_coding IN ('PMI', 'TB', 'NTD', 'GHS'), false) AS disease_programme
FROM award_register
"""

REAL_AWARD_NUMBERS = """
SELECT line_id, CASE WHEN award_number NOT IN ('N/A', 'Not Applicable', 'To be Determined')
    AND award_number NOT LIKE '%TBD%' THEN award_number END AS award_number
FROM plan_lines
"""

PAY_MENTIONS = """
SELECT line_id, regexp_matches(im_narrative, 'salary|salaries|payroll') AS mentions_pay FROM plan_lines
"""

CENTRAL_NAMES = """
SELECT line_id, im_name ILIKE '%program%' OR im_name ILIKE '%oversight%' AS sounds_central FROM plan_lines
"""

CODED_OFFICES = """
SELECT r.*, aor_office, try(regexp_matches(aor_office, original_coding)) AS office_agrees
FROM award_register r
LEFT JOIN (SELECT DISTINCT contract_piid, aor_office FROM subaward_baseline)
    ON contract_piid IS NOT DISTINCT FROM award_number
"""

SHORT_NAMES = r"""
SELECT subawardee_name, regexp_replace(regexp_replace(subawardee_name, '\pP', '', 'g'), ' Ltd$', '') AS short_name
FROM subawards
"""

AREA_KEYS = """
SELECT line_id, coalesce(program_area, 'NA') || ' ' || coalesce(program_area_name, 'NA') AS area
FROM obligations
"""

STEM_ENDINGS = r"""
SELECT trip_number, right(regexp_replace(source_file, '\.[^.]*$', ''), 10) AS stem_ending FROM trips
"""

# Parse ``c.im_number`` as an integer. Only ten significant digits are cast to double, so it cannot round up.
CLEAN_IM_NUMBER = r"""
CASE WHEN regexp_full_match(c.im_number, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
THEN nullif(try_cast(trunc(try_cast(
    regexp_extract(c.im_number, '^[^1-9eE]*(?:\.?\d){0,10}')
    || regexp_replace(regexp_extract(c.im_number, '^[^1-9eE]*(?:\.?\d){0,10}([\d.]*)', 1), '\d', '0', 'g')
    || regexp_extract(c.im_number, '[eE][+-]?\d+')
AS DOUBLE)) AS INTEGER), -2147483648)::BIGINT END
"""

CLEANED_NUMBERS = (
    f"SELECT line_id, im_number, {CLEAN_IM_NUMBER} AS cleaned FROM plan_lines c"
)

FILE_DATES = r"""
SELECT file_id, file_name, try_strptime(
    regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '\d{4}-\d\d-\d\d$'), '%Y-%m-%d'
)::DATE AS file_date
FROM export_files
"""

DATED_REGISTER = "SELECT *, '2023-07-03' AS date_added FROM award_register"
