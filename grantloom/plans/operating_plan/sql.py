"""DuckDB SQL reference implementations of the plan queries, used by the tests to validate the Spark jobs."""

REAL_LINES = """
SELECT * FROM plan_lines WHERE operating_unit <> 'Office of U.S. Foreign Assistance Resources'
"""

from grantloom.functions.sql import CLEAN_IM_NUMBER

CONSOLIDATED = f"""
SELECT c.line_id, a.line_id AS approved_line_id, c.operating_unit, c.spsd_area, c.account, c.bureau,
    {CLEAN_IM_NUMBER} AS im_number, c.im_name, c.im_narrative,
    CASE WHEN c.award_number NOT IN ('N/A', 'Not Applicable') THEN c.award_number END AS award_number,
    c.prime_partner, c.amount AS op_current, a.amount AS op_approved
FROM ({REAL_LINES}) c
LEFT JOIN (SELECT * FROM plan_lines WHERE plan_version = 'approved') a
    ON (a.operating_unit, a.spsd_area, a.account, a.bureau, a.im_number, a.im_name, a.award_number,
        a.prime_partner, a.metrics)
    IS NOT DISTINCT FROM (c.operating_unit, c.spsd_area, c.account, c.bureau, c.im_number, c.im_name,
        c.award_number, c.prime_partner, c.metrics)
WHERE c.plan_version = 'current'
"""

VARIANCE = f"""
SELECT * EXCLUDE (current_lines, approved_lines),
    (op_current - op_approved)::DECIMAL(28,2) AS difference,
    CASE WHEN approved_lines = 0 THEN 'added' WHEN current_lines = 0 THEN 'dropped'
        WHEN op_current > op_approved THEN 'increased' WHEN op_current < op_approved THEN 'decreased'
        ELSE 'unchanged' END AS change_type
FROM (
    SELECT operating_unit, spsd_area, account, {CLEAN_IM_NUMBER} AS im_number,
        coalesce(sum(amount) FILTER (plan_version = 'current'), 0)::DECIMAL(28,2) AS op_current,
        coalesce(sum(amount) FILTER (plan_version = 'approved'), 0)::DECIMAL(28,2) AS op_approved,
        count(*) FILTER (plan_version = 'current') AS current_lines,
        count(*) FILTER (plan_version = 'approved') AS approved_lines
    FROM ({REAL_LINES}) c WHERE plan_version IN ('current', 'approved') GROUP BY 1, 2, 3, 4
)
"""

DUPLICATE_STATUSES = """
SELECT * EXCLUDE (fy2022_op_current),
    count(*) OVER (PARTITION BY im_number, account, spsd_area) > 1 AS dup
FROM status_history WHERE fy2022_op_current IS NOT NULL
"""

SUPPORT_REQUESTS = """
SELECT * REPLACE (CASE WHEN NOT contains(support_needed, 'None') AND support_needed NOT IN (
    'N/A', 'NA',
    'n/a this award is on hold until further notice due to the non-permissive operating environment',
    'Not at the moment') THEN support_needed END AS support_needed)
FROM tbd_survey WHERE im_number IS NOT NULL
"""

_STATUS_JOIN_CONDITION = """h.fy2022_op_current IS NOT NULL
    AND (h.operating_unit, h.account, h.im_number, h.spsd_area)
    IS NOT DISTINCT FROM (p.operating_unit, p.account, p.im_number, p.spsd_area)"""

_ANSWER_JOIN_CONDITION = (
    "s.im_number = p.im_number AND s.account IS NOT DISTINCT FROM p.account"
)

ENRICHED = f"""
SELECT f.*, v.vendor_name
FROM (
    SELECT p.line_id, p.bureau, p.operating_unit, p.spsd_area,
        coalesce(x.managing_gh_entity, a.spsd_area_entity) AS managing_gh_entity,
        x.managing_gh_entity IS NOT NULL AS cross_bureau_im, p.account, p.im_number, p.im_name,
        p.im_narrative, p.award_number, p.prime_partner, h.staffing_or_operations, h.status_all_hp,
        h.staff_signed, h.status_2020_2022, s.status_april_2023, s.signed_off, s.support_needed,
        s.additional_comments, p.op_current, p.op_approved,
        CASE WHEN p.award_number = 'To be Determined' OR p.award_number LIKE '%TBD%' THEN 'TBD'
            WHEN h.status_all_hp LIKE '%TBD%' OR h.status_2020_2022 LIKE '%TBD%'
                OR s.status_april_2023 LIKE '%TBD%'
            THEN 'Award Number not blank, marked as TBD' END AS tbd_flag
    FROM ({CONSOLIDATED}) p
    LEFT JOIN reference_tabs x ON x.tab = 'cross_bureau' AND x.im_number IS NOT DISTINCT FROM p.im_number
    LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area IS NOT DISTINCT FROM p.spsd_area
    LEFT JOIN status_history h ON {_STATUS_JOIN_CONDITION}
    LEFT JOIN ({SUPPORT_REQUESTS}) s ON {_ANSWER_JOIN_CONDITION}
) f
LEFT JOIN (
    SELECT DISTINCT award_number, vendor_name, 'Award Number not blank, marked as TBD' AS tbd_flag
    FROM award_register
) v ON v.tbd_flag = f.tbd_flag AND v.award_number IS NOT DISTINCT FROM f.award_number
"""

_WITH_STATUS = f"""
SELECT * EXCLUDE (a, b, c),
    CASE WHEN tbd_flag = 'TBD' AND status NOT LIKE '%TBD%' THEN 'TBD - Expected ' || status
        WHEN tbd_flag IS NOT NULL THEN status END AS status_final
FROM (
    SELECT *, status_all_hp AS a, status_2020_2022 AS b, status_april_2023 AS c,
        CASE WHEN im_name ILIKE '%program%' AND (a LIKE '%Other%' OR c = 'Other')
                OR im_name LIKE '%Foreign Service Limited%'
                OR im_name LIKE '%Personal Services Contractor%'
                OR im_name LIKE '%STAR%' OR im_name LIKE '%TAMS%'
                OR im_name LIKE '%Administration and Oversight%' THEN 'USAID Staffing/Operations'
            WHEN a LIKE '%Other%' OR b LIKE '%Other%' OR c LIKE '%Other%' THEN NULL
            WHEN a = 'TBD - Unknown' AND b = a AND c LIKE '%TBD - Expected%' THEN c
            WHEN a = b AND (c = a OR c IS NULL) OR a = c AND b IS NULL THEN a END AS status
    FROM ({ENRICHED})
)
"""

TRACKER = f"""
SELECT line_id, bureau, operating_unit, spsd_area, managing_gh_entity, cross_bureau_im, account,
    im_number, im_name, im_narrative, award_number, prime_partner, staffing_or_operations,
    status_all_hp, staff_signed, status_2020_2022, status_april_2023, status_final, signed_off,
    support_needed, additional_comments, op_current, op_approved, tbd_flag, vendor_name
FROM ({_WITH_STATUS})
"""

STATUS_TOTALS = f"""
SELECT managing_gh_entity, status_final,
    CASE WHEN tbd_flag IS NULL THEN status ELSE status_final END AS status_repaired,
    count(*) AS tracker_rows, coalesce(sum(op_current), 0)::DECIMAL(28,2) AS op_current,
    coalesce(sum(op_approved), 0)::DECIMAL(28,2) AS op_approved
FROM ({_WITH_STATUS}) GROUP BY 1, 2, 3
"""

FANOUT_LINES = f"""
WITH repeated AS (
    SELECT line_id, operating_unit, account, im_number, spsd_area, op_current,
        count(*) AS tracker_rows, count(DISTINCT vendor_name) AS vendor_names
    FROM ({ENRICHED}) GROUP BY ALL HAVING count(*) > 1
),
approvals AS (
    SELECT line_id, count(approved_line_id) AS approved_matches FROM ({CONSOLIDATED}) GROUP BY ALL
)
SELECT line_id, tracker_rows, approved_matches,
    (SELECT count(*) FROM status_history h WHERE {_STATUS_JOIN_CONDITION}) AS status_matches,
    (SELECT count(*) FROM tbd_survey s WHERE {_ANSWER_JOIN_CONDITION}) AS survey_matches,
    vendor_names, op_current,
    (op_current::DECIMAL(28,2) * (tracker_rows - 1))::DECIMAL(28,2) AS overstated
FROM repeated p JOIN approvals USING (line_id)
"""

STALE_TBD_STATUSES = f"""
WITH marked AS (
    SELECT line_id, operating_unit, im_number, award_number, op_current,
        max(vendor_name) AS name, count(DISTINCT vendor_name) AS vendors
    FROM ({ENRICHED}) WHERE award_number IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL
)
SELECT operating_unit, im_number, award_number, CASE WHEN vendors = 1 THEN name END AS vendor_name, vendors,
    count(*) AS marked_lines, coalesce(sum(op_current), 0)::DECIMAL(28,2) AS op_current
FROM marked GROUP BY ALL
"""

TBD_FOLLOWUP = f"""
WITH flagged AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, tbd_flag) = 1 AS is_first
    FROM ({ENRICHED}) WHERE tbd_flag IS NOT NULL
)
SELECT operating_unit, tbd_flag, count(DISTINCT [im_number]) AS mechanisms,
    count(DISTINCT [im_number]) FILTER (status_april_2023 IS NOT NULL) AS answered_mechanisms,
    count(DISTINCT [im_number]) FILTER (signed_off IS NOT NULL) AS signed_mechanisms,
    count(DISTINCT [im_number]) FILTER (support_needed IS NOT NULL) AS support_mechanisms,
    count(DISTINCT line_id) AS plan_line_count,
    coalesce(sum(op_current) FILTER (is_first), 0)::DECIMAL(28,2) AS funding
FROM flagged GROUP BY operating_unit, tbd_flag
"""

_TRACKER_LINES = f"""
SELECT struct_pack(operating_unit, spsd_area, account, im_number) AS line,
    string_agg(DISTINCT award_number, '; ' ORDER BY award_number) FILTER (tbd_flag IS DISTINCT FROM 'TBD') AS awards,
    string_agg(DISTINCT status_final, '; ' ORDER BY status_final) AS statuses,
    (sum(op_current) FILTER (is_first))::DECIMAL(28,2) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY line_id) = 1 AS is_first FROM ({TRACKER})) GROUP BY line
"""

TRACKER_CHANGES = f"""
SELECT * FROM (
    SELECT unnest(coalesce(o.line, n.line)),
        CASE WHEN o.line IS NULL THEN 'added' WHEN n.line IS NULL THEN 'removed'
            WHEN o.awards IS NULL AND n.awards IS NOT NULL THEN 'gained_award'
            WHEN o.awards IS NOT NULL AND n.awards IS NULL THEN 'lost_award'
            WHEN o.awards <> n.awards THEN 'award_changed'
            WHEN o.statuses IS DISTINCT FROM n.statuses THEN 'status_changed' END AS change_type,
        o.awards AS old_awards, n.awards AS new_awards, o.statuses AS old_statuses, n.statuses AS new_statuses,
        o.amount AS old_amount, n.amount AS new_amount
    FROM ({_TRACKER_LINES}) o
    FULL JOIN (WITH plan_lines AS (FROM plan_lines_later) {_TRACKER_LINES}) n ON o.line IS NOT DISTINCT FROM n.line
) WHERE change_type IS NOT NULL
"""

CONTROL_TOTALS = f"""
WITH current AS (SELECT amount AS op_current FROM ({REAL_LINES}) WHERE plan_version = 'current'),
approved AS ({CONSOLIDATED}),
cross_bureau AS (
    SELECT p.* FROM approved p
    LEFT JOIN reference_tabs x ON x.tab = 'cross_bureau' AND x.im_number IS NOT DISTINCT FROM p.im_number),
areas AS (
    SELECT p.* FROM cross_bureau p
    LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area IS NOT DISTINCT FROM p.spsd_area),
statuses AS (SELECT p.* FROM areas p LEFT JOIN status_history h ON {_STATUS_JOIN_CONDITION}),
survey AS (SELECT p.* FROM statuses p LEFT JOIN ({SUPPORT_REQUESTS}) s ON {_ANSWER_JOIN_CONDITION}),
stages(stage_no, stage, row_count, money, known) AS (
    SELECT 1, 'current', count(*), sum(op_current), count(op_current) FROM current
    UNION ALL SELECT 2, 'approved', count(*), sum(op_current), count(op_current) FROM approved
    UNION ALL SELECT 3, 'cross_bureau', count(*), sum(op_current), count(op_current) FROM cross_bureau
    UNION ALL SELECT 4, 'areas', count(*), sum(op_current), count(op_current) FROM areas
    UNION ALL SELECT 5, 'statuses', count(*), sum(op_current), count(op_current) FROM statuses
    UNION ALL SELECT 6, 'survey', count(*), sum(op_current), count(op_current) FROM survey
    UNION ALL SELECT 7, 'vendors', count(*), sum(op_current), count(op_current) FROM ({ENRICHED}))
SELECT stage_no, stage, row_count, coalesce(money, 0)::DECIMAL(28,2) AS op_current,
    row_count - known AS missing_amounts, coalesce(row_count - lag(row_count) OVER w, 0) AS added_rows,
    coalesce(coalesce(money, 0) - lag(coalesce(money, 0)) OVER w, 0)::DECIMAL(28,2) AS added_amount
FROM stages WINDOW w AS (ORDER BY stage_no)
"""
