"""DuckDB SQL reference implementations of the subaward queries, used by the tests to validate the Spark jobs."""

from grantloom.plans.awards.sql import (
    AWARD_OFFICES,
    DISTINCT_LINES,
    OFFICER_PERIODS,
    PRIME_AWARDS,
)

AWARD_COLUMNS = "cor_aor_name, managing_organization, document_number, header_description, vendor_name"

NEW_SUBAWARDS = f"""
SELECT {AWARD_COLUMNS}, subaward_number, subaward_amount, subaward_action_date, subawardee_name,
    subaward_description
FROM subawards s
WHERE contains(managing_organization, 'GH/') AND multiple_gh_offices AND NOT EXISTS (
    SELECT 1 FROM subaward_baseline b
    WHERE (b.subaward_number, b.subawardee_name, b.subawardee_country_name, b.subaward_pop_country_name)
    IS NOT DISTINCT FROM
        (s.subaward_number, s.subawardee_name, s.subawardee_country_name, s.subaward_pop_country_name)
)
"""

QUEUE_SNAPSHOT = f"SELECT '2023-07-03' AS run_date, * FROM ({NEW_SUBAWARDS})"

UNSEEN_AWARD_ROWS = """
SELECT * FROM subawards s
WHERE contains(managing_organization, 'GH/') AND NOT EXISTS (
    SELECT 1 FROM subaward_baseline b WHERE b.contract_piid IS NOT DISTINCT FROM s.document_number
)
"""

LATEST_FY = (
    "CASE WHEN count(*) = count(original_fy) THEN max(original_fy) END AS latest_fy"
)

NEW_AWARDS = f"""
SELECT {AWARD_COLUMNS}, {LATEST_FY}, '2023-07-03' AS date_added FROM ({UNSEEN_AWARD_ROWS}) GROUP BY {AWARD_COLUMNS}
"""

AWARD_LOG = f"""
SELECT *, row_number() OVER (ORDER BY cor_aor_name NULLS LAST, latest_fy NULLS LAST,
    managing_organization NULLS LAST, document_number NULLS LAST, header_description NULLS LAST,
    vendor_name NULLS LAST) AS sort_position
FROM ({NEW_AWARDS})
"""

FIRST_SEEN_AWARDS = f"""
SELECT * FROM (
    SELECT {AWARD_COLUMNS}, {LATEST_FY}, '2023-04-03' AS date_added FROM ({UNSEEN_AWARD_ROWS})
    WHERE subaward_action_date <= DATE '2023-04-03' GROUP BY {AWARD_COLUMNS}
    UNION ALL {NEW_AWARDS}
)
QUALIFY date_added = min(date_added) OVER (PARTITION BY {AWARD_COLUMNS})
"""

OFFICER_WORKLOAD = f"""
WITH queued AS (
    SELECT cor_aor_name, count(*) AS n, sum(subaward_amount) AS amount,
        min(subaward_action_date) AS oldest
    FROM (SELECT DISTINCT * FROM ({NEW_SUBAWARDS})) GROUP BY ALL
),
logged AS (SELECT cor_aor_name, count(DISTINCT [document_number]) AS n FROM ({NEW_AWARDS}) GROUP BY ALL)
SELECT coalesce(q.cor_aor_name, l.cor_aor_name) AS cor_aor_name, coalesce(q.n, 0) AS new_subawards,
    coalesce(q.amount, 0)::DECIMAL(28,2) AS amount, oldest AS oldest_action_date,
    (DATE '2023-07-03' - oldest)::INT AS days_waiting, coalesce(l.n, 0) AS new_awards
FROM queued q FULL JOIN logged l ON q.cor_aor_name IS NOT DISTINCT FROM l.cor_aor_name
"""

REFRESHED_FEED = f"""
SELECT s.* REPLACE (
        coalesce(p.cor_aor_name, s.cor_aor_name) AS cor_aor_name,
        coalesce(p.managing_organization, s.managing_organization) AS managing_organization,
        coalesce(p.header_description, s.header_description) AS header_description,
        coalesce(p.vendor_name, s.vendor_name) AS vendor_name,
        coalesce(p.multiple_gh_offices, s.multiple_gh_offices) AS multiple_gh_offices),
    p.document_number IS NOT NULL AS award_listed, p.gh_office,
    p.multiple_gh_offices IS NOT NULL
        AND p.multiple_gh_offices IS DISTINCT FROM s.multiple_gh_offices AS flag_corrected
FROM subawards s LEFT JOIN ({PRIME_AWARDS}) p ON p.document_number = s.document_number
"""

_NEWEST_FIRST = """ORDER BY subaward_action_date DESC NULLS LAST, subaward_amount DESC NULLS LAST,
    subawardee_name DESC NULLS LAST"""

_FEED_VERSIONS = f"""
SELECT document_number, subaward_number, subaward_action_date, subaward_amount, subawardee_name
FROM subawards WHERE document_number IS NOT NULL AND subaward_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_number, subaward_number {_NEWEST_FIRST}) = 1
"""

_BASELINE_VERSIONS = f"""
SELECT contract_piid, subaward_number, subaward_action_date, subaward_amount, subawardee_name,
    min(aor_office) OVER (PARTITION BY contract_piid, subaward_number) AS office
FROM subaward_baseline WHERE contract_piid IS NOT NULL AND subaward_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contract_piid, subaward_number {_NEWEST_FIRST}) = 1
"""

DIFFERENCES = f"""
SELECT coalesce(n.document_number, o.contract_piid) AS document_number,
    coalesce(n.subaward_number, o.subaward_number) AS subaward_number,
    CASE WHEN o.contract_piid IS NULL THEN 'added' WHEN n.document_number IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS change_type,
    o.subaward_amount AS old_amount, n.subaward_amount AS new_amount,
    o.subaward_action_date AS old_action_date, n.subaward_action_date AS new_action_date,
    o.subawardee_name AS old_subawardee_name, n.subawardee_name AS new_subawardee_name
FROM ({_BASELINE_VERSIONS}) o FULL JOIN ({_FEED_VERSIONS}) n
    ON n.document_number = o.contract_piid AND n.subaward_number = o.subaward_number
WHERE (o.contract_piid, o.subaward_action_date, o.subaward_amount, o.subawardee_name) IS DISTINCT FROM
    (n.document_number, n.subaward_action_date, n.subaward_amount, n.subawardee_name)
"""

MERGED_BASELINE = f"""
SELECT contract_piid, subaward_number, subaward_action_date, subaward_amount, subawardee_name,
    max(office) OVER w AS aor_office,
    CASE WHEN NOT from_feed THEN 'kept' WHEN count(*) OVER w = 1 THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS from_feed FROM ({_BASELINE_VERSIONS})
    UNION ALL SELECT *, NULL, true FROM ({_FEED_VERSIONS})
)
WINDOW w AS (PARTITION BY contract_piid, subaward_number)
QUALIFY row_number() OVER (w {_NEWEST_FIRST}, from_feed) = 1
"""

PASS_THROUGH = f"""
WITH booked AS (SELECT document_number, sum(obligated_amount) AS amount FROM ({DISTINCT_LINES}) GROUP BY ALL),
passed AS (
    SELECT document_number, sum(subaward_amount) AS amount, count(*) AS n
    FROM ({_FEED_VERSIONS}) GROUP BY ALL
)
SELECT document_number, coalesce(booked.amount, 0)::DECIMAL(28,2) AS obligated,
    coalesce(passed.amount, 0)::DECIMAL(28,2) AS subawarded, coalesce(n, 0) AS subaward_count,
    CASE WHEN obligated > 0 THEN subawarded::DOUBLE / obligated::DOUBLE END AS pass_through,
    subawarded > 0 AND subawarded > obligated AS exceeds
FROM booked FULL JOIN passed USING (document_number)
"""

LOCAL_SHARE = f"""
WITH current AS (
    SELECT *, subawardee_country_name = subaward_pop_country_name AS is_local
    FROM subawards WHERE document_number IS NOT NULL AND subaward_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_number, subaward_number {_NEWEST_FIRST},
        subawardee_country_name DESC NULLS LAST, subaward_pop_country_name DESC NULLS LAST) = 1
)
SELECT coalesce(b.office, o.gh_office) AS office,
    (year(c.subaward_action_date) + (month(c.subaward_action_date) >= 10)::INT)::INT AS fiscal_year,
    count(*) AS subaward_count, coalesce(sum(c.subaward_amount), 0)::DECIMAL(28,2) AS amount,
    coalesce(sum(c.subaward_amount) FILTER (is_local), 0)::DECIMAL(28,2) AS local_amount,
    coalesce(sum(c.subaward_amount) FILTER (is_local IS NULL), 0)::DECIMAL(28,2) AS unplaced_amount,
    CASE WHEN amount > 0 THEN local_amount::DOUBLE / amount::DOUBLE END AS local_share
FROM current c
LEFT JOIN ({_BASELINE_VERSIONS}) b
    ON b.contract_piid = c.document_number AND b.subaward_number = c.subaward_number
LEFT JOIN ({AWARD_OFFICES}) o ON o.contract_piid = c.document_number
GROUP BY 1, 2
"""

AMOUNT_OUTLIERS = f"""
WITH kept AS (SELECT * FROM ({_FEED_VERSIONS}) WHERE subaward_amount > 0),
awards AS (
    SELECT document_number, count(*) AS peers,
        list(subaward_amount ORDER BY subaward_amount)[(count(*) + 1) // 2] AS median_amount
    FROM kept GROUP BY ALL
)
SELECT document_number, subaward_number, subaward_amount, median_amount, peers
FROM kept JOIN awards USING (document_number)
WHERE peers >= 5 AND subaward_amount > 100 * median_amount::DECIMAL(28,2)
"""

_NORMALIZED_NAME = """regexp_replace(trim(regexp_replace(
    translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ,.', 'abcdefghijklmnopqrstuvwxyz'),
    ' +', ' ', 'g'), ' '), ' ltd$', '')"""

# Two normalised names are within edit distance 1 if they match after deleting at most one character
# from each at the same position.
FUZZY_NAME_MATCHES = f"""
WITH known AS (SELECT DISTINCT subawardee_name AS name FROM subaward_baseline WHERE name IS NOT NULL),
unknown AS (SELECT subawardee_name AS name FROM subawards WHERE name IS NOT NULL EXCEPT FROM known),
gaps AS (
    SELECT name, is_known, form, form[:cut] AS head, form[cut + 1 + unnest([0, 1]):] AS tail
    FROM (
        SELECT *, {_NORMALIZED_NAME} AS form, unnest(range(length(form) + 1)) AS cut
        FROM (SELECT name, true AS is_known FROM known UNION ALL SELECT name, false FROM unknown)
    )
),
pairs AS (
    SELECT DISTINCT u.name, k.name AS candidate, (u.form <> k.form)::INT AS edits
    FROM gaps u JOIN gaps k USING (head, tail) WHERE k.is_known AND NOT u.is_known
)
SELECT name AS subawardee_name, first(candidate ORDER BY edits, candidate) AS baseline_name,
    min(edits) AS edits, count(candidate) AS candidates
FROM unknown LEFT JOIN pairs USING (name) GROUP BY name
"""

_BOTH_QUEUES = f"""
SELECT 'subaward' AS queue, * FROM ({NEW_SUBAWARDS})
UNION ALL BY NAME SELECT 'award' AS queue, * EXCLUDE (date_added) FROM ({NEW_AWARDS})
"""

_EARLY_FEED = "FROM main.subawards WHERE subaward_action_date <= DATE '2023-04-03'"

CYCLE_QUEUES = f"""
SELECT queue, '2023-04-03' AS run_date, * EXCLUDE (queue) FROM (WITH subawards AS ({_EARLY_FEED}) {_BOTH_QUEUES})
UNION ALL
SELECT queue, '2023-07-03', * EXCLUDE (queue) FROM (
    WITH subaward_baseline AS (
        FROM main.subaward_baseline UNION ALL BY NAME SELECT *, document_number AS contract_piid {_EARLY_FEED}
    ) {_BOTH_QUEUES}
)
"""

OFFICE_ATTRIBUTION = f"""
SELECT document_number, subaward_number, subaward_amount, coalesce(reviewed, inherited) AS office,
    CASE WHEN reviewed IS NOT NULL THEN 'reviewed' WHEN inherited IS NOT NULL THEN 'inherited'
        WHEN EXISTS (FROM ({NEW_SUBAWARDS}) q
                WHERE q.document_number = f.document_number AND q.subaward_number = f.subaward_number)
            OR EXISTS (FROM ({NEW_AWARDS}) a WHERE a.document_number = f.document_number) THEN 'queued'
        ELSE 'missed' END AS basis
FROM (
    SELECT *,
        (SELECT min(aor_office) FROM subaward_baseline b
            WHERE b.contract_piid = s.document_number AND b.subaward_number = s.subaward_number) AS reviewed,
        (SELECT gh_office FROM ({AWARD_OFFICES}) WHERE contract_piid = s.document_number) AS inherited
    FROM subawards s
    WHERE contains(managing_organization, 'GH/') AND document_number IS NOT NULL AND subaward_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_number, subaward_number
        ORDER BY subaward_action_date DESC NULLS LAST, subaward_amount DESC NULLS LAST) = 1
) f
"""

_ACTION_COLUMNS = "document_number, subaward_number, subaward_action_date, subaward_amount, subawardee_name"

OFFICERS_IN_FORCE = f"""
SELECT s.*, p.cor_aor_name AS officer_in_force, valid_from AS officer_since,
    p.cor_aor_name <> s.cor_aor_name AS officer_differs
FROM (SELECT {_ACTION_COLUMNS}, cor_aor_name FROM subawards) s
LEFT JOIN ({OFFICER_PERIODS}) p ON p.document_number = s.document_number
    AND subaward_action_date >= valid_from AND subaward_action_date < coalesce(valid_to, 'infinity'::DATE)
"""

FUNDING_FLAGS = f"""
SELECT s.*, max(obligation_date) AS last_funded_on, count(obligation_date) = 0 AS unfunded
FROM (SELECT DISTINCT {_ACTION_COLUMNS} FROM subawards WHERE document_number IS NOT NULL AND subaward_action_date IS NOT NULL) s
LEFT JOIN (FROM obligations WHERE obligated_amount > 0) o ON o.document_number = s.document_number
    AND obligation_date BETWEEN subaward_action_date - 365 AND subaward_action_date
GROUP BY ALL
"""
