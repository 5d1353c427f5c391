"""DuckDB SQL reference implementations of the award queries, used in tests to verify the Spark jobs."""

_CONTENT_COLUMNS = """document_number, vendor_name, program_area, program_area_name, managing_organization,
    cor_aor_name, contact, header_description, equivalent_area_code, original_fy, obligation_date,
    obligated_amount"""

AREA_KEY = "coalesce(program_area, 'NA') || ' ' || coalesce(program_area_name, 'NA')"

ORDERED_LINES = f"""
SELECT *, {AREA_KEY} AS area, row_number() OVER (ORDER BY source_extract <> 'HL', line_id) AS pos
FROM obligations WHERE document_number IS NOT NULL
"""

DISTINCT_LINES = f"SELECT DISTINCT {_CONTENT_COLUMNS} FROM obligations WHERE document_number IS NOT NULL"

MERGED_OBLIGATIONS = f"""
SELECT arg_min(line_id, pos) AS line_id, arg_min(source_extract, pos) AS source_extract, {_CONTENT_COLUMNS},
    count(*) FILTER (source_extract = 'HL') AS hl_copies,
    count(*) FILTER (source_extract <> 'HL') AS other_copies
FROM ({ORDERED_LINES}) GROUP BY {_CONTENT_COLUMNS}
"""

AS_OF_DATE = """
SELECT try_strptime(as_of_text, ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M:%S'])::DATE
FROM reference_tabs WHERE tab = 'parameters' ORDER BY line_id LIMIT 1
"""

AWARD_MASTER = f"""
WITH lines AS ({ORDERED_LINES}),
firsts AS (SELECT * FROM lines QUALIFY pos = min(pos) OVER (PARTITION BY document_number)),
yielded AS (
    SELECT l.document_number, a.spsd_area_entity AS entity,
        row_number() OVER (ORDER BY l.pos, a.line_id) AS pos
    FROM lines l
    JOIN firsts f ON f.document_number = l.document_number
        AND f.header_description IS NOT DISTINCT FROM l.header_description
    LEFT JOIN reference_tabs a ON a.tab = 'areas' AND a.spsd_area = l.area
),
lists AS (
    SELECT document_number, count(*) > 1 AS multiple_entities,
        string_agg(coalesce(entity, 'NA'), '; ' ORDER BY pos) AS entities
    FROM (SELECT document_number, entity, min(pos) AS pos FROM yielded GROUP BY ALL)
    GROUP BY ALL
)
SELECT document_number, vendor_name, managing_organization, cor_aor_name, contact, header_description,
    multiple_entities, replace(replace(entities, '; NA', ''), 'NA', '') AS entities,
    ({AS_OF_DATE}) AS as_of_date
FROM firsts JOIN lists USING (document_number)
"""

AWARD_OFFICES = """
SELECT contract_piid, count(*) > 1 AS multiple_gh_offices,
    CASE WHEN count(*) = 1 THEN max(aor_office) END AS gh_office
FROM (SELECT DISTINCT contract_piid, aor_office FROM subaward_baseline) GROUP BY contract_piid
"""

PRIME_AWARDS = f"""
SELECT m.*, o.multiple_gh_offices, o.gh_office
FROM ({AWARD_MASTER}) m LEFT JOIN ({AWARD_OFFICES}) o ON o.contract_piid = m.document_number
"""

CODING_AUDIT = f"""
SELECT p.*, original_coding,
    CASE WHEN original_coding IS NULL OR original_coding IN ('CII', 'PPP', 'OCS', 'OHS', 'PDMS')
        THEN false ELSE NOT try(regexp_matches(entities, original_coding)) END AS entity_flag,
    CASE WHEN managing_organization IS NULL THEN NULL
        WHEN NOT contains(managing_organization, 'GH/') THEN false
        WHEN contains(managing_organization, 'GH/ID')
            THEN NOT regexp_matches(original_coding, 'pmi|tb|ntd|ghs', 'i')
        ELSE NOT try(regexp_matches(managing_organization, original_coding)) END AS organization_flag
FROM ({PRIME_AWARDS}) p
LEFT JOIN (SELECT DISTINCT award_number, original_coding FROM award_register) r
    ON r.award_number = p.document_number
"""

REPAIRED_ENTITIES = f"""
WITH yielded AS (
    SELECT l.document_number, l.header_description, a.spsd_area_entity AS entity,
        row_number() OVER (ORDER BY l.pos, a.line_id) AS pos
    FROM ({ORDERED_LINES}) l
    LEFT JOIN reference_tabs a
        ON a.tab = 'areas' AND a.spsd_area = l.area AND a.spsd_area_entity IS NOT NULL
)
SELECT document_number, header_description, string_agg(entity, '; ' ORDER BY pos) AS entities,
    count(entity) > 1 AS multiple_entities,
    coalesce(sum(n) FILTER (entity IS NULL), 0)::BIGINT AS unmapped_lines
FROM (SELECT * EXCLUDE (pos), min(pos) AS pos, count(*) AS n FROM yielded GROUP BY ALL)
GROUP BY ALL
"""

ATTRIBUTE_CONFLICTS = f"""
WITH counted AS (
    SELECT document_number, attribute, value, min(pos) AS pos, count(*) AS n
    FROM ({ORDERED_LINES}) UNPIVOT INCLUDE NULLS (value FOR attribute IN
        (vendor_name, managing_organization, cor_aor_name, contact, header_description))
    GROUP BY ALL
)
SELECT document_number, attribute, count(*) AS n_values, first(value ORDER BY pos) AS first_value,
    first(value ORDER BY n DESC, pos) AS top_value, max(n) AS top_lines, sum(n)::BIGINT AS all_lines
FROM counted GROUP BY ALL HAVING count(*) > 1
"""

RUNNING_AWARDS = """
SELECT document_number,
    arg_max(vendor_name, pos) AS vendor_name,
    arg_max(managing_organization, pos) AS managing_organization,
    arg_max(cor_aor_name, pos) AS cor_aor_name,
    min(original_fy) AS first_fy, max(original_fy) AS last_fy, count(*) AS line_count,
    count(DISTINCT [original_fy]) AS batches
FROM (SELECT *, row_number() OVER (ORDER BY original_fy NULLS FIRST, line_id) AS pos FROM obligations)
WHERE document_number IS NOT NULL GROUP BY document_number
"""

OFFICER_PERIODS = """
WITH days AS (
    SELECT document_number, obligation_date, arg_max(cor_aor_name, line_id) AS cor_aor_name
    FROM obligations
    WHERE document_number IS NOT NULL AND obligation_date IS NOT NULL AND cor_aor_name IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, cor_aor_name IS DISTINCT FROM
        lag(cor_aor_name) OVER (PARTITION BY document_number ORDER BY obligation_date) AS starts
    FROM days
),
numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY document_number ORDER BY obligation_date)::INT AS period_no
    FROM changes
)
SELECT document_number, period_no, cor_aor_name, min(obligation_date) AS valid_from,
    lead(min(obligation_date)) OVER (PARTITION BY document_number ORDER BY period_no) AS valid_to,
    count(*) AS booking_days
FROM numbered GROUP BY document_number, period_no, cor_aor_name
"""

TOTALS_BY_FISCAL_YEAR = f"""
SELECT *, sum(obligated + deobligated)
    OVER (PARTITION BY document_number ORDER BY original_fy NULLS LAST)::DECIMAL(28,2) AS cumulative_net
FROM (
    SELECT document_number, original_fy,
        coalesce(sum(obligated_amount) FILTER (obligated_amount > 0), 0)::DECIMAL(28,2) AS obligated,
        coalesce(sum(obligated_amount) FILTER (obligated_amount < 0), 0)::DECIMAL(28,2) AS deobligated,
        count(*) - count(obligated_amount) AS missing_amounts
    FROM ({DISTINCT_LINES}) GROUP BY ALL
)
"""

TOP_VENDORS = f"""
WITH owners AS (
    SELECT spsd_area, first(spsd_area_entity ORDER BY line_id) AS entity
    FROM reference_tabs WHERE tab = 'areas' GROUP BY ALL
),
vendors AS (
    SELECT entity, original_fy, vendor_name, sum(obligated_amount)::DECIMAL(28,2) AS net_amount,
        count(DISTINCT document_number) AS awards
    FROM ({DISTINCT_LINES}) LEFT JOIN owners ON spsd_area = {AREA_KEY}
    WHERE vendor_name IS NOT NULL AND original_fy IS NOT NULL AND obligated_amount IS NOT NULL
    GROUP BY ALL
)
SELECT entity, original_fy,
    row_number() OVER (PARTITION BY entity, original_fy ORDER BY net_amount DESC, vendor_name)::INT
        AS vendor_rank,
    vendor_name, net_amount, awards
FROM vendors QUALIFY vendor_rank <= 10
"""

TEXT_PROFILE = """
WITH counted AS (
    SELECT source_extract, column_name, value, count(*) AS n
    FROM obligations UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        document_number, vendor_name, program_area, program_area_name, managing_organization,
        cor_aor_name, contact, header_description, equivalent_area_code))
    GROUP BY ALL
)
SELECT source_extract, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count,
    count(*) AS distinct_count,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted GROUP BY ALL
"""

HOT_KEYS = """
SELECT column_name, value, count(*) AS estimated_rows
FROM obligations UNPIVOT (value FOR column_name IN (document_number, vendor_name, cor_aor_name))
GROUP BY column_name, value
QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY column_name)
"""

RUNNING_BALANCES = f"""
SELECT line_id, document_number, obligation_date, obligated_amount, row_number() OVER w AS line_no,
    coalesce(sum(obligated_amount) OVER w, 0)::DECIMAL(28,2) AS balance, balance < 0 AS overdrawn
FROM ({MERGED_OBLIGATIONS}) WINDOW w AS (PARTITION BY document_number ORDER BY line_id)
"""

_CURRENT_SUBAWARDS = """
FROM subawards WHERE document_number IS NOT NULL AND subaward_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_number, subaward_number
    ORDER BY subaward_action_date DESC NULLS LAST, subaward_amount DESC NULLS LAST) = 1
"""

FUNDING_SOURCES = f"""
WITH outflows AS (
    SELECT *, sum(amount) OVER (PARTITION BY document_number
        ORDER BY acted_on NULLS LAST, subaward_number NULLS FIRST, deobligation) AS spent
    FROM (
        SELECT document_number, obligation_date AS acted_on, line_id AS deobligation, -obligated_amount AS amount
        FROM ({MERGED_OBLIGATIONS})
        UNION ALL BY NAME
        SELECT document_number, subaward_action_date AS acted_on, subaward_number, subaward_amount AS amount
        FROM ({_CURRENT_SUBAWARDS})
    ) WHERE amount > 0
),
inflows AS (
    SELECT *, sum(obligated_amount) OVER (PARTITION BY document_number
        ORDER BY obligation_date NULLS LAST, line_id) AS received
    FROM ({MERGED_OBLIGATIONS}) WHERE obligated_amount > 0
),
shares AS (
    SELECT o.*, line_id, obligation_date, original_fy,
        least(spent, received) - greatest(spent - amount, received - obligated_amount) AS taken,
        if(obligation_date > acted_on, 'in advance', 'covered') AS funding
    FROM outflows o JOIN inflows USING (document_number)
    UNION ALL BY NAME
    SELECT o.*, least(amount, spent - coalesce(funds, 0)) AS taken, 'uncovered' AS funding
    FROM outflows o
    LEFT JOIN (SELECT document_number, max(received) AS funds FROM inflows GROUP BY ALL) USING (document_number)
)
SELECT document_number, subaward_number, acted_on AS subaward_action_date, amount AS subaward_amount, line_id,
    obligation_date, original_fy, taken::DECIMAL(18,2) AS drawn, funding
FROM shares WHERE taken > 0 AND subaward_number IS NOT NULL
"""

SUBAWARDS_AFTER_DEOBLIGATIONS = f"""
WITH current AS ({_CURRENT_SUBAWARDS})
SELECT line_id, o.document_number, obligation_date, obligated_amount, count(subaward_number) AS subaward_count,
    coalesce(sum(subaward_amount), 0)::DECIMAL(28,2) AS subawarded
FROM ({MERGED_OBLIGATIONS}) o
LEFT JOIN current s ON s.document_number = o.document_number
    AND subaward_action_date BETWEEN obligation_date + 1 AND obligation_date + 90
WHERE obligated_amount < 0 GROUP BY ALL
"""

AUDIT_SAMPLE = f"""
WITH lots AS (
    SELECT *, abs(obligated_amount)::DOUBLE * 2 ** 52
        / (('0x' || sha256('2023-07-03:' || line_id)[:13])::BIGINT + 1) AS priority
    FROM ({MERGED_OBLIGATIONS}) WHERE obligated_amount <> 0
)
SELECT line_id, managing_organization, document_number, obligated_amount, (row_number() OVER w)::INT AS draw_no,
    coalesce(nth_value(priority, 101) OVER w, 0) AS threshold,
    sign(obligated_amount) * greatest(abs(obligated_amount)::DOUBLE, threshold) AS estimated_amount
FROM lots
WINDOW w AS (PARTITION BY managing_organization ORDER BY priority DESC, line_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY draw_no <= 100
"""
