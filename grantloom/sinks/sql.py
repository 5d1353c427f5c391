"""DuckDB reference queries that define the expected output of each write mode for the sink tests."""

REPLACED_PARTNER_TYPES = "SELECT DISTINCT * FROM partner_types"

SUBAWARD_LOG = """
SELECT COLUMNS('^subaward') FROM subaward_baseline
UNION ALL BY NAME SELECT COLUMNS('^subaward') FROM subawards
"""

ANSWER_SNAPSHOT = (
    "SELECT '2023-07-03' AS run_date, *, NULL::VARCHAR AS reply FROM tbd_survey"
)

ARCHIVED_COPIES = r"""
SELECT folder, regexp_replace(file_name, '\.[^.]*$', '') || ' 2023-07-03' AS archive_name, file_id,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM export_files WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY received_at DESC, file_id DESC) = 1
"""
