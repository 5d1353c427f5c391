"""DuckDB SQL reference implementation of the archive index, used by the tests to verify the Spark job."""

ARCHIVE_INDEX = r"""
SELECT received_at::DATE AS run_date, folder, file_name,
    regexp_replace(file_name, '\.[^.]*$', '') || ' ' || received_at::DATE AS archive_name,
    file_id, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    count(*) OVER w - 1 AS replaced
FROM export_files WHERE content IS NOT NULL
WINDOW w AS (PARTITION BY received_at::DATE, folder, file_name)
QUALIFY row_number() OVER (w ORDER BY received_at DESC, file_id DESC) = 1
"""
