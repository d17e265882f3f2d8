"""DuckDB SQL equivalents of the snapshot queries that do not require an XML parser."""

CHECK_NOT_EMPTY = """
SELECT c.file_id, c.file_exists,
    CASE WHEN f.file_id IS NOT NULL AND NOT c.not_empty THEN coalesce(octet_length(s.content), 0) > 0
         ELSE c.not_empty END AS not_empty,
    c.format_ok, f.file_id IS NOT NULL AND c.not_empty IS FALSE AS rechecked
FROM file_checks c
LEFT JOIN feed_files f ON f.file_id = c.file_id LEFT JOIN feed_snapshots s ON s.file_name = f.file_name
"""

UNCHANGED_SNAPSHOTS = """
WITH compared AS (
    SELECT file_name, source, request_ts, content IS DISTINCT FROM lag(content) OVER fetches AS changed
    FROM feed_snapshots WINDOW fetches AS (PARTITION BY source ORDER BY request_ts, file_name)
),
runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY source ORDER BY request_ts, file_name) AS run FROM compared)
SELECT file_name, source, request_ts, first_value(file_name) OVER in_run AS first_file_name,
    row_number() OVER in_run - 1 AS repeat_number,
    request_ts - first_value(request_ts) OVER in_run AS unchanged_seconds
FROM runs WINDOW in_run AS (PARTITION BY source, run ORDER BY request_ts, file_name)
QUALIFY repeat_number > 0
"""

FETCH_HEALTH = """
WITH fetches AS (
    SELECT source, floor(request_ts / 86400)::INT AS day,
        CASE WHEN c.file_id IS NULL THEN 'unchecked'
             WHEN file_exists AND not_empty AND format_ok THEN 'passed'
             WHEN NOT not_empty THEN 'pending'
             ELSE 'failed' END AS result
    FROM feed_files f LEFT JOIN file_checks c ON c.file_id = f.file_id
),
calendar AS (SELECT source, unnest((SELECT generate_series(min(day), max(day)) FROM fetches)) AS day FROM feed_sources),
daily AS (
    SELECT source, day, count(result) AS fetch_count,
        count(*) FILTER (result = 'passed') AS passed_count, count(*) FILTER (result = 'pending') AS pending_count,
        count(*) FILTER (result = 'failed') AS failed_count, count(*) FILTER (result = 'unchecked') AS unchecked_count
    FROM calendar LEFT JOIN fetches USING (source, day) GROUP BY source, day
)
SELECT source, DATE '1970-01-01' + day::INT AS fetch_day, * EXCLUDE (source, day),
    (day - max(day) FILTER (passed_count > 0) OVER (PARTITION BY source ORDER BY day))::INT AS days_since_passed
FROM daily
"""

PENDING_FILES = "SELECT feed_files.* FROM feed_files JOIN file_checks USING (file_id) WHERE NOT not_empty"

EMPTY_FILES = f"""
SELECT file_id, file_name FROM ({PENDING_FILES})
WHERE file_name NOT IN (SELECT file_name FROM feed_snapshots WHERE octet_length(content) > 0)
"""

PASSED_CHECKS = (
    "SELECT file_id FROM file_checks WHERE file_exists AND not_empty AND format_ok"
)
