"""DuckDB SQL equivalents of the load queries. A recursive CTE advances the watermark file by file."""

from feedloom.queries.inputs_sql import PASSED_FILES_CTE

STORED_WATERMARKS_CTE = """
marks AS (
    SELECT source, coalesce(max(pub_ts), 0) AS watermark, coalesce(max(news_id), 0) AS last_news_id,
        count(news_id) AS news_count
    FROM feed_sources LEFT JOIN news USING (source) GROUP BY source
)"""

_FORWARD_FILLED_CTE = """
own AS (SELECT DISTINCT * EXCLUDE (tags), tags[1] AS raw_category FROM feed_entries),
inherited AS (
    SELECT source, file_id, pos, (row_number() OVER loaded)::INT AS load_rank,
        last_value(raw_category IGNORE NULLS) OVER loaded AS raw_category,
        last_value(title IGNORE NULLS) OVER loaded AS title,
        last_value(link IGNORE NULLS) OVER loaded AS link,
        last_value(description IGNORE NULLS) OVER loaded AS description,
        last_value(pub_ts IGNORE NULLS) OVER loaded AS pub_ts,
        list_count([own.raw_category, own.title, own.link, own.description, own.pub_ts::VARCHAR]) AS own_count
    FROM own WINDOW loaded AS (PARTITION BY file_id ORDER BY pos DESC)
),
filled AS (
    SELECT source, file_id, pos, load_rank, coalesce(raw_category, '') AS raw_category, coalesce(title, '') AS title,
        coalesce(link, '') AS link, coalesce(description, '') AS description, pub_ts,
        (list_count([i.raw_category, i.title, i.link, i.description, pub_ts::VARCHAR]) - own_count)::INT
            AS inherited_count
    FROM inherited i
),
valid AS (
    FROM filled WHERE pub_ts IS NOT NULL AND length(raw_category) <= 50 AND length(title) <= 500 AND length(link) <= 300
)"""

# Requires a "marks" table with columns source, watermark and last_news_id.
LOAD_STEPS_CTE = f"""{PASSED_FILES_CTE}, {_FORWARD_FILLED_CTE},
queue AS (
    SELECT source, file_id, request_ts, max_pub_ts, row_number() OVER (PARTITION BY source ORDER BY file_id) AS turn
    FROM passed JOIN marks USING (source)
    LEFT JOIN (SELECT file_id, max(pub_ts) AS max_pub_ts FROM valid GROUP BY file_id) USING (file_id)
),
walk (source, turn, watermark_before) AS (
    SELECT source, 1::BIGINT, watermark FROM marks
    UNION ALL
    SELECT source, turn + 1,
        CASE WHEN request_ts > watermark_before THEN greatest(watermark_before, max_pub_ts) ELSE watermark_before END
    FROM walk JOIN queue USING (source, turn)
),
gated AS (SELECT *, request_ts > watermark_before AS kept FROM queue JOIN walk USING (source, turn)),
visited AS (
    SELECT gated.source, valid.* EXCLUDE (source), greatest(watermark_before, max(pub_ts) OVER (
        PARTITION BY file_id ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS to_beat
    FROM valid JOIN gated USING (file_id) WHERE kept
),
accepted AS (
    SELECT visited.*, last_news_id + row_number() OVER (PARTITION BY source ORDER BY file_id, pos DESC) AS news_id
    FROM visited JOIN marks USING (source) WHERE pub_ts > to_beat
)"""

SOURCE_WATERMARKS = f"""
WITH {STORED_WATERMARKS_CTE}
SELECT source, news_count, watermark, max(request_ts) AS last_request_ts,
    count(*) FILTER (request_ts > watermark) AS files_after,
    CASE WHEN last_request_ts IS NULL THEN 'never_fetched' WHEN news_count = 0 THEN 'new'
         WHEN watermark > last_request_ts THEN 'blocked' WHEN files_after > 0 THEN 'behind'
         ELSE 'current' END AS status
FROM marks LEFT JOIN feed_files USING (source) GROUP BY source, news_count, watermark
"""

ELIGIBLE_FILES = f"""
WITH {STORED_WATERMARKS_CTE}, {PASSED_FILES_CTE}
SELECT passed.*, watermark, row_number() OVER (PARTITION BY source ORDER BY file_id) AS load_rank
FROM passed JOIN marks USING (source) WHERE request_ts > watermark
"""

LOAD_STAGED_ENTRIES = f"""
WITH RECURSIVE {STORED_WATERMARKS_CTE}, {LOAD_STEPS_CTE}
SELECT source, news_id, file_id, raw_category, title, link, description, pub_ts FROM accepted
"""

CARRY_FORWARD_FIELDS = f"WITH {_FORWARD_FILLED_CTE} SELECT * FROM filled"

QUARANTINE_ENTRIES = f"""
WITH {_FORWARD_FILLED_CTE}
SELECT source, file_id, pos, 'no_date' AS reason, NULL::INT AS value_length FROM filled WHERE pub_ts IS NULL
UNION ALL
SELECT source, file_id, pos, 'long_label', length(raw_category)::INT FROM filled WHERE length(raw_category) > 50
UNION ALL
SELECT source, file_id, pos, 'long_title', length(title)::INT FROM filled WHERE length(title) > 500
UNION ALL
SELECT source, file_id, pos, 'long_link', length(link)::INT FROM filled WHERE length(link) > 300
"""

GATE_FILES = f"""
WITH RECURSIVE {STORED_WATERMARKS_CTE}, {LOAD_STEPS_CTE}
SELECT g.source, file_id, request_ts, max_pub_ts, g.watermark_before, kept, w.watermark_before AS watermark_after
FROM gated g JOIN walk w ON w.source = g.source AND w.turn = g.turn + 1
"""

ENTRY_LOAD_OUTCOMES = f"""
WITH RECURSIVE {STORED_WATERMARKS_CTE}, {LOAD_STEPS_CTE}
SELECT own.source, file_id, pos,
    CASE WHEN file_id NOT IN (SELECT file_id FROM feed_files) THEN 'no_file'
         WHEN file_id NOT IN (SELECT file_id FROM feed_files JOIN feed_sources USING (source)) THEN 'not_configured'
         WHEN kept IS NULL THEN 'failed_checks' WHEN NOT kept THEN 'file_skipped'
         WHEN to_beat IS NULL THEN 'quarantined' WHEN visited.pub_ts = to_beat THEN 'same_second'
         WHEN visited.pub_ts < to_beat THEN 'older' ELSE 'accepted' END AS outcome
FROM own LEFT JOIN gated USING (file_id) LEFT JOIN visited USING (file_id, pos)
"""

LOST_STORIES = f"""
WITH RECURSIVE {STORED_WATERMARKS_CTE}, {LOAD_STEPS_CTE},
stored AS (SELECT source, link FROM news UNION SELECT source, link FROM accepted)
SELECT source, link, min(file_id) AS first_file_id, count(DISTINCT file_id) AS file_count, min(pub_ts) AS min_pub_ts
FROM feed_entries JOIN feed_sources USING (source) ANTI JOIN stored USING (source, link)
WHERE link <> '' GROUP BY source, link
"""

UPSERT_NEWS_BY_LINK = """
WITH target AS (
    FROM news WHERE link <> '' QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY news_id DESC) = 1
),
winner AS (
    SELECT feed_entries.* FROM feed_entries JOIN file_checks USING (file_id)
    WHERE file_exists AND not_empty AND format_ok AND pub_ts IS NOT NULL AND length(link) BETWEEN 1 AND 300
      AND coalesce(length(tags[1]), 0) <= 50 AND coalesce(length(title), 0) <= 500
    QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY file_id DESC, pos) = 1
),
changed AS (
    SELECT source, link, w.file_id, coalesce(w.tags[1], t.raw_category) AS raw_category,
        coalesce(w.title, t.title) AS title, coalesce(w.description, t.description) AS description, w.pub_ts,
        CASE WHEN t.file_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winner w LEFT JOIN target t USING (source, link) WHERE t.file_id IS NULL OR w.file_id > t.file_id
)
SELECT * FROM changed
UNION ALL
SELECT source, link, file_id, raw_category, title, description, pub_ts, 'kept'
FROM target ANTI JOIN changed USING (source, link)
"""

FILES_AFTER_WATERMARK = f"""
WITH {STORED_WATERMARKS_CTE}
SELECT feed_files.*, watermark FROM feed_files JOIN marks USING (source) WHERE request_ts > watermark
"""

ITEMS_AFTER_WATERMARK = f"""
WITH {STORED_WATERMARKS_CTE}
SELECT source, file_id, pos, pub_ts, (row_number() OVER (PARTITION BY file_id ORDER BY pos DESC))::INT AS load_rank,
    watermark
FROM (SELECT DISTINCT source, file_id, pos, pub_ts FROM feed_entries) LEFT JOIN marks USING (source)
QUALIFY pub_ts > watermark
"""

FUTURE_DATED_NEWS = """
SELECT n.source, news_id, n.file_id, title, pub_ts, pub_ts - f.request_ts AS seconds_ahead,
    (SELECT count(*) FROM feed_files later
     WHERE later.source = n.source AND later.request_ts > f.request_ts AND later.request_ts <= pub_ts
    ) AS fetches_blocked
FROM news n JOIN feed_files f ON f.file_id = n.file_id WHERE pub_ts > f.request_ts
"""
