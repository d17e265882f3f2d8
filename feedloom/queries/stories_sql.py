"""DuckDB SQL equivalents of the story queries."""

from feedloom.queries.inputs_sql import TITLE_TERMS_EXPR

_HEADLINES_CTE = f"""
headlines AS (SELECT source, pub_ts, array_to_string({TITLE_TERMS_EXPR}, ' ') AS headline FROM news WHERE headline <> '')"""

STORY_REVISIONS = """
WITH sightings AS (
    SELECT source, link, file_id, title, pub_ts FROM feed_entries
    WHERE link <> '' AND title IS NOT NULL AND pub_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, link, file_id ORDER BY pos) = 1
),
compared AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER story OR pub_ts IS DISTINCT FROM lag(pub_ts) OVER story AS changed
    FROM sightings WINDOW story AS (PARTITION BY source, link ORDER BY file_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY source, link ORDER BY file_id))::INT AS version_number,
        sum(changed::INT) OVER (PARTITION BY source, link) AS versions
    FROM compared
)
SELECT source, link, version_number, title, pub_ts, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
    count(*) AS file_count, version_number = versions AS is_current
FROM numbered WHERE versions > 1 GROUP BY ALL
"""

SNAPSHOT_OVERLAP = """
WITH files AS (
    SELECT source, file_id, coalesce(list(DISTINCT link) FILTER (link <> ''), []) AS links
    FROM feed_entries GROUP BY source, file_id
),
paired AS (
    SELECT *, lag(file_id) OVER fetches AS previous_file_id, coalesce(lag(links) OVER fetches, []) AS earlier
    FROM files WINDOW fetches AS (PARTITION BY source ORDER BY file_id)
)
SELECT source, file_id, previous_file_id, len(links) AS link_count, len(list_intersect(links, earlier)) AS shared_count,
    link_count - shared_count AS new_count, len(earlier) - shared_count AS dropped_count,
    link_count > 0 AND len(earlier) > 0 AND shared_count = 0 AS possible_gap
FROM paired
"""

FEED_FIELD_PROFILE = """
WITH entries AS (
    SELECT *, lag(pub_ts IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY pos DESC) AS previous_ts
    FROM (SELECT DISTINCT * FROM feed_entries)
)
SELECT e.source, count(*) AS entry_count, count(*) - count(tags[1]) AS no_label, count(*) - count(title) AS no_title,
    count(*) - count(link) AS no_link, count(*) - count(description) AS no_description,
    count(*) - count(pub_ts) AS no_date, count(*) FILTER (pub_ts > request_ts) AS future_dated,
    count(*) FILTER (pub_ts = previous_ts) AS tied, count(*) FILTER (pub_ts < previous_ts) AS out_of_order
FROM entries e LEFT JOIN feed_files USING (file_id) GROUP BY e.source
"""

STORY_FEED_LIFETIME = """
WITH stories AS (
    SELECT e.source, count(DISTINCT file_id) AS files, max(request_ts) - min(request_ts) AS lifetime
    FROM feed_entries e JOIN feed_files USING (file_id) WHERE link <> '' GROUP BY e.source, link
)
SELECT source, count(*) AS story_count, count(*) FILTER (files = 1) AS seen_once_count, avg(files) AS mean_files,
    quantile_cont(lifetime, 0.5) AS median_lifetime, max(lifetime) AS max_lifetime
FROM stories GROUP BY source
"""

RELOADED_LINKS = """
SELECT source, link, count(*) AS row_count, count(DISTINCT pub_ts) AS date_count, count(DISTINCT title) AS title_count,
    count(DISTINCT raw_category) AS label_count, min(pub_ts) AS first_pub_ts, max(pub_ts) AS last_pub_ts,
    first(news_id ORDER BY pub_ts DESC, news_id DESC) AS latest_news_id
FROM news WHERE link <> '' GROUP BY source, link HAVING count(*) > 1
"""

SHARED_HEADLINES = f"""
WITH {_HEADLINES_CTE}
SELECT headline, count(DISTINCT source) AS source_count, count(*) AS news_count,
    first(source ORDER BY pub_ts, source) AS first_source, min(pub_ts) AS first_pub_ts, max(pub_ts) AS last_pub_ts
FROM headlines GROUP BY headline HAVING source_count > 1
"""

SOURCE_LEAD_LAG = f"""
WITH {_HEADLINES_CTE},
firsts AS (SELECT headline, source, min(pub_ts) AS ts FROM headlines GROUP BY ALL)
SELECT a.source AS leader, b.source AS follower, count(*) AS headline_count, min(b.ts - a.ts) AS min_lag,
    avg(b.ts - a.ts) AS mean_lag
FROM firsts a JOIN firsts b ON a.headline = b.headline AND b.ts - a.ts BETWEEN 1 AND 86400 GROUP BY ALL
"""
