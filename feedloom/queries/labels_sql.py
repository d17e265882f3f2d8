"""DuckDB reference SQL for the label queries."""

from feedloom.queries.inputs_sql import MAPPED_LABELS_CTE, VALID_EDITS_CTE

_NEXT_MAP_ID_EXPR = """
    coalesce((SELECT max(map_id) FROM category_map m WHERE m.source = added.source), 0)
        + row_number() OVER (PARTITION BY source ORDER BY raw_category)"""

_NORMALIZED_LABEL_EXPR = r"coalesce(array_to_string(regexp_extract_all(lower(raw_category), '[\p{L}\p{Nd}]+'), ' '), '')"

REGISTER_CATEGORIES = f"""
WITH added AS (SELECT source, raw_category FROM news EXCEPT SELECT source, raw_category FROM category_map)
SELECT source, map_id, raw_category, category_id, false AS is_new FROM category_map
UNION ALL
SELECT source, {_NEXT_MAP_ID_EXPR}, raw_category, NULL, true FROM added
"""

APPLY_LABEL_EDITS = f"""
WITH {VALID_EDITS_CTE},
added AS (FROM decisions ANTI JOIN category_map USING (source, raw_category))
SELECT source, map_id, raw_category, if(edit_id IS NULL, m.category_id, d.category_id) AS category_id,
    if(edit_id IS NOT NULL AND d.category_id IS DISTINCT FROM m.category_id, 'updated', 'kept') AS action
FROM category_map m LEFT JOIN decisions d USING (source, raw_category)
UNION ALL
SELECT source, {_NEXT_MAP_ID_EXPR}, raw_category, category_id, 'inserted' FROM added
"""

UNMAPPED_LABELS = """
WITH used AS (
    SELECT source, raw_category, count(*) AS news_count, min(pub_ts) AS first_pub_ts, max(pub_ts) AS last_pub_ts,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share
    FROM news JOIN feed_sources USING (source) GROUP BY source, raw_category
)
SELECT source, raw_category,
    CASE WHEN map_id IS NULL THEN 'unregistered' WHEN category_id IS NULL THEN 'unmapped'
         ELSE 'unknown_category' END AS reason,
    news_count, first_pub_ts, last_pub_ts, source_share,
    (row_number() OVER (PARTITION BY source ORDER BY news_count DESC, raw_category))::INT AS label_rank
FROM used LEFT JOIN category_map USING (source, raw_category) ANTI JOIN categories USING (category_id)
"""

CATEGORIZE_AT_PUBLICATION = f"""
WITH {VALID_EDITS_CTE}
SELECT n.source, news_id, pub_ts, m.category_id AS stored_category_id, edit_id,
    if(edit_id IS NULL, m.category_id, e.category_id) AS category_id
FROM news n LEFT JOIN category_map m USING (source, raw_category)
LEFT JOIN valid_edits e ON e.source = n.source AND e.raw_category = n.raw_category AND edit_ts <= pub_ts
QUALIFY row_number() OVER (PARTITION BY n.source, news_id ORDER BY edit_ts DESC, edit_id DESC) = 1
"""

REMAP_IMPACT = f"""
WITH {MAPPED_LABELS_CTE}, {VALID_EDITS_CTE}
SELECT m.category_id AS old_category_id, d.category_id AS new_category_id, count(*) AS news_count,
    count(DISTINCT (source, raw_category)) AS label_count
FROM news JOIN feed_sources USING (source) JOIN decisions d USING (source, raw_category)
LEFT JOIN mapped m USING (source, raw_category)
WHERE m.category_id IS DISTINCT FROM d.category_id GROUP BY ALL
"""

SUGGEST_LABEL_MAPPINGS = f"""
WITH {MAPPED_LABELS_CTE},
ballots AS (SELECT {_NORMALIZED_LABEL_EXPR} AS form, category_id FROM mapped WHERE form <> ''),
winners AS (
    SELECT form, category_id, count(*) AS votes, sum(count(*)) OVER (PARTITION BY form) AS total_votes
    FROM ballots GROUP BY form, category_id
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, category_id) = 1
),
unmapped AS (
    SELECT source, raw_category, {_NORMALIZED_LABEL_EXPR} AS form, count(*) AS news_count
    FROM news ANTI JOIN mapped USING (source, raw_category) GROUP BY source, raw_category
)
SELECT source, raw_category, news_count, category_id AS suggested_category_id, coalesce(votes, 0) AS votes,
    coalesce(total_votes, 0)::BIGINT AS total_votes
FROM unmapped LEFT JOIN winners USING (form)
"""

SECONDARY_TAG_CATEGORIES = f"""
WITH {MAPPED_LABELS_CTE},
stories AS (
    SELECT source, link, tags, tags[1] AS raw_category FROM feed_entries WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY file_id DESC, pos) = 1
),
tagged AS (
    SELECT source, link, category_id AS first_category, unnest(tags) AS raw_category
    FROM stories LEFT JOIN mapped USING (source, raw_category)
),
reached AS (
    SELECT DISTINCT source, link, first_category, category_id FROM tagged JOIN mapped USING (source, raw_category)
)
SELECT category_id, category_name, count(link) FILTER (first_category = category_id) AS first_tag_count,
    count(link) AS any_tag_count, count(link) FILTER (first_category IS NULL) AS rescued_count
FROM categories LEFT JOIN reached USING (category_id) GROUP BY category_id, category_name
"""

DISTINCT_CATEGORIES = "SELECT DISTINCT source, raw_category FROM news"

MART_COVERAGE = f"""
WITH {MAPPED_LABELS_CTE}
SELECT source, date_trunc('month', epoch_ms(pub_ts * 1000))::DATE AS pub_month, count(*) AS news_count,
    count(category_id) AS counted_count,
    count(DISTINCT raw_category) FILTER (category_id IS NULL) AS unmapped_label_count,
    count(category_id) / count(*) AS coverage
FROM news JOIN feed_sources USING (source) LEFT JOIN mapped USING (source, raw_category) GROUP BY source, pub_month
"""
