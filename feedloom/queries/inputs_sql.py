"""Common table expressions shared by the DuckDB reference queries."""

MAPPED_LABELS_CTE = """
mapped AS (SELECT source, raw_category, category_id FROM category_map JOIN categories USING (category_id))"""

CATEGORIZED_NEWS_CTE = f"""{MAPPED_LABELS_CTE},
counted AS (
    SELECT news.*, category_id, DATE '1970-01-01' + floor(pub_ts / 86400)::INT AS pub_day
    FROM news JOIN mapped USING (source, raw_category) JOIN feed_sources USING (source)
)"""

PASSED_FILES_CTE = """
passed AS (
    SELECT feed_files.* FROM feed_files JOIN file_checks USING (file_id) WHERE file_exists AND not_empty AND format_ok
)"""

VALID_EDITS_CTE = """
valid_edits AS (
    SELECT DISTINCT * FROM label_edits
    WHERE source IS NOT NULL AND length(raw_category) <= 50
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
),
decisions AS (
    SELECT * FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY source, raw_category ORDER BY edit_ts DESC, edit_id DESC) = 1
)"""

TITLE_TERMS_EXPR = r"regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')"
