"""DuckDB reference SQL for the integrity queries with their default parameters."""

CONSTRAINT_VIOLATIONS = """
SELECT 'label_edits' AS table_name, edit_id AS row_id, 'null_source' AS rule FROM label_edits WHERE source IS NULL
UNION SELECT 'label_edits', edit_id, 'null_label' FROM label_edits WHERE raw_category IS NULL
UNION SELECT 'label_edits', edit_id, 'null_category' FROM label_edits WHERE category_id IS NULL
UNION SELECT 'label_edits', edit_id, 'long_label' FROM label_edits WHERE length(raw_category) > 50
UNION SELECT 'label_edits', edit_id, 'duplicate_label' FROM label_edits
    WHERE source IS NOT NULL AND raw_category IS NOT NULL
    QUALIFY count(DISTINCT edit_id) OVER (PARTITION BY source, raw_category) > 1
UNION SELECT 'feed_files', file_id, 'duplicate_name' FROM feed_files QUALIFY count(*) OVER (PARTITION BY file_name) > 1
UNION SELECT 'feed_entries', file_id, 'duplicate_pos' FROM feed_entries GROUP BY file_id, pos HAVING count(*) > 1
"""

ORPHAN_ROWS = """
WITH held (child_table, parent_table, missing_id) AS (
    SELECT 'news', 'feed_files', file_id FROM news
    UNION ALL SELECT 'file_checks', 'feed_files', file_id FROM file_checks
    UNION ALL SELECT 'feed_entries', 'feed_files', file_id FROM feed_entries
    UNION ALL SELECT 'category_map', 'categories', category_id FROM category_map
    UNION ALL SELECT 'label_edits', 'categories', category_id FROM label_edits
),
existing (parent_table, missing_id) AS (
    SELECT 'feed_files', file_id FROM feed_files UNION ALL SELECT 'categories', category_id FROM categories
)
SELECT child_table, parent_table, missing_id, count(*) AS row_count
FROM held ANTI JOIN existing USING (parent_table, missing_id) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

CASCADE_DELETE_FILES = """
SELECT * FROM news WHERE file_id NOT IN (SELECT file_id FROM file_deletions JOIN feed_files USING (file_id))
"""

CASCADE_DELETE_CATEGORIES = """
SELECT source, raw_category, map_id, category_id, category_name, count(news_id) AS news_count
FROM category_map JOIN categories USING (category_id) LEFT JOIN news USING (source, raw_category)
WHERE category_name IN ('Culture', 'Editor''s pick') GROUP BY ALL
"""
