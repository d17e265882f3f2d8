"""DuckDB reference queries used by the tests to validate the corpus queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id::VARCHAR AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id::VARCHAR, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS wording
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), stretches AS (
    SELECT id, start, array_to_string(run[:size], ' ') AS wording
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (wording))
    GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""
