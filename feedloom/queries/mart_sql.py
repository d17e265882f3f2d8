"""DuckDB SQL equivalents of the mart queries with their default parameters."""

from feedloom.queries.inputs_sql import CATEGORIZED_NEWS_CTE, MAPPED_LABELS_CTE

_COUNT_EXPRS = """
    count(pub_ts) AS total_count,
    count(*) FILTER (pub_ts BETWEEN 1706529600 AND 1706616000) AS last_24h_count"""

_WEEKDAY_COUNT_EXPRS = """
    count(*) FILTER (isodow(pub_day) = 1) AS mon_count,
    count(*) FILTER (isodow(pub_day) = 2) AS tue_count,
    count(*) FILTER (isodow(pub_day) = 3) AS wed_count,
    count(*) FILTER (isodow(pub_day) = 4) AS thu_count,
    count(*) FILTER (isodow(pub_day) = 5) AS fri_count,
    count(*) FILTER (isodow(pub_day) = 6) AS sat_count,
    count(*) FILTER (isodow(pub_day) = 7) AS sun_count"""

_SOURCE_MEAN_EXPR = """
    CASE WHEN count(pub_ts) = 0 THEN 0
         ELSE ((200 * count(pub_ts) + count(DISTINCT pub_day)) // (2 * count(DISTINCT pub_day))) / 100 END"""

# Add eight interleaved partial sums pairwise, then add up to seven remaining values in order.
_UNROLLED_SUM_EXPR = "(({} + {}) + ({} + {})) + (({} + {}) + ({} + {})) + {} + {} + {} + {} + {} + {} + {}".format(
    *(f"coalesce(max(total) FILTER (lane = {lane}), 0)" for lane in range(15))
)

# Requires a "listed" table with columns source and list_pos. The mean calculation is valid for up to 128 sources.
METRICS_CTE = f"""{MAPPED_LABELS_CTE},
counted AS (
    SELECT source, category_id, pub_ts, DATE '1970-01-01' + floor(pub_ts / 86400)::INT AS pub_day
    FROM news JOIN mapped USING (source, raw_category) JOIN listed USING (source)
),
per_source AS (SELECT category_id, source, {_COUNT_EXPRS}, {_SOURCE_MEAN_EXPR} AS mean FROM counted GROUP BY category_id, source),
placed AS (
    SELECT source, row_number() OVER (ORDER BY list_pos, source) - 1 AS place, count(*) OVER () AS source_count,
        CASE WHEN place < source_count // 8 * 8 THEN place % 8 ELSE 8 + place % 8 END AS lane
    FROM listed
),
lanes AS (
    SELECT category_id, source_count, lane, list_reduce(list(mean ORDER BY place), lambda a, b: a + b) AS total
    FROM per_source JOIN placed USING (source) GROUP BY category_id, source_count, lane
),
means AS (
    SELECT category_id, round_even(({_UNROLLED_SUM_EXPR}) / source_count * 100, 0) / 100 AS mean
    FROM lanes GROUP BY category_id, source_count
),
peaks AS (
    SELECT category_id, pub_day AS peak_date FROM counted GROUP BY category_id, pub_day
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, pub_day) = 1
),
figures AS (
    SELECT row_number() OVER (ORDER BY category_id) AS mart_id, category_id, category_name, {_COUNT_EXPRS},
        coalesce(mean, 0) AS mean_daily_count, peak_date, {_WEEKDAY_COUNT_EXPRS}
    FROM categories
    LEFT JOIN counted USING (category_id) LEFT JOIN means USING (category_id) LEFT JOIN peaks USING (category_id)
    GROUP BY category_id, category_name, mean, peak_date
)"""


def _build_source_columns_sql(*sources: str) -> str:
    return ", ".join(
        f"coalesce((SELECT p.{metric} FROM per_source p WHERE p.category_id = figures.category_id "
        f"AND p.source = '{source}'), 0) AS {source}_{metric}"
        for source in sources
        for metric in ("total_count", "last_24h_count")
    )


CATEGORY_MART = f"""
WITH listed (source, list_pos) AS (VALUES ('alpha', 1), ('beta', 2), ('gamma', 3)), {METRICS_CTE}
SELECT * EXCLUDE (mart_id), {_build_source_columns_sql("alpha", "beta", "gamma")} FROM figures
"""

EVOLVE_MART_SCHEMA = f"""
WITH listed (source, list_pos) AS (VALUES ('alpha', 1), ('gamma', 2), ('delta', 3)), {METRICS_CTE}
SELECT *, {_build_source_columns_sql("alpha")}, NULL::BIGINT AS beta_total_count, NULL::BIGINT AS beta_last_24h_count,
    {_build_source_columns_sql("gamma", "delta")}
FROM figures
"""

PUBLISH_MART = f"""
WITH listed AS (FROM feed_sources), {METRICS_CTE},
unfolded AS (SELECT *, unnest((SELECT list(source) FROM listed)) AS source FROM figures)
SELECT unfolded.*, coalesce(p.total_count, 0) AS source_total_count,
    coalesce(p.last_24h_count, 0) AS source_last_24h_count
FROM unfolded LEFT JOIN per_source p USING (category_id, source)
"""

MEAN_DAILY_BY_CATEGORY = f"""
WITH listed AS (FROM feed_sources), {METRICS_CTE},
active AS (SELECT category_id, count(DISTINCT pub_day) AS days FROM counted GROUP BY category_id)
SELECT category_id, category_name, total_count, coalesce(days, 0) AS active_days, mean_daily_count,
    coalesce(total_count / days, 0) AS pooled_mean
FROM figures LEFT JOIN active USING (category_id)
"""

SOURCE_CATEGORY_MART = f"""
WITH {CATEGORIZED_NEWS_CTE},
grid AS (SELECT category_id, unnest((SELECT list(source) FROM feed_sources)) AS source FROM categories),
peaks AS (
    SELECT category_id, source, pub_day AS peak_date FROM counted GROUP BY category_id, source, pub_day
    QUALIFY row_number() OVER (PARTITION BY category_id, source ORDER BY count(*) DESC, pub_day) = 1
)
SELECT category_id, source, {_COUNT_EXPRS}, count(DISTINCT pub_day) AS active_days, {_SOURCE_MEAN_EXPR} AS mean_daily_count,
    peak_date, {_WEEKDAY_COUNT_EXPRS}
FROM grid LEFT JOIN counted USING (category_id, source) LEFT JOIN peaks USING (category_id, source)
GROUP BY category_id, source, peak_date
"""

CATEGORIZE_NEWS = f"""
WITH {CATEGORIZED_NEWS_CTE}
SELECT source, news_id, raw_category, category_id, category_name, title, pub_ts, pub_day,
    isodow(pub_day)::INT AS iso_weekday
FROM counted JOIN categories USING (category_id)
"""

DAILY_BY_SOURCE = f"""
WITH {CATEGORIZED_NEWS_CTE}
SELECT category_id, source, pub_day, count(*) AS news_count,
    (sum(count(*)) OVER (PARTITION BY category_id, pub_day))::BIGINT AS category_day_count
FROM counted GROUP BY category_id, source, pub_day
"""

REFRESH_DAILY_COUNTS = f"""
WITH {CATEGORIZED_NEWS_CTE}
SELECT category_id, source, pub_day, count(*) AS news_count FROM counted
WHERE file_id NOT IN (SELECT file_id FROM file_deletions JOIN feed_files USING (file_id))
GROUP BY ALL
"""

DAILY_BY_CATEGORY = f"WITH {CATEGORIZED_NEWS_CTE} SELECT category_id, pub_day, count(*) AS news_count FROM counted GROUP BY ALL"

EDIT_CATEGORIES = f"""
WITH listed AS (FROM feed_sources),
wanted (place, category_name) AS (VALUES (1, 'Football'), (2, 'Readers'' letters')),
used_ids AS (SELECT category_id FROM categories UNION SELECT category_id FROM category_map),
edited AS (
    SELECT category_id, if(category_name = 'Travel', 'Travel & Leisure', category_name) AS category_name,
        if(category_name = 'Travel', 'renamed', 'kept') AS action
    FROM categories
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM used_ids) + row_number() OVER (ORDER BY place), category_name,
        'added'
    FROM wanted ANTI JOIN categories USING (category_name)
),
edited_map AS (
    SELECT source, raw_category, if(raw_category IN ('Football', 'Футбол'),
        (SELECT min(category_id) FROM edited WHERE category_name = 'Football'), category_id) AS category_id
    FROM category_map
),
published AS (WITH categories AS (FROM edited), category_map AS (FROM edited_map), {METRICS_CTE} FROM figures)
SELECT category_id, category_name, action,
    (SELECT count(*) FROM edited_map m WHERE m.category_id = edited.category_id) AS label_count,
    total_count, last_24h_count, mean_daily_count, peak_date
FROM edited JOIN published USING (category_id, category_name)
"""
