"""DuckDB SQL equivalents of the trend queries, using their default parameters."""

from feedloom.queries.inputs_sql import CATEGORIZED_NEWS_CTE, TITLE_TERMS_EXPR

_CALENDAR_CTE = """
calendar AS (
    SELECT category_id,
        unnest((SELECT generate_series(min(pub_day), DATE '2024-01-30', INTERVAL 1 DAY) FROM counted))::DATE AS day
    FROM categories
)"""

_TERM_OCCURRENCES_CTE = f"uses AS (SELECT category_id, pub_ts, unnest(list_distinct({TITLE_TERMS_EXPR})) AS term FROM counted)"

PEAK_DAYS = f"""
WITH {CATEGORIZED_NEWS_CTE},
daily AS (SELECT category_id, pub_day, source, count(*) AS n FROM counted GROUP BY ALL)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY sum(n) DESC, pub_day))::INT AS day_rank,
    pub_day, sum(n)::BIGINT AS news_count, first(source ORDER BY n DESC, source) AS top_source,
    max(n) AS top_source_count
FROM daily GROUP BY category_id, pub_day QUALIFY day_rank <= 5
"""

LAST_24H_NEWS = f"""
WITH {CATEGORIZED_NEWS_CTE}
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY pub_ts DESC, source, news_id) AS item_rank,
    source, news_id, title, link, pub_ts, 1706616000 - pub_ts AS age_seconds
FROM counted WHERE pub_ts BETWEEN 1706529600 AND 1706616000
"""

MART_HISTORY = f"""
WITH {CATEGORIZED_NEWS_CTE}, {_CALENDAR_CTE},
known AS (
    SELECT c.category_id, day, pub_day, count(pub_ts) AS n, count(*) FILTER (pub_ts >= epoch(day)) AS recent
    FROM calendar c LEFT JOIN counted n ON n.category_id = c.category_id AND pub_ts <= epoch(day) + 86400
    GROUP BY c.category_id, day, pub_day
)
SELECT category_id, day AS mart_day, sum(n)::BIGINT AS total_count, sum(recent)::BIGINT AS last_24h_count,
    first(pub_day ORDER BY n DESC, pub_day) AS peak_date, max(n) AS peak_count
FROM known GROUP BY category_id, day
"""

MONTHLY_ROLLUP = f"""
WITH {CATEGORIZED_NEWS_CTE},
monthly AS (SELECT *, date_trunc('month', pub_day)::DATE AS pub_month FROM counted)
SELECT category_id, source, pub_month, count(*) AS news_count, count(DISTINCT pub_day) AS active_days,
    count(DISTINCT (source, link)) FILTER (link <> '') AS story_count
FROM monthly GROUP BY CUBE (category_id, source, pub_month) HAVING count(*) > 0
"""

BUSIEST_ROLLING_DAY = f"""
WITH {CATEGORIZED_NEWS_CTE},
rolling AS (
    SELECT category_id, pub_ts, count(*) OVER (PARTITION BY category_id ORDER BY pub_ts RANGE 86400 PRECEDING) AS n
    FROM counted
)
SELECT category_id, category_name, first(pub_ts ORDER BY n DESC, pub_ts) AS peak_ts, coalesce(max(n), 0) AS peak_count
FROM categories LEFT JOIN rolling USING (category_id) GROUP BY category_id, category_name
"""

CATEGORY_DAILY_TREND = f"""
WITH {CATEGORIZED_NEWS_CTE}, {_CALENDAR_CTE},
series AS (
    SELECT c.category_id, day AS pub_day, count(pub_ts) AS news_count
    FROM calendar c LEFT JOIN counted n ON n.category_id = c.category_id AND n.pub_day = day GROUP BY c.category_id, day
),
trailed AS (
    SELECT *, lag(news_count, 7) OVER by_day AS week_ago,
        sum(news_count) OVER (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week_sum
    FROM series WINDOW by_day AS (PARTITION BY category_id ORDER BY pub_day)
)
SELECT category_id, pub_day, news_count, if(week_ago IS NULL, NULL, week_sum / 7) AS prior_week_mean,
    news_count - week_ago AS week_change,
    week_ago IS NOT NULL AND news_count >= 5 AND 7 * news_count > 2 * week_sum AS is_spike
FROM trailed
"""

HOURLY_PROFILE = f"""
WITH {CATEGORIZED_NEWS_CTE},
cells AS (SELECT category_id, unnest(range(168)) AS cell FROM categories),
placed AS (SELECT category_id, (isodow(pub_day) - 1) * 24 + hour(epoch_ms(pub_ts * 1000)) AS cell, pub_ts FROM counted)
SELECT category_id, (cell // 24 + 1)::INT AS iso_weekday, (cell % 24)::INT AS utc_hour, count(pub_ts) AS news_count,
    count(pub_ts) / nullif(sum(count(pub_ts)) OVER (PARTITION BY category_id), 0) AS category_share
FROM cells LEFT JOIN placed USING (category_id, cell) GROUP BY category_id, cell
"""

SOURCE_CATEGORY_MIX = f"""
WITH {CATEGORIZED_NEWS_CTE},
pairs AS (SELECT source, category_id, count(*) AS news_count FROM counted GROUP BY ALL)
SELECT *, news_count / sum(news_count) OVER (PARTITION BY source) AS share_of_source,
    news_count / sum(news_count) OVER (PARTITION BY category_id) AS share_of_category,
    share_of_source / (sum(news_count) OVER (PARTITION BY category_id) / sum(news_count) OVER ()) AS lift,
    (rank() OVER (PARTITION BY category_id ORDER BY news_count DESC))::INT AS source_rank
FROM pairs
"""

TRENDING_TERMS = f"""
WITH {CATEGORIZED_NEWS_CTE}, {_TERM_OCCURRENCES_CTE},
scored AS (
    SELECT category_id, term, count(*) FILTER (pub_ts BETWEEN 1706529600 AND 1706616000) AS recent_count,
        count(*) FILTER (pub_ts >= 1706529600 - 604800 AND pub_ts < 1706529600) AS prior_count,
        (7 * recent_count + 1) / (prior_count + 1) AS score
    FROM uses GROUP BY category_id, term HAVING recent_count >= 2
)
SELECT category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY score DESC, recent_count DESC, term))::INT AS term_rank,
    term, recent_count, prior_count, score
FROM scored QUALIFY term_rank <= 10
"""

CATEGORY_KEYWORDS = f"""
WITH {CATEGORIZED_NEWS_CTE}, {_TERM_OCCURRENCES_CTE},
typical AS (
    SELECT category_id, term, count(*) AS news_count, (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS all_count
    FROM uses GROUP BY category_id, term QUALIFY 2 * news_count > all_count
)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY news_count DESC, term))::INT AS term_rank,
    term, news_count, all_count, news_count / all_count AS concentration
FROM typical QUALIFY term_rank <= 20
"""
