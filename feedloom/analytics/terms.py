"""Reports on headline terms: trending terms, category keywords and frequent terms."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import terms
from feedloom.functions.time import WEEK, utc_week, window_bounds
from feedloom.operators.ordered import top_per_group


def find_trending_terms(
    categorized: DataFrame, as_of: int, per_category: int = 10, min_count: int = 2
) -> DataFrame:
    """Return each category's top terms, ranked by their rate in the last 24 hours relative to the preceding week."""
    day_start, _ = window_bounds(as_of)
    is_recent = F.col("pub_ts") >= day_start
    counts = (
        _explode_distinct_terms(
            categorized.filter(F.col("pub_ts").between(day_start - WEEK, as_of))
        )
        .groupBy("category_id", "term")
        .agg(
            F.count_if(is_recent).alias("recent_count"),
            F.count_if(~is_recent).alias("prior_count"),
        )
        .filter(F.col("recent_count") >= min_count)
        .withColumn(
            "score", (7 * F.col("recent_count") + 1) / (F.col("prior_count") + 1)
        )
    )
    order_cols = [F.desc("score"), F.desc("recent_count"), "term"]
    top_terms = top_per_group(
        counts, ["category_id"], order_cols, per_category, "term_rank"
    )
    return top_terms.select(
        "category_id", "term_rank", "term", "recent_count", "prior_count", "score"
    )


def extract_category_keywords(
    categorized: DataFrame, per_category: int = 20
) -> DataFrame:
    """Return each category's most frequent terms among those it uses more than all other categories combined."""
    distinctive_terms = (
        _explode_distinct_terms(categorized)
        .groupBy("category_id", "term")
        .agg(F.count("*").alias("news_count"))
        .withColumn("all_count", F.sum("news_count").over(Window.partitionBy("term")))
        .filter(2 * F.col("news_count") > F.col("all_count"))
    )
    top_terms = top_per_group(
        distinctive_terms,
        ["category_id"],
        [F.desc("news_count"), "term"],
        per_category,
        "term_rank",
    )
    concentration = (F.col("news_count") / F.col("all_count")).alias("concentration")
    return top_terms.select(
        "category_id", "term_rank", "term", "news_count", "all_count", concentration
    )


def find_frequent_terms(news: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of each UTC week's headline words.

    The result is approximate, but never includes terms below half of ``min_share``. Each week is summarized by a
    mergeable frequent-items sketch, so memory use and shuffle size do not grow with the vocabulary. The sketch is
    sized to keep its error under a quarter of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    weekly_top_terms = (
        news.select(
            utc_week("pub_ts").alias("week_start"),
            F.explode(terms("title")).alias("term"),
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("week_total"),
            F.expr(f"approx_top_k(term, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    estimates = weekly_top_terms.select(
        "week_start", F.inline("top").alias("term", "count_estimate"), "week_total"
    )
    return estimates.filter(
        F.col("count_estimate") >= 0.75 * min_share * F.col("week_total")
    )


def _explode_distinct_terms(news: DataFrame) -> DataFrame:
    return news.withColumn("term", F.explode(F.array_distinct(terms("title"))))
