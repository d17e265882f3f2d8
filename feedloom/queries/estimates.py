"""Approximate queries that trade a small, documented error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import fetches, sketches, stories, terms
from feedloom.queries.inputs import read_categorized_news, create_temp_warehouse
from feedloom.schemas import FEED_ENTRIES, FEED_FILES, LINK_FILTER, NEWS, STORY_SKETCHES
from feedloom.sources.catalog import read_table, read_tables


def approx_distinct_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and all-time distinct story counts per category from stored daily sketches."""
    store = create_temp_warehouse(spark, folder)
    store.replace(
        STORY_SKETCHES, sketches.story_sketches(read_categorized_news(spark, folder))
    )
    return sketches.estimate_distinct_stories(store.read(STORY_SKETCHES))


def approx_fetch_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the publication-to-fetch lag per source."""
    return fetches.compute_fetch_lag_quantiles(
        *read_tables(spark, folder, NEWS, FEED_FILES)
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent headline terms per week."""
    return terms.find_frequent_terms(read_table(spark, folder, NEWS))


def approx_seen_links(spark: SparkSession, folder: str) -> DataFrame:
    """Check each staged story against a stored Bloom filter of news links. There are no false negatives."""
    store = create_temp_warehouse(spark, folder)
    store.replace(LINK_FILTER, sketches.link_filter(read_table(spark, folder, NEWS)))
    staged_stories = stories.summarize_feed_stories(
        read_table(spark, folder, FEED_ENTRIES)
    ).select("source", "link", "file_count")
    return sketches.probe_link_filter(staged_stories, store.read(LINK_FILTER))
