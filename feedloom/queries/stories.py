"""Queries that track stories across fetches and publishers."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import fetches, headlines, stories
from feedloom.schemas import FEED_ENTRIES, FEED_FILES, NEWS
from feedloom.sources.catalog import read_table, read_tables


def story_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revision history of each story whose headline or date changed between fetches."""
    return stories.find_story_revisions(read_table(spark, folder, FEED_ENTRIES))


def snapshot_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure link overlap between consecutive fetches to check whether a source is fetched often enough."""
    return fetches.snapshot_overlap(read_table(spark, folder, FEED_ENTRIES))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each publisher's missing fields, future dates and out-of-order entries."""
    return fetches.profile_feed_fields(
        *read_tables(spark, folder, FEED_ENTRIES, FEED_FILES)
    )


def story_feed_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long stories stay in each feed, to help choose a safe fetch interval."""
    return fetches.compute_story_feed_lifetime(
        *read_tables(spark, folder, FEED_ENTRIES, FEED_FILES)
    )


def reloaded_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories with duplicate rows in the news table, which inflate the mart counts."""
    return stories.find_duplicate_stories(read_table(spark, folder, NEWS))


def shared_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return headlines published by multiple sources, with the source that published each first."""
    return headlines.find_shared_headlines(read_table(spark, folder, NEWS))


def source_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and how quickly each publisher follows another's headlines."""
    return headlines.compute_source_lead_lag(read_table(spark, folder, NEWS))


def source_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank publishers by how often others follow their headlines, giving more weight to influential followers."""
    return headlines.rank_source_influence(read_table(spark, folder, NEWS))


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each news row to a story cluster, connecting rows by re-dated links and shared headlines."""
    return headlines.story_clusters(read_table(spark, folder, NEWS))
