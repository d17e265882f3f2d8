"""Reports on missing, duplicate and revised stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_lookup
from feedloom.operators.ordered import OrderedRows, first_per_group
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link


def summarize_feed_stories(entries: DataFrame) -> DataFrame:
    """Return each story's ``first_file_id``, ``file_count`` and earliest ``pub_ts`` among its own entries."""
    occurrences = (
        filter_rows_with_link(entries)
        .groupBy(*STORY_KEY, "file_id")
        .agg(F.min("pub_ts").alias("pub_ts"))
    )
    return occurrences.groupBy(*STORY_KEY).agg(
        F.min("file_id").alias("first_file_id"),
        F.count("*").alias("file_count"),
        F.min("pub_ts").alias("min_pub_ts"),
    )


def find_missing_stories(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stories that appear in ``entries`` but not in ``stored``."""
    return summarize_feed_stories(entries).join(
        stored.select(*STORY_KEY).distinct(), STORY_KEY, "left_anti"
    )


def find_story_revisions(entries: DataFrame) -> DataFrame:
    """Return the version history of each story whose title or publication time changed between fetches.

    A version is a run of consecutive occurrences with the same title and time, so reverting to earlier values starts
    a new version.
    """
    version_cols = ["title", "pub_ts"]
    complete_entries = (
        filter_rows_with_link(entries)
        .dropna(subset=version_cols)
        .select(*STORY_KEY, "file_id", "pos", *version_cols)
    )
    # Few stories ever change, so find them with a simple aggregation first and sort only those.
    fingerprint = F.xxhash64(*version_cols)
    stories = complete_entries.groupBy(*STORY_KEY).agg(
        F.max("file_id").alias("newest_file_id"),
        (F.min(fingerprint) != F.max(fingerprint)).alias("varies"),
    )
    occurrences = first_per_group(
        join_lookup(complete_entries, stories.filter("varies"), STORY_KEY),
        [*STORY_KEY, "file_id"],
        ["pos"],
    )
    is_new_version = ~F.struct("before.title", "before.pub_ts").eqNullSafe(
        F.struct(*version_cols)
    )
    versioned = (
        OrderedRows.of(occurrences.drop("pos", "varies"), STORY_KEY, ["file_id"])
        .previous("before", *version_cols)
        .running_sum("version_number", is_new_version.cast("int"))
    )
    versions = versioned.rows.groupBy(
        *STORY_KEY, F.col("version_number").cast("int"), *version_cols
    ).agg(
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
        F.count("*").alias("file_count"),
        (F.max("file_id") == F.max("newest_file_id")).alias("is_current"),
    )
    return versions.filter((F.col("version_number") > 1) | ~F.col("is_current"))


def find_duplicate_stories(news: DataFrame) -> DataFrame:
    """Return stories stored more than once and summarize how their rows differ. The mart counts every duplicate."""
    news_with_link = filter_rows_with_link(news).select(
        *STORY_KEY, "news_id", "pub_ts", "title", "raw_category"
    )
    # Distinct counts multiply the number of shuffled rows, so compute them only for the few duplicated stories.
    duplicate_keys = (
        news_with_link.groupBy(*STORY_KEY).count().filter(F.col("count") > 1)
    )
    return (
        join_lookup(news_with_link, duplicate_keys, STORY_KEY, "left_semi")
        .groupBy(*STORY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("pub_ts").alias("date_count"),
            F.count_distinct("title").alias("title_count"),
            F.count_distinct("raw_category").alias("label_count"),
            F.min("pub_ts").alias("first_pub_ts"),
            F.max("pub_ts").alias("last_pub_ts"),
            F.max(F.struct("pub_ts", "news_id"))["news_id"].alias("latest_news_id"),
        )
    )
