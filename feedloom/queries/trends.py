"""Queries on publication volume over time and headline terms for each category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import terms, trends
from feedloom.queries.inputs import AS_OF, LAST_DAY, read_categorized_news
from feedloom.schemas import CATEGORIES
from feedloom.sources.catalog import read_table


def peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's top five days by news count, with the top source for each day."""
    return trends.peak_days(read_categorized_news(spark, folder))


def last_24h_news(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Return the daily digest: every item in the mart's last-24-hour counts, newest first within its category."""
    return trends.build_daily_digest(read_categorized_news(spark, folder), as_of)


def mart_history(
    spark: SparkSession, folder: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Reconstruct the mart metrics as of the end of each day."""
    return trends.build_mart_history(
        read_categorized_news(spark, folder),
        read_table(spark, folder, CATEGORIES),
        last_day,
    )


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count news by category, source and month, including all subtotals."""
    return trends.build_monthly_rollup(read_categorized_news(spark, folder))


def busiest_rolling_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's maximum rolling 24-hour count, at one-second resolution."""
    return trends.find_peak_rolling_day(
        read_categorized_news(spark, folder), read_table(spark, folder, CATEGORIES)
    )


def category_daily_trend(
    spark: SparkSession, folder: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Return a gap-filled daily series per category with its trailing mean, flagging volume spikes."""
    categories = read_table(spark, folder, CATEGORIES)
    return trends.compute_category_daily_trend(
        read_categorized_news(spark, folder), categories, last_day
    )


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's publication volume by weekday and hour."""
    return trends.build_hourly_profile(
        read_categorized_news(spark, folder), read_table(spark, folder, CATEGORIES)
    )


def source_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's share of a publisher's news with that category's overall share."""
    return trends.compute_source_category_mix(read_categorized_news(spark, folder))


def trending_terms(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Return each category's trending headline terms in the last 24 hours, relative to the preceding week."""
    return terms.find_trending_terms(read_categorized_news(spark, folder), as_of)


def category_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline terms most characteristic of each category, to help validate the label mapping."""
    return terms.extract_category_keywords(read_categorized_news(spark, folder))
