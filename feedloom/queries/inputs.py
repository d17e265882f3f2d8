"""Shared input readers and default parameters for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.distribution import spread
from feedloom.operators.labels import categorize_news, get_mapped_labels
from feedloom.operators.registry import filter_configured_sources, collect_source_names
from feedloom.plans.load import materialize_watermarks
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    NEWS,
    Table,
)
from feedloom.scratch import scratch_path
from feedloom.sources.catalog import register_external_tables, read_table, read_tables
from feedloom.sources.warehouse import Warehouse

# Default as-of timestamp for reports (2024-01-30 12:00 UTC) and the corresponding date.
AS_OF = 1_706_616_000
LAST_DAY = date(2024, 1, 30)


def create_temp_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared folder and register ``tables`` from ``folder`` without copying them."""
    store = Warehouse(spark, scratch_path(spark, "warehouse"))
    register_external_tables(store, folder, *tables)
    return store


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed snapshots, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, folder, FEED_SNAPSHOTS))


def read_source_names(spark: SparkSession, folder: str) -> list[str]:
    return collect_source_names(read_table(spark, folder, FEED_SOURCES))


def read_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_watermarks(*read_tables(spark, folder, NEWS, FEED_SOURCES))


def read_mapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    return get_mapped_labels(*read_tables(spark, folder, CATEGORY_MAP, CATEGORIES))


def read_for_configured_sources(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    """Read a table, excluding rows from retired or unknown sources."""
    return filter_configured_sources(*read_tables(spark, folder, table, FEED_SOURCES))


def read_categorized_news(spark: SparkSession, folder: str) -> DataFrame:
    """Read news from configured sources whose label maps to a category, adding ``category_id``."""
    news, feed_sources = read_tables(spark, folder, NEWS, FEED_SOURCES)
    return categorize_news(
        news, filter_configured_sources(read_mapped_labels(spark, folder), feed_sources)
    )
