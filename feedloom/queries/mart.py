"""Queries on the category mart and the daily job that publishes it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.time import iso_weekday, utc_day
from feedloom.operators import mart
from feedloom.operators.categories import CategoryEdits, diff_categories
from feedloom.operators.constraints import deleted_files
from feedloom.plans import daily, labels
from feedloom.plans import mart as mart_jobs
from feedloom.queries.inputs import (
    AS_OF,
    read_categorized_news,
    read_source_names,
    create_temp_warehouse,
)
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    DAILY_COUNTS,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    FILE_CHECKS,
    FILE_DELETIONS,
    MART,
    NEWS,
)
from feedloom.sources.catalog import read_table, read_tables

EXAMPLE_EDITS = CategoryEdits(
    renames={"Travel": "Travel & Leisure"},
    additions=("Football", "Readers' letters"),
    assignments={"Football": "Football", "Футбол": "Football"},
)

_MART_INPUTS = (NEWS, CATEGORY_MAP, CATEGORIES)


def category_mart(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str] = ("alpha", "beta", "gamma"),
    as_of: int = AS_OF,
) -> DataFrame:
    """Return each category's total, last-24-hour, weekday and per-source counts, daily mean and peak day."""
    return mart.category_mart(
        *read_tables(spark, folder, *_MART_INPUTS), sources, as_of
    )


def publish_mart(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Publish the mart for all configured sources and return it unpivoted to one row per category and source."""
    warehouse = create_temp_warehouse(spark, folder, *_MART_INPUTS)
    sources = read_source_names(spark, folder)
    mart_jobs.rebuild_mart(warehouse, sources, as_of)
    return mart.unpivot_mart(warehouse.read(MART), sources)


def evolve_mart_schema(
    spark: SparkSession,
    folder: str,
    old_sources: Sequence[str] = ("alpha", "beta", "gamma"),
    new_sources: Sequence[str] = ("alpha", "gamma", "delta"),
    as_of: int = AS_OF,
) -> DataFrame:
    """Return the mart after a source list change: new sources add columns and removed sources' columns become null."""
    warehouse = create_temp_warehouse(spark, folder, *_MART_INPUTS)
    for sources in (old_sources, new_sources):
        mart_jobs.rebuild_mart(warehouse, sources, as_of)
    return warehouse.read(MART)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily job as of the latest fetch and return the unpivoted mart with counts of newly loaded news."""
    warehouse = create_temp_warehouse(
        spark, folder, FEED_FILES, FILE_CHECKS, *_MART_INPUTS
    )
    snapshots = read_table(spark, folder, FEED_SNAPSHOTS)
    sources = read_source_names(spark, folder)
    base_version = warehouse.version
    daily.daily_run(
        warehouse,
        snapshots,
        sources,
        as_of=snapshots.agg(F.max("request_ts")).first()[0] or 0,
    )
    appended_news = warehouse.read(NEWS, after_version=base_version)
    loaded_counts = (
        mart.get_categorized_news(appended_news, warehouse.read(CATEGORY_MAP), sources)
        .groupBy("category_id", "source")
        .agg(F.count("*").alias("source_loaded_count"))
    )
    published = mart.unpivot_mart(warehouse.read(MART), sources)
    report = published.join(loaded_counts, ["category_id", "source"], "left")
    return report.select(*published.columns, "source_loaded_count").fillna(0)


def edit_categories(
    spark: SparkSession,
    folder: str,
    edits: CategoryEdits = EXAMPLE_EDITS,
    as_of: int = AS_OF,
) -> DataFrame:
    """Apply additions, renames and label assignments, and return each category's action, label count and metrics."""
    warehouse = create_temp_warehouse(spark, folder, *_MART_INPUTS)
    old_categories = warehouse.read(CATEGORIES)
    labels.edit_categories(warehouse, edits, read_source_names(spark, folder), as_of)
    label_counts = (
        warehouse.read(CATEGORY_MAP)
        .groupBy("category_id")
        .agg(F.count("*").alias("label_count"))
    )
    metrics = warehouse.read(MART).select(
        "category_id", *mart.SOURCE_COUNT_COLUMNS, "mean_daily_count", "peak_date"
    )
    changes = diff_categories(old_categories, warehouse.read(CATEGORIES))
    return (
        changes.join(label_counts, "category_id", "left")
        .fillna(0)
        .join(metrics, "category_id")
    )


def categorize_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart's fact table: every categorized news row with its category, UTC day and weekday."""
    enriched_news = read_categorized_news(spark, folder).join(
        read_table(spark, folder, CATEGORIES), "category_id"
    )
    facts = enriched_news.select(
        "source",
        "news_id",
        "raw_category",
        "category_id",
        "category_name",
        "title",
        "pub_ts",
    )
    return facts.withColumn("pub_day", utc_day("pub_ts")).withColumn(
        "iso_weekday", iso_weekday("pub_day")
    )


def daily_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count news per category, source and UTC day, along with the category's daily total across all sources."""
    return mart.with_category_day_count(
        mart.count_daily_by_source(read_categorized_news(spark, folder))
    )


def daily_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count news per category and UTC day across all configured sources. The peak day is this series' maximum."""
    return mart.count_daily_by_category(read_categorized_news(spark, folder))


def source_category_mart(
    spark: SparkSession, folder: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the mart metrics for each category and source pair."""
    return mart.build_source_category_mart(*_read_metric_inputs(spark, folder, as_of))


def mean_daily_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart's daily mean (a mean of per-source means) alongside the pooled mean of publications per day."""
    return mart.compute_mean_daily_by_category(
        *_read_metric_inputs(spark, folder, AS_OF)
    )


def refresh_daily_counts(
    spark: SparkSession, folder: str, counted_until: int = 1_706_356_800
) -> DataFrame:
    """Store daily counts up to a cutoff, then update them incrementally with later news and file deletions."""
    warehouse = create_temp_warehouse(spark, folder)
    categorized_news = read_categorized_news(spark, folder)
    deleted = deleted_files(*read_tables(spark, folder, FILE_DELETIONS, FEED_FILES))
    mart_jobs.add_to_daily_counts(
        warehouse, "history", categorized_news.filter(F.col("pub_ts") < counted_until)
    )
    mart_jobs.add_to_daily_counts(
        warehouse,
        "additions",
        categorized_news.filter(F.col("pub_ts") >= counted_until),
    )
    mart_jobs.subtract_from_daily_counts(
        warehouse, "deletions", categorized_news.join(deleted, "file_id", "left_semi")
    )
    return warehouse.read(DAILY_COUNTS)


def _read_metric_inputs(
    spark: SparkSession, folder: str, as_of: int
) -> list[DataFrame]:
    daily_counts = mart.count_daily_by_source(
        read_categorized_news(spark, folder), as_of
    )
    return [daily_counts, *read_tables(spark, folder, CATEGORIES, FEED_SOURCES)]
