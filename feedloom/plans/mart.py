"""Jobs that publish the category mart and maintain its underlying daily counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.time import utc_month, window_bounds
from feedloom.operators import mart
from feedloom.plans.summary import refresh_summary
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    DAILY_COUNTS,
    MART,
    NEWS,
    NEWS_BY_MONTH,
)
from feedloom.sources.warehouse import Warehouse


def rebuild_mart(store: Warehouse, sources: Sequence[str], as_of: int) -> None:
    """Recompute the mart from the full news table and publish it."""
    categorized_news = mart.get_categorized_news(
        store.read(NEWS), store.read(CATEGORY_MAP), sources
    )
    publish_mart(
        store,
        mart.count_daily_by_source(categorized_news, as_of),
        store.read(CATEGORIES),
        sources,
    )


def refresh_mart(store: Warehouse, sources: Sequence[str], as_of: int) -> None:
    """Refresh the mart from the summary and the last day's news, with the same result as ``rebuild_mart``."""
    month_bounds = [utc_month(F.lit(bound)) for bound in window_bounds(as_of)]
    recent_news = store.read(NEWS_BY_MONTH).filter(
        F.col("pub_month").between(*month_bounds)
    )
    daily_counts = mart.count_daily_from_summary(
        refresh_summary(store), recent_news, store.read(CATEGORY_MAP), sources, as_of
    )
    publish_mart(store, daily_counts, store.read(CATEGORIES), sources)


def publish_mart(
    store: Warehouse,
    daily_counts: DataFrame,
    categories: DataFrame,
    sources: Sequence[str],
) -> None:
    """Atomically overwrite the mart from daily counts. Schema changes are additive, so readers do not break."""
    published_columns = store.read(MART).columns if store.has(MART) else []
    # Assign ids before the pivot widens the rows, because Spark generates code per column for each step of a plan.
    metrics = mart.with_mart_id(
        mart.compute_category_metrics(daily_counts, categories, sources)
    )
    store.replace(
        MART,
        mart.evolve_mart_schema(
            mart.pivot_source_counts(metrics, sources), published_columns
        ),
    )


def add_to_daily_counts(
    store: Warehouse, change_id: str, categorized_news: DataFrame
) -> None:
    """Add inserted news to the stored daily counts. Idempotent per ``change_id``."""
    _apply_daily_count_deltas(
        store, change_id, mart.count_daily_by_source(categorized_news)
    )


def subtract_from_daily_counts(
    store: Warehouse, change_id: str, categorized_news: DataFrame
) -> None:
    """Subtract deleted news from the stored daily counts. Idempotent per ``change_id``."""
    daily_counts = mart.count_daily_by_source(categorized_news)
    _apply_daily_count_deltas(
        store, change_id, daily_counts.withColumn("news_count", -F.col("news_count"))
    )


def _apply_daily_count_deltas(
    store: Warehouse, change_id: str, deltas: DataFrame
) -> None:
    progress_key = f"{DAILY_COUNTS.name}/{change_id}"
    if store.progress(progress_key) is not None:
        return
    counts = (
        store.read(DAILY_COUNTS)
        .unionByName(deltas)
        .groupBy("category_id", "source", "pub_day")
        .agg(F.sum("news_count").alias("news_count"))
    )
    with store.transaction():
        store.replace(DAILY_COUNTS, counts.filter(F.col("news_count") != 0))
        store.record_progress(progress_key, store.version)
