"""Streaming aggregations over news. Rows may arrive out of order, and late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.time import DAY, HOUR, period_number
from feedloom.operators import mart
from feedloom.operators.labels import categorize_news, get_mapped_labels
from feedloom.operators.registry import filter_configured_sources
from feedloom.plans.mart import publish_mart
from feedloom.schemas import CATEGORIES, CATEGORY_MAP, Table
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import start_job

ROLLING_COUNTS = Table(
    "rolling_counts", "category_id bigint, as_of_ts bigint, last_24h_count bigint"
)
PUBLISHING_SESSIONS = Table(
    "publishing_sessions",
    "source string, start_ts bigint, end_ts bigint, news_count bigint, silence_before bigint",
)


def stream_category_mart(
    warehouse: Warehouse,
    news_df: DataFrame,
    sources: Sequence[str],
    as_of: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish the mart after each micro-batch, from a streaming aggregation by category, source and day.

    Each item is counted using the category map, source list and ``as_of`` in effect when it arrives.
    """
    categories_df = warehouse.read(CATEGORIES)

    def process_batch(batch_df: DataFrame) -> None:
        publish_mart(warehouse, materialize(batch_df), categories_df, sources)

    daily_df = mart.count_daily_by_source(
        mart.get_categorized_news(news_df, warehouse.read(CATEGORY_MAP), sources), as_of
    )
    return start_job(
        warehouse,
        "category_mart",
        daily_df,
        process_batch,
        interval,
        output_mode="complete",
    )


def stream_rolling_24h(
    warehouse: Warehouse,
    news_df: DataFrame,
    feed_sources_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each category's rolling 24-hour count at every hour boundary in ``ROLLING_COUNTS``."""

    def process_batch(batch_df: DataFrame) -> None:
        combined_df = warehouse.read(ROLLING_COUNTS).unionByName(
            hourly_contributions(batch_df)
        )
        totals_df = combined_df.groupBy("category_id", "as_of_ts").agg(
            F.sum("last_24h_count").alias("last_24h_count")
        )
        warehouse.replace(ROLLING_COUNTS, totals_df)

    labels_df = filter_configured_sources(
        get_mapped_labels(warehouse.read(CATEGORY_MAP), warehouse.read(CATEGORIES)),
        feed_sources_df,
    )
    categorized_df = categorize_news(news_df, labels_df).select("category_id", "pub_ts")
    return start_job(warehouse, "rolling_24h", categorized_df, process_batch, interval)


def stream_publishing_sessions(
    warehouse: Warehouse,
    news_df: DataFrame,
    max_gap: int = 6 * HOUR,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each source's news into ``PUBLISHING_SESSIONS``, splitting on gaps over ``max_gap`` seconds."""

    def process_batch(batch_df: DataFrame) -> None:
        # Items in one max_gap bucket always share a session, so even a busy source pre-aggregates to a few spans a day.
        spans_df = batch_df.groupBy(
            "source", period_number("pub_ts", max_gap).alias("period")
        ).agg(
            F.min("pub_ts").alias("start_ts"),
            F.max("pub_ts").alias("end_ts"),
            F.count("*").alias("news_count"),
        )
        existing_df = warehouse.read(PUBLISHING_SESSIONS).drop("silence_before")
        warehouse.replace(
            PUBLISHING_SESSIONS,
            merge_sessions(existing_df.unionByName(spans_df.drop("period")), max_gap),
        )

    return start_job(
        warehouse,
        "publishing_sessions",
        news_df.select("source", "pub_ts"),
        process_batch,
        interval,
    )


def hourly_contributions(categorized_df: DataFrame) -> DataFrame:
    """Return partial counts per hourly sliding window. An item falls in 24 windows, or 25 if published on the hour."""
    first_hour = F.ceil(F.col("pub_ts") / HOUR)
    last_hour = period_number(F.col("pub_ts") + DAY, HOUR)
    counts_df = categorized_df.groupBy(
        "category_id", first_hour.alias("first_hour"), last_hour.alias("last_hour")
    ).count()
    hourly_df = counts_df.withColumn(
        "hour", F.explode(F.sequence("first_hour", "last_hour"))
    )
    return hourly_df.select(
        "category_id",
        (F.col("hour") * HOUR).alias("as_of_ts"),
        F.col("count").alias("last_24h_count"),
    )


def merge_sessions(spans_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge each source's spans that overlap or are at most ``max_gap`` seconds apart."""
    source_window = Window.partitionBy("source").orderBy("start_ts")
    gap = F.col("start_ts") - F.max("end_ts").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.col("silence").isNull() | (F.col("silence") > max_gap)
    return (
        spans_df.withColumn("silence", gap)
        .withColumn(
            "start_ts",
            F.max(F.when(is_session_start, F.col("start_ts"))).over(source_window),
        )
        .groupBy("source", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("news_count").alias("news_count"),
            F.max(F.when(is_session_start, F.col("silence"))).alias("silence_before"),
        )
    )
