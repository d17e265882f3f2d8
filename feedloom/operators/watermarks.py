"""Compute per-source load watermarks (the latest stored publication time) and filter files and items by them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.checks import get_passed_file_ids


def compute_source_watermarks(news: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Compute ``watermark``, ``last_news_id`` and ``news_count`` per configured source, all 0 if it has no news."""
    return (
        feed_sources.select("source")
        .join(aggregate_news_stats(news, "source"), "source", "left")
        .fillna(0)
    )


def passed_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the ledger rows that passed all checks."""
    return files.join(get_passed_file_ids(checks), "file_id")


def filter_files_after_watermark(files: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the files fetched strictly after their source's watermark, joined with the ``watermarks`` columns."""
    return files.join(watermarks, "source").filter(
        F.col("request_ts") > F.col("watermark")
    )


def filter_eligible_files(
    files: DataFrame, checks: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the files eligible for the next load: those that passed all checks and were fetched after the watermark.

    Files whose source is not in ``watermarks`` are excluded.
    """
    return passed_files(filter_files_after_watermark(files, watermarks), checks)


def filter_items_after_watermark(items: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the items published strictly after their source's stored watermark, a superset of what a load accepts."""
    items_with_watermark = items.join(
        watermarks.select("source", "watermark"), "source"
    )
    return items_with_watermark.filter(F.col("pub_ts") > F.col("watermark"))


def classify_watermark_status(watermarks: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each source as 'never_fetched', 'new', 'blocked' (by a future date), 'behind' or 'current'."""
    fetch_stats = (
        files.join(watermarks, "source")
        .groupBy("source")
        .agg(
            F.max("request_ts").alias("last_request_ts"),
            F.count_if(F.col("request_ts") > F.col("watermark")).alias("files_after"),
        )
    )
    status = (
        F.when(F.col("last_request_ts").isNull(), "never_fetched")
        .when(F.col("news_count") == 0, "new")
        .when(F.col("watermark") > F.col("last_request_ts"), "blocked")
        .when(F.col("files_after") > 0, "behind")
        .otherwise("current")
    )
    report = watermarks.join(fetch_stats, "source", "left").fillna(0, ["files_after"])
    return report.select(
        "source",
        "news_count",
        "watermark",
        "last_request_ts",
        "files_after",
        status.alias("status"),
    )


def advance_watermarks(watermarks: DataFrame, added_news: DataFrame) -> DataFrame:
    """Update the watermarks incrementally from newly loaded news, without scanning the full history."""
    return merge_news_stats(
        watermarks.unionByName(aggregate_news_stats(added_news, "source")), "source"
    )


def compute_watermarks_from_summary(
    summary: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Compute the output of ``compute_source_watermarks`` from pre-aggregated news stats of any finer grain."""
    combined = summary.unionByName(
        feed_sources.select("source", F.lit(True).alias("is_listed")),
        allowMissingColumns=True,
    )
    watermarks = combined.groupBy("source").agg(
        *_stats_merge_exprs(), F.bool_or("is_listed").alias("is_listed")
    )
    return watermarks.filter("is_listed").drop("is_listed").fillna(0)


def aggregate_news_stats(news: DataFrame, *keys: Column | str) -> DataFrame:
    return news.groupBy(*keys).agg(
        F.max("pub_ts").alias("watermark"),
        F.max("news_id").alias("last_news_id"),
        F.count("*").alias("news_count"),
    )


def merge_news_stats(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.groupBy(*keys).agg(*_stats_merge_exprs())


def future_dated(news: DataFrame, files: DataFrame) -> DataFrame:
    """Return the news dated later than their file's fetch time, with the file's ``request_ts``."""
    return news.join(files.select("file_id", "request_ts"), "file_id").filter(
        F.col("pub_ts") > F.col("request_ts")
    )


def _stats_merge_exprs() -> list[Column]:
    agg_funcs = {"watermark": F.max, "last_news_id": F.max, "news_count": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
