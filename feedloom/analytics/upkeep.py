"""Operational reports on the warehouse: blocked loads, redundant files and mart coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.time import utc_month
from feedloom.operators.distribution import (
    WorkList,
    join_lookup,
    join_materialized_lookup,
)
from feedloom.operators.formats import read_any_format
from feedloom.operators.labels import LABEL
from feedloom.operators.ledger import get_file_bodies
from feedloom.operators.ordered import OrderedRows
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link
from feedloom.operators.watermarks import future_dated
from feedloom.scratch import materialize


def find_future_dated_news(news: DataFrame, files: DataFrame) -> DataFrame:
    """Return news whose publication time is later than its fetch time.

    Such a row advances the source's watermark into the future, and the load skips every fetch until then.
    ``fetches_blocked`` counts the skipped fetches, computed as the difference between the source's running fetch
    count at ``pub_ts`` and at ``request_ts``.
    """
    item_columns = ["source", "news_id", "file_id", "title", "pub_ts"]
    future_news = materialize(
        future_dated(news, files).select(*item_columns, "request_ts")
    )
    endpoints = future_news.select(
        "source", "news_id", F.explode(F.array("request_ts", "pub_ts")).alias("ts")
    )
    fetches = files.select("source", F.col("request_ts").alias("ts"))
    # Fetch rows have a null news_id and sort first, so they are counted before an endpoint with the same timestamp.
    timeline = OrderedRows.of(
        endpoints.unionByName(fetches, allowMissingColumns=True),
        ["source"],
        ["ts", "news_id"],
    )
    blocked_counts = (
        timeline.running_sum("fetches", F.col("news_id").isNull().cast("int"))
        .rows.groupBy("source", "news_id")
        .agg((F.max("fetches") - F.min("fetches")).alias("fetches_blocked"))
    )
    seconds_ahead = (F.col("pub_ts") - F.col("request_ts")).alias("seconds_ahead")
    return future_news.join(blocked_counts, ["source", "news_id"]).select(
        *item_columns, seconds_ahead, "fetches_blocked"
    )


def find_redundant_files(
    files: DataFrame, news: DataFrame, entries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the ledger rows that can be deleted without losing a story, now or after a repair.

    A file is redundant if no news was loaded from it and all of its links, whether in staged entries or in a body of
    any format, are already stored for its source. It must also have been fetched at or before the source's watermark,
    computed without the files that contain future-dated news.
    """
    loaded_files = news.groupBy("source", "file_id").agg(
        F.max("pub_ts").alias("newest")
    )
    valid_files = loaded_files.join(
        files.select("file_id", "request_ts"), "file_id"
    ).filter("newest <= request_ts")
    watermarks = valid_files.groupBy("source").agg(F.max("newest").alias("watermark"))
    stale_files = (
        join_lookup(files, watermarks, ["source"])
        .filter("request_ts <= watermark")
        .select(files.columns)
    )
    unused_files = WorkList.compute(
        stale_files.join(loaded_files, "file_id", "left_anti"), "file_name"
    )

    link_dfs = [
        df.select("file_id", "link")
        for df in (entries, read_any_format(get_file_bodies(unused_files, snapshots)))
    ]
    file_links = join_materialized_lookup(
        filter_rows_with_link(link_dfs[0].union(link_dfs[1])),
        unused_files.rows.select("file_id", "source"),
        ["file_id"],
    )
    missing_links = join_lookup(
        file_links.distinct(), news.select(STORY_KEY).distinct(), STORY_KEY, "left_anti"
    )
    return unused_files.rows.join(
        missing_links.select("file_id").distinct(), "file_id", "left_anti"
    )


def compute_mart_coverage(news: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the share of news mapped to a category and the number of unmapped labels, per source and UTC month.

    A drop in coverage indicates that a publisher has renamed its sections.
    """
    is_mapped = F.col("category_id").isNotNull()
    return (
        news.groupBy(*LABEL, utc_month("pub_ts").alias("pub_month"))
        .count()
        .join(labels, LABEL, "left")
        .groupBy("source", "pub_month")
        .agg(
            F.sum("count").alias("news_count"),
            F.sum(F.when(is_mapped, F.col("count")).otherwise(0)).alias(
                "counted_count"
            ),
            F.count_if(~is_mapped).alias("unmapped_label_count"),
        )
        .withColumn("coverage", F.col("counted_count") / F.col("news_count"))
    )
