"""Incrementally maintained news summary that lets the daily job avoid a full scan of the news table."""

from pyspark.sql import DataFrame

from feedloom.functions.time import utc_day
from feedloom.operators.labels import LABEL
from feedloom.operators.watermarks import aggregate_news_stats, merge_news_stats
from feedloom.schemas import NEWS, NEWS_SUMMARY
from feedloom.sources.warehouse import Warehouse


def refresh_summary(store: Warehouse) -> DataFrame:
    """Update the summary with newly appended news and return it. It may have multiple rows per label and day.

    Appends from any job are picked up. The summary is only rebuilt in full after a delete or compaction.
    """
    with store.transaction():
        last_bookmark = store.progress(NEWS_SUMMARY.name)
        current_bookmark = store.bookmark(NEWS)
        if last_bookmark != current_bookmark:
            if (appended_news := store.read_since(NEWS, last_bookmark)) is None:
                store.replace(NEWS_SUMMARY, _summarize(store.read(NEWS)))
            else:
                store.append(NEWS_SUMMARY, _summarize(appended_news))
            store.record_progress(NEWS_SUMMARY.name, current_bookmark)
        return store.read(NEWS_SUMMARY)


def compact_summary(store: Warehouse) -> None:
    if store.has(NEWS_SUMMARY):
        store.replace(
            NEWS_SUMMARY, merge_news_stats(store.read(NEWS_SUMMARY), *LABEL, "pub_day")
        )


def _summarize(news: DataFrame) -> DataFrame:
    return aggregate_news_stats(news, *LABEL, utc_day("pub_ts").alias("pub_day"))
