"""Streaming jobs for label curation: alerting on unknown labels and applying curator edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.entries import with_label
from feedloom.operators.labels import LABEL, count_news_by_label
from feedloom.operators.registry import filter_configured_sources
from feedloom.plans.labels import apply_label_edits
from feedloom.schemas import CATEGORIES, CATEGORY_MAP, MAX_LABEL_LENGTH, NEWS, Table
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import start_job

LABEL_ALERTS = Table(
    "label_alerts",
    "source string, raw_category string, first_file_id bigint, last_file_id bigint, too_long boolean",
)
CATEGORY_TOTALS = Table(
    "category_totals",
    "category_id bigint, category_name string, label_count bigint, total_count bigint",
)


def stream_new_labels(
    store: Warehouse, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row in ``LABEL_ALERTS`` for each label that appears in entries but not in the label map.

    The map is reloaded for every batch, so an alert is cleared once its label is registered.
    """

    def process_batch(batch_df: DataFrame) -> None:
        alerts = (
            store.read(LABEL_ALERTS)
            .drop("too_long")
            .unionByName(batch_df)
            .groupBy(*LABEL)
            .agg(
                F.min("first_file_id").alias("first_file_id"),
                F.max("last_file_id").alias("last_file_id"),
            )
            .join(store.read(CATEGORY_MAP), LABEL, "left_anti")
        )
        store.replace(
            LABEL_ALERTS,
            alerts.withColumn(
                "too_long", F.char_length("raw_category") > MAX_LABEL_LENGTH
            ),
        )

    labelled_df = with_label(entries).dropna(subset="raw_category")
    usages = labelled_df.select(
        *LABEL,
        F.col("file_id").alias("first_file_id"),
        F.col("file_id").alias("last_file_id")
    )
    return start_job(store, "new_labels", usages, process_batch, interval)


def stream_label_edits(
    store: Warehouse,
    edits: DataFrame,
    feed_sources: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply edits to the label map, tolerating late and duplicate ones, and keep ``CATEGORY_TOTALS`` in sync.

    News counts per label are computed once at job start; each batch only re-aggregates them by category.
    """
    news_counts = materialize(count_news_by_label(store.read(NEWS)))

    def process_batch(batch_df: DataFrame) -> None:
        apply_label_edits(store, batch_df)
        totals = (
            filter_configured_sources(store.read(CATEGORY_MAP), feed_sources)
            .join(news_counts, LABEL, "left")
            .groupBy("category_id")
            .agg(
                F.count("*").alias("label_count"),
                F.sum("news_count").alias("total_count"),
            )
        )
        store.replace(
            CATEGORY_TOTALS,
            store.read(CATEGORIES).join(totals, "category_id", "left").fillna(0),
        )

    return start_job(store, "label_edits", edits, process_batch, interval)
