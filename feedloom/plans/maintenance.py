"""Maintenance jobs: cascading deletes, per-source table imports and compaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import zero_if_missing
from feedloom.operators.constraints import cascade_delete, deleted_files
from feedloom.plans.summary import compact_summary
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    FEED_FILES,
    FILE_CHECKS,
    LABEL_DECISIONS,
    NEWS,
    NEWS_BY_MONTH,
    QUARANTINED_ENTRIES,
    QUARANTINED_NEWS,
    SKIPPED_SNAPSHOTS,
    Table,
)
from feedloom.scratch import stage, temporary_staging
from feedloom.sources.tables import read_source_tables
from feedloom.sources.warehouse import Warehouse


def delete_files(store: Warehouse, requests: DataFrame) -> None:
    """Delete the requested files from the ledger, cascading to their checks and all rows loaded from them."""
    with temporary_staging():
        # Staging gives Spark the actual size of the id list, so it can broadcast a small one and not shuffle the news.
        deleted = stage(
            deleted_files(requests, store.read(FEED_FILES)), "deleted-files"
        )
        tables = (FEED_FILES, FILE_CHECKS, NEWS, QUARANTINED_ENTRIES, QUARANTINED_NEWS)
        _cascade_delete(store, tables, deleted, "file_id")


def delete_categories(store: Warehouse, category_names: Sequence[str]) -> DataFrame:
    """Delete categories by exact name, cascading to their label mappings, and return the deleted mappings."""
    deleted = store.read(CATEGORIES).filter(
        F.col("category_name").isin(*category_names)
    )
    removed_labels = store.read(CATEGORY_MAP).join(deleted, "category_id")
    _cascade_delete(
        store, (CATEGORIES, CATEGORY_MAP, LABEL_DECISIONS), deleted, "category_id"
    )
    return removed_labels


def import_source_tables(store: Warehouse, root: str, tables: DataFrame) -> None:
    """Overwrite the news table with the per-source folders under ``root`` listed in ``tables`` (source, table)."""
    store.replace(NEWS, read_source_tables(store.spark, root, tables))


def compact_news(store: Warehouse, everything: bool = False) -> None:
    """Compact appended news into a few files per source and month, without changing any rows.

    Previously compacted files are skipped unless ``everything`` is true.
    """
    if everything:
        store.replace(NEWS_BY_MONTH, store.read(NEWS))
    else:
        store.repartition(NEWS_BY_MONTH)


def compact_metadata_tables(store: Warehouse) -> None:
    """Compact the small files that each run appends to the ledger, checks, label map, quarantine and summary."""
    for table in filter(
        store.has,
        (FEED_FILES, FILE_CHECKS, CATEGORY_MAP, QUARANTINED_ENTRIES, SKIPPED_SNAPSHOTS),
    ):
        store.replace(table, store.read(table).hint("rebalance"))
    compact_summary(store)


def compute_monthly_inventory(store: Warehouse) -> DataFrame:
    """Compute news table statistics per source and month, for validating a compaction or migration."""
    text_length = F.char_length("title") + zero_if_missing(F.char_length("description"))
    return (
        store.read(NEWS_BY_MONTH)
        .groupBy("source", "pub_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("link").alias("link_count"),
            F.min("pub_ts").alias("min_pub_ts"),
            F.max("pub_ts").alias("max_pub_ts"),
            F.sum(text_length).alias("text_length"),
        )
    )


def _cascade_delete(
    store: Warehouse, tables: Sequence[Table], deleted: DataFrame, key: str
) -> None:
    """Delete by key from all tables in one commit, rewriting only the partitions that contain a deleted key."""

    def find_matches(df: DataFrame) -> DataFrame:
        return df.join(deleted.select(key), key, "left_semi")

    drop_matches = partial(cascade_delete, deleted=deleted, key=key)
    store.together(
        *[partial(store.rewrite, table, find_matches, drop_matches) for table in tables]
    )
