"""Queries on the incremental load: which rows it appends and why it skips the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.analytics import stories, upkeep
from feedloom.operators import entries, ledger, load, watermarks
from feedloom.operators.distribution import join_lookup
from feedloom.plans import load as load_jobs
from feedloom.plans.stories import upsert_stories
from feedloom.queries.inputs import (
    read_for_configured_sources,
    read_snapshots,
    read_watermarks,
    create_temp_warehouse,
)
from feedloom.schemas import (
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    FILE_CHECKS,
    NEWS,
    QUARANTINED_ENTRIES,
    QUARANTINED_NEWS,
)
from feedloom.sources.catalog import read_table, read_tables


def source_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's watermark and status: never fetched, new, blocked by a future date, behind or current."""
    return watermarks.classify_watermark_status(
        read_watermarks(spark, folder), read_table(spark, folder, FEED_FILES)
    )


def eligible_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that passed their checks and were fetched after their source's watermark, ranked in load order."""
    eligible = watermarks.filter_eligible_files(*_read_load_state(spark, folder))
    return ledger.rank_files_in_load_order(
        eligible.select(*FEED_FILES.columns, "watermark")
    )


def files_after_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return each configured source's files fetched after its watermark, regardless of check results."""
    backlog = watermarks.filter_files_after_watermark(
        read_table(spark, folder, FEED_FILES), read_watermarks(spark, folder)
    )
    return backlog.select(*FEED_FILES.columns, "watermark")


def items_after_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged entries whose own pub_ts is after their source's stored watermark, with their per-file load rank."""
    entry_timestamps = read_table(spark, folder, FEED_ENTRIES).select(
        "source", "file_id", "pos", "pub_ts"
    )
    return watermarks.filter_items_after_watermark(
        entries.rank_entries_in_load_order(entry_timestamps),
        read_watermarks(spark, folder),
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshots that passed their checks and return the appended news rows."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS, NEWS)
    base_version = warehouse.version
    load_jobs.load_snapshots(
        warehouse,
        read_snapshots(spark, folder),
        read_table(spark, folder, FEED_SOURCES),
    )
    return warehouse.read(NEWS, after_version=base_version)


def load_staged_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged entries and return the appended news rows."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS, NEWS)
    base_version = warehouse.version
    load_jobs.load_staged_entries(
        warehouse, *read_tables(spark, folder, FEED_ENTRIES, FEED_SOURCES)
    )
    return warehouse.read(NEWS, after_version=base_version)


def load_all_feed_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Load RSS, Atom and malformed snapshots together and return the appended news rows with their feed format."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS, NEWS)
    base_version = warehouse.version
    origins = load_jobs.load_all_formats(
        warehouse,
        read_snapshots(spark, folder),
        read_table(spark, folder, FEED_SOURCES),
    )
    return (
        warehouse.read(NEWS, after_version=base_version)
        .join(origins, "file_id")
        .select(*NEWS.columns, "origin")
    )


def unblock_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Repair blocked sources and return the future-dated news ('removed') and the backfilled items ('loaded')."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS, NEWS)
    base_version = warehouse.version
    last_ids = watermarks.aggregate_news_stats(warehouse.read(NEWS), "source").select(
        "source", "last_news_id"
    )
    feed_entries, feed_sources = read_tables(spark, folder, FEED_ENTRIES, FEED_SOURCES)
    load_jobs.unblock_sources(
        warehouse, feed_entries, read_snapshots(spark, folder), feed_sources
    )
    # Deleting a row rewrites its Parquet file, so the written rows also include that file's pre-existing rows.
    written = join_lookup(
        warehouse.read(NEWS, after_version=base_version), last_ids, ["source"], "left"
    )
    loaded = written.filter("last_news_id IS NULL OR news_id > last_news_id").select(
        *NEWS.columns, F.lit("loaded")
    )
    return (
        warehouse.read(QUARANTINED_NEWS)
        .select(*NEWS.columns, F.lit("removed").alias("action"))
        .union(loaded)
    )


def carry_forward_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each staged entry's missing fields from the previous entry in load order."""
    return entries.carry_forward_fields(read_table(spark, folder, FEED_ENTRIES))


def quarantine_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine staged entries that violate the news table's constraints and return one row per violation."""
    warehouse = create_temp_warehouse(spark, folder)
    load_jobs.quarantine_entries(warehouse, read_table(spark, folder, FEED_ENTRIES))
    return entries.explode_quarantine_reasons(warehouse.read(QUARANTINED_ENTRIES))


def gate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source watermark before and after each file, showing which files the load skips entirely."""
    items = load.staged_entries_to_items(read_table(spark, folder, FEED_ENTRIES))
    return load.trace_watermarks(items, *_read_load_state(spark, folder))


def entry_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged entry's load outcome: accepted, or the reason it is rejected."""
    return load.classify_entry_outcomes(
        read_table(spark, folder, FEED_ENTRIES), *_read_load_state(spark, folder)
    )


def lost_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories that appeared in configured feeds but are neither stored nor accepted by the next load."""
    items = load.staged_entries_to_items(read_table(spark, folder, FEED_ENTRIES))
    accepted = load.get_accepted_links(
        items, watermarks.filter_eligible_files(*_read_load_state(spark, folder))
    )
    known_links = (
        read_table(spark, folder, NEWS).select(accepted.columns).unionByName(accepted)
    )
    return stories.find_missing_stories(
        read_for_configured_sources(spark, folder, FEED_ENTRIES), known_links
    )


def upsert_news_by_link(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged entries into the stored news by link and return the current row for each story."""
    warehouse = create_temp_warehouse(spark, folder, NEWS, FILE_CHECKS)
    return upsert_stories(warehouse, read_table(spark, folder, FEED_ENTRIES))


def future_dated_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored news rows dated after their fetch time, with the number of fetches each blocked from loading."""
    return upkeep.find_future_dated_news(*read_tables(spark, folder, NEWS, FEED_FILES))


def redundant_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return configured sources' files that are safe to delete: they produced no news and contain no missing story."""
    tables = read_tables(spark, folder, NEWS, FEED_ENTRIES, FEED_SNAPSHOTS)
    return upkeep.find_redundant_files(
        read_for_configured_sources(spark, folder, FEED_FILES), *tables
    ).select(FEED_FILES.columns)


def _read_load_state(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        *read_tables(spark, folder, FEED_FILES, FILE_CHECKS),
        read_watermarks(spark, folder),
    ]
