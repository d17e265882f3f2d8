"""Queries on the ingestion, validation and parsing of fetched snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.analytics import fetches
from feedloom.functions.dates import parse_pub_date
from feedloom.functions.time import iso_weekday, utc_day
from feedloom.operators import checks, feeds, recovery
from feedloom.operators.ledger import with_byte_count
from feedloom.plans import acquire
from feedloom.plans import checks as check_jobs
from feedloom.queries.inputs import read_snapshots, create_temp_warehouse
from feedloom.schemas import (
    ARCHIVE,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    FILE_CHECKS,
)
from feedloom.sources.catalog import read_table, read_tables


def acquire_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and register the snapshots, and return the file ledger with each file's archived size."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES)
    existing_files = warehouse.read(FEED_FILES)
    base_version = warehouse.version
    acquire.acquire_snapshots(warehouse, read_table(spark, folder, FEED_SNAPSHOTS))
    new_files = warehouse.read(FEED_FILES, after_version=base_version)
    ledger = existing_files.withColumn("is_new", F.lit(False)).unionByName(
        new_files.withColumn("is_new", F.lit(True))
    )
    file_sizes = warehouse.read(ARCHIVE).select(
        "file_name", F.col("byte_count").alias("archived_bytes")
    )
    return ledger.join(file_sizes, "file_name", "left").select(
        *ledger.columns, "archived_bytes"
    )


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Recheck the size of files flagged as empty and return the updated file checks table."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS)
    results = check_jobs.recheck_empty_files(
        warehouse, with_byte_count(read_table(spark, folder, FEED_SNAPSHOTS))
    )
    rechecked = results.select("file_id", F.lit(True).alias("rechecked"))
    return (
        warehouse.read(FILE_CHECKS)
        .join(rechecked, "file_id", "left")
        .fillna(False, ["rechecked"])
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger files flagged as empty, which the next run rechecks."""
    return checks.get_pending_files(
        *read_tables(spark, folder, FEED_FILES, FILE_CHECKS)
    )


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending files that are still empty and need to be refetched."""
    file_sizes = with_byte_count(read_table(spark, folder, FEED_SNAPSHOTS))
    return checks.empty_files(
        checks.check_not_empty(pending_files(spark, folder), file_sizes)
    )


def passed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of files that passed all checks and are safe to load."""
    return checks.get_passed_file_ids(read_table(spark, folder, FILE_CHECKS))


def check_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three checks on unchecked and pending files and return the updated file checks table."""
    warehouse = create_temp_warehouse(spark, folder, FEED_FILES, FILE_CHECKS)
    actions = check_jobs.check_new_files(
        warehouse, read_snapshots(spark, folder)
    ).select("file_id", "action")
    return (
        warehouse.read(FILE_CHECKS)
        .join(actions, "file_id", "left")
        .fillna("kept", ["action"])
    )


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each fetched body as empty, blank, malformed, not RSS, or a valid feed with its item count."""
    return feeds.validate_snapshots(read_snapshots(spark, folder))


def parse_feed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the items of each RSS body as published, in document order."""
    return feeds.parse_feed_items(read_snapshots(spark, folder))


def parse_pub_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each RSS item's date string into a timestamp, UTC day and weekday, all null if it is unparseable."""
    raw_dates = parse_feed_items(spark, folder).select("file_name", "pos", "pub_date")
    parsed_dates = raw_dates.withColumn(
        "pub_ts", parse_pub_date("pub_date")
    ).withColumn("pub_day", utc_day("pub_ts"))
    return parsed_dates.withColumn("iso_weekday", iso_weekday("pub_day"))


def parse_atom_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the entries of Atom feeds, which the RSS format check rejects."""
    return feeds.parse_atom_entries(read_snapshots(spark, folder))


def recover_malformed_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items recoverable from truncated or malformed feeds, with their HTML cleaned."""
    return recovery.recover_malformed_feeds(read_snapshots(spark, folder))


def unchanged_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetches whose body is identical to that of the source's previous fetch."""
    return fetches.find_unchanged_snapshots(read_table(spark, folder, FEED_SNAPSHOTS))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fetch and check results per source and day, including days with no fetches."""
    return fetches.summarize_fetch_health(
        *read_tables(spark, folder, FEED_FILES, FILE_CHECKS, FEED_SOURCES)
    )
