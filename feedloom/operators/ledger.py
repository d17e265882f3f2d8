"""Operators for the archive of fetched bodies and the file ledger, which assigns each fetch an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import decode_utf8
from feedloom.operators.distribution import WorkList
from feedloom.operators.ordered import OrderedRows, assign_surrogate_keys
from feedloom.schemas import FEED_FILES


def build_archive_rows(snapshots: DataFrame) -> DataFrame:
    """Prepare snapshots for archiving: convert each body to valid UTF-8 and add its ``byte_count``."""
    return with_byte_count(
        snapshots.withColumn("content", decode_utf8("content").cast("binary"))
    )


def with_byte_count(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("byte_count", F.length("content").cast("long"))


def get_file_bodies(
    files: WorkList, snapshots: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return ``file_id`` and ``content`` for each ledger row in ``files`` that has a snapshot, joined on ``file_name``."""
    return files.join(snapshots.select("file_name", "content"), num_partitions).select(
        "file_id", "content"
    )


def build_new_ledger_rows(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build ledger rows for unregistered snapshots, assigning ids by fetch time and then file name."""
    unregistered = snapshots.select("file_name", "source", "request_ts").join(
        files, "file_name", "left_anti"
    )
    return assign_surrogate_keys(
        unregistered, files, "file_id", order=["request_ts", "file_name"]
    ).select(FEED_FILES.columns)


def rank_files_in_load_order(files: DataFrame) -> DataFrame:
    """Add ``load_rank``. A source's files are loaded in id order, which may differ from fetch order."""
    return OrderedRows.of(files, ["source"], ["file_id"]).row_number("load_rank").rows


def reconcile_with_ledger(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return the status of each file name in either input: 'present', 'empty', 'missing' (no snapshot) or 'unregistered'."""
    snapshot_metadata = with_byte_count(snapshots).select(
        "file_name", "byte_count", F.sha2("content", 256).alias("sha256")
    )
    registered = files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    status = (
        F.when(F.col("file_id").isNull(), "unregistered")
        .when(F.col("byte_count").isNull(), "missing")
        .when(F.col("byte_count") == 0, "empty")
        .otherwise("present")
    )
    joined = snapshot_metadata.join(registered, "file_name", "full")
    return joined.select(
        "file_name", "file_id", status.alias("status"), "byte_count", "sha256"
    )
