"""Tests for read and write amplification during snapshot ingestion. All feed bodies are synthetic."""

from feedloom.plans.acquire import acquire_snapshots
from feedloom.schemas import ARCHIVE, FEED_SNAPSHOTS
from tests.frames import create_df, rows


def test_replacing_empty_body_does_not_rewrite_other_snapshots_of_same_source(
    spark, store
):
    acquire_snapshots(
        store,
        create_df(
            spark, FEED_SNAPSHOTS, [("done", "a", 1, b"first"), ("slow", "a", 2, b"")]
        ),
    )
    existing_files = set(store.read(ARCHIVE).inputFiles())
    acquire_snapshots(
        store, create_df(spark, FEED_SNAPSHOTS, [("slow", "a", 2, b"second")])
    )
    assert rows(store.read(ARCHIVE)) == [
        ("done", "a", 1, b"first", 5),
        ("slow", "a", 2, b"second", 6),
    ]
    new_files = set(store.read(ARCHIVE).inputFiles()) - existing_files
    assert rows(spark.read.parquet(*new_files), "file_name") == [("slow",)]


def test_batch_is_scanned_once_for_listing_and_once_for_archiving(spark, store):
    acquire_snapshots(
        store, create_df(spark, FEED_SNAPSHOTS, [("old", "a", 1, b"first")])
    )
    read_count = spark.sparkContext.accumulator(0)
    batch_rdd = spark.sparkContext.parallelize([("new", "a", 2, b"second")], 1).map(
        lambda row: read_count.add(1) or row
    )
    acquire_snapshots(store, spark.createDataFrame(batch_rdd, FEED_SNAPSHOTS.ddl))
    assert rows(store.read(ARCHIVE), "content") == [(b"first",), (b"second",)]
    assert read_count.value == 2
