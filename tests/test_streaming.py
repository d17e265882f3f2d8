"""Tests for streaming jobs, covering restarts after each input file and replay of the last micro-batch."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.operators.registry import create_source_table
from feedloom.schemas import (
    ACCEPTED_ENTRIES,
    CATEGORIES,
    CATEGORY_MAP,
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FILE_CHECKS,
    LABEL_EDITS,
    MART,
    NEWS,
    QUARANTINED_EDITS,
    QUARANTINED_ENTRIES,
)
from feedloom.sources.tables import read_parquet_stream
from feedloom.streaming import counts, ingest, labels
from tests.frames import CrashingWarehouse, rows, rss, seed
from tests.odd_tables import DAY, HOUR, write_table

SPORT_LABEL_TABLES = {
    CATEGORIES: [(1, "Sport"), (2, "Other")],
    CATEGORY_MAP: [("a", 1, "sport", 1), ("a", 2, "open", None)],
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a Parquet file to a table's input directory and returns a new stream over it."""

    def add_file(table, *records):
        input_dir = tmp_path / "inbox" / table.name
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            table,
            list(records),
        )
        return read_parquet_stream(spark, str(input_dir), table)

    return add_file


def run_and_replay_batch(store, start_query):
    """Run a query, then replay its last micro-batch as if it had crashed between the table and checkpoint commits."""
    start_query().awaitTermination()
    version = store.version
    last_commit = max(Path(store.root).glob("_streams/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    start_query().awaitTermination()
    assert last_commit.exists()
    assert store.version == version


def news(pub_ts, source="a", label="sport"):
    return source, pub_ts, 1, label, "", "", None, pub_ts


def entry(file_id, pos, link="", pub_ts=None, tags=None):
    return "a", file_id, pos, tags, None, link, None, pub_ts


def test_ingest(store, tmp_path, deliver):
    seed(store, tmp_path, SPORT_LABEL_TABLES)
    first_stream = deliver(
        FEED_SNAPSHOTS,
        ("f1", "a", DAY, rss(("sport", "two", 20), ("sport", "one", 10))),
    )
    ingest.stream_ingest(store, first_stream, ["a"]).awaitTermination()
    assert rows(store.read(MART), "category_id", "total_count", "last_24h_count") == [
        (1, 2, 2),
        (2, 0, 0),
    ]
    second_stream = deliver(
        FEED_SNAPSHOTS,
        ("f2", "a", DAY + 15, rss(("sport", "three", 30), ("sport", "two", 20))),
    )
    run_and_replay_batch(
        store, lambda: ingest.stream_ingest(store, second_stream, ["a"])
    )
    assert rows(store.read(NEWS), "news_id", "file_id", "title") == [
        (1, 1, "one"),
        (2, 1, "two"),
        (3, 2, "three"),
    ]
    assert rows(store.read(MART), "category_id", "total_count", "last_24h_count") == [
        (1, 3, 2),
        (2, 0, 0),
    ]


def test_watermark_is_tracked_per_source(spark, store, tmp_path, deliver):
    ledger = [
        (1, "f1", "a", 100),
        (2, "f2", "b", 100),
        (3, "f3", "a", 200),
        (4, "f4", "b", 200),
    ]
    file_checks = [(file_id, True, True, True) for file_id, *_ in ledger]
    seed(
        store,
        tmp_path,
        {FEED_FILES: ledger, FILE_CHECKS: file_checks, NEWS: [news(50, "b")]},
    )
    sources_df = create_source_table(spark, ["a", "b"])
    first_stream = deliver(
        FEED_ENTRIES,
        entry(1, 0, "future", 999),
        entry(2, 1, "stored", 50),
        entry(2, 0, "new", 60),
    )
    ingest.stream_load_entries(store, first_stream, sources_df).awaitTermination()
    later_entries = [
        entry(3, 0, "blocked", 1000),
        entry(4, 2, "undated"),
        entry(4, 1, "new", 60),
        entry(4, 0, "newer", 70),
    ]
    second_stream = deliver(FEED_ENTRIES, *later_entries, *later_entries)
    run_and_replay_batch(
        store, lambda: ingest.stream_load_entries(store, second_stream, sources_df)
    )
    assert rows(store.read(ACCEPTED_ENTRIES), "source", "link") == [
        ("a", "future"),
        ("b", "new"),
        ("b", "newer"),
    ]
    assert rows(store.read(QUARANTINED_ENTRIES), "link", "reasons") == [
        ("undated", ["no_date"])
    ]


def test_links_are_emitted_exactly_once_across_a_crash(store, deliver):
    first_stream = deliver(
        FEED_ENTRIES,
        entry(1, 0, "x"),
        entry(1, 1, "x"),
        entry(2, 5, "x"),
        entry(2, 0, ""),
    )
    with pytest.raises(StreamingQueryException):
        ingest.stream_first_seen_links(
            CrashingWarehouse(store), first_stream
        ).awaitTermination()
    ingest.stream_first_seen_links(store, first_stream).awaitTermination()
    second_stream = deliver(FEED_ENTRIES, entry(3, 1, "x", 7), entry(3, 0, "y"))
    run_and_replay_batch(
        store, lambda: ingest.stream_first_seen_links(store, second_stream)
    )
    assert rows(store.read(ingest.FIRST_SEEN_LINKS), "link", "file_id", "pos") == [
        ("x", 1, 1),
        ("y", 3, 0),
    ]


def test_files_join_checks_in_either_arrival_order_and_are_evicted_from_state(
    store, deliver
):
    def deliver_files_and_checks(file_ids, check_results):
        files_stream = deliver(
            FEED_FILES, *[(file_id, "name", "a", 0) for file_id in file_ids]
        )
        return files_stream, deliver(
            FILE_CHECKS,
            *[
                (file_id, True, True, passed)
                for file_id, passed in check_results.items()
            ],
        )

    ingest.stream_passed_files(
        store, *deliver_files_and_checks([1, 3, 5], {2: True, 4: False})
    ).awaitTermination()
    assert rows(store.read(ingest.RELEASED_FILES)) == []
    second_streams = deliver_files_and_checks([2, 4], {1: True, 3: None, 6: True})
    run_and_replay_batch(
        store, lambda: ingest.stream_passed_files(store, *second_streams)
    )
    assert rows(store.read(ingest.RELEASED_FILES), "file_id") == [(1,), (2,)]
    assert rows(store.read(ingest.WAITING_FILES), "file_id") == [(5,), (6,)]


def test_mart_includes_late_arriving_news(store, tmp_path, deliver):
    seed(store, tmp_path, SPORT_LABEL_TABLES)
    counts.stream_category_mart(
        store, deliver(NEWS, news(900 * DAY), news(5)), ["a"], DAY
    ).awaitTermination()
    late_stream = deliver(NEWS, news(1), news(2, label="open"), news(3, source="b"))
    run_and_replay_batch(
        store, lambda: counts.stream_category_mart(store, late_stream, ["a"], DAY)
    )
    metrics = rows(
        store.read(MART),
        "category_id",
        "total_count",
        "last_24h_count",
        "mean_daily_count",
    )
    assert metrics == [(1, 3, 2, 1.5), (2, 0, 0, 0.0)]


def test_late_arriving_news_updates_rolling_counts_with_many_sources(
    spark, store, tmp_path, deliver
):
    seed(store, tmp_path, SPORT_LABEL_TABLES)
    sources_df = create_source_table(spark, ["a", *map(str, range(10_000))])
    counts.stream_rolling_24h(
        store, deliver(NEWS, news(HOUR)), sources_df
    ).awaitTermination()
    late_stream = deliver(NEWS, news(-1))
    run_and_replay_batch(
        store, lambda: counts.stream_rolling_24h(store, late_stream, sources_df)
    )
    expected = [
        (1, hour * HOUR, (1 <= hour <= 25) + (0 <= hour <= 23)) for hour in range(26)
    ]
    assert rows(store.read(counts.ROLLING_COUNTS)) == expected


def test_late_arriving_row_merges_two_sessions(store, deliver):
    first_stream = deliver(NEWS, news(0), news(12 * HOUR), news(18 * HOUR + 1))
    counts.stream_publishing_sessions(store, first_stream).awaitTermination()
    assert store.read(counts.PUBLISHING_SESSIONS).count() == 3
    late_stream = deliver(NEWS, news(6 * HOUR), news(0))
    run_and_replay_batch(
        store, lambda: counts.stream_publishing_sessions(store, late_stream)
    )
    assert rows(store.read(counts.PUBLISHING_SESSIONS)) == [
        ("a", 0, 12 * HOUR, 4, None),
        ("a", 18 * HOUR + 1, 18 * HOUR + 1, 1, 6 * HOUR + 1),
    ]


def test_unknown_labels_are_reported_once(store, tmp_path, deliver):
    seed(store, tmp_path, SPORT_LABEL_TABLES)
    non_alerting_entries = [
        entry(5, pos, tags=tags)
        for pos, tags in enumerate([["open"], ["sport", "second"], [None, "x"], []], 1)
    ]
    labels.stream_new_labels(
        store, deliver(FEED_ENTRIES, entry(5, 0, tags=["Sport"]), *non_alerting_entries)
    ).awaitTermination()
    second_stream = deliver(
        FEED_ENTRIES, entry(2, 0, tags=["Sport"]), entry(2, 1, tags=["x" * 51])
    )
    run_and_replay_batch(store, lambda: labels.stream_new_labels(store, second_stream))
    assert rows(store.read(labels.LABEL_ALERTS)) == [
        ("a", "Sport", 2, 5, False),
        ("a", "x" * 51, 2, 2, True),
    ]


def test_out_of_order_edit_does_not_override_newer_edit(
    spark, store, tmp_path, deliver
):
    seed(
        store,
        tmp_path,
        {**SPORT_LABEL_TABLES, NEWS: [news(1), news(2), news(3, label="open")]},
    )
    sources_df = create_source_table(spark, ["a"])
    invalid_edit = (2, "a", "sport", 99, 90)
    first_stream = deliver(LABEL_EDITS, (1, "a", "sport", 2, 50), invalid_edit)
    labels.stream_label_edits(store, first_stream, sources_df).awaitTermination()
    second_stream = deliver(
        LABEL_EDITS, (3, "a", "sport", None, 40), (4, "a", "open", 1, 40), invalid_edit
    )
    run_and_replay_batch(
        store, lambda: labels.stream_label_edits(store, second_stream, sources_df)
    )
    assert rows(store.read(labels.CATEGORY_TOTALS)) == [
        (1, "Sport", 1, 1),
        (2, "Other", 1, 2),
    ]
    assert rows(store.read(QUARANTINED_EDITS), "edit_id", "reason") == [
        (2, "unknown_category")
    ]


def test_lost_checkpoint_raises_instead_of_double_counting(store, deliver):
    counts.stream_publishing_sessions(store, deliver(NEWS, news(0))).awaitTermination()
    shutil.rmtree(Path(store.root) / "_streams")
    with pytest.raises(RuntimeError, match="checkpoint"):
        counts.stream_publishing_sessions(
            store, deliver(NEWS, news(1))
        ).awaitTermination()
    assert rows(store.read(counts.PUBLISHING_SESSIONS), "news_count") == [(1,)]


def test_query_with_trigger_interval_keeps_running(store, deliver):
    query = counts.stream_publishing_sessions(
        store, deliver(NEWS, news(0)), interval="1 second"
    )
    try:
        query.processAllAvailable()
        deliver(NEWS, news(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(counts.PUBLISHING_SESSIONS)) == [("a", 0, 1, 2, None)]
