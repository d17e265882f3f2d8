"""Tests for batch job output, idempotency and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from feedloom import schemas
from feedloom.operators.ledger import with_byte_count
from feedloom.operators.registry import create_source_table
from feedloom.plans import checks, labels, load, maintenance
from feedloom.plans.daily import daily_run
from feedloom.plans.stories import upsert_stories
from feedloom.schemas import (
    ARCHIVE,
    CATEGORIES,
    CATEGORY_MAP,
    EMPTY_FILES,
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FILE_CHECKS,
    MART,
    NEWS,
    QUARANTINED_ENTRIES,
    SKIPPED_SNAPSHOTS,
)
from feedloom.sources.warehouse import Warehouse
from tests.frames import SimulatedCrash, CrashingWarehouse, create_df, rows, rss, seed

DAILY_TABLES = (
    ARCHIVE,
    SKIPPED_SNAPSHOTS,
    FEED_FILES,
    FILE_CHECKS,
    EMPTY_FILES,
    NEWS,
    QUARANTINED_ENTRIES,
)


def collect_tables(store, *tables):
    return {table: rows(store.read(table)) for table in tables}


def assert_atomic_and_idempotent(store, job, *tables):
    """Assert that a crash before the commit leaves the tables unchanged and that rerunning the job is a no-op."""
    before = collect_tables(store, *tables)
    with pytest.raises(SimulatedCrash):
        job(CrashingWarehouse(store))
    assert collect_tables(store, *tables) == before
    job(store)
    after = collect_tables(store, *tables)
    job(store)
    assert collect_tables(store, *tables) == after != before


def test_daily_run_is_idempotent_and_recovers_from_crash_after_any_commit(
    spark, tmp_path
):
    snapshot_rows = [
        ("a1", "alpha", 100, rss(("sport", "second", 20), ("sport", "first", 10))),
        (
            "a2",
            "alpha",
            200,
            rss(
                ("x" * 51, "invalid", 40), ("new", "third", 30), ("sport", "second", 20)
            ),
        ),
        ("a3", "alpha", 300, b""),
        ("b1", "beta", 100, b"<html/>"),
        ("n1", "", 100, rss(("sport", "nameless", 10))),
        ("r1", "retired", 100, rss(("sport", "unconfigured", 10))),
    ]
    snapshots = create_df(spark, FEED_SNAPSHOTS, snapshot_rows)

    def run_and_retry(commits_before_crash):
        run_dir = tmp_path / str(commits_before_crash)
        store = Warehouse(spark, str(run_dir / "warehouse"))
        seed(
            store,
            run_dir,
            {CATEGORIES: [(1, "Sport")], CATEGORY_MAP: [("alpha", 4, "sport", 1)]},
        )
        try:
            daily_run(
                CrashingWarehouse(store, commits_before_crash),
                snapshots,
                ["alpha", "beta"],
                as_of=15,
            )
            crashed = False
        except SimulatedCrash:
            crashed = True
        daily_run(store, snapshots, ["alpha", "beta"], as_of=15)
        return crashed, collect_tables(store, *DAILY_TABLES, CATEGORY_MAP, MART)

    with ThreadPoolExecutor() as pool:
        crash_flags, results = zip(*pool.map(run_and_retry, range(6)))
    assert crash_flags == (True, True, True, True, True, False)
    tables = results[0]
    assert all(result == tables for result in results)
    assert [row[:4] for row in tables[ARCHIVE]] == [
        snapshot for snapshot in snapshot_rows if snapshot[1]
    ]
    assert [row[0] for row in tables[SKIPPED_SNAPSHOTS]] == ["n1"]
    assert [row[:2] for row in tables[FEED_FILES]] == list(
        enumerate(["a1", "b1", "r1", "a2", "a3"], start=1)
    )
    assert [row for row in tables[FILE_CHECKS] if not all(row)] == [
        (2, True, True, False),
        (5, True, False, False),
    ]
    assert tables[EMPTY_FILES] == [(5, "a3")]
    assert [(row[1], row[4]) for row in tables[NEWS]] == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
    ]
    assert [(row[4], row[-1]) for row in tables[QUARANTINED_ENTRIES]] == [
        ("invalid", ["long_label"])
    ]
    assert tables[CATEGORY_MAP] == [("alpha", 4, "sport", 1), ("alpha", 5, "new", None)]
    assert tables[MART] == [
        (1, 1, "Sport", 2, 1, 1.0, date(1970, 1, 1), 0, 0, 0, 2, 0, 0, 0, 2, 1, 0, 0)
    ]


def test_unparseable_date_is_forward_filled_and_quarantined_with_raw_text(
    spark, store, tmp_path
):
    items = "<item/><item><pubDate>soon</pubDate></item><item><pubDate>1970-01-01T00:00:05Z</pubDate></item>"
    snapshots = create_df(
        spark,
        FEED_SNAPSHOTS,
        [("a1", "alpha", 9, f"<rss><channel>{items}</channel></rss>".encode())],
    )
    seed(
        store,
        tmp_path,
        {FEED_FILES: [(1, "a1", "alpha", 9)], FILE_CHECKS: [(1, True, True, True)]},
    )
    load.load_snapshots(store, snapshots, create_source_table(spark, ["alpha"]))
    assert rows(store.read(NEWS)) == [("alpha", 1, 1, "", "", "", "", 5)]
    quarantined = rows(store.read(QUARANTINED_ENTRIES), "pos", "pub_date", "reasons")
    assert quarantined == [(0, "soon", ["no_date"]), (1, "soon", ["no_date"])]


def test_only_files_flagged_as_empty_are_rechecked(spark, store, tmp_path):
    flags = {
        "feed": False,
        "zero bytes": False,
        "one space": False,
        "missing": False,
        "null": None,
        "done": True,
    }
    file_rows = [
        (file_id, name, "alpha", 0)
        for file_id, name in enumerate([*flags, "no check row"])
    ]
    check_rows = [
        (file_id, None, flag, True) for file_id, flag in enumerate(flags.values())
    ]
    seed(store, tmp_path, {FEED_FILES: file_rows, FILE_CHECKS: check_rows})
    bodies = {
        "feed": rss(),
        "zero bytes": b"",
        "one space": b" ",
        "null": rss(),
        "done": b"",
        "no check row": rss(),
    }
    sizes = with_byte_count(
        create_df(spark, "file_name string, content binary", bodies.items())
    )
    assert_atomic_and_idempotent(
        store, lambda s: checks.recheck_empty_files(s, sizes), FILE_CHECKS, EMPTY_FILES
    )
    expected = [True, False, True, False, None, True]
    assert rows(store.read(FILE_CHECKS)) == [
        (file_id, None, flag, True) for file_id, flag in enumerate(expected)
    ]
    assert rows(store.read(EMPTY_FILES)) == [(1, "zero bytes"), (3, "missing")]


def test_backfill_resumes_after_crash_without_data_loss_or_duplicates(
    spark, store, tmp_path
):
    file_ids = range(1, 7)
    file_rows = [
        (file_id, f"f{file_id}", "alpha", 100 * file_id) for file_id in file_ids
    ]
    seed(
        store,
        tmp_path,
        {
            FEED_FILES: file_rows,
            FILE_CHECKS: [(file_id, True, True, True) for file_id in file_ids],
        },
    )
    pub_ts_by_file = {1: 10, 2: 20, 3: 450, 4: 460, 5: 455, 6: 470}
    dated_rows = [
        ("alpha", file_id, 0, None, "", "", "", pub_ts)
        for file_id, pub_ts in pub_ts_by_file.items()
    ]
    undated_rows = [
        ("alpha", file_id, 1, None, "", "", "", None) for file_id in file_ids
    ]
    entries = create_df(spark, FEED_ENTRIES, dated_rows + undated_rows)

    def run_backfill(warehouse):
        load.backfill_news(
            warehouse,
            entries,
            create_source_table(spark, ["alpha"]),
            entries_per_commit=6,
        )

    with pytest.raises(SimulatedCrash):
        run_backfill(CrashingWarehouse(store, commits=1))
    assert rows(store.read(NEWS), "news_id", "pub_ts") == [(1, 10), (2, 20), (3, 450)]
    run_backfill(store)
    assert rows(store.read(NEWS), "news_id", "pub_ts") == [
        (1, 10),
        (2, 20),
        (3, 450),
        (4, 455),
        (5, 470),
    ]
    assert rows(store.read(QUARANTINED_ENTRIES), "file_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    version = store.version
    run_backfill(store)
    assert store.version == version


def test_label_edits_upsert_latest_valid_edit_and_quarantine_invalid_edits(
    spark, store, tmp_path
):
    mapping = [("a", 5, "Sport", 1), ("a", 2, "old", 1)]
    seed(store, tmp_path, {CATEGORIES: [(1, "One"), (2, "Two")], CATEGORY_MAP: mapping})
    edits = [
        (1, "a", "Sport", 2, 50),
        (2, "a", "Sport", 1, 40),
        (3, "a", "Sport", 9, 60),
        (4, "a", "old", 2, 10),
        (5, "a", "old", None, 10),
        (6, "a", "sport", 1, 10),
        (7, None, "Sport", 1, 10),
        (8, "a", None, 1, 10),
        (9, "a", "x" * 51, 1, 10),
    ]
    edits = create_df(spark, schemas.LABEL_EDITS, edits * 2)
    quarantine = schemas.QUARANTINED_EDITS
    assert_atomic_and_idempotent(
        store, lambda s: labels.apply_label_edits(s, edits), CATEGORY_MAP, quarantine
    )
    assert rows(store.read(CATEGORY_MAP)) == [
        ("a", 2, "old", None),
        ("a", 5, "Sport", 2),
        ("a", 6, "sport", 1),
    ]
    reasons = {
        3: "unknown_category",
        7: "null_source",
        8: "null_label",
        9: "long_label",
    }
    assert rows(store.read(quarantine), "edit_id", "reason") == list(reasons.items())


def test_file_deletion_cascades_only_for_registered_files(spark, store, tmp_path):
    news = [
        ("a", news_id, file_id, "", "", "same link", None, 0)
        for news_id, file_id in enumerate([1, 1, 2, 3])
    ]
    check_rows = [(1, True, True, True), (2, True, True, True)]
    seed(
        store,
        tmp_path,
        {
            FEED_FILES: [(1, "f1", "a", 0), (2, "f2", "a", 0)],
            FILE_CHECKS: check_rows,
            NEWS: news,
        },
    )
    requests = create_df(spark, schemas.FILE_DELETIONS, [(1, None), (1, 5), (3, 5)])
    assert_atomic_and_idempotent(
        store, lambda s: maintenance.delete_files(s, requests), FEED_FILES, NEWS
    )
    assert rows(store.read(NEWS), "news_id", "file_id") == [(2, 2), (3, 3)]
    assert (
        rows(store.read(FEED_FILES), "file_id")
        == rows(store.read(FILE_CHECKS), "file_id")
        == [(2,)]
    )


def test_deleting_categories_removes_their_labels(store, tmp_path):
    mapping = [
        ("a", 1, "arts", 1),
        ("a", 2, "lower", 2),
        ("a", 3, "open", None),
        ("a", 4, "dangling", 9),
    ]
    seed(
        store,
        tmp_path,
        {CATEGORIES: [(1, "Culture"), (2, "culture")], CATEGORY_MAP: mapping},
    )
    expected = {CATEGORIES: [(2, "culture")], CATEGORY_MAP: mapping[1:]}
    assert_atomic_and_idempotent(
        store, lambda s: maintenance.delete_categories(s, ["Culture"]), *expected
    )
    assert collect_tables(store, *expected) == expected


def test_compaction_merges_files_and_preserves_rows(spark, store):
    news = [
        (source, n, 1, "", "", "", None, n % 2 * 40 * 86400)
        for source in ("", "a")
        for n in range(6)
    ]
    for start in range(3):
        store.append(NEWS, create_df(spark, NEWS, news[start::3]))
    for _ in range(2):
        maintenance.compact_news(store)
        assert rows(store.read(NEWS)) == news
        assert len(store.read(NEWS).inputFiles()) == 4
    store.append(NEWS, create_df(spark, NEWS, [("a", 6, 1, "", "t", "l", "d", 0)]))
    inventory = maintenance.compute_monthly_inventory(store).filter(
        "source = 'a' AND pub_month = DATE '1970-01-01'"
    )
    assert rows(inventory) == [("a", date(1970, 1, 1), 4, 2, 0, 0, 2)]

    version = store.version
    maintenance.compact_news(store)
    assert rows(store.read(NEWS, after_version=version), "news_id") == [(6,)]
    maintenance.compact_news(store, everything=True)
    assert (store.read(NEWS).count(), len(store.read(NEWS).inputFiles())) == (13, 4)


def test_story_upsert_does_not_overwrite_existing_values_with_nulls(
    spark, store, tmp_path
):
    news = [
        ("a", 1, 5, "label", "old", "revised", "text", 10),
        ("a", 2, 9, "label", "newer", "stale", None, 10),
    ]
    seed(store, tmp_path, {NEWS: news, FILE_CHECKS: [(7, True, True, True)]})
    staged = [
        ("a", 7, pos, None, "new", link, None, 5)
        for pos, link in enumerate(["revised", "stale", "late"])
    ]
    entries = create_df(spark, FEED_ENTRIES, staged)
    assert rows(upsert_stories(store, entries.limit(0)), "action") == [("kept",)] * 2
    assert_atomic_and_idempotent(
        store, lambda s: upsert_stories(s, entries), schemas.CURRENT_STORIES
    )
    assert rows(
        store.read(schemas.CURRENT_STORIES),
        "link",
        "raw_category",
        "title",
        "description",
    ) == [
        ("late", None, "new", None),
        ("revised", "label", "new", "text"),
        ("stale", "label", "newer", None),
    ]
