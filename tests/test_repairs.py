"""Tests for jobs that depend on a previous run: incremental daily runs, repairs, category edits and deletions."""

from pathlib import Path
from urllib.parse import unquote

import pytest

from feedloom import scratch
from feedloom.analytics.upkeep import find_redundant_files
from feedloom.operators.categories import CategoryEdits
from feedloom.operators.mart import category_mart
from feedloom.operators.registry import create_source_table
from feedloom.plans import labels, load, maintenance, summary
from feedloom.plans.acquire import scan_new_landing_files
from feedloom.plans.daily import daily_run, ingest_snapshots
from feedloom.schemas import (
    ARCHIVE,
    CATEGORIES,
    CATEGORY_MAP,
    EMPTY_FILES,
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FILE_CHECKS,
    FILE_DELETIONS,
    LABEL_EDITS,
    MART,
    NEWS,
    QUARANTINED_ENTRIES,
    QUARANTINED_NEWS,
)
from tests.frames import create_df, rows, rss, seed
from tests.test_jobs import assert_atomic_and_idempotent, collect_tables

SECONDS_PER_DAY = 86_400


def make_checked_ledger_tables(*fetch_times: int) -> dict:
    ledger = [
        (file_id, f"f{file_id}", "a", ts)
        for file_id, ts in enumerate(fetch_times, start=1)
    ]
    return {
        FEED_FILES: ledger,
        FILE_CHECKS: [(file[0], True, True, True) for file in ledger],
    }


def test_incremental_runs_read_only_new_news_and_reflect_remaps_and_deletions(
    spark, store, tmp_path, monkeypatch
):
    seed(
        store,
        tmp_path,
        {CATEGORIES: [(1, "One"), (2, "Two")], CATEGORY_MAP: [("a", 1, "x", 1)]},
    )
    summarized_counts = []
    scratch_paths = []
    original_summarize = summary._summarize
    original_scratch_path = scratch.scratch_path
    monkeypatch.setattr(
        summary,
        "_summarize",
        lambda news_df: summarized_counts.append(news_df.count())
        or original_summarize(news_df),
    )
    monkeypatch.setattr(
        scratch,
        "scratch_path",
        lambda *args: scratch_paths.append(original_scratch_path(*args))
        or scratch_paths[-1],
    )

    def run_and_verify_mart(day: int, *items: tuple[str, str, int]) -> list[tuple]:
        daily_run(
            store,
            create_df(
                spark,
                FEED_SNAPSHOTS,
                [(f"f{day}", "a", day * SECONDS_PER_DAY, rss(*items))],
            ),
            ["a"],
            day * SECONDS_PER_DAY,
        )
        recomputed_df = category_mart(
            store.read(NEWS),
            store.read(CATEGORY_MAP),
            store.read(CATEGORIES),
            ["a"],
            day * SECONDS_PER_DAY,
        )
        assert rows(store.read(MART).drop("mart_id")) == rows(recomputed_df)
        return rows(recomputed_df, "category_id", "total_count", "last_24h_count")

    assert run_and_verify_mart(1, ("y", "", 30), ("x", "", 20), ("x", "", 10)) == [
        (1, 2, 2),
        (2, 0, 0),
    ]
    initial_check_files = set(store.read(FILE_CHECKS).inputFiles())
    labels.apply_label_edits(
        store, create_df(spark, LABEL_EDITS, [(1, "a", "y", 2, 0)])
    )
    assert run_and_verify_mart(40, ("x", "", 40 * SECONDS_PER_DAY)) == [
        (1, 3, 1),
        (2, 1, 0),
    ]
    assert summarized_counts == [0, 3, 1]
    assert initial_check_files < set(store.read(FILE_CHECKS).inputFiles())

    maintenance.delete_files(store, create_df(spark, FILE_DELETIONS, [(2, None)]))
    assert run_and_verify_mart(41, ("x", "", 39 * SECONDS_PER_DAY)) == [
        (1, 3, 0),
        (2, 1, 0),
    ]
    assert scratch_paths and not any(
        Path(path.removeprefix("file:")).exists() for path in scratch_paths
    )


def test_initially_empty_file_is_loaded_once_with_its_original_id(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    sources_df = spark.range(10_001).selectExpr("string(id) AS source")
    landing_dir.mkdir()
    late_file, early_file = (
        landing_dir / f"1970-01-01T00:0{minute}:00-7.xml" for minute in (2, 1)
    )
    early_file.write_bytes(rss(("x", "early", 10)))

    def ingest_and_collect() -> dict:
        ingest_snapshots(
            store, scan_new_landing_files(store, str(landing_dir)), sources_df
        )
        return collect_tables(
            store, ARCHIVE, FEED_FILES, FILE_CHECKS, EMPTY_FILES, NEWS
        )

    late_file.touch()
    assert ingest_and_collect()[EMPTY_FILES] == [(2, late_file.name)]
    late_file.write_bytes(rss(("x", "late", 20)))
    tables = ingest_and_collect()
    assert [row[3] for row in tables[ARCHIVE]] == [
        early_file.read_bytes(),
        late_file.read_bytes(),
    ]
    assert (tables[FILE_CHECKS], tables[EMPTY_FILES]) == (
        [(1, True, True, True), (2, True, True, True)],
        [],
    )
    assert [(row[2], row[4]) for row in tables[NEWS]] == [(1, "early"), (2, "late")]
    assert ingest_and_collect() == tables


def test_all_formats_share_one_watermark(spark, store, tmp_path):
    # The truncated body is synthetic test data.
    truncated_body = rss(("", "salvaged", 50), ("x" * 51, "invalid", 45))[:-4]
    bodies = [
        b"<feed><entry><title>atom</title><published>1970-01-01T00:00:30Z</published></entry></feed>",
        rss(("", "rss", 40), ("", "shut out", 20)),
        truncated_body.replace(b"<title>", b"<description>&lt;b></description><title>"),
        b"<html/>",
    ]
    tables = make_checked_ledger_tables(100, 101, 102, 103, 104)
    seed(
        store,
        tmp_path,
        tables
        | {FILE_CHECKS: [(*row[:3], row[0] == 2) for row in tables[FILE_CHECKS]]},
    )
    snapshots_df = create_df(
        spark,
        FEED_SNAPSHOTS,
        [(f"f{n}", "a", 0, body) for n, body in enumerate(bodies, start=1)],
    )
    inputs = snapshots_df, create_source_table(spark, ["a"])
    assert_atomic_and_idempotent(
        store, lambda s: load.load_all_formats(s, *inputs), NEWS, QUARANTINED_ENTRIES
    )
    loaded_rows = rows(store.read(NEWS), "news_id", "title", "description")
    assert loaded_rows == [(1, "atom", ""), (2, "rss", ""), (3, "salvaged", "<b>")]
    assert rows(store.read(QUARANTINED_ENTRIES), "title", "reasons") == [
        ("invalid", ["long_label"])
    ]


def test_unblock_sources_loads_backlog_and_quarantines_future_dates(
    spark, store, tmp_path
):
    news_rows = [
        ("a", 1, 1, "", "sound", "", None, 100),
        ("a", 2, 1, "", "ahead", "", None, 9000),
    ]
    seed(
        store,
        tmp_path,
        make_checked_ledger_tables(100, 200, 300)
        | {NEWS: [*news_rows, ("b", 1, 99, "", "no file", "", None, 9000)]},
    )
    staged_entries = [
        (0, "staged", 200),
        (1, "inherits", None),
        (2, "ahead again", 201),
    ]
    entries_df = create_df(
        spark,
        FEED_ENTRIES,
        [("a", 2, pos, None, title, "", "", ts) for pos, title, ts in staged_entries],
    )
    snapshot_rows = [
        ("f2", "a", 200, rss(("", "ignored", 150))),
        ("f3", "a", 300, rss(("", "fetched", 250))),
    ]
    inputs = (
        entries_df,
        create_df(spark, FEED_SNAPSHOTS, snapshot_rows),
        create_source_table(spark, ["a"]),
    )
    tables = NEWS, QUARANTINED_NEWS, QUARANTINED_ENTRIES
    assert_atomic_and_idempotent(
        store, lambda s: load.unblock_sources(s, *inputs), *tables
    )
    assert rows(store.read(NEWS), "news_id", "title") == [
        (1, "no file"),
        (1, "sound"),
        (3, "staged"),
        (4, "fetched"),
    ]
    assert rows(store.read(QUARANTINED_NEWS)) == [(*news_rows[1], "future_date")]
    quarantined_rows = rows(store.read(QUARANTINED_ENTRIES), "title", "reasons")
    assert quarantined_rows == [
        ("ahead again", ["future_date"]),
        ("inherits", ["future_date"]),
    ]


def test_deleting_redundant_files_preserves_entries_blocked_by_watermark(
    spark, store, tmp_path
):
    stored_links = [(1, "old", 50), (4, "new", 350), (5, "ahead", 9000)]
    news_rows = [
        ("a", file_id, file_id, "", "", link, None, ts)
        for file_id, link, ts in stored_links
    ]
    seed(
        store,
        tmp_path,
        make_checked_ledger_tables(100, 200, 300, 400, 500, 600, 700)
        | {NEWS: news_rows},
    )
    staged_links = [(2, "old", 50), (3, "late", 40), (6, "blocked", 550)]
    entries_df = create_df(
        spark,
        FEED_ENTRIES,
        [
            ("a", file_id, 0, None, "", link, "", ts)
            for file_id, link, ts in staged_links
        ],
    )
    redundant_df = find_redundant_files(
        store.read(FEED_FILES),
        store.read(NEWS),
        entries_df,
        create_df(spark, FEED_SNAPSHOTS, []),
    )
    assert rows(redundant_df, "file_id") == [(2,)]
    maintenance.delete_files(
        store, redundant_df.select("file_id").union(spark.range(5, 6))
    )
    load.load_staged_entries(store, entries_df, create_source_table(spark, ["a"]))
    assert rows(store.read(NEWS), "link") == [("blocked",), ("new",), ("old",)]


def test_deletion_rewrites_one_partition_of_compacted_news_and_preserves_layout(
    spark, store, tmp_path
):
    news_rows = [
        (source, n, n, "", "", "", None, n // 2 * 40 * SECONDS_PER_DAY)
        for source in "ab"
        for n in range(6)
    ]
    news_rows = [row for row in news_rows if row[:2] != ("b", 2)]
    seed(store, tmp_path, make_checked_ledger_tables(0, 0))
    store.append(NEWS, create_df(spark, NEWS, news_rows))
    maintenance.compact_news(store)
    version = store.version
    maintenance.delete_files(store, create_df(spark, FILE_DELETIONS, [(2, None)]))
    assert rows(store.read(NEWS)) == [row for row in news_rows if row[2] != 2]
    rewritten_df = store.read(NEWS, after_version=version)
    assert rows(rewritten_df, "source", "news_id") == [("a", 3)]
    assert all(
        "/source=a/pub_month=1970-02-01/" in unquote(file)
        for file in rewritten_df.inputFiles()
    )


def test_categories_are_renamed_added_and_assigned_atomically(spark, store, tmp_path):
    mapping_rows = [
        ("a", 1, "trips", 1),
        ("a", 2, "goals", 2),
        ("b", 1, "goals", None),
        ("b", 2, "dangling", 7),
    ]
    news_rows = [
        ("a", n, 1, label, "", "", None, 0)
        for n, label in enumerate(["trips", "goals", "goals"])
    ]
    seed(
        store,
        tmp_path,
        {
            CATEGORIES: [(1, "Travel"), (2, "Sport")],
            CATEGORY_MAP: mapping_rows,
            NEWS: news_rows,
        },
    )
    earlier_edit_df = create_df(spark, LABEL_EDITS, [(1, "a", "goals", 2, 0)])
    labels.apply_label_edits(store, earlier_edit_df)
    edits = CategoryEdits(
        {"Travel": "Trips"}, ["Sport", "Football", "Letters"], {"goals": "Football"}
    )
    assert_atomic_and_idempotent(
        store,
        lambda s: labels.edit_categories(s, edits, ["a"], 0),
        CATEGORIES,
        CATEGORY_MAP,
    )
    mart_rows = rows(store.read(MART), "category_id", "category_name", "total_count")
    assert mart_rows == [
        (1, "Trips", 1),
        (2, "Sport", 0),
        (8, "Football", 2),
        (9, "Letters", 0),
    ]
    labels.apply_label_edits(store, earlier_edit_df)
    assert [row[3] for row in rows(store.read(CATEGORY_MAP))] == [1, 8, 8, 7]
    with pytest.raises(ValueError, match="do not exist"):
        labels.edit_categories(
            store, CategoryEdits(assignments={"goals": "Nowhere"}), ["a"], 0
        )


@pytest.mark.parametrize(
    ("renames", "additions"),
    [({}, [None]), ({"A": "x" * 51}, []), ({"A": "B", "B": "C"}, [])],
)
def test_invalid_category_edits_are_rejected(renames, additions):
    with pytest.raises(ValueError, match="name"):
        CategoryEdits(renames, additions)
