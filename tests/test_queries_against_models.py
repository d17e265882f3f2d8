"""Compare exact queries that cannot be expressed in SQL against brute-force reference implementations."""

import tempfile
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest

from feedloom.operators.recovery import salvage_items
from feedloom.queries import (
    labels,
    load,
    mart,
    mart_sql,
    snapshots,
    stories,
    stories_sql,
)
from feedloom.queries.inputs import AS_OF
from feedloom.schemas import (
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    FILE_CHECKS,
    INPUT_TABLES,
    NEWS,
)
from feedloom.sources.catalog import read_table
from tests import models, odd_tables
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.models import read_table_rows


def feed_items(folder):
    for snapshot in read_table_rows(folder, FEED_SNAPSHOTS):
        for pos, item in enumerate(models.parse_feed(snapshot.content)[1]):
            yield snapshot.file_name, snapshot.source, pos, *item


def pub_dates(folder):
    for file_name, _, pos, *_, raw_date in feed_items(folder):
        pub_ts = models.parse_date(raw_date)
        day = None if pub_ts is None else datetime.fromtimestamp(pub_ts, UTC).date()
        yield file_name, pos, raw_date, pub_ts, day, day and day.isoweekday()


def atom_entries(folder):
    for snapshot in read_table_rows(folder, FEED_SNAPSHOTS):
        root = models.parse_xml_root(snapshot.content)
        for pos, entry in enumerate(
            root.findall("entry") if root is not None and root.tag == "feed" else []
        ):
            label = next(
                (
                    category.get("term").strip(" \t\r\n")
                    for category in entry.findall("category")
                ),
                None,
            )
            links = (
                link.get("href")
                for link in entry.findall("link")
                if link.get("rel", "alternate") == "alternate"
            )
            title, *other_fields = (
                models.get_child_text(entry, name)
                for name in ("title", "summary", "published")
            )
            yield snapshot.file_name, snapshot.source, pos, label, title, next(
                links, None
            ), *other_fields


def diagnoses(folder):
    for file_name, source, request_ts, content in read_table_rows(
        folder, FEED_SNAPSHOTS
    ):
        status, items = models.parse_feed(content)
        is_utf8 = content.decode(errors="replace").encode() == content
        expected_name = (
            f"{datetime.fromtimestamp(request_ts, UTC):%Y-%m-%dT%H:%M:%S}-{source}.xml"
        )
        yield file_name, source, status, (
            len(items) if status == "ok" else None
        ), is_utf8, expected_name == file_name


def extended_ledger(folder):
    files = read_table_rows(folder, FEED_FILES)
    snapshot_rows = read_table_rows(folder, FEED_SNAPSHOTS)
    sizes = {
        s.file_name: len(s.content.decode(errors="replace").encode())
        for s in snapshot_rows
        if s.source
    }
    new_files = models.register(files, snapshot_rows)
    return [
        (*file, file in new_files, sizes.get(file.file_name))
        for file in files + new_files
    ]


def updated_checks(folder):
    return models.check(
        *[
            read_table_rows(folder, table)
            for table in (FEED_FILES, FILE_CHECKS, FEED_SNAPSHOTS)
        ]
    )


def loaded_news(folder):
    sources = [row.source for row in read_table_rows(folder, FEED_SOURCES)]
    return models.load(
        sources,
        *[
            read_table_rows(folder, t)
            for t in (NEWS, FEED_FILES, FILE_CHECKS, FEED_SNAPSHOTS)
        ],
    )[0]


def repaired_news(folder):
    news, files, checks, snapshot_rows = [
        read_table_rows(folder, table)
        for table in (NEWS, FEED_FILES, FILE_CHECKS, FEED_SNAPSHOTS)
    ]
    fetch_times = {file.file_id: file.request_ts for file in files}
    staged = defaultdict(dict)
    for entry in read_table_rows(folder, FEED_ENTRIES):
        staged[entry.file_id][entry.pos] = ((entry.tags or [None])[0], *entry[4:])
    future_dated = [
        row for row in news if row.pub_ts > fetch_times.get(row.file_id, row.pub_ts)
    ]
    masked_news = [
        row._replace(pub_ts=None) if row in future_dated else row for row in news
    ]
    sources = [row.source for row in read_table_rows(folder, FEED_SOURCES)]
    new_rows, _ = models.load(
        sources, masked_news, files, checks, snapshot_rows, staged, refuse_future=True
    )
    return [(*row, "removed") for row in future_dated] + [
        (*row, "loaded") for row in new_rows
    ]


def mart_after_daily_run(folder):
    tables = {table.name: read_table_rows(folder, table) for table in INPUT_TABLES}
    snapshot_rows = tables["feed_snapshots"]
    sources = [row.source for row in tables["feed_sources"]]
    files = tables["feed_files"] + models.register(tables["feed_files"], snapshot_rows)
    new_rows, _ = models.load(
        sources,
        tables["news"],
        files,
        models.check(files, tables["file_checks"], snapshot_rows),
        snapshot_rows,
    )
    mapping = models.read_label_map(folder)
    loaded_counts = Counter(
        (mapping.get((row.source, row.raw_category)), row.source) for row in new_rows
    )
    as_of = max(snapshot.request_ts for snapshot in snapshot_rows)
    sql = mart_sql.PUBLISH_MART.replace(
        f"{AS_OF - 86_400} AND {AS_OF}", f"{as_of - 86_400} AND {as_of}"
    )
    with tempfile.TemporaryDirectory() as tmp_dir:
        odd_tables.write(Path(tmp_dir), tables | {"news": tables["news"] + new_rows})
        return [
            (*row, loaded_counts[row[1], row[-3]])
            for row in run_duckdb_query(tmp_dir, sql)
        ]


def clusters(folder):
    return models.story_clusters(read_table_rows(folder, NEWS))


def influence(folder):
    edges = [
        (follower, leader, n)
        for leader, follower, n, *_ in run_duckdb_query(
            folder, stories_sql.SOURCE_LEAD_LAG
        )
    ]
    ranks = models.page_rank(
        sorted({row.source for row in read_table_rows(folder, NEWS)}), edges
    )
    return [
        (source, sum(n for _, leader, n in edges if leader == source), rank)
        for source, rank in ranks.items()
    ]


def propagated_tags(folder):
    return models.propagate_labels(
        read_table_rows(folder, FEED_ENTRIES), models.read_label_map(folder)
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (mart.daily_run, mart_after_daily_run),
        (stories.source_influence_rank, influence),
        (load.incremental_load, loaded_news),
        (load.unblock_sources, repaired_news),
        (stories.story_clusters, clusters),
        (labels.propagate_label_categories, propagated_tags),
        (snapshots.acquire_snapshots, extended_ledger),
        (snapshots.check_new_files, updated_checks),
        (snapshots.validate_snapshots, diagnoses),
        (snapshots.parse_feed_items, feed_items),
        (snapshots.parse_pub_dates, pub_dates),
        (snapshots.parse_atom_entries, atom_entries),
    ],
)
def test_query_matches_reference_model(runs, query, model):
    expected = list(model(runs.folder))
    assert expected
    assert_same_rows(runs.result(query).rows, expected)


def collect_items_by_file(runs) -> dict[str, tuple[str, dict[int, tuple]]]:
    """Map each file name to its feed format and its items keyed by position."""
    salvaged = salvage_items(read_table(runs.spark, runs.folder, FEED_SNAPSHOTS)).drop(
        "request_ts", "is_complete"
    )
    items_by_format = {
        "rss": feed_items(runs.folder),
        "atom": atom_entries(runs.folder),
        "salvaged": salvaged.collect(),
    }
    feeds_by_name = {}
    for feed_format, items in items_by_format.items():
        for file_name, _, pos, *fields in items:
            feeds_by_name.setdefault(file_name, (feed_format, {}))[1][pos] = fields
    return feeds_by_name


@pytest.mark.parametrize("query", [load.load_all_feed_formats])
def test_all_feed_formats_share_one_watermark(runs, query):
    news, files, checks = [
        read_table_rows(runs.folder, table) for table in (NEWS, FEED_FILES, FILE_CHECKS)
    ]
    feeds_by_name = collect_items_by_file(runs)
    feeds_by_id = {
        file.file_id: feeds_by_name[file.file_name]
        for file in files
        if file.file_name in feeds_by_name
    }
    sources = [row.source for row in read_table_rows(runs.folder, FEED_SOURCES)]
    relaxed_checks = [(*row[:3], True) for row in checks]
    new_rows, _ = models.load(
        sources,
        news,
        files,
        relaxed_checks,
        [],
        {file_id: feed[1] for file_id, feed in feeds_by_id.items()},
    )
    assert_same_rows(
        runs.result(query).rows,
        [(*row, feeds_by_id[row.file_id][0]) for row in new_rows],
    )


@pytest.mark.parametrize("query", [load.redundant_files])
def test_redundant_files_contain_only_already_loaded_links(runs, query):
    news, files, entries = [
        read_table_rows(runs.folder, table)
        for table in (NEWS, FEED_FILES, FEED_ENTRIES)
    ]
    feeds_by_name = collect_items_by_file(runs)
    loaded_links = {(row.source, row.link) for row in news}
    fetch_times = {file.file_id: file.request_ts for file in files}
    invalid_file_ids = {
        row.file_id
        for row in news
        if row.file_id not in fetch_times or row.pub_ts > fetch_times[row.file_id]
    }

    def is_redundant(file) -> bool:
        links = [entry.link for entry in entries if entry.file_id == file.file_id]
        links += [
            item[2]
            for item in feeds_by_name.get(file.file_name, (None, {}))[1].values()
        ]
        later_file_ids = {
            row.file_id
            for row in news
            if row.source == file.source and row.pub_ts >= file.request_ts
        }
        return bool(later_file_ids - invalid_file_ids) and all(
            (file.source, link) in loaded_links for link in links if link
        )

    sources = {row.source for row in read_table_rows(runs.folder, FEED_SOURCES)}
    referenced_file_ids = {row.file_id for row in news}
    expected = [
        file
        for file in files
        if file.source in sources
        and file.file_id not in referenced_file_ids
        and is_redundant(file)
    ]
    assert_same_rows(runs.result(query).rows, expected)
