"""Incremental loads into the news table from feed snapshots or pre-parsed entries.

Each load commits its news and quarantined items in one transaction, so files are loaded atomically.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import load
from feedloom.operators.distribution import WorkList
from feedloom.operators.entries import (
    find_files_with_invalid_entries,
    find_invalid_entries,
)
from feedloom.operators.feeds import DIAGNOSIS_COLUMNS, read_feeds
from feedloom.operators.formats import read_any_format
from feedloom.operators.ledger import get_file_bodies
from feedloom.operators.watermarks import (
    advance_watermarks,
    filter_eligible_files,
    aggregate_news_stats,
    future_dated,
    compute_source_watermarks,
    compute_watermarks_from_summary,
)
from feedloom.schemas import (
    FEED_FILES,
    FILE_CHECKS,
    NEWS,
    NEWS_KEY,
    QUARANTINED_ENTRIES,
    QUARANTINED_NEWS,
)
from feedloom.scratch import materialize, stage, temporary_staging
from feedloom.sources.warehouse import Warehouse


def load_snapshots(
    store: Warehouse, snapshots: DataFrame, feed_sources: DataFrame
) -> None:
    """Load new items from validated ledger files, parsing only those fetched after their source's watermark."""
    with temporary_staging():
        watermarks = materialize_watermarks(store.read(NEWS), feed_sources)
        files = WorkList.compute(
            filter_eligible_files(
                store.read(FEED_FILES), store.read(FILE_CHECKS), watermarks
            ),
            "file_name",
        )
        items = parse_files(files, snapshots)
        append_news(
            store,
            materialize(
                load.incremental_load(
                    items, files.rows, are_distinct=has_one_body_per_file(items)
                )
            ),
        )


def load_all_formats(
    store: Warehouse, snapshots: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Load RSS, Atom and malformed feeds like ``load_snapshots``, ignoring the result of the format check.

    All formats share their source's watermark and ordering. Returns the ``origin`` of each ``file_id`` with items.
    """
    with temporary_staging():
        watermarks = materialize_watermarks(store.read(NEWS), feed_sources)
        checks = store.read(FILE_CHECKS).withColumn("format_ok", F.lit(True))
        files = WorkList.compute(
            filter_eligible_files(store.read(FEED_FILES), checks, watermarks),
            "file_name",
        )
        items = read_any_format(get_file_bodies(files, snapshots))
        append_news(
            store,
            materialize(
                load.incremental_load(load.parsed_feeds_to_items(items), files.rows)
            ),
        )
        return materialize(items.select("file_id", "origin").distinct())


def load_staged_entries(
    store: Warehouse, entries: DataFrame, feed_sources: DataFrame
) -> None:
    """Incrementally load entries that were parsed upstream."""
    with temporary_staging():
        files = get_files_to_load(
            store, materialize_watermarks(store.read(NEWS), feed_sources)
        )
        append_news(store, compute_entry_load(entries, files))


def unblock_sources(
    store: Warehouse, entries: DataFrame, snapshots: DataFrame, feed_sources: DataFrame
) -> None:
    """Move news dated after their fetch time to ``QUARANTINED_NEWS`` and load the backlog they blocked.

    Items come from a file's staged entries, falling back to its snapshot if it has none. Incoming future-dated items
    are also quarantined so they cannot block the source again. Removed ids are not reused. Runs in one transaction.
    """
    with temporary_staging(), store.transaction():
        original_news = store.read(NEWS)
        ledger = store.read(FEED_FILES)
        future_dated_keys = stage(
            future_dated(original_news, ledger).select(NEWS_KEY), "future-dated"
        )
        removed = original_news.join(
            future_dated_keys, NEWS_KEY, "left_semi"
        ).withColumn("reason", F.lit(load.FUTURE_DATE_REASON))
        find_matches, drop_matches = (
            partial(_join_on_keys, future_dated_keys, how)
            for how in ("left_semi", "left_anti")
        )
        store.together(
            lambda: store.append(QUARANTINED_NEWS, removed),
            lambda: store.rewrite(NEWS, find_matches, drop_matches),
        )

        removed_ids = future_dated_keys.withColumnRenamed("news_id", "last_news_id")
        source_stats = aggregate_news_stats(store.read(NEWS), "source").unionByName(
            removed_ids, allowMissingColumns=True
        )
        files = get_files_to_load(
            store,
            stage(
                compute_watermarks_from_summary(source_stats, feed_sources),
                "watermarks",
            ),
        )
        staged = load.staged_entries_to_items(files.prefilter(entries))
        unparsed = files.rows.join(
            staged.select("file_id").distinct(), "file_id", "left_anti"
        )
        items = staged.unionByName(
            parse_files(WorkList.compute(unparsed, "file_name"), snapshots).drop(
                *DIAGNOSIS_COLUMNS
            )
        )
        append_news(
            store,
            materialize(
                load.incremental_load(
                    load.flag_future_dates(items, files.rows), files.rows
                )
            ),
        )


def backfill_news(
    store: Warehouse,
    entries: DataFrame,
    feed_sources: DataFrame,
    entries_per_commit: int = 1_000_000_000,
    name: str = "backfill",
) -> None:
    """Load a large backlog in batches of consecutive file ids, with the same result as a single load.

    Each batch is committed with its last file id as a checkpoint. Rerunning with the same ``name`` resumes
    after that file.
    """
    checkpoint_file_id = store.progress(name)
    watermarks = compute_source_watermarks(store.read(NEWS), feed_sources)
    with temporary_staging():
        for last_file_id in _compute_range_boundaries(
            _filter_after_file_id(entries, checkpoint_file_id), entries_per_commit
        ):
            watermarks = stage(watermarks, "watermarks")
            ledger = _filter_after_file_id(
                store.read(FEED_FILES), checkpoint_file_id
            ).filter(F.col("file_id") <= last_file_id)
            files = WorkList.compute(
                filter_eligible_files(ledger, store.read(FILE_CHECKS), watermarks),
                "file_id",
            )
            load_result = compute_entry_load(entries, files)
            with store.transaction():
                append_news(store, load_result)
                store.record_progress(name, last_file_id)
            checkpoint_file_id, watermarks = last_file_id, advance_watermarks(
                watermarks, load.project_news(load_result)
            )


def quarantine_entries(store: Warehouse, entries: DataFrame) -> None:
    """Quarantine all invalid staged entries, whether or not their files are eligible for loading."""
    affected_files = WorkList.compute(
        find_files_with_invalid_entries(entries), "file_id"
    )
    save_quarantined(store, find_invalid_entries(affected_files.prefilter(entries)))


def materialize_watermarks(news: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Stage the per-source watermarks so Spark knows their size and avoids shuffling the ledger by source."""
    return stage(compute_source_watermarks(news, feed_sources), "watermarks")


def get_files_to_load(store: Warehouse, watermarks: DataFrame) -> WorkList:
    """Return the eligible ledger rows with their source's watermarks, as a work list keyed by ``file_id``."""
    return WorkList.compute(
        filter_eligible_files(
            store.read(FEED_FILES), store.read(FILE_CHECKS), watermarks
        ),
        "file_id",
    )


def parse_files(
    files: WorkList, snapshots: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Parse the bodies of ``files`` (keyed by ``file_name``) and stage the result so later steps do not reparse."""
    return stage(
        load.parsed_feeds_to_items(
            read_feeds(get_file_bodies(files, snapshots, num_tasks)), *DIAGNOSIS_COLUMNS
        ),
        "items",
    )


def has_one_body_per_file(items: DataFrame) -> bool:
    """Return whether ``parse_files`` parsed one body per file id, which guarantees that its items are distinct."""
    return (
        items.filter(F.col("pos") == 0)
        .groupBy("file_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )


def compute_entry_load(entries: DataFrame, files: WorkList) -> DataFrame:
    """Compute which staged entries of the eligible ``files`` are accepted or quarantined."""
    return materialize(
        load.incremental_load(
            load.staged_entries_to_items(files.prefilter(entries)), files.rows
        )
    )


def append_news(store: Warehouse, load_result: DataFrame) -> None:
    """Append accepted items to the news table and invalid items to the quarantine table in one commit."""
    store.together(
        lambda: store.append(NEWS, load.project_news(load_result)),
        lambda: save_quarantined(store, load.filter_quarantined_items(load_result)),
    )


def save_quarantined(store: Warehouse, rejected: DataFrame) -> None:
    """Quarantine items idempotently, since a file is reprocessed until the watermark passes its fetch time."""
    store.append_missing(QUARANTINED_ENTRIES, rejected, ["file_id", "pos"])


def _join_on_keys(keys: DataFrame, how: str, rows: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, how)


def _filter_after_file_id(rows: DataFrame, file_id: int | None) -> DataFrame:
    return rows if file_id is None else rows.filter(F.col("file_id") > file_id)


def _compute_range_boundaries(entries: DataFrame, entries_per_range: int) -> list[int]:
    entry_count, max_file_id = entries.agg(F.count("*"), F.max("file_id")).first()
    num_ranges = math.ceil(entry_count / entries_per_range)
    if num_ranges <= 1:
        return [max_file_id] * num_ranges
    split_points = entries.agg(
        F.percentile_approx("file_id", [i / num_ranges for i in range(1, num_ranges)])
    ).first()[0]
    return sorted({*split_points, max_file_id})
