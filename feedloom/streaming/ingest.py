"""Streaming ingestion jobs: the full daily pipeline, the standalone load step, and the release of validated files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import load
from feedloom.operators.checks import all_checks_pass
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link
from feedloom.operators.watermarks import advance_watermarks, compute_source_watermarks
from feedloom.plans.daily import daily_run
from feedloom.plans.load import get_files_to_load, compute_entry_load, save_quarantined
from feedloom.schemas import ACCEPTED_ENTRIES, FEED_FILES, NEWS, Table
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import start_job

LOAD_WATERMARKS = Table(
    "load_watermarks",
    "source string, watermark bigint, last_news_id bigint, news_count bigint",
)
FIRST_SEEN_LINKS = Table(
    "first_seen_links",
    "source string, link string, file_id bigint, pos int, title string, pub_ts bigint",
)
RELEASED_FILES = Table("released_files", FEED_FILES.ddl)
WAITING_FILES = Table("waiting_files", f"{FEED_FILES.ddl}, passed boolean")

_LATEST_REQUEST_TS_KEY = "ingest/newest_request_ts"


def stream_ingest(
    store: Warehouse,
    snapshots: DataFrame,
    sources: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Run the daily job on each micro-batch of snapshots, building the mart as of the latest fetch time seen.

    The result matches a single batch run over all snapshots, provided they arrive in fetch order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        as_of = batch_df.agg(
            F.greatest(
                F.max("request_ts"), F.lit(store.progress(_LATEST_REQUEST_TS_KEY))
            )
        ).first()[0]
        if as_of is not None:
            daily_run(store, batch_df, sources, as_of)
            store.record_progress(_LATEST_REQUEST_TS_KEY, as_of)

    return start_job(
        store, "ingest", snapshots, process_batch, interval, is_repeatable=True
    )


def stream_load_entries(
    store: Warehouse,
    entries: DataFrame,
    feed_sources: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the load step on a stream of entries and append the accepted ones to ``ACCEPTED_ENTRIES``.

    Entries must arrive in file id order, and a file must not be split across micro-batches.

    Watermarks are initialized from the stored news and then persisted in ``LOAD_WATERMARKS``. Spark's built-in
    event-time watermark is unsuitable because it is shared by all sources and only advances between batches.
    """
    stored_watermarks = store.read(LOAD_WATERMARKS)
    new_sources = feed_sources.join(stored_watermarks, "source", "left_anti")
    if not new_sources.isEmpty():
        store.append(
            LOAD_WATERMARKS, compute_source_watermarks(store.read(NEWS), new_sources)
        )

    def process_batch(batch_df: DataFrame) -> None:
        watermarks = store.read(LOAD_WATERMARKS)
        files = get_files_to_load(
            store, watermarks.join(feed_sources, "source", "left_semi")
        )
        loaded_df = compute_entry_load(batch_df, files)
        store.together(
            lambda: store.append(
                ACCEPTED_ENTRIES, load.filter_accepted_items(loaded_df)
            ),
            lambda: save_quarantined(store, load.filter_quarantined_items(loaded_df)),
            lambda: store.replace(
                LOAD_WATERMARKS,
                advance_watermarks(watermarks, load.project_news(loaded_df)),
            ),
        )

    return start_job(store, "load_entries", entries, process_batch, interval)


def stream_first_seen_links(
    store: Warehouse, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each story to ``FIRST_SEEN_LINKS``. Files must arrive in file id order.

    Deduplication uses Spark's keyed state, so a batch looks up only its own links and never reads the table. A link
    can reappear after any delay, so the state never expires; use the RocksDB state store if it grows large.
    """
    # current_timestamp() is the batch timestamp, which stays the same when a batch is replayed.
    timestamped_df = filter_rows_with_link(entries).withColumn(
        "seen_at", F.current_timestamp()
    )
    first_seen = F.min(
        F.struct(
            "seen_at", "file_id", -F.col("pos").cast("long"), "pos", "title", "pub_ts"
        )
    )
    stories = timestamped_df.groupBy(*STORY_KEY).agg(
        first_seen.alias("first"), F.max("seen_at").alias("last_seen_at")
    )
    new_stories = stories.filter(
        F.col("first.seen_at") == F.col("last_seen_at")
    ).select(*STORY_KEY, "first.*")
    return start_job(
        store,
        "first_seen_links",
        new_stories,
        partial(store.append, FIRST_SEEN_LINKS),
        interval,
        "update",
    )


def stream_passed_files(
    store: Warehouse, files: DataFrame, checks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a file to ``RELEASED_FILES`` once both its ledger row and a passing check result have arrived.

    Each stream must deliver a file only once. Unmatched rows are buffered indefinitely and evicted once matched,
    whereas a stream-stream join without a watermark would keep every row in state forever.
    """

    def process_batch(batch_df: DataFrame) -> None:
        pending_df = store.read(WAITING_FILES).unionByName(batch_df)
        agg_exprs = [
            F.any_value(name, True).alias(name)
            for name in WAITING_FILES.columns
            if name != "file_id"
        ]
        merged_df = materialize(pending_df.groupBy("file_id").agg(*agg_exprs))
        is_matched = F.col("file_name").isNotNull() & F.col("passed").isNotNull()
        store.together(
            lambda: store.append(
                RELEASED_FILES, merged_df.filter(is_matched & F.col("passed"))
            ),
            lambda: store.replace(WAITING_FILES, merged_df.filter(~is_matched)),
        )

    results = checks.select("file_id", all_checks_pass().alias("passed"))
    return start_job(
        store,
        "passed_files",
        files.unionByName(results, allowMissingColumns=True),
        process_batch,
        interval,
    )
