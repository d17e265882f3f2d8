"""The command line, which is what a scheduler calls: ``python -m feedloom COMMAND``."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.categories import CategoryEdits
from feedloom.operators.registry import collect_source_names, create_source_table
from feedloom.plans.acquire import scan_new_landing_files
from feedloom.plans.daily import daily_run
from feedloom.plans.labels import apply_label_edits, edit_categories
from feedloom.plans.load import backfill_news, load_all_formats, unblock_sources
from feedloom.plans.maintenance import (
    compact_metadata_tables,
    compact_news,
    delete_categories,
    delete_files,
)
from feedloom.queries import (
    estimates,
    integrity,
    labels,
    learning,
    load,
    mart,
    snapshots,
    stories,
    trends,
)
from feedloom.schemas import (
    EMPTY_FILES,
    FEED_ENTRIES,
    FEED_FILES,
    FEED_SNAPSHOTS,
    FEED_SOURCES,
    FILE_DELETIONS,
    INPUT_TABLES,
    LABEL_EDITS,
    MART,
    NEWS,
    QUARANTINED_EDITS,
    QUARANTINED_ENTRIES,
    QUARANTINED_NEWS,
    SKIPPED_SNAPSHOTS,
    Table,
)
from feedloom.scratch import temporary_staging
from feedloom.session import build_session
from feedloom.sources.catalog import register_external_tables, read_table, read_tables
from feedloom.sources.tables import read_parquet_stream, read_parquet
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.ingest import stream_ingest

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    mart,
    snapshots,
    load,
    integrity,
    labels,
    trends,
    stories,
    estimates,
    learning,
)


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    options = _parser().parse_args(arguments)
    options.run(
        Warehouse(SparkSession.getActiveSession() or build_session(), options.folder),
        options,
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _init(store: Warehouse, options: argparse.Namespace) -> None:
    """Start the tables that the warehouse lacks from existing ones, without copying them."""
    register_external_tables(
        store,
        options.tables,
        *[table for table in INPUT_TABLES if not store.has(table)],
    )


def _daily_run(store: Warehouse, options: argparse.Namespace) -> None:
    """Take in fetched snapshots, load their new items and republish the mart."""
    version = store.version
    with temporary_staging():
        if options.landing:
            fetched = scan_new_landing_files(store, options.landing)
        else:
            fetched = read_parquet(store.spark, options.snapshots, FEED_SNAPSHOTS)
        daily_run(store, fetched, _resolve_sources(store, options), options.as_of)
    _log_rows_written(
        store,
        version,
        FEED_FILES,
        SKIPPED_SNAPSHOTS,
        EMPTY_FILES,
        NEWS,
        QUARANTINED_ENTRIES,
    )


def _stream_ingest(store: Warehouse, options: argparse.Namespace) -> None:
    """Run the daily job on Parquet files of snapshots as they arrive in a folder."""
    arrivals = read_parquet_stream(store.spark, options.inbox, FEED_SNAPSHOTS)
    stream_ingest(
        store, arrivals, _resolve_sources(store, options), options.interval
    ).awaitTermination()


def _backfill(store: Warehouse, options: argparse.Namespace) -> None:
    """Load a backlog of parsed entries, continuing where an earlier start under the same name stopped."""
    version = store.version
    entries = read_parquet(store.spark, options.entries, FEED_ENTRIES)
    backfill_news(
        store,
        entries,
        create_source_table(store.spark, _resolve_sources(store, options)),
        name=options.name,
    )
    _log_rows_written(store, version, NEWS, QUARANTINED_ENTRIES)


def _load_all_formats(store: Warehouse, options: argparse.Namespace) -> None:
    """Load the new items of the stored snapshots, also of those that are Atom or damaged."""
    version = store.version
    sources = create_source_table(store.spark, _resolve_sources(store, options))
    load_all_formats(
        store, read_table(store.spark, store.root, FEED_SNAPSHOTS), sources
    )
    _log_rows_written(store, version, NEWS, QUARANTINED_ENTRIES)


def _unblock(store: Warehouse, options: argparse.Namespace) -> None:
    """Quarantine future-dated news and load the backlog that they held up."""
    version = store.version
    sources = create_source_table(store.spark, _resolve_sources(store, options))
    unblock_sources(
        store,
        *read_tables(store.spark, store.root, FEED_ENTRIES, FEED_SNAPSHOTS),
        sources,
    )
    _log_rows_written(store, version, QUARANTINED_NEWS, QUARANTINED_ENTRIES)


def _edit_categories(store: Warehouse, options: argparse.Namespace) -> None:
    """Add and rename categories, assign labels to them and republish the mart."""
    edits = CategoryEdits(dict(options.rename), options.add, dict(options.assign))
    edit_categories(store, edits, _resolve_sources(store, options), options.as_of)


def _apply_edits(store: Warehouse, options: argparse.Namespace) -> None:
    """Merge curators' edits into the label map."""
    version = store.version
    apply_label_edits(store, read_parquet(store.spark, options.edits, LABEL_EDITS))
    _log_rows_written(store, version, QUARANTINED_EDITS)


def _delete_files(store: Warehouse, options: argparse.Namespace) -> None:
    """Delete the requested files together with their news."""
    delete_files(store, read_parquet(store.spark, options.requests, FILE_DELETIONS))


def _delete_categories(store: Warehouse, options: argparse.Namespace) -> None:
    """Delete categories together with their label mappings."""
    delete_categories(store, options.names)


def _compact(store: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the news into few files per source and month, and merge the parts of the smaller tables."""
    compact_news(store, options.everything)
    compact_metadata_tables(store)


def _mart(store: Warehouse, options: argparse.Namespace) -> None:
    """Show or export the published mart."""
    if not store.has(MART):
        raise SystemExit(f"no mart has been published in {store.root}")
    _write_or_show(store.read(MART).orderBy("mart_id"), options)


def _query(store: Warehouse, options: argparse.Namespace) -> None:
    """Run a query on a warehouse or on a folder of Parquet tables, without changing either."""
    _write_or_show(discover_queries()[options.name](store.spark, store.root), options)


def _resolve_sources(store: Warehouse, options: argparse.Namespace) -> list[str]:
    """The source list of the command line, which is stored for later runs and reports, or else the stored one."""
    stored = collect_source_names(store.read(FEED_SOURCES))
    if not (options.sources or stored):
        raise SystemExit("the warehouse has no source list yet; pass --sources")
    if options.sources and options.sources != stored:
        urls = store.read(FEED_SOURCES).select("source", "url")
        store.replace(
            FEED_SOURCES,
            create_source_table(store.spark, options.sources)
            .join(urls, "source", "left")
            .fillna(""),
        )
    return options.sources or stored


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows)


def _log_rows_written(store: Warehouse, version: int, *tables: Table) -> None:
    for table in tables:
        logger.info(
            "%s: %d rows written",
            table.name,
            store.read(table, after_version=version).count(),
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedloom", description="News-feed ingestion and category statistics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("folder", help="the warehouse")
        added.set_defaults(run=run)
        return added

    command(_init).add_argument(
        "--tables", required=True, help="a folder with one NAME.parquet per table"
    )
    daily = command(_daily_run)
    fetched = daily.add_mutually_exclusive_group(required=True)
    fetched.add_argument("--landing", help="a folder with one file per snapshot")
    fetched.add_argument("--snapshots", help="a Parquet table of snapshots")
    stream = command(_stream_ingest)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; by default, stop after catching up"
    )
    backfill = command(_backfill)
    backfill.add_argument(
        "--entries", required=True, help="a Parquet table of feed entries"
    )
    backfill.add_argument(
        "--name", default="backfill", help="the name under which progress is recorded"
    )
    edit = command(_edit_categories)
    edit.add_argument(
        "--add", action="append", default=[], metavar="NAME", help="a category to add"
    )
    edit.add_argument(
        "--rename", action="append", default=[], nargs=2, metavar=("OLD", "NEW")
    )
    edit.add_argument(
        "--assign", action="append", default=[], nargs=2, metavar=("LABEL", "NAME")
    )
    for publishing in (daily, edit):
        publishing.add_argument(
            "--as-of",
            type=int,
            default=int(time.time()),
            help="epoch seconds; by default, now",
        )
    for loading in (
        daily,
        stream,
        backfill,
        edit,
        command(_load_all_formats),
        command(_unblock),
    ):
        loading.add_argument(
            "--sources",
            nargs="+",
            help="the publishers, in order; by default, the stored list",
        )
    command(_apply_edits).add_argument(
        "--edits", required=True, help="a Parquet table of label edits"
    )
    command(_delete_files).add_argument(
        "--requests", required=True, help="a Parquet table with a file_id column"
    )
    command(_delete_categories).add_argument(
        "--names", nargs="+", required=True, help="exact category names"
    )
    command(_compact).add_argument(
        "--everything", action="store_true", help="also merge earlier compactions"
    )
    published, query = command(_mart), command(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for reporting in (published, query):
        reporting.add_argument(
            "--output", help="write the whole result as Parquet to this new path"
        )
        reporting.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows to print without --output",
        )
    return parser
