"""Ingest fetched snapshots by archiving their bodies and registering them in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_materialized_lookup
from feedloom.operators.ledger import (
    build_archive_rows,
    build_new_ledger_rows,
    with_byte_count,
)
from feedloom.schemas import (
    ARCHIVE,
    BODY_PARQUET_OPTIONS,
    FEED_FILES,
    SKIPPED_SNAPSHOTS,
    Table,
)
from feedloom.scratch import materialize, materialize_with_metrics, stage
from feedloom.sources.catalog import read_stored_bodies
from feedloom.sources.landing import scan_snapshots
from feedloom.sources.warehouse import Warehouse


def acquire_snapshots(store: Warehouse, snapshots: DataFrame) -> None:
    """Archive and register the snapshots with new file names, regardless of their content.

    Snapshots without a source name are written to ``SKIPPED_SNAPSHOTS`` instead of being archived or registered.
    """
    has_source = F.col("source") != ""
    is_missing_source = F.col("source") == ""
    # Every scan of a micro-batch reads all columns, so materialize the metadata once for steps that need no bodies.
    file_metadata = materialize(
        with_byte_count(snapshots).select(
            "file_name", "source", "request_ts", "byte_count"
        )
    )
    store.together(
        lambda: archive_snapshots(
            store, snapshots.filter(has_source), file_metadata.filter(has_source)
        ),
        lambda: archive_snapshots(
            store,
            snapshots.filter(is_missing_source),
            file_metadata.filter(is_missing_source),
            SKIPPED_SNAPSHOTS,
        ),
        lambda: store.append(
            FEED_FILES,
            build_new_ledger_rows(
                store.read(FEED_FILES), file_metadata.filter(has_source)
            ),
        ),
    )


def archive_snapshots(
    store: Warehouse,
    snapshots: DataFrame,
    file_metadata: DataFrame,
    archive: Table = ARCHIVE,
) -> None:
    """Archive one body per file name as valid UTF-8. Identical bodies with different names are not deduplicated.

    ``file_metadata`` lists the snapshots with ``byte_count`` instead of their content. A body first archived as
    empty, such as a download in progress, is replaced once its content arrives. Empty bodies are written to a
    separate part so that backfilling them does not rewrite other bodies.
    """
    archived = store.read(archive).select("file_name", "byte_count")
    existing = archived.join(file_metadata, "file_name", "left_semi")
    is_empty = F.col("byte_count").eqNullSafe(0)
    existing, (existing_count, existing_empty_count) = materialize_with_metrics(
        existing, F.count("*"), F.count_if(is_empty)
    )
    with store.transaction():
        if existing_empty_count:
            non_empty_files = file_metadata.filter("byte_count > 0").select("file_name")
            backfill_files = materialize(
                non_empty_files.join(
                    existing.filter(is_empty), "file_name", "left_semi"
                )
            )
            store.rewrite(
                archive,
                lambda df: df.filter(is_empty).join(
                    backfill_files, "file_name", "left_semi"
                ),
                lambda df: join_materialized_lookup(
                    df, backfill_files, ["file_name"], "left_anti"
                ),
            )
            existing = materialize(
                existing.join(backfill_files, "file_name", "left_anti")
            )
        if existing_count:
            file_metadata = file_metadata.join(
                existing.select("file_name"), "file_name", "left_anti"
            )
        new_count, new_empty_count = file_metadata.agg(
            F.count("*"), F.count_if(is_empty)
        ).first()
        if new_count > new_empty_count:
            new_snapshots = (
                join_materialized_lookup(
                    snapshots, existing, ["file_name"], "left_anti"
                )
                if existing_count
                else snapshots
            )
            store.append(
                archive,
                build_archive_rows(with_byte_count(new_snapshots).filter(~is_empty)),
            )
        if new_empty_count or not store.has(archive):
            store.append(
                archive,
                file_metadata.filter(is_empty).withColumn("content", F.lit(b"")),
            )


def scan_new_landing_files(store: Warehouse, folder: str) -> DataFrame:
    """Return the landing snapshots that are new or no longer empty, without opening files with archived content."""
    stored_bodies = read_stored_bodies(store)
    candidates = scan_snapshots(
        store.spark, folder, except_names=stored_bodies.filter("byte_count > 0")
    )
    staged = stage(with_byte_count(candidates), "snapshots", BODY_PARQUET_OPTIONS)
    empty_snapshots = staged.filter("byte_count = 0").withColumn("content", F.lit(b""))
    new_empty_snapshots = empty_snapshots.join(
        stored_bodies.filter("byte_count = 0"), "file_name", "left_anti"
    )
    return (
        staged.filter("byte_count > 0")
        .union(stage(new_empty_snapshots, "empty-snapshots"))
        .drop("byte_count")
    )
