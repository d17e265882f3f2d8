"""I/O for the landing folder, which holds one file per fetched body, named after its snapshot.

Listing, reading and writing all run on executors, using Arrow file systems. Spark's ``binaryFile`` source
would hold the whole listing on the driver and skip the zero-byte files that the file checks need.
A mounted directory is listed in batches by one task, even if it is large and flat; subdirectories are listed in
parallel.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.names import parse_snapshot_request_ts, parse_snapshot_source
from feedloom.shipping import register_module_by_value
from feedloom.sources.filesystem import Folder, resolve_arrow_path

register_module_by_value(__name__)

_NAMES_PER_BATCH = 4096
_FILES_PER_BATCH = 64


def write_landing_folder(snapshots: DataFrame, folder: str) -> int:
    """Write each snapshot's content to its own file in a flat directory and return the number of files.

    File names are percent-encoded, since many file systems reject colons. Task retries are idempotent: they write
    the same bytes to the same paths.
    """
    folder = Folder(snapshots.sparkSession, folder).location
    counts_df = snapshots.select("file_name", "content").mapInArrow(
        partial(_write_files, folder), "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def scan_snapshots(
    spark: SparkSession, folder: str, except_names: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``folder`` as snapshots, including zero-byte files.

    The source and fetch time are parsed from the file name. If it cannot be parsed, they default to '' and the
    file's modification time. Files whose ``file_name`` is in ``except_names`` are skipped without being opened.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    folder = Folder(spark, folder).location
    listing_schema = "path string, is_folder boolean"
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_top_level, folder), listing_schema
    )
    files_df = top_level_df.repartition(num_partitions, "path").mapInArrow(
        partial(_list_files_recursively, folder), "path string, file_name string"
    )
    if except_names is not None:
        files_df = files_df.join(
            except_names.select("file_name"), "file_name", "left_anti"
        )
    bodies_df = files_df.repartition(num_partitions, "path").mapInArrow(
        partial(_read_files, folder),
        "file_name string, modified_ts bigint, content binary",
    )
    return bodies_df.select(
        "file_name",
        parse_snapshot_source("file_name").alias("source"),
        F.coalesce(parse_snapshot_request_ts("file_name"), "modified_ts").alias(
            "request_ts"
        ),
        "content",
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(folder)
    filesystem.create_dir(root)
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            with filesystem.open_output_stream(
                f"{root}/{quote(name, safe='')}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _list_directory(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each directory entry. Arrow cannot list a remote directory lazily."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        listing = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        yield from ((info.path, not info.is_file) for info in listing)
    elif os.path.isdir(path):
        with os.scandir(path) as listing:
            yield from ((entry.path, entry.is_dir()) for entry in listing)


def _walk_files(
    filesystem: fs.FileSystem, entries: Iterator[tuple[str, bool]]
) -> Iterator[tuple[str, bool]]:
    for path, is_folder in entries:
        yield from (
            _walk_files(filesystem, _list_directory(filesystem, path))
            if is_folder
            else [(path, False)]
        )


def _to_listing_batches(
    entries: Iterator[tuple[str, bool]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _NAMES_PER_BATCH)):
        paths, is_folder_flags = map(list, zip(*chunk))
        yield pa.record_batch({"path": paths, "is_folder": is_folder_flags})


def _list_top_level(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        yield from _to_listing_batches(_list_directory(*resolve_arrow_path(folder)))


def _list_files_recursively(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for entry in zip(batch["path"].to_pylist(), batch["is_folder"].to_pylist())
    )
    for file_batch in _to_listing_batches(
        _walk_files(resolve_arrow_path(folder)[0], entries)
    ):
        file_names = [
            unquote(path.rpartition("/")[2]) for path in file_batch["path"].to_pylist()
        ]
        yield pa.record_batch({"path": file_batch["path"], "file_name": file_names})


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_arrow_path(folder)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_file(path) as file:
            return file.read()

    for batch in batches:
        for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
            file_batch = batch.slice(offset, _FILES_PER_BATCH)
            paths = file_batch["path"].to_pylist()
            mtimes = [
                (info.mtime_ns or 0) // 10**9
                for info in filesystem.get_file_info(paths)
            ]
            contents = pa.array(map(read_bytes, paths), pa.binary())
            yield pa.record_batch(
                {
                    "file_name": file_batch["file_name"],
                    "modified_ts": mtimes,
                    "content": contents,
                }
            )
