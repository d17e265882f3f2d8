"""Versioned Parquet tables with atomic commits.

Each append or replacement is written to its own directory, called a part. A small numbered commit file then
lists the parts of each table, and readers use the latest commit. Uncommitted writes are invisible to readers,
and no file is ever overwritten or deleted. A warehouse supports one writer at a time.
"""

import copy
import hashlib
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_materialized_lookup
from feedloom.schemas import ALTERNATE_LAYOUTS, Table
from feedloom.scratch import materialize
from feedloom.sources.filesystem import Folder
from feedloom.sources.tables import empty_table

_FOLDER, _PARTITION = _ORIGIN = "_folder", "_partition"


class Warehouse:
    """Transactional access to the tables under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._thread = threading.local()
        self._newest_seen = 0
        # Parts are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=32)(self._scan)

    @property
    def version(self) -> int:
        """The latest committed version or, inside a transaction, the pending version."""
        return self._state()["version"]

    def has(self, table: Table) -> bool:
        return table.name in self._state()["tables"]

    def read(self, table: Table, after_version: int = 0) -> DataFrame:
        """Read a table, or only the rows written after ``after_version``. A table that was never written is empty."""
        parts = [part for part in self._parts(table) if part["version"] > after_version]
        return self._read_parts(table, parts).drop(*_ORIGIN)

    def bookmark(self, table: Table) -> str:
        """Return a fingerprint of the table's current state, for incremental reads with ``read_since``."""
        return _parts_fingerprint(self._parts(table))

    def read_since(self, table: Table, bookmark: str | None) -> DataFrame | None:
        """Read the rows appended since ``bookmark``. Return None if it is None or earlier rows have been rewritten."""
        parts = self._parts(table)
        offset = int(bookmark.partition(":")[0]) if bookmark else 0
        return (
            self._read_parts(table, parts[offset:]).drop(*_ORIGIN)
            if _parts_fingerprint(parts[:offset]) == bookmark
            else None
        )

    def append(self, table: Table, df: DataFrame) -> None:
        with self.transaction():
            self._set_parts(table, [*self._parts(table), self._write(table, df)])

    def append_missing(self, table: Table, df: DataFrame, key: list[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(table, df.join(self.read(table).select(*key), key, "left_anti"))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        with self.transaction():
            self._set_parts(table, [self._write(table, df)])

    def rewrite(
        self,
        table: Table,
        find_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to each partition of a part in which ``find_rows`` matches a row, preserving the layout.

        Partitions follow the table's finest-grained layout; an unpartitioned table has one per part. The transformed
        rows are written as a new part. Fully rewritten parts are dropped from the table, while partially rewritten
        parts record under ``moved`` the directory that lists their rewritten partitions.
        """
        with self.transaction():
            if not (parts := self._parts(table)):
                return
            affected_df = materialize(
                find_rows(self._read_parts(table, parts)).select(*_ORIGIN).distinct()
            )
            if not (affected_parts := _filter_matching_parts(affected_df, parts)):
                return
            new_parts, retained_parts = [], []
            for layout in sorted(
                {tuple(part["partition_by"]) for part in affected_parts}
            ):
                layout_df = self._read_parts(
                    table,
                    [
                        part
                        for part in affected_parts
                        if tuple(part["partition_by"]) == layout
                    ],
                )
                df = (
                    join_materialized_lookup(
                        layout_df, affected_df, _ORIGIN, "left_semi"
                    )
                    if _partition_columns(table)
                    else layout_df
                )
                new_parts.append(
                    self._write(table.laid_out_by(layout), transform(df.drop(*_ORIGIN)))
                )
            if _partition_columns(table):
                partitions_df = (
                    self._read_parts(table, affected_parts).select(*_ORIGIN).distinct()
                )
                retained_parts = _filter_matching_parts(
                    partitions_df.join(affected_df, list(_ORIGIN), "left_anti"),
                    affected_parts,
                )
            if retained_parts:
                folder = f"{table.name}/_moved/v{self.version}-{uuid.uuid4().hex[:12]}"
                affected_df.write.parquet(f"{self.root}/{folder}")
                for part in retained_parts:
                    part["moved"] = [*part.get("moved", []), {"folder": folder}]
            self._set_parts(
                table,
                [
                    *(
                        part
                        for part in parts
                        if part not in affected_parts or part in retained_parts
                    ),
                    *new_parts,
                ],
            )

    def repartition(self, table: Table) -> None:
        """Compact the parts whose partitioning differs from ``table.partition_by`` into one part that matches it."""
        with self.transaction():
            parts = self._parts(table)
            if mismatched_parts := [
                part
                for part in parts
                if tuple(part["partition_by"]) != table.partition_by
            ]:
                compacted_part = self._write(
                    table, self._read_parts(table, mismatched_parts)
                )
                self._set_parts(
                    table,
                    [
                        *(part for part in parts if part not in mismatched_parts),
                        compacted_part,
                    ],
                )

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a table without copying it. The data is only read, and must not change."""
        with self.transaction():
            base_path = Folder(self.spark, str(path)).location
            self._set_parts(
                table,
                [
                    {
                        "home": base_path,
                        "folder": "",
                        "partition_by": [],
                        "version": self.version,
                    }
                ],
            )

    def branch(self, table: Table, source_warehouse: "Warehouse") -> None:
        """Shallow-clone a table from another warehouse. Later changes to the clone do not affect the original."""
        with self.transaction():
            base_path = Folder(
                self.spark, f"{source_warehouse.root}/{table.name}"
            ).location
            root = Folder(self.spark, source_warehouse.root).location
            parts = [
                {"home": base_path, **part, "version": self.version}
                for part in source_warehouse._parts(table)
            ]
            for part in parts:
                if "moved" in part:
                    part["moved"] = [{"root": root, **entry} for entry in part["moved"]]
            self._set_parts(table, parts)

    def progress(self, name: str) -> int | str | None:
        """Return the last position recorded under ``name``, or None if there is none."""
        return self._state()["progress"].get(name)

    def record_progress(self, name: str, position: int | str) -> None:
        """Record a job's position. Call this inside the job's transaction so that reruns can skip committed work."""
        with self.transaction():
            self._state()["progress"][name] = position

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or none if it raises.

        The block reads its own writes, and a nested transaction joins the outer one.
        """
        if getattr(self._thread, "pending", None):
            yield
            return
        committed_state = self._state()
        initial_state = {**committed_state, "version": committed_state["version"] + 1}
        pending_state = self._thread.pending = copy.deepcopy(initial_state)
        try:
            yield
            if pending_state != initial_state:
                self._commit(pending_state)
        finally:
            self._thread.pending = None

    def together(self, *steps: Callable[[], object]) -> list:
        """Run steps that write different tables as concurrent Spark jobs, in one transaction; return their results."""

        def run_step(step: Callable[[], object], pending_state: dict) -> object:
            self._thread.pending = pending_state
            return step()

        with self.transaction(), ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(run_step), s, self._state()
                )
                for s in steps
            ]
            return [future.result() for future in futures]

    def _commit(self, state: dict) -> None:
        self._commits.create_text(
            _commit_file_name(state["version"]), json.dumps(state)
        )

    def _state(self) -> dict:
        if pending_state := getattr(self._thread, "pending", None):
            return pending_state
        # Versions are consecutive, so an exponential search finds the latest without listing the directory.
        latest_version, step = self._newest_seen, 1
        while step:
            if self._commits.exists(_commit_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        self._newest_seen = latest_version
        if latest_version == 0:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._commits.read_text(_commit_file_name(latest_version)))

    def _parts(self, table: Table) -> list[dict]:
        return self._state()["tables"].get(table.name, [])

    def _set_parts(self, table: Table, parts: list[dict]) -> None:
        self._thread.pending["tables"][table.name] = parts

    def _write(self, table: Table, df: DataFrame) -> dict:
        folder = f"batch=v{self.version}-{uuid.uuid4().hex[:12]}"
        df = df.withColumns(
            {name: derive() for name, derive in table.derived.items()}
        ).select(table.columns)
        if table.partition_by:
            # Rebalancing avoids small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *table.partition_by).sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
        writer = df.write.options(**table.write_options).partitionBy(
            *table.partition_by
        )
        writer.parquet(f"{self.root}/{table.name}/{folder}")
        return {
            "folder": folder,
            "partition_by": list(table.partition_by),
            "version": self.version,
        }

    def _read_parts(self, table: Table, parts: list[dict]) -> DataFrame:
        """Read parts with one scan per base path and layout, tagging each row with its part and partition."""
        folder_groups = defaultdict(list)
        for part in parts:
            folder_groups[part.get("home"), tuple(part["partition_by"])].append(
                part["folder"]
            )
        superseded = tuple(
            file for part in parts for file in part.get("superseded", [])
        )
        scans = [
            self._scan(table, base_path, layout, tuple(folders), superseded)
            for (base_path, layout), folders in folder_groups.items()
        ]
        if scans:
            return self._without_moved(reduce(DataFrame.unionByName, scans), parts)
        if table.ddl is None:
            raise LookupError(f"{table.name} has not been written")
        return empty_table(self.spark, table)

    def _without_moved(self, df: DataFrame, parts: list[dict]) -> DataFrame:
        paths = {
            f"{entry.get('root', self.root)}/{entry['folder']}"
            for part in parts
            for entry in part.get("moved", [])
        }
        if not paths:
            return df
        moved_df = self.spark.read.schema(
            f"{_FOLDER} string, {_PARTITION} bigint"
        ).parquet(*sorted(paths))
        return df.join(moved_df, list(_ORIGIN), "left_anti")

    def _scan(
        self,
        table: Table,
        base_path: str | None,
        layout: tuple[str, ...],
        folders: tuple[str, ...],
        superseded: tuple,
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl) if table.ddl else self.spark.read
        base_path = base_path or f"{self.root}/{table.name}"
        if folders == ("",):
            df = reader.parquet(base_path)
            folder_col = F.lit("")
            file_col = F.col("_metadata.file_path")
        else:
            df = reader.option("basePath", base_path).parquet(
                *[f"{base_path}/{name}" for name in folders]
            )
            # Partition discovery adds no batch column if the parts contain no files.
            folder_col = (
                F.concat(F.lit("batch="), "batch")
                if "batch" in df.columns
                else F.lit("")
            )
            file_col = F.substring_index("_metadata.file_path", "/batch=", -1)
        if superseded:
            # Legacy warehouses track rewrites per file. Exclude those files so that deleted rows do not reappear.
            df = df.filter(~file_col.isin(*superseded))
        restored_cols = {
            name: derive()
            for name, derive in table.derived.items()
            if name not in layout
        }
        if "source" in layout:
            # An empty partition value is read back as null. Stored sources are never null, so restore ''.
            restored_cols["source"] = F.coalesce("source", F.lit(""))
        # Hash collisions are harmless: the colliding partitions are just rewritten together.
        partition_hash = F.xxhash64(F.lit(0), *_partition_columns(table)).alias(
            _PARTITION
        )
        return (
            df.withColumns(restored_cols)
            .select(*table.columns, folder_col.alias(_FOLDER), partition_hash)
            .drop("batch")
        )


def _partition_columns(table: Table) -> list[Column]:
    """Return the partition expressions of the table's finest-grained layout, regardless of how it is stored."""
    layouts = [
        table,
        *(alternate for alternate in ALTERNATE_LAYOUTS if alternate.name == table.name),
    ]
    finest = max(layouts, key=lambda layout: len(layout.partition_by))
    return [
        finest.derived[name]() if name in finest.derived else F.col(name)
        for name in finest.partition_by
    ]


def _filter_matching_parts(df: DataFrame, parts: list[dict]) -> list[dict]:
    folders = {folder for (folder,) in df.select(_FOLDER).distinct().collect()}
    return [part for part in parts if part["folder"] in folders]


def _parts_fingerprint(parts: list[dict]) -> str:
    return f"{len(parts)}:{hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:16]}"


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
