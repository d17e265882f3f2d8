"""Table lookup by name, in either a warehouse or a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import ARCHIVE, FEED_SNAPSHOTS, SKIPPED_SNAPSHOTS, Table
from feedloom.sources.filesystem import Folder
from feedloom.sources.tables import read_parquet
from feedloom.sources.warehouse import Warehouse


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. In a warehouse, ``FEED_SNAPSHOTS`` resolves to the ingested bodies."""
    warehouse = Warehouse(spark, root)
    if warehouse.version:
        # The transaction pins all reads to one version, and commits nothing because it is read-only.
        with warehouse.transaction():
            return [_read_stored(warehouse, table) for table in tables]
    return [read_parquet(spark, _parquet_path(root, table), table) for table in tables]


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    return read_tables(spark, root, table)[0]


def register_external_tables(warehouse: Warehouse, root: str, *tables: Table) -> None:
    """Initialize tables in ``warehouse`` from those that exist under ``root``, without copying data."""
    source_warehouse = Warehouse(warehouse.spark, root)
    with warehouse.transaction():
        for table in tables:
            if source_warehouse.has(table):
                warehouse.branch(table, source_warehouse)
            elif Folder(warehouse.spark, _parquet_path(root, table)).exists():
                warehouse.adopt(table, _parquet_path(root, table))


def read_stored_bodies(warehouse: Warehouse) -> DataFrame:
    """Read all ingested bodies, both archived and skipped, with their ``byte_count``."""
    return warehouse.read(ARCHIVE).unionByName(warehouse.read(SKIPPED_SNAPSHOTS))


def _read_stored(warehouse: Warehouse, table: Table) -> DataFrame:
    if table is FEED_SNAPSHOTS and warehouse.has(ARCHIVE):
        return read_stored_bodies(warehouse).select(table.columns)
    return warehouse.read(table)


def _parquet_path(root: str, table: Table) -> str:
    return f"{root}/{table.name}.parquet"
