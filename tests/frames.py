"""Helpers for building small test inputs and injecting warehouse failures."""

from collections.abc import Iterable
from email.utils import formatdate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from feedloom.schemas import FEED_SNAPSHOTS, Table
from feedloom.sources.warehouse import Warehouse
from tests.odd_tables import write_table


def create_df(
    spark: SparkSession, schema: Table | str, data: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, cached so that later reads do not start Python workers."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(data), 2), ddl
    ).cache()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, ddl: str, values: Iterable
) -> list:
    inputs = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in create_df(spark, ddl, inputs).select(expression).collect()
    ]


def create_snapshots_df(spark: SparkSession, *bodies: str | bytes) -> DataFrame:
    """Create one snapshot row per body, named by its zero-padded index."""
    encoded = [body.encode() if isinstance(body, str) else body for body in bodies]
    return create_df(
        spark,
        FEED_SNAPSHOTS,
        [(f"{index:02}", "alpha", 0, body) for index, body in enumerate(encoded)],
    )


def rss(*items: tuple[str, str, int]) -> bytes:
    """Build an RSS feed from ``(label, title, timestamp)`` tuples."""
    items_xml = "".join(
        f"<item><category>{label}</category><title>{title}</title>"
        f"<pubDate>{formatdate(ts, usegmt=True)}</pubDate></item>"
        for label, title, ts in items
    )
    return f"<rss><channel>{items_xml}</channel></rss>".encode()


def seed(
    store: Warehouse, folder: Path, rows_by_table: dict[Table, list[tuple]]
) -> None:
    """Seed warehouse tables with the given rows, writing the data files under ``folder``."""
    for table, table_rows in rows_by_table.items():
        store.adopt(table, write_table(folder / "seed" / table.name, table, table_rows))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


class CrashingWarehouse(Warehouse):
    """Warehouse that allows ``commits`` commits, then crashes with the next one's data written but uncommitted."""

    def __init__(self, store: Warehouse, commits: int = 0):
        super().__init__(store.spark, store.root)
        self.commits_left = commits

    def _commit(self, state: dict) -> None:
        if self.commits_left == 0:
            raise SimulatedCrash
        self.commits_left -= 1
        super()._commit(state)
