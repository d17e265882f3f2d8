"""Batch and streaming readers for declared tables stored as plain Parquet."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_lookup
from feedloom.schemas import NEWS, Table
from feedloom.sources.filesystem import Folder


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path).select(table.columns)


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer knows is empty, so it can eliminate joins."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{table.ddl}>>")))
        .limit(0)
    )


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more per-source DataFrames, adding a ``source`` column. Rows are not deduplicated."""
    tagged_dfs = [
        df.withColumn("source", F.lit(source)) for source, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_source_tables(
    spark: SparkSession, root: str, source_tables_df: DataFrame
) -> DataFrame:
    """Read per-source news tables, each a subdirectory of ``root``, in a single scan.

    ``source_tables_df`` maps each requested ``source`` to its ``table`` name. Missing tables are ignored.
    """
    empty_df = empty_table(spark, NEWS)
    folder = Folder(spark, root)
    if not folder.exists():
        return empty_df
    raw_df = (
        spark.read.schema(empty_df.drop("source").schema)
        .option("recursiveFileLookup", True)
        .parquet(root)
    )
    encoded_name = F.split("_metadata.file_path", "/+")[
        len(re.split("/+", folder.location.rstrip("/")))
    ]
    tagged_df = raw_df.withColumn(
        "table", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    )
    return join_lookup(
        tagged_df, source_tables_df.select("source", "table"), ["table"]
    ).select(NEWS.columns)
