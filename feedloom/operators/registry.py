"""Helpers for working with the configured sources as a table or as an ordered list of names."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collect_source_names(feed_sources: DataFrame) -> list[str]:
    """Collect the source names in configured order to build the mart's columns. Other consumers join to the table."""
    return [
        source
        for _, source in sorted(feed_sources.select("list_pos", "source").collect())
    ]


def source_array(sources: Sequence[str]) -> Column:
    """Return the source names as a single array literal, regardless of their number."""
    if isinstance(sources, str) or len(set(sources)) != len(sources):
        raise ValueError("sources must be a list of distinct names")
    return F.from_json(F.lit(json.dumps(list(sources))), "array<string>")


def create_source_table(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Create a DataFrame with ``list_pos`` and ``source`` columns from the source names."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(source_array(sources)).alias("list_pos", "source")
    )


def filter_configured_sources(df: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Return the rows whose source is in ``feed_sources``."""
    return df.join(feed_sources.select("source"), "source", "left_semi")
