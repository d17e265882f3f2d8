"""Detect each body's feed format and parse it accordingly."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.entries import TEXT_FIELDS
from feedloom.operators.feeds import read_atom_feeds, read_feeds
from feedloom.operators.recovery import salvage_items
from feedloom.scratch import stage


def read_any_format(bodies: DataFrame) -> DataFrame:
    """Parse and stage the items of ``bodies`` (file_id, content), each with its ``origin``: 'rss', 'atom' or 'salvaged'.

    All bodies are parsed once as RSS. Only the few that are not valid RSS are retained for the fallback parsers.
    """
    parsed = read_feeds(bodies.withColumn("body", F.col("content")))
    parsed = stage(
        parsed.withColumn("body", F.when(F.col("status") != "ok", F.col("body"))),
        "rss-items",
    )

    def filter_by_status(status: str) -> DataFrame:
        return parsed.filter(F.col("status") == status).select(
            "file_id", F.col("body").alias("content")
        )

    def union_with_origin(**items_by_origin: DataFrame) -> DataFrame:
        columns = ("file_id", "pos", *TEXT_FIELDS, "pub_date")
        tagged_dfs = [
            df.select(*columns, F.lit(origin).alias("origin"))
            for origin, df in items_by_origin.items()
        ]
        return reduce(DataFrame.union, tagged_dfs)

    fallback_items = union_with_origin(
        atom=read_atom_feeds(filter_by_status("not_rss")),
        salvaged=salvage_items(filter_by_status("malformed")),
    )
    return union_with_origin(rss=parsed.dropna(subset="pos")).union(
        stage(fallback_items, "other-items")
    )
