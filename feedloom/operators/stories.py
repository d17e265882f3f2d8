"""Maintain one current row per story, keyed by source and exact link.

Unlike the watermark-based load, this keeps late-arriving and same-second entries and applies revisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.checks import get_passed_file_ids
from feedloom.operators.entries import build_quarantine_conditions, with_label
from feedloom.operators.ordered import first_per_group

STORY_KEY = ["source", "link"]
_VALUE_COLUMNS = ("file_id", "raw_category", "title", "description", "pub_ts")


def filter_rows_with_link(df: DataFrame) -> DataFrame:
    """Return the rows that identify a story, i.e. whose link is neither null nor empty."""
    return df.filter(F.col("link") != "")


def get_latest_stored_versions(news: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each story."""
    return first_per_group(
        filter_rows_with_link(news), STORY_KEY, [F.desc("news_id")]
    ).select(*STORY_KEY, *_VALUE_COLUMNS)


def get_latest_story_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by story key, keeping the latest in load order."""
    return first_per_group(
        filter_rows_with_link(entries), STORY_KEY, [F.desc("file_id"), "pos"]
    )


def get_incoming_versions(entries: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each story's latest entry that is valid without inherited values and whose file passed all checks."""
    valid_entries = with_label(entries).filter(
        ~F.greatest(*build_quarantine_conditions(F.col("pub_ts")).values())
    )
    return get_latest_story_entries(
        valid_entries.join(get_passed_file_ids(checks), "file_id", "left_semi")
    ).select(*STORY_KEY, *_VALUE_COLUMNS)


def upsert_story_versions(
    current: DataFrame, incoming: DataFrame, version: int
) -> DataFrame:
    """Insert new stories and update existing ones from later files. Incoming nulls do not overwrite current values.

    ``inserted_in`` is set to ``version`` on inserted rows, and ``updated_in`` on both inserted and updated rows.
    """
    merged = current.join(
        incoming.select(*STORY_KEY, F.struct(*_VALUE_COLUMNS).alias("new")),
        STORY_KEY,
        "full",
    )
    should_upsert = F.col("file_id").isNull() | (
        F.col("new.file_id") > F.col("file_id")
    )
    version_lit = F.lit(version).cast("long")
    return merged.select(
        *STORY_KEY,
        *[
            F.coalesce(F.when(should_upsert, F.col("new")[name]), name).alias(name)
            for name in _VALUE_COLUMNS
        ],
        F.coalesce("inserted_in", version_lit).alias("inserted_in"),
        F.when(should_upsert, version_lit)
        .otherwise(F.col("updated_in"))
        .alias("updated_in"),
    )
