"""Upserts into the table that holds the current version of each story."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.stories import (
    get_incoming_versions,
    upsert_story_versions,
    get_latest_stored_versions,
)
from feedloom.schemas import CURRENT_STORIES, FILE_CHECKS, NEWS
from feedloom.sources.warehouse import Warehouse


def upsert_stories(store: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert staged entries into the story table, initializing it from the news table on first use.

    Returns the table with an ``action`` column giving each row's outcome: 'inserted', 'updated' or 'kept'.
    """
    if not store.has(CURRENT_STORIES):
        _commit_story_versions(store, get_latest_stored_versions(store.read(NEWS)))
    commit_version = _commit_story_versions(
        store, get_incoming_versions(entries, store.read(FILE_CHECKS))
    )
    action = (
        F.when(F.col("inserted_in") == commit_version, "inserted")
        .when(F.col("updated_in") == commit_version, "updated")
        .otherwise("kept")
    )
    return (
        store.read(CURRENT_STORIES)
        .withColumn("action", action)
        .drop("inserted_in", "updated_in")
    )


def _commit_story_versions(store: Warehouse, story_versions: DataFrame) -> int:
    with store.transaction():
        store.replace(
            CURRENT_STORIES,
            upsert_story_versions(
                store.read(CURRENT_STORIES), story_versions, store.version
            ),
        )
        return store.version
