"""Queries for integrity constraint checks and cascading deletes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import constraints
from feedloom.operators.constraints import Constraints
from feedloom.operators.labels import LABEL, count_news_by_label
from feedloom.plans.maintenance import delete_categories, delete_files
from feedloom.queries.inputs import create_temp_warehouse
from feedloom.schemas import (
    CATEGORIES,
    CATEGORY_MAP,
    FEED_ENTRIES,
    FEED_FILES,
    FILE_CHECKS,
    FILE_DELETIONS,
    LABEL_EDITS,
    MAX_LABEL_LENGTH,
    NEWS,
)
from feedloom.sources.catalog import read_table, read_tables

EDIT_RULES = Constraints(
    row_id="edit_id",
    not_null={
        "null_source": "source",
        "null_label": "raw_category",
        "null_category": "category_id",
    },
    max_length={"long_label": ("raw_category", MAX_LABEL_LENGTH)},
    unique={"duplicate_label": ("source", "raw_category")},
)
LEDGER_RULES = Constraints(row_id="file_id", unique={"duplicate_name": ("file_name",)})
ENTRY_RULES = Constraints(
    row_id="file_id", unique={"duplicate_pos": ("file_id", "pos")}
)

FOREIGN_KEYS = (
    (NEWS, FEED_FILES, "file_id"),
    (FILE_CHECKS, FEED_FILES, "file_id"),
    (FEED_ENTRIES, FEED_FILES, "file_id"),
    (CATEGORY_MAP, CATEGORIES, "category_id"),
    (LABEL_EDITS, CATEGORIES, "category_id"),
)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find label edits, ledger rows and staged files that violate a not-null, length or uniqueness constraint."""
    edits, files, entries = read_tables(
        spark, folder, LABEL_EDITS, FEED_FILES, FEED_ENTRIES
    )
    table_checks = (
        (LABEL_EDITS, edits.distinct(), EDIT_RULES),
        (FEED_FILES, files, LEDGER_RULES),
        (FEED_ENTRIES, entries, ENTRY_RULES),
    )
    violations = [
        constraints.find_constraint_violations(df, rules).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, df, rules in table_checks
    ]
    return reduce(DataFrame.unionByName, violations)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows for each referenced file or category id that is missing from its parent table."""
    orphan_counts = [
        constraints.count_missing_keys(
            *read_tables(spark, folder, child, parent), key
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(parent.name).alias("parent_table"),
            "*",
        )
        for child, parent, key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, orphan_counts)


def cascade_delete_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the news remaining after the file deletion requests are applied."""
    store = create_temp_warehouse(spark, folder, FEED_FILES, NEWS)
    delete_files(store, read_table(spark, folder, FILE_DELETIONS))
    return store.read(NEWS)


def cascade_delete_categories(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = ("Culture", "Editor's pick"),
) -> DataFrame:
    """Return the label mappings deleted with these categories and the count of news each leaves uncategorized."""
    removed_labels = delete_categories(
        create_temp_warehouse(spark, folder, CATEGORIES, CATEGORY_MAP), names
    )
    label_counts = removed_labels.join(
        count_news_by_label(read_table(spark, folder, NEWS)), LABEL, "left"
    ).fillna(0)
    return label_counts.select(
        *LABEL, "map_id", "category_id", "category_name", "news_count"
    )
