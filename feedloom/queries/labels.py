"""Queries on publishers' labels and their mapping to shared categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.analytics import curation, tags, upkeep
from feedloom.operators import labels
from feedloom.plans import labels as label_jobs
from feedloom.queries.inputs import (
    read_for_configured_sources,
    read_mapped_labels,
    create_temp_warehouse,
)
from feedloom.schemas import CATEGORIES, CATEGORY_MAP, FEED_ENTRIES, LABEL_EDITS, NEWS
from feedloom.sources.catalog import read_table, read_tables


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct labels used by each source."""
    return labels.get_distinct_labels(read_table(spark, folder, NEWS))


def register_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label map after inserting any labels from the news table that it is missing."""
    store = create_temp_warehouse(spark, folder, NEWS, CATEGORY_MAP)
    original_map = store.read(CATEGORY_MAP)
    version = store.version
    label_jobs.register_labels(store)
    new_rows = store.read(CATEGORY_MAP, after_version=version)
    return original_map.withColumn("is_new", F.lit(False)).unionByName(
        new_rows.withColumn("is_new", F.lit(True))
    )


def apply_label_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label map after upserting the curators' edits, with the action applied to each row."""
    store = create_temp_warehouse(spark, folder, CATEGORY_MAP, CATEGORIES)
    original_map = store.read(CATEGORY_MAP)
    label_jobs.apply_label_edits(store, read_table(spark, folder, LABEL_EDITS))
    return labels.diff_category_maps(original_map, store.read(CATEGORY_MAP))


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List unmapped labels for curator review, ranked by the number of news rows excluded from the mart."""
    mapping_tables = read_tables(spark, folder, CATEGORY_MAP, CATEGORIES)
    return curation.find_unmapped_labels(
        read_for_configured_sources(spark, folder, NEWS), *mapping_tables
    )


def mart_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of news included in the mart per configured source and month."""
    return upkeep.compute_mart_coverage(
        read_for_configured_sources(spark, folder, NEWS),
        read_mapped_labels(spark, folder),
    )


def categorize_at_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Return each news row with its label's category as of publication time."""
    news, category_map = read_tables(spark, folder, NEWS, CATEGORY_MAP)
    return curation.categorize_at_publication(
        news, category_map, _read_valid_edits(spark, folder)
    )


def remap_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the news rows that would change category if the pending edits were applied."""
    latest_edits = labels.get_latest_edits(_read_valid_edits(spark, folder))
    return curation.compute_remap_impact(
        read_for_configured_sources(spark, folder, NEWS),
        read_mapped_labels(spark, folder),
        latest_edits,
    )


def suggest_label_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for each unmapped label based on mapped labels with the same normalized form."""
    return curation.suggest_label_mappings(
        read_table(spark, folder, NEWS), read_mapped_labels(spark, folder)
    )


def sample_label_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a few random headlines per unmapped label to help curators choose its category."""
    return curation.sample_label_examples(
        *read_tables(spark, folder, NEWS, CATEGORY_MAP)
    )


def secondary_tag_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many stories each category misses because only an item's first tag is used."""
    entries, categories = read_tables(spark, folder, FEED_ENTRIES, CATEGORIES)
    return tags.compute_secondary_tag_coverage(
        entries, read_mapped_labels(spark, folder), categories
    )


def propagate_label_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate categories from mapped tags to all tags connected to them by co-occurrence in entries."""
    return tags.propagate_label_categories(
        read_table(spark, folder, FEED_ENTRIES), read_mapped_labels(spark, folder)
    )


def _read_valid_edits(spark: SparkSession, folder: str) -> DataFrame:
    return labels.valid_edits(*read_tables(spark, folder, LABEL_EDITS, CATEGORIES))
