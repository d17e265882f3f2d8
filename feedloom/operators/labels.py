"""Maintain and apply the category map, which maps each publisher's labels to the shared categories.

Labels match exactly: case, whitespace and Unicode form are significant, and '' is a valid label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ordered import assign_surrogate_keys, first_per_group
from feedloom.schemas import CATEGORY_MAP, LABEL_EDITS, MAX_LABEL_LENGTH

LABEL = ["source", "raw_category"]


def get_mapped_labels(category_map: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the labels that map to an existing category, with their ``category_id``."""
    return category_map.join(categories, "category_id", "left_semi").select(
        *LABEL, "category_id"
    )


def categorize_news(news: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``news`` to ``labels`` to add ``category_id``. Rows without a matching label are dropped."""
    return news.join(labels, LABEL)


def get_distinct_labels(news: DataFrame) -> DataFrame:
    """Return each source's distinct labels."""
    return news.select(*LABEL).distinct()


def count_news_by_label(news: DataFrame) -> DataFrame:
    return news.groupBy(*LABEL).agg(F.count("*").alias("news_count"))


def build_missing_map_rows(category_map: DataFrame, news: DataFrame) -> DataFrame:
    """Build map rows for the labels in ``news`` that the map lacks. Their category is null until a curator sets it."""
    candidate_labels = get_distinct_labels(news).withColumn(
        "category_id", F.lit(None).cast("long")
    )
    return _assign_map_ids(category_map, candidate_labels)


def validate_edits(edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason``, null for valid edits. A null category unmaps the label."""
    known_categories = categories.select("category_id", F.lit(True).alias("known"))
    reason = (
        F.when(F.col("source").isNull(), "null_source")
        .when(F.col("raw_category").isNull(), "null_label")
        .when(F.char_length("raw_category") > MAX_LABEL_LENGTH, "long_label")
        .when(
            F.col("category_id").isNotNull() & F.col("known").isNull(),
            "unknown_category",
        )
    )
    return (
        edits.distinct()
        .join(known_categories, "category_id", "left")
        .select(*LABEL_EDITS.columns, reason.alias("reason"))
    )


def valid_edits(edits: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        validate_edits(edits, categories)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each label by ``edit_ts``, breaking ties by arrival order (``edit_id``)."""
    return first_per_group(edits, LABEL, [F.desc("edit_ts"), F.desc("edit_id")])


def upsert_label_decisions(category_map: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert one decision per label into the map. Existing labels keep their ``map_id``, and new ones are inserted."""
    updates = decisions.select(*LABEL, F.struct("category_id").alias("decision"))
    category_id = F.coalesce("decision", F.struct("category_id"))["category_id"]
    updated = category_map.join(updates, LABEL, "left").withColumn(
        "category_id", category_id
    )
    inserted = _assign_map_ids(category_map, decisions.select(*LABEL, "category_id"))
    return updated.select(CATEGORY_MAP.columns).unionByName(inserted)


def diff_category_maps(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return the rows of ``new_map``, each with its ``action``: 'inserted', 'updated' or 'kept'."""
    old_values = old_map.select(*LABEL, F.struct("category_id").alias("before"))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.category_id").eqNullSafe(F.col("category_id")), "kept")
        .otherwise("updated")
    )
    return new_map.join(old_values, LABEL, "left").select(
        *CATEGORY_MAP.columns, action.alias("action")
    )


def _assign_map_ids(category_map: DataFrame, labels: DataFrame) -> DataFrame:
    new_labels = labels.join(category_map, LABEL, "left_anti")
    with_ids = assign_surrogate_keys(
        new_labels, category_map, "map_id", order=["raw_category"], within=["source"]
    )
    return with_ids.select(CATEGORY_MAP.columns)
