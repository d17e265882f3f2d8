"""Reports for the curators who map publishers' labels to shared categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import normalize_text
from feedloom.functions.time import DAY, period_number
from feedloom.operators.labels import LABEL, count_news_by_label
from feedloom.operators.ordered import OrderedRows, top_per_group
from feedloom.scratch import materialize, stage


def find_unmapped_labels(
    news: DataFrame, category_map: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return labels that do not map to a known category, with the reason, ranked by news count within each source."""
    label_stats = news.groupBy(*LABEL).agg(
        F.count("*").alias("news_count"),
        F.min("pub_ts").alias("first_pub_ts"),
        F.max("pub_ts").alias("last_pub_ts"),
    )
    label_stats = materialize(label_stats)
    source_totals = label_stats.groupBy("source").agg(
        F.sum("news_count").alias("source_total")
    )
    reason = (
        F.when(F.col("map_id").isNull(), "unregistered")
        .when(F.col("category_id").isNull(), "unmapped")
        .otherwise("unknown_category")
    )
    share = (F.col("news_count") / F.col("source_total")).alias("source_share")
    unmapped = (
        label_stats.join(category_map, LABEL, "left")
        .join(categories, "category_id", "left_anti")
        .join(source_totals, "source")
        .select(
            *LABEL,
            reason.alias("reason"),
            "news_count",
            "first_pub_ts",
            "last_pub_ts",
            share,
        )
    )
    ranked = OrderedRows.of(
        unmapped, ["source"], [F.desc("news_count"), "raw_category"]
    ).row_number("label_rank")
    return ranked.rows.withColumn("label_rank", F.col("label_rank").cast("int"))


def categorize_at_publication(
    news: DataFrame, category_map: DataFrame, edits: DataFrame
) -> DataFrame:
    """Assign each news row the category from its label's latest edit at or before publication.

    Rows with no such edit fall back to the stored category. ``edits`` must be valid and deduplicated. The as-of join
    is keyed by label and day, so each row is compared only with the edit in effect at the start of its day and the
    edits made that day, rather than the label's full history.
    """
    join_keys = [*LABEL, "day"]
    news_with_day = news.select(
        *LABEL, "news_id", "pub_ts", period_number("pub_ts", DAY).alias("day")
    )
    edit = F.struct("edit_ts", "edit_id", "category_id").alias("edit")
    changes = edits.groupBy(*LABEL, "edit_ts").agg(F.max(edit).alias("edit"))
    changes = changes.select(*LABEL, period_number("edit_ts", DAY).alias("day"), "edit")

    prior_days_window = (
        Window.partitionBy(*LABEL)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_edits = (
        changes.unionByName(news_with_day.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("edit").alias("edit"))
        .withColumn("edit", F.max("edit").over(prior_days_window))
        .dropna(subset="edit")
    )
    next_edit_ts = F.lead("edit.edit_ts").over(
        Window.partitionBy(*join_keys).orderBy("edit.edit_ts")
    )
    # Staging gives Spark size statistics, so it can broadcast the intervals if small or split a skewed join if large.
    intervals = stage(
        day_start_edits.unionByName(changes).withColumn("until_ts", next_edit_ts),
        "edit-spans",
    ).alias("span")
    join_condition = [
        *[F.col(f"news.{name}") == F.col(f"span.{name}") for name in join_keys],
        F.col("edit.edit_ts") <= F.col("pub_ts"),
        F.col("until_ts").isNull() | (F.col("pub_ts") < F.col("until_ts")),
    ]
    stored_mappings = category_map.select(
        *LABEL, F.col("category_id").alias("stored_category_id")
    )
    category_id = F.when(F.col("edit").isNull(), F.col("stored_category_id")).otherwise(
        F.col("edit.category_id")
    )
    return (
        news_with_day.join(stored_mappings, LABEL, "left")
        .alias("news")
        .join(intervals, join_condition, "left")
        .withColumn("category_id", category_id)
        .select(
            "news.source",
            "news_id",
            "pub_ts",
            "stored_category_id",
            "edit.edit_id",
            "category_id",
        )
    )


def compute_remap_impact(
    news: DataFrame, labels: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Count the news rows and labels that ``decisions`` would move between each pair of categories.

    ``decisions`` must have one row per label. A null category means unmapped.
    """
    remapped_labels = (
        decisions.select(*LABEL, F.col("category_id").alias("new_category_id"))
        .join(labels.withColumnRenamed("category_id", "old_category_id"), LABEL, "left")
        .filter(~F.col("old_category_id").eqNullSafe(F.col("new_category_id")))
    )
    return (
        count_news_by_label(news)
        .join(remapped_labels, LABEL)
        .groupBy("old_category_id", "new_category_id")
        .agg(F.sum("news_count").alias("news_count"), F.count("*").alias("label_count"))
    )


def suggest_label_mappings(news: DataFrame, labels: DataFrame) -> DataFrame:
    """For each unmapped label, suggest the most common category among ``labels`` with the same normalized text."""
    normalized_label = normalize_text("raw_category").alias("form")
    votes = (
        labels.groupBy(normalized_label, "category_id")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("form") != "")
    )
    suggestions = votes.groupBy("form").agg(
        F.min_by("category_id", F.struct(-F.col("votes"), "category_id")).alias(
            "suggested_category_id"
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
    unmapped = (
        count_news_by_label(news)
        .join(labels, LABEL, "left_anti")
        .select("*", normalized_label)
    )
    return (
        unmapped.join(suggestions, "form", "left")
        .drop("form")
        .fillna(0, ["votes", "total_votes"])
    )


def sample_label_examples(
    news: DataFrame, category_map: DataFrame, per_label: int = 5, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of news for each unmapped label, with the label's row count as ``label_rows``.

    Rows are selected by a seeded hash of their key, so the sample does not depend on input partitioning.
    """
    unmapped = news.join(category_map.dropna(subset="category_id"), LABEL, "left_anti")
    sampled = top_per_group(
        unmapped,
        LABEL,
        [F.xxhash64(F.lit(seed), "source", "news_id"), "news_id"],
        per_label,
        "draw",
    )
    with_counts = sampled.join(count_news_by_label(unmapped), LABEL)
    return with_counts.select(
        "source",
        "news_id",
        "raw_category",
        "title",
        "pub_ts",
        F.col("news_count").alias("label_rows"),
    )
