"""Category reports based on secondary tags (all tags after an item's first), which the load ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.stories import STORY_KEY, get_latest_story_entries
from feedloom.scratch import materialize

_TAG_KEY = ["source", "tag"]
_HOPS_PER_CHECKPOINT = 16


def compute_secondary_tag_coverage(
    entries: DataFrame, labels: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the stories that map to each category by their first tag, by any tag, and only by a secondary tag.

    ``rescued_count`` includes only stories whose first tag does not map to any category.
    """
    stories = get_latest_story_entries(
        entries.select(*STORY_KEY, "file_id", "pos", "tags")
    )
    tag_lists = (
        _explode_tag_lists(stories)
        .join(labels.withColumnRenamed("raw_category", "tag"), _TAG_KEY)
        .groupBy("list_id", "weight")
        .agg(
            F.max(F.when(F.col("place") == 0, F.col("category_id"))).alias(
                "first_category"
            ),
            F.collect_set("category_id").alias("reached"),
        )
    )
    weight = F.col("weight")
    counts = (
        tag_lists.withColumn("category_id", F.explode("reached"))
        .groupBy("category_id")
        .agg(
            F.sum(
                F.when(F.col("first_category") == F.col("category_id"), weight)
            ).alias("first_tag_count"),
            F.sum(weight).alias("any_tag_count"),
            F.sum(F.when(F.col("first_category").isNull(), weight)).alias(
                "rescued_count"
            ),
        )
    )
    return categories.join(counts, "category_id", "left").fillna(0)


def propagate_label_categories(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate categories from mapped tags to co-occurring tags, one hop at a time, until no new tag is assigned.

    Each tag is assigned the category whose tags it co-occurs with most often. Votes are aggregated per tag list and
    category, so the cost is linear rather than quadratic in the length of a list.
    """
    tags = F.sort_array(F.array_except("tags", F.array(F.lit(None))))
    # Single-tag entries contribute no votes, so a null key lets them be deduplicated before the shuffle.
    entry_key = F.when(F.size(tags) > 1, F.struct("file_id", "pos"))
    tagged_entries = entries.select(
        "source", entry_key.alias("entry"), tags.alias("tags")
    ).distinct()
    all_tags = unassigned = materialize(
        _explode_tag_lists(tagged_entries).drop("place")
    )

    hops = 0
    assigned = frontier = labels.withColumnRenamed("raw_category", "tag").withColumn(
        "hops", F.lit(hops)
    )
    while not frontier.isEmpty():
        hops += 1
        joined = materialize(unassigned.join(frontier.drop("hops"), _TAG_KEY, "left"))
        unassigned = joined.filter(F.col("category_id").isNull()).drop("category_id")
        frontier = materialize(
            _vote_on_categories(
                unassigned, joined.dropna(subset="category_id")
            ).withColumn("hops", F.lit(hops))
        )
        assigned = assigned.unionByName(frontier)
        if hops % _HOPS_PER_CHECKPOINT == 0:
            assigned = materialize(assigned)
    return all_tags.select(*_TAG_KEY).distinct().join(assigned, _TAG_KEY, "left")


def _vote_on_categories(unassigned: DataFrame, frontier_tags: DataFrame) -> DataFrame:
    """Return the top-voted category for each unassigned tag that shares a list with a frontier tag.

    Ties are broken by the smallest category id.
    """
    list_votes = frontier_tags.groupBy("list_id", "category_id").agg(
        F.sum("weight").alias("votes")
    )
    tag_votes = (
        unassigned.join(list_votes, "list_id")
        .groupBy(*_TAG_KEY, "category_id")
        .agg(F.sum("votes").alias("votes"))
    )
    top_category = F.min_by("category_id", F.struct(-F.col("votes"), "category_id"))
    return tag_votes.groupBy(*_TAG_KEY).agg(top_category.alias("category_id"))


def _explode_tag_lists(df: DataFrame) -> DataFrame:
    """Explode each source's distinct tag lists into one row per ``tag``.

    ``place`` is the tag's position in the list, and ``weight`` is the number of input rows with that list.
    """
    tag_lists = df.groupBy("source", "tags").agg(F.count("*").alias("weight"))
    with_list_id = tag_lists.withColumn(
        "list_id", F.unhex(F.sha2(F.to_json(F.struct("source", "tags")), 256))
    )
    return with_list_id.select(
        "source", "list_id", "weight", F.posexplode("tags").alias("place", "tag")
    )
