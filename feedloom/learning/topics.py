"""Topic discovery: cluster the news by TF-IDF vector and compare the clusters with the existing categories."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import story_terms
from feedloom.operators.ordered import top_per_group
from feedloom.schemas import Table
from feedloom.scratch import materialize, materialize_with_metrics
from feedloom.sources.tables import empty_table

TOPICS = Table(
    "topics",
    "topic_id int, top_terms string, news_count bigint, unmapped_count bigint, category_id bigint, "
    "category_name string, category_share double, proposal string",
)

TERM_BUCKETS = 2**16
TERMS_PER_TOPIC = 10
# Clusters whose centroids have at least this cosine similarity are fragments of one topic and are merged.
TOPIC_SIMILARITY_THRESHOLD = 0.8


def discover_topics(
    news: DataFrame, categories: DataFrame, topic_count: int = 24, seed: int = 42
) -> DataFrame:
    """Return up to ``topic_count`` topics, numbered largest first, each with its top terms, category and ``proposal``.

    ``news`` has a ``category_id`` (null if unmapped) that is not used for clustering. ``category_share`` is the most
    frequent category's share of the topic's mapped news. The proposal is 'new_category' if most of the topic's news is
    unmapped, 'mixed' if no category has a majority of the mapped news, 'split' if the majority category also
    dominates a larger topic, and 'covered' otherwise.

    All terms are used, weighted by IDF. News whose terms each occur in only one document or in all of them has a zero
    vector and cannot be clustered. It is counted in a final 'unassigned' row, so the counts sum to the total.
    """
    documents = news.select(
        "category_id", F.array_distinct(story_terms()).alias("terms")
    )
    documents, (news_count,) = materialize_with_metrics(documents, F.count("*"))
    if not news_count:
        return empty_table(news.sparkSession, TOPICS)
    clustered = materialize(_assign_clusters(documents, topic_count, seed))
    topics = _compare_with_categories(clustered).join(
        _top_terms(clustered, news_count), "cluster", "left"
    )
    return (
        topics.fillna("", ["top_terms"])
        .join(categories, "category_id", "left")
        .select(TOPICS.columns)
    )


def _assign_clusters(documents: DataFrame, topic_count: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column, which is null for documents with an all-zero TF-IDF vector."""
    tf_df = HashingTF(
        numFeatures=TERM_BUCKETS, binary=True, inputCol="terms", outputCol="counts"
    ).transform(documents)
    tfidf_df = (
        IDF(minDocFreq=2, inputCol="counts", outputCol="features")
        .fit(tf_df)
        .transform(tf_df)
    )
    is_nonzero = F.coalesce(
        F.array_max(F.unwrap_udt("features")["values"]) > 0, F.lit(False)
    )
    vectors = tfidf_df.filter(is_nonzero)
    unassigned = tfidf_df.filter(~is_nonzero).select(
        *documents.columns, F.lit(None).cast("int").alias("cluster")
    )
    if vectors.isEmpty():
        return unassigned
    model = KMeans(k=topic_count, distanceMeasure="cosine", maxIter=12, seed=seed).fit(
        vectors
    )
    merged_cluster = F.lit(_group_similar_centroids(np.array(model.clusterCenters())))[
        F.col("prediction")
    ]
    return (
        model.transform(vectors)
        .select(*documents.columns, merged_cluster.alias("cluster"))
        .union(unassigned)
    )


def _group_similar_centroids(centroids: np.ndarray) -> list[int]:
    """Map each unit-length centroid to the lowest index in its connected component of similar centroids."""
    component_ids = np.arange(len(centroids))
    for i, j in np.argwhere(centroids @ centroids.T >= TOPIC_SIMILARITY_THRESHOLD):
        min_id, max_id = sorted(component_ids[[i, j]])
        component_ids[component_ids == max_id] = min_id
    return component_ids.tolist()


def _top_terms(clustered: DataFrame, news_count: int) -> DataFrame:
    term_counts = (
        clustered.select("cluster", F.explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .count()
    )
    doc_frequency = F.sum("count").over(Window.partitionBy("term"))
    # Favour terms that are frequent in the topic, rare overall and concentrated in this topic rather than others.
    weight = (
        F.col("count")
        * F.log(news_count / doc_frequency)
        * F.col("count")
        / doc_frequency
    )
    candidate_terms = term_counts.withColumn("weight", weight).filter(
        "count > 1 AND weight > 0"
    )
    ranked_terms = top_per_group(
        candidate_terms,
        ["cluster"],
        [F.desc("weight"), "term"],
        TERMS_PER_TOPIC,
        "rank",
    )
    joined_terms = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], ", "
    )
    return ranked_terms.groupBy("cluster").agg(joined_terms.alias("top_terms"))


def _compare_with_categories(clustered: DataFrame) -> DataFrame:
    count = F.col("count")
    is_mapped = F.col("category_id").isNotNull()
    cluster_stats = (
        clustered.groupBy("cluster", "category_id")
        .count()
        .groupBy("cluster")
        .agg(
            F.sum(count).alias("news_count"),
            F.sum(F.when(is_mapped, 0).otherwise(count)).alias("unmapped_count"),
            F.min_by(
                "category_id", F.when(is_mapped, F.struct(-count, "category_id"))
            ).alias("category_id"),
            (F.max(F.when(is_mapped, count)) / F.sum(F.when(is_mapped, count))).alias(
                "category_share"
            ),
        )
    )
    is_unassigned = F.col("cluster").isNull()
    size_window = Window.orderBy(is_unassigned, F.desc("news_count"), "cluster")
    is_mostly_unmapped = 2 * F.col("unmapped_count") > F.col("news_count")
    has_majority_category = ~is_mostly_unmapped & (F.col("category_share") > 0.5)
    proposal = (
        F.when(is_unassigned, "unassigned")
        .when(is_mostly_unmapped, "new_category")
        .when(~has_majority_category, "mixed")
        .when(
            F.row_number().over(
                size_window.partitionBy("category_id", has_majority_category)
            )
            > 1,
            "split",
        )
        .otherwise("covered")
    )
    return cluster_stats.withColumns(
        {"topic_id": F.row_number().over(size_window), "proposal": proposal}
    )
