"""Reports on headlines shared across publishers. A headline is a title normalized for case, spacing and punctuation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import normalize_text
from feedloom.functions.time import DAY, period_number
from feedloom.operators.distribution import join_lookup, join_materialized_lookup
from feedloom.operators.graphs import connected_components, page_rank
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link
from feedloom.scratch import materialize
from feedloom.settings import ROWS_PER_BLOCK


def deduplicate_headlines_by_source(news: DataFrame) -> DataFrame:
    """Return one row per non-empty headline and source, with its news count and first and last publication times."""
    by_source = news.groupBy(normalize_text("title").alias("headline"), "source").agg(
        F.count("*").alias("news_count"),
        F.min("pub_ts").alias("first_pub_ts"),
        F.max("pub_ts").alias("last_pub_ts"),
    )
    return by_source.filter(F.col("headline") != "")


def find_shared_headlines(news: DataFrame) -> DataFrame:
    """Return headlines published by more than one source, with the source that published each first."""
    headlines = (
        deduplicate_headlines_by_source(news)
        .groupBy("headline")
        .agg(
            F.count("*").alias("source_count"),
            F.sum("news_count").alias("news_count"),
            F.min(F.struct("first_pub_ts", "source"))["source"].alias("first_source"),
            F.min("first_pub_ts").alias("first_pub_ts"),
            F.max("last_pub_ts").alias("last_pub_ts"),
        )
    )
    return headlines.filter(F.col("source_count") > 1)


def compute_source_lead_lag(news: DataFrame, max_lag: int = DAY) -> DataFrame:
    """Per leader and follower, count the headlines the follower first published up to ``max_lag`` seconds later."""
    metrics = (
        F.count("*").alias("headline_count"),
        F.min("lag").alias("min_lag"),
        F.avg("lag").alias("mean_lag"),
    )
    return (
        find_leader_follower_pairs(news, max_lag)
        .groupBy("leader", "follower")
        .agg(*metrics)
    )


def find_leader_follower_pairs(news: DataFrame, max_lag: int = DAY) -> DataFrame:
    """Return ``leader``, ``follower`` and ``lag`` for each case of a source publishing a headline soon after another.

    Headlines are first deduplicated per source and grouped into time buckets of ``max_lag`` seconds. Followers are
    joined only to leaders in the same or the previous bucket. Widely syndicated headlines are salted to reduce skew,
    so that each task produces roughly ``ROWS_PER_BLOCK`` pairs.
    """
    spark = news.sparkSession
    join_keys = ["headline", "period"]
    period = period_number("first_pub_ts", max_lag).alias("period")
    first_published = materialize(
        deduplicate_headlines_by_source(news).select(
            "headline", period, "source", "first_pub_ts"
        )
    )
    leader_candidates = first_published.withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1))
    )
    num_salts = F.least(
        "count", F.ceil(F.col("count") * F.col("count") / ROWS_PER_BLOCK.of(spark))
    ).alias("salts")
    salt_counts = materialize(
        leader_candidates.groupBy(*join_keys)
        .count()
        .filter("count > 1")
        .select(*join_keys, num_salts)
    )

    followers = join_materialized_lookup(
        first_published.toDF(*join_keys, "follower", "follower_ts"),
        salt_counts,
        join_keys,
    )
    followers = followers.withColumn(
        "salt", F.pmod(F.xxhash64("follower"), F.col("salts"))
    ).drop("salts")
    leaders = join_materialized_lookup(
        leader_candidates.toDF(*join_keys, "leader", "leader_ts"),
        salt_counts,
        join_keys,
    )
    leaders = leaders.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).drop("salts")
    # An explicit partition count stops AQE from coalescing partitions whose input is small but whose output may be large.
    followers = followers.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys, "salt"
    )
    pairs = followers.join(leaders.hint("shuffle_hash"), [*join_keys, "salt"])
    lag = (F.col("follower_ts") - F.col("leader_ts")).alias("lag")
    return pairs.select("leader", "follower", lag).filter(
        F.col("lag").between(1, max_lag)
    )


def rank_source_influence(news: DataFrame) -> DataFrame:
    """Compute each source's PageRank over follower-to-leader edges weighted by headline count."""
    pair_counts = compute_source_lead_lag(news).select(
        "follower", "leader", "headline_count"
    )
    edges = materialize(pair_counts.toDF("node", "target", "weight"))
    ranks = page_rank(
        materialize(news.select(F.col("source").alias("node")).distinct()), edges
    )
    followed_counts = edges.groupBy(F.col("target").alias("source")).agg(
        F.sum("weight").alias("followed_count")
    )
    influence = ranks.toDF("source", "influence").join(
        followed_counts, "source", "left"
    )
    return influence.select("source", "followed_count", "influence").fillna(0)


def story_clusters(news: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Cluster news rows into stories, so that each story can be counted once.

    Two rows are connected if they have the same source and link, or the same headline within ``max_gap`` seconds.
    Each connected component is one story, identified by its earliest row.
    """
    news_with_burst = materialize(_with_burst_id(news, max_gap))
    # Connecting each burst to the smallest burst id for its link needs only one edge per burst.
    link_bursts = (
        filter_rows_with_link(news_with_burst)
        .select(*STORY_KEY, F.col("burst").alias("a"))
        .distinct()
    )
    root_bursts = (
        link_bursts.groupBy(*STORY_KEY)
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    components = connected_components(
        join_lookup(link_bursts, root_bursts.drop("last"), STORY_KEY).select("a", "b")
    )
    clustered = join_lookup(
        news_with_burst.drop("link"),
        components.withColumnRenamed("node", "burst"),
        ["burst"],
        "left",
    )
    story_id = F.coalesce("component", "burst").alias("story")
    clustered = materialize(clustered.select("source", "news_id", "pub_ts", story_id))

    first_row = F.min(F.struct("pub_ts", "source", "news_id"))
    stories = clustered.groupBy("story").agg(
        first_row["source"].alias("story_source"),
        first_row["news_id"].alias("story_news_id"),
        F.count("*").alias("story_size"),
        F.count_distinct("source").alias("source_count"),
    )
    singleton_defaults = {
        "story_source": "source",
        "story_news_id": "news_id",
        "story_size": F.lit(1),
        "source_count": F.lit(1),
    }
    return join_lookup(
        clustered, stories.filter(F.col("story_size") > 1), ["story"], "left"
    ).select(
        "source",
        "news_id",
        *[
            F.coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ]
    )


def _with_burst_id(news: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize rows by headline, adding a ``burst`` id shared by consecutive rows at most ``max_gap`` seconds apart.

    Rows in the same ``max_gap``-second time bucket always share a burst, so gaps are only checked between buckets.
    """
    headline = F.nullif(normalize_text("title"), F.lit(""))
    # Rows without a headline get a unique key. It cannot collide with a headline, which never contains '#'.
    grouping_key = F.coalesce(headline, F.concat_ws("#", "source", "news_id"))
    keyed_news = news.select(
        "source",
        "news_id",
        "link",
        "pub_ts",
        F.unhex(F.sha2(grouping_key, 256)).alias("headline"),
        period_number("pub_ts", max_gap).alias("period"),
    )
    keyed_news = materialize(keyed_news)
    periods = keyed_news.groupBy("headline", "period").agg(
        F.min("pub_ts").alias("first_ts"), F.max("pub_ts").alias("last_ts")
    )
    headline_window = Window.partitionBy("headline").orderBy("period")
    continues_burst = F.coalesce(
        F.col("first_ts") - F.lag("last_ts").over(headline_window) <= max_gap,
        F.lit(False),
    )
    continuation_periods = (
        periods.withColumn("continues", continues_burst)
        .withColumn(
            "first_period",
            F.max(F.when(~F.col("continues"), F.col("period"))).over(headline_window),
        )
        .filter("continues")
        .select("headline", "period", "first_period")
    )
    burst_id = F.concat(
        "headline", F.coalesce("first_period", "period").cast("string").cast("binary")
    )
    return join_lookup(
        keyed_news, continuation_periods, ["headline", "period"], "left"
    ).select("source", "news_id", "link", "pub_ts", burst_id.alias("burst"))
