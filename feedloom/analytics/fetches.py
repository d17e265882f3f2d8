"""Reports on how publishers' feeds behave and whether they are fetched often enough."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.time import utc_day
from feedloom.operators.checks import all_checks_pass
from feedloom.operators.distribution import join_lookup
from feedloom.operators.entries import (
    pack_segments,
    previous_non_null,
    unpack_segments,
    with_label,
)
from feedloom.operators.ordered import OrderedRows
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link

_LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}


def find_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return fetches whose content is identical to the source's previous fetch, which suggests a stale feed.

    Each is reported relative to the first fetch in its run of identical content. Response bodies are compared by
    SHA-256 digest and never shuffled.
    """
    order_cols = ["request_ts", "file_name"]
    digests = snapshots.select(
        "source", *order_cols, F.unhex(F.sha2("content", 256)).alias("digest")
    )
    is_unchanged = F.col("before.digest").eqNullSafe(F.col("digest"))
    runs = (
        OrderedRows.of(digests, ["source"], order_cols)
        .previous("before", "digest")
        .row_number("fetch_number")
        .running_max(
            "run_start", F.when(~is_unchanged, F.struct("fetch_number", *order_cols))
        )
    )
    return runs.rows.filter(is_unchanged).select(
        "file_name",
        "source",
        "request_ts",
        F.col("run_start.file_name").alias("first_file_name"),
        (F.col("fetch_number") - F.col("run_start.fetch_number")).alias(
            "repeat_number"
        ),
        (F.col("request_ts") - F.col("run_start.request_ts")).alias(
            "unchanged_seconds"
        ),
    )


def summarize_fetch_health(
    files: DataFrame, checks: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Count fetches by check status for each configured source and UTC day, including days with no fetches."""
    status = (
        F.when(F.col("checked").isNull(), "unchecked")
        .when(all_checks_pass(), "passed")
        .when(~F.col("not_empty"), "pending")
        .otherwise("failed")
    )
    statuses = ("passed", "pending", "failed", "unchecked")
    status_counts = [
        F.count_if(status == name).alias(f"{name}_count") for name in statuses
    ]
    daily_counts = (
        files.join(checks.withColumn("checked", F.lit(True)), "file_id", "left")
        .groupBy("source", utc_day("request_ts").alias("fetch_day"))
        .agg(F.count("*").alias("fetch_count"), *status_counts)
    )
    days = files.agg(
        F.sequence(utc_day(F.min("request_ts")), utc_day(F.max("request_ts")))
    ).scalar()
    calendar = feed_sources.withColumn("days", days).select(
        "source", F.explode("days").alias("fetch_day")
    )
    # Each window partition has one row per day, regardless of how often the source is fetched.
    cumulative_window = Window.partitionBy("source").orderBy("fetch_day")
    last_passed_day = F.max(F.when(F.col("passed_count") > 0, F.col("fetch_day"))).over(
        cumulative_window
    )
    report = calendar.join(daily_counts, ["source", "fetch_day"], "left").fillna(0)
    return report.withColumn(
        "days_since_passed", F.datediff("fetch_day", last_passed_day)
    )


def snapshot_overlap(entries: DataFrame) -> DataFrame:
    """Compare the links in each file with those in the previous file from the same source.

    ``possible_gap`` is set when both files have links but share none: stories may have been missed between fetches.
    """
    file_key = ["source", "file_id"]
    files = (
        OrderedRows.of(entries.select(*file_key).distinct(), ["source"], ["file_id"])
        .previous("before")
        .rows
    )
    files = files.select(*file_key, F.col("before.file_id").alias("previous_file_id"))
    next_files = files.dropna().toDF("source", "next_file_id", "file_id")
    # Emit each link for both its own file and the next one, so a single aggregation can compute the overlap.
    file_refs = F.array(
        F.struct("file_id", F.lit(True).alias("is_own")),
        F.struct(F.col("next_file_id").alias("file_id"), F.lit(False).alias("is_own")),
    )
    in_current = F.col("here")
    in_previous = F.col("before")
    counts = (
        join_lookup(
            filter_rows_with_link(entries).select(*file_key, "link").distinct(),
            next_files,
            file_key,
            "left",
        )
        .select("source", "link", F.inline(file_refs))
        .dropna(subset="file_id")
        .groupBy(*file_key, "link")
        .agg(
            F.bool_or("is_own").alias("here"),
            F.bool_or(~F.col("is_own")).alias("before"),
        )
        .groupBy(*file_key)
        .agg(
            F.count_if(in_current).alias("link_count"),
            F.count_if(in_current & in_previous).alias("shared_count"),
            F.count_if(~in_previous).alias("new_count"),
            F.count_if(~in_current).alias("dropped_count"),
        )
    )
    possible_gap = (
        (F.col("new_count") > 0)
        & (F.col("dropped_count") > 0)
        & (F.col("shared_count") == 0)
    )
    return (
        files.join(counts, file_key, "left")
        .fillna(0, counts.columns)
        .withColumn("possible_gap", possible_gap)
    )


def profile_feed_fields(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Count data quality issues per source: missing fields and future, tied or out-of-order timestamps.

    These issues cause the load to forward-fill values or drop entries.
    """
    null_checks = {
        "no_label": "raw_category",
        "no_title": "title",
        "no_link": "link",
        "no_description": "description",
    }
    flags = with_label(entries).select(
        "source",
        "file_id",
        "pos",
        "pub_ts",
        *[F.col(field).isNull().alias(name) for name, field in null_checks.items()],
    )
    segments = pack_segments(flags, ["pub_ts"]).join(
        files.select("file_id", "request_ts"), "file_id", "left"
    )
    pub_ts = F.col("pub_ts")
    issues = {
        **{name: F.col(name) for name in null_checks},
        "no_date": pub_ts.isNull(),
        "future_dated": pub_ts > F.col("request_ts"),
        "tied": pub_ts == F.col("previous_ts"),
        "out_of_order": pub_ts < F.col("previous_ts"),
    }
    return (
        unpack_segments(segments)
        .withColumn("previous_ts", previous_non_null("pub_ts"))
        .groupBy("source")
        .agg(
            F.count("*").alias("entry_count"),
            *[F.count_if(condition).alias(name) for name, condition in issues.items()],
        )
    )


def compute_story_feed_lifetime(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize story lifetimes per source: the seconds between the first and last fetch containing each story.

    The median is exact. It is computed from a histogram of lifetimes, so no task has to hold all of a source's stories.
    """
    occurrences = (
        filter_rows_with_link(entries)
        .select(*STORY_KEY, "file_id")
        .distinct()
        .join(files.drop("source"), "file_id")
    )
    stories = occurrences.groupBy(*STORY_KEY).agg(
        F.count("*").alias("files"),
        (F.max("request_ts") - F.min("request_ts")).alias("lifetime"),
    )
    histogram = stories.groupBy("source", "lifetime").agg(
        F.count("*").alias("stories"),
        F.count_if(F.col("files") == 1).alias("seen_once"),
        F.sum("files").alias("files"),
    )
    ordered = OrderedRows.of(histogram, ["source"], ["lifetime"])
    totals = ordered.rows.groupBy("source").agg(F.sum("stories").alias("story_count"))
    lower_median = F.min(
        F.when(2 * F.col("stories_so_far") >= F.col("story_count"), F.col("lifetime"))
    )
    upper_median = F.min(
        F.when(2 * F.col("stories_so_far") > F.col("story_count"), F.col("lifetime"))
    )
    return (
        join_lookup(
            ordered.running_sum("stories_so_far", F.col("stories")).rows,
            totals,
            ["source"],
        )
        .groupBy("source", "story_count")
        .agg(
            F.sum("seen_once").alias("seen_once_count"),
            (F.sum("files") / F.sum("stories")).alias("mean_files"),
            ((lower_median + upper_median) / 2).alias("median_lifetime"),
            F.max("lifetime").alias("max_lifetime"),
        )
    )


def compute_fetch_lag_quantiles(
    news: DataFrame, files: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Summarize publication-to-fetch lag per source, in seconds. Quantile rank error is at most 1/``accuracy``."""
    lag = F.col("request_ts") - F.col("pub_ts")
    quantiles = F.percentile_approx(lag, list(_LAG_QUANTILES.values()), accuracy)
    return (
        news.join(files.select("file_id", "request_ts"), "file_id")
        .groupBy("source")
        .agg(
            F.count("*").alias("news_count"),
            F.min(lag).alias("min_lag"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
            F.max(lag).alias("max_lag"),
        )
    )
