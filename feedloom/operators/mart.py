"""Build the category mart: publication statistics per shared category, overall and per source.

News rows are scanned once and aggregated by category, source and UTC day. Every metric is a roll-up of those
counts, whose cardinality depends on the date range and the source list but not on the volume of news.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import (
    pairwise_mean,
    ratio_half_up,
    round_half_even,
    zero_if_missing,
)
from feedloom.functions.time import in_last_24h, iso_weekday, utc_day
from feedloom.operators.labels import LABEL, categorize_news
from feedloom.operators.registry import source_array

WEEKDAY_COLUMNS = (
    "mon_count",
    "tue_count",
    "wed_count",
    "thu_count",
    "fri_count",
    "sat_count",
    "sun_count",
)
SOURCE_COUNT_COLUMNS = ("total_count", "last_24h_count")
CATEGORY_COLUMNS = (
    "category_id",
    "category_name",
    *SOURCE_COUNT_COLUMNS,
    "mean_daily_count",
    "peak_date",
    *WEEKDAY_COLUMNS,
)


def filter_last_24h(news: DataFrame, as_of: int) -> DataFrame:
    """Return the news published in the 24 hours ending at ``as_of``, with both bounds inclusive."""
    return news.filter(in_last_24h("pub_ts", as_of))


def count_daily_by_source(
    categorized_news: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Compute ``news_count`` per category, source and active UTC day, plus ``last_24h_count`` if ``as_of`` is set."""
    agg_exprs = [F.count("*").alias("news_count")]
    if as_of is not None:
        agg_exprs.append(
            F.count_if(in_last_24h("pub_ts", as_of)).alias("last_24h_count")
        )
    return categorized_news.groupBy(
        "category_id", "source", utc_day("pub_ts").alias("pub_day")
    ).agg(*agg_exprs)


def count_daily_by_category(categorized_news: DataFrame) -> DataFrame:
    """Compute ``news_count`` per category and UTC day, omitting days without news."""
    return categorized_news.groupBy(
        "category_id", utc_day("pub_ts").alias("pub_day")
    ).agg(F.count("*").alias("news_count"))


def with_category_day_count(daily_counts: DataFrame) -> DataFrame:
    """Add ``category_day_count``, the total across all sources for the same category and day."""
    category_day_window = Window.partitionBy("category_id", "pub_day")
    return daily_counts.withColumn(
        "category_day_count", F.sum("news_count").over(category_day_window)
    )


def peak_day_sort_key(count: Column | str, day: Column | str = "pub_day") -> Column:
    """Build a struct sort key whose maximum is the ``day`` with the highest ``count``, the earliest on ties."""
    return F.named_struct(
        F.lit("count"), count, F.lit("earliness"), -F.unix_date(day), F.lit("day"), day
    )


def compute_source_metrics(
    daily_counts: DataFrame, peak_by: str = "news_count"
) -> DataFrame:
    """Aggregate the output of ``count_daily_by_source`` into mart metrics per category and source with news.

    ``mean_daily_count`` covers only the source's active days. ``peak`` is the day with the highest ``peak_by``.
    """
    weekday = iso_weekday("pub_day")
    weekday_counts = [
        F.sum(F.when(weekday == day_number, F.col("news_count")).otherwise(0)).alias(
            name
        )
        for day_number, name in enumerate(WEEKDAY_COLUMNS, start=1)
    ]
    return daily_counts.groupBy("category_id", "source").agg(
        F.sum("news_count").alias("total_count"),
        F.sum("last_24h_count").alias("last_24h_count"),
        F.count("*").alias("active_days"),
        ratio_half_up(F.sum("news_count"), F.count("*")).alias("mean_daily_count"),
        F.max(peak_day_sort_key(peak_by)).alias("peak"),
        *weekday_counts,
    )


def compute_category_metrics(
    daily_counts: DataFrame, categories: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return one row per category with its overall metrics and ``by_source``, an array of per-source counts.

    ``mean_daily_count`` is the unweighted average of the rounded per-source means, including zeros. The order of
    ``sources`` determines the summation order, which makes the floating-point result reproducible.
    """
    # Repartition by category so that the window and both aggregations share one shuffle.
    source_metrics = compute_source_metrics(
        with_category_day_count(daily_counts.repartition("category_id")),
        "category_day_count",
    )
    metrics_map = F.map_from_entries(
        F.collect_list(
            F.struct("source", F.struct(*SOURCE_COUNT_COLUMNS, "mean_daily_count"))
        )
    )
    configured_sources_map = F.map_from_arrays(
        source_array(sources), source_array(sources)
    )
    category_metrics = source_metrics.groupBy("category_id").agg(
        *[
            F.sum(name).alias(name)
            for name in (*SOURCE_COUNT_COLUMNS, *WEEKDAY_COLUMNS)
        ],
        F.max("peak")["day"].alias("peak_date"),
        F.map_values(
            F.map_zip_with(
                configured_sources_map, metrics_map, lambda source, _, counts: counts
            )
        ).alias("by_source"),
    )
    with_source_means = category_metrics.withColumn(
        "means", F.transform("by_source.mean_daily_count", zero_if_missing)
    )
    with_category_mean = with_source_means.withColumn(
        "mean_daily_count", round_half_even(pairwise_mean("means"))
    )
    return (
        categories.join(with_category_mean, "category_id", "left")
        .fillna(0)
        .select(*CATEGORY_COLUMNS, "by_source")
    )


def source_column_name(source: str, metric: str) -> str:
    """Return the mart column name for a source's count metric.

    Column names are case-insensitive and treat dots specially, so characters other than a-z, 0-9 and _ are escaped.
    """
    escaped = re.sub(
        r"[^a-z0-9_]",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        source,
    )
    return f"{escaped}_{metric}"


def pivot_source_counts(
    category_metrics: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Pivot the ``by_source`` array into two columns per source, with 0 for sources that have no news."""
    # Use element_at: with subscripts, Spark's nested column pruning compares every pair of columns.
    count_exprs = [
        f"coalesce(element_at(by_source, {position}).{metric}, 0) AS `{source_column_name(source, metric)}`"
        for position, source in enumerate(sources, start=1)
        for metric in SOURCE_COUNT_COLUMNS
    ]
    return category_metrics.selectExpr("* EXCEPT (by_source)", *count_exprs)


def category_mart(
    news: DataFrame,
    category_map: DataFrame,
    categories: DataFrame,
    sources: Sequence[str],
    as_of: int,
) -> DataFrame:
    """Build the mart from the news of ``sources``. Categories without news get zeros and a null ``peak_date``."""
    daily_counts = count_daily_by_source(
        get_categorized_news(news, category_map, sources), as_of
    )
    return pivot_source_counts(
        compute_category_metrics(daily_counts, categories, sources), sources
    )


def count_daily_from_summary(
    summary: DataFrame,
    news: DataFrame,
    category_map: DataFrame,
    sources: Sequence[str],
    as_of: int,
) -> DataFrame:
    """Compute the output of ``count_daily_by_source`` from the summary's ``news_count`` per label and ``pub_day``.

    Only the last 24 hours of ``news`` are read.
    """
    recent_news = filter_last_24h(news, as_of).select(
        *LABEL, utc_day("pub_ts"), F.lit(0), F.lit(1)
    )
    counts = summary.select(
        *LABEL, "pub_day", "news_count", F.lit(0).alias("last_24h_count")
    ).union(recent_news)
    return (
        get_categorized_news(counts, category_map, sources)
        .groupBy("category_id", "source", "pub_day")
        .agg(*(F.sum(name).alias(name) for name in ("news_count", "last_24h_count")))
    )


def get_categorized_news(
    news: DataFrame, category_map: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return the mapped news of ``sources`` with their ``category_id``. The source filter allows partition pruning."""
    mapped_labels = category_map.select(*LABEL, "category_id").dropna(
        subset="category_id"
    )
    return categorize_news(news.filter(F.col("source").isin(*sources)), mapped_labels)


def with_mart_id(mart: DataFrame) -> DataFrame:
    """Prepend ``mart_id``, a 1-based row number ordered by ``category_id``."""
    return mart.select(
        F.row_number()
        .over(Window.orderBy("category_id"))
        .cast("long")
        .alias("mart_id"),
        "*",
    )


def evolve_mart_schema(mart: DataFrame, published_columns: Sequence[str]) -> DataFrame:
    """Preserve the published column order, fill retired sources' columns with nulls and append new columns."""
    current_columns = set(mart.columns)
    merged_columns = list(dict.fromkeys([*published_columns, *mart.columns]))
    if merged_columns == mart.columns:
        return mart
    return mart.selectExpr(
        *[
            (
                f"`{name}`"
                if name in current_columns
                else f"CAST(NULL AS BIGINT) AS `{name}`"
            )
            for name in merged_columns
        ]
    )


def unpivot_mart(mart: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Unpivot a published mart to one row per category and source, so its schema is independent of the source list."""
    column_pairs = (
        ", ".join(
            f"`{source_column_name(source, metric)}`" for metric in SOURCE_COUNT_COLUMNS
        )
        for source in sources
    )
    counts = F.expr(
        f"array({', '.join(f'array({pair})' for pair in column_pairs)})"
    ).cast("array<array<bigint>>")
    exploded_counts = F.explode(F.map_from_arrays(source_array(sources), counts)).alias(
        "source", "counts"
    )
    unpivoted = mart.select("mart_id", *CATEGORY_COLUMNS, exploded_counts)
    source_counts = {
        f"source_{metric}": F.col("counts")[index]
        for index, metric in enumerate(SOURCE_COUNT_COLUMNS)
    }
    return unpivoted.withColumns(source_counts).drop("counts")


def build_category_source_grid(
    categories: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Return the Cartesian product of the ``category_id`` values and ``feed_sources``."""
    with_category_ids = feed_sources.withColumn(
        "category_ids", categories.agg(F.collect_list("category_id")).scalar()
    )
    return with_category_ids.select(
        F.explode("category_ids").alias("category_id"), *feed_sources.columns
    )


def build_source_category_mart(
    daily_counts: DataFrame, categories: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Compute the mart metrics for every category and source pair, with zeros for pairs that have no news."""
    source_metrics = (
        compute_source_metrics(daily_counts)
        .withColumn("peak", F.col("peak.day"))
        .withColumnRenamed("peak", "peak_date")
    )
    grid = build_category_source_grid(categories, feed_sources.select("source"))
    return grid.join(source_metrics, grid.columns, "left").fillna(0)


def compute_mean_daily_by_category(
    daily_counts: DataFrame, categories: DataFrame, feed_sources: DataFrame
) -> DataFrame:
    """Compute the mart's mean of per-source means alongside ``pooled_mean``, the actual news count per active day."""
    grid = build_category_source_grid(
        categories, feed_sources.select("source", "list_pos")
    )
    sorted_source_means = F.sort_array(
        F.collect_list(F.struct("list_pos", "source", "mean_daily_count"))
    )
    category_means = (
        grid.join(
            compute_source_metrics(daily_counts), ["category_id", "source"], "left"
        )
        .fillna(0)
        .groupBy("category_id")
        .agg(sorted_source_means["mean_daily_count"].alias("means"))
        .select(
            "category_id",
            round_half_even(pairwise_mean("means")).alias("mean_daily_count"),
        )
    )
    totals = daily_counts.groupBy("category_id").agg(
        F.sum("news_count").alias("total_count"),
        F.count_distinct("pub_day").alias("active_days"),
    )
    category_metrics = categories.join(totals, "category_id", "left").join(
        category_means, "category_id", "left"
    )
    return category_metrics.withColumn(
        "pooled_mean", F.col("total_count") / F.col("active_days")
    ).fillna(0)
