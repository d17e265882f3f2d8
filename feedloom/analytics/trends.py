"""Reports on news volume per category over time. All functions expect input that already has a ``category_id``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.time import (
    DAY,
    iso_weekday,
    period_number,
    utc_day,
    utc_hour,
    utc_month,
)
from feedloom.operators.mart import (
    peak_day_sort_key,
    count_daily_by_category,
    count_daily_by_source,
    filter_last_24h,
)
from feedloom.operators.ordered import OrderedRows, top_per_group
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link
from feedloom.scratch import materialize

# A day is a spike if its count is at least SPIKE_MIN_COUNT and exceeds SPIKE_FACTOR times the prior week's mean.
SPIKE_MIN_COUNT = 5
SPIKE_FACTOR = 2


def build_daily_series(
    daily_counts: DataFrame, categories: DataFrame, last_day: date
) -> DataFrame:
    """Return zero-filled counts for every category and day, from the first in ``daily_counts`` through ``last_day``."""
    daily_counts = materialize(daily_counts.filter(F.col("pub_day") <= last_day))
    days = daily_counts.agg(F.sequence(F.min("pub_day"), F.lit(last_day))).scalar()
    calendar = categories.withColumn("days", days).select(
        "category_id", F.explode("days").alias("pub_day")
    )
    return calendar.join(daily_counts, ["category_id", "pub_day"], "left").fillna(0)


def peak_days(categorized: DataFrame, days: int = 5) -> DataFrame:
    """Return each category's top UTC days by news count, with each day's top source. Earlier days rank first on ties."""
    daily_counts = (
        count_daily_by_source(categorized)
        .groupBy("category_id", "pub_day")
        .agg(
            F.sum("news_count").alias("news_count"),
            F.min_by("source", F.struct(-F.col("news_count"), "source")).alias(
                "top_source"
            ),
            F.max("news_count").alias("top_source_count"),
        )
    )
    top_days = top_per_group(
        daily_counts,
        ["category_id"],
        [F.desc("news_count"), "pub_day"],
        days,
        "day_rank",
    )
    return top_days.select(
        "category_id",
        "day_rank",
        "pub_day",
        "news_count",
        "top_source",
        "top_source_count",
    )


def build_daily_digest(categorized: DataFrame, as_of: int) -> DataFrame:
    """Return all items from the 24 hours ending at ``as_of``, ranked newest first within each category."""
    item_cols = ["source", "news_id", "title", "link", "pub_ts"]
    recent = filter_last_24h(categorized, as_of).select("category_id", *item_cols)
    ranked = OrderedRows.of(
        recent, ["category_id"], [F.desc("pub_ts"), "source", "news_id"]
    ).row_number("item_rank")
    return ranked.rows.select(
        "category_id",
        "item_rank",
        *item_cols,
        (as_of - F.col("pub_ts")).alias("age_seconds"),
    )


def build_mart_history(
    categorized: DataFrame, categories: DataFrame, last_day: date
) -> DataFrame:
    """Reconstruct point-in-time snapshots of the mart as of midnight at the end of each day.

    The cutoff is inclusive: news published exactly at midnight is counted, even though it belongs to the next day.
    """
    daily_counts = categorized.groupBy(
        "category_id", utc_day("pub_ts").alias("pub_day")
    ).agg(
        F.count("*").alias("news_count"),
        F.count_if(F.col("pub_ts") % DAY == 0).alias("midnight_count"),
    )
    day_window = Window.partitionBy("category_id").orderBy("pub_day")
    next_midnight_count = F.lead("midnight_count").over(day_window)
    peak = F.greatest(
        F.max(peak_day_sort_key("news_count")).over(day_window),
        peak_day_sort_key(next_midnight_count, F.date_add("pub_day", 1)),
    )
    history = build_daily_series(
        daily_counts, categories, last_day + timedelta(days=1)
    ).select(
        "category_id",
        F.col("pub_day").alias("mart_day"),
        (F.sum("news_count").over(day_window) + next_midnight_count).alias(
            "total_count"
        ),
        (F.col("news_count") + next_midnight_count).alias("last_24h_count"),
        F.when(peak["count"] > 0, peak["day"]).alias("peak_date"),
        peak["count"].alias("peak_count"),
    )
    return history.filter(F.col("mart_day") <= last_day)


def build_monthly_rollup(categorized: DataFrame) -> DataFrame:
    """Build a cube of news, active day and distinct story counts by category, source and month.

    A null dimension marks a subtotal over all of its values.
    """
    dimensions = ["category_id", "source", "pub_month"]
    daily_counts = count_daily_by_source(categorized).withColumn(
        "pub_month", F.trunc("pub_day", "month")
    )
    volumes = daily_counts.cube(*dimensions).agg(
        F.sum("news_count").alias("news_count"),
        F.count_distinct("pub_day").alias("active_days"),
    )
    measures = ("news_count", "active_days", "story_count")
    combined = volumes.unionByName(
        _partial_story_counts(categorized), allowMissingColumns=True
    ).fillna(0, measures)
    return combined.groupBy(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def _partial_story_counts(categorized: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct-story cube. Links are shuffled once, not once per subtotal."""
    cell = F.struct("category_id", utc_month("pub_ts").alias("pub_month"))
    counts_by_cell_set = (
        filter_rows_with_link(categorized)
        .groupBy(*STORY_KEY)
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("source", "cells")
        .agg(F.count("*").alias("story_count"))
    )

    def with_subtotals(cell):
        levels = [
            (category, month)
            for category in (cell.category_id, None)
            for month in (cell.pub_month, None)
        ]
        return F.array(
            *[
                F.struct(F.lit(c).alias("category_id"), F.lit(m).alias("pub_month"))
                for c, m in levels
            ]
        )

    cube_cells = F.array_distinct(F.flatten(F.transform("cells", with_subtotals)))
    by_source = counts_by_cell_set.select("source", "story_count", F.inline(cube_cells))
    # Each story belongs to exactly one source, so distinct counts are additive across sources.
    return by_source.withColumn("source", F.explode(F.array("source", F.lit(None))))


def find_peak_rolling_day(categorized: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's highest rolling 24-hour count and the earliest timestamp at which it was reached.

    Uses a sweep line: each second's news count is added at that second and subtracted when it expires the next day.
    Partitioning these events by day bounds the window size by the seconds in a day, regardless of category size.
    """
    counts_per_second = categorized.groupBy("category_id", "pub_ts").agg(
        F.count("*").alias("news_count")
    )
    day = period_number("pub_ts", DAY)
    ts = F.col("pub_ts")
    count = F.col("news_count")
    enter_event = F.struct(day.alias("day"), ts.alias("ts"), count.alias("change"))
    exit_event = F.struct(
        (day + 1).alias("day"), (ts + DAY + 1).alias("ts"), (-count).alias("change")
    )
    sweep_window = Window.partitionBy("category_id", "day").orderBy("ts")
    full_day_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_day_count = -F.sum(F.least("change", F.lit(0))).over(full_day_window)
    peaks = (
        counts_per_second.select(
            "category_id", F.inline(F.array(enter_event, exit_event))
        )
        .withColumn(
            "rolling_count", previous_day_count + F.sum("change").over(sweep_window)
        )
        .filter(F.col("change") > 0)
        .groupBy("category_id")
        .agg(
            F.max_by("ts", F.struct("rolling_count", -F.col("ts"))).alias("peak_ts"),
            F.max("rolling_count").alias("peak_count"),
        )
    )
    return categories.join(peaks, "category_id", "left").fillna(0, ["peak_count"])


def compute_category_daily_trend(
    categorized: DataFrame, categories: DataFrame, last_day: date
) -> DataFrame:
    """Return zero-filled daily counts per category with the prior 7-day mean, week-over-week change and spike flag."""
    day_window = Window.partitionBy("category_id").orderBy("pub_day")
    count = F.col("news_count")
    week_ago_count = F.lag("news_count", 7).over(day_window)
    prior_week_total = F.when(
        week_ago_count.isNotNull(), F.sum(count).over(day_window.rowsBetween(-7, -1))
    )
    is_spike = (
        week_ago_count.isNotNull()
        & (count >= SPIKE_MIN_COUNT)
        & (7 * count > SPIKE_FACTOR * prior_week_total)
    )
    series = build_daily_series(
        count_daily_by_category(categorized), categories, last_day
    )
    return series.withColumns(
        {
            "prior_week_mean": prior_week_total / 7,
            "week_change": count - week_ago_count,
            "is_spike": is_spike,
        }
    )


def build_hourly_profile(categorized: DataFrame, categories: DataFrame) -> DataFrame:
    """Count each category's news by UTC weekday and hour, zero-filling so that all 168 combinations are present."""
    counts = categorized.groupBy(
        "category_id",
        iso_weekday(utc_day("pub_ts")).alias("iso_weekday"),
        utc_hour("pub_ts").alias("utc_hour"),
    ).agg(F.count("*").alias("news_count"))
    grid = categories.select(
        "category_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("iso_weekday")
    )
    grid = grid.withColumn("utc_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    share = F.try_divide(
        "news_count", F.sum("news_count").over(Window.partitionBy("category_id"))
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .withColumn("category_share", share)
    )


def compute_source_category_mix(categorized: DataFrame) -> DataFrame:
    """Compute each category's share of a source's news and its ``lift`` over the category's share of all news."""
    pair_counts = categorized.groupBy("source", "category_id").agg(
        F.count("*").alias("news_count")
    )
    count = F.col("news_count")
    category_window = Window.partitionBy("category_id")
    category_total = F.sum(count).over(category_window)
    share_of_source = count / F.sum(count).over(Window.partitionBy("source"))
    return pair_counts.withColumn(
        "total", pair_counts.agg(F.sum(count)).scalar()
    ).select(
        *pair_counts.columns,
        share_of_source.alias("share_of_source"),
        (count / category_total).alias("share_of_category"),
        (share_of_source / (category_total / F.col("total"))).alias("lift"),
        F.rank().over(category_window.orderBy(count.desc())).alias("source_rank"),
    )
