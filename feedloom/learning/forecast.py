"""Forecasting of daily publication counts per category from level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.time import iso_weekday

HALF_LIFE_DAYS = 28
# Weight of the seasonality prior shared by all categories, as an equivalent number of recent weekday observations.
SHARED_SEASONALITY_WEIGHT = 4
# Weights are integer multiples of 1/_FIXED_POINT_SCALE so that their sums are independent of row order.
_FIXED_POINT_SCALE = 10_000


def fit_weekday_means(daily_series: DataFrame) -> DataFrame:
    """Estimate ``forecast_count`` per category and ``iso_weekday`` from a gap-free daily series.

    All days are used, with weights that decay exponentially with a half-life of ``HALF_LIFE_DAYS``. Spikes are clipped
    because they do not recur. Each weekday mean is shrunk towards the category's level times the shared seasonality,
    which stabilizes small categories and fills in weekdays missing from a short series.
    """
    category_window = Window.partitionBy("category_id")
    weekday_window = Window.partitionBy("iso_weekday")
    age_days = F.datediff(F.max("pub_day").over(category_window), "pub_day")
    weighted_series = daily_series.select(
        "category_id",
        iso_weekday("pub_day").alias("observed_weekday"),
        F.greatest(
            F.ceil(_FIXED_POINT_SCALE * F.pow(0.5, age_days / HALF_LIFE_DAYS)), F.lit(1)
        ).alias("weight"),
        F.least(
            "news_count", F.ceil(2 * F.avg("news_count").over(category_window)) + 2
        ).alias("clipped_count"),
    )
    weight = F.when(
        F.col("observed_weekday") == F.col("iso_weekday"), F.col("weight")
    ).otherwise(0)
    weekday_totals = (
        weighted_series.withColumn(
            "iso_weekday", F.explode(F.sequence(F.lit(1), F.lit(7)))
        )
        .groupBy("category_id", "iso_weekday")
        .agg(
            F.sum(weight * F.col("clipped_count")).alias("news"),
            F.sum(weight).alias("days"),
        )
        .withColumn("all_news", F.sum("news").over(weekday_window))
    )
    total_weight = F.sum("days").over(category_window)
    level = F.sum("news").over(category_window) / total_weight
    seasonality = F.try_divide(
        F.try_divide("all_news", "days"),
        F.sum("all_news").over(category_window) / total_weight,
    )
    prior_weight = SHARED_SEASONALITY_WEIGHT * _FIXED_POINT_SCALE
    mean = (
        F.col("news") + prior_weight * level * F.coalesce(seasonality, F.lit(1.0))
    ) / (F.col("days") + prior_weight)
    return weekday_totals.select(
        "category_id", "iso_weekday", mean.alias("forecast_count")
    )


def forecast_week(
    weekday_means: DataFrame, categories: DataFrame, first_day: date
) -> DataFrame:
    """Return each category's ``forecast_count`` for seven days from ``first_day``, or 0 where no mean was fitted."""
    days = F.explode(
        F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), 6))
    ).alias("pub_day")
    category_days = categories.select("category_id", days).withColumn(
        "iso_weekday", iso_weekday("pub_day")
    )
    return (
        category_days.join(weekday_means, ["category_id", "iso_weekday"], "left")
        .drop("iso_weekday")
        .fillna(0)
    )


def compare_with_actuals(forecast: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join a forecast with each day's ``actual_count`` and the ``naive_count`` baseline from one week earlier."""
    join_keys = ["category_id", "pub_day"]
    actuals = daily_counts.withColumnRenamed("news_count", "actual_count")
    baseline = daily_counts.withColumnRenamed("news_count", "naive_count").withColumn(
        "pub_day", F.date_add("pub_day", 7)
    )
    joined = (
        forecast.join(actuals, join_keys, "left")
        .join(baseline, join_keys, "left")
        .fillna(0)
    )
    return joined.select(*join_keys, "actual_count", "naive_count", "forecast_count")
