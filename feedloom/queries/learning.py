"""Queries that train a model and return its predictions alongside any known values."""

import json
import logging
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.analytics.trends import build_daily_series
from feedloom.learning import classifier, forecast, topics
from feedloom.operators.distribution import spread
from feedloom.operators.labels import LABEL
from feedloom.operators.mart import count_daily_by_category
from feedloom.queries.inputs import read_categorized_news, read_mapped_labels
from feedloom.schemas import CATEGORIES, NEWS
from feedloom.scratch import materialize, scratch_path
from feedloom.sources.catalog import read_table
from feedloom.sources.filesystem import Folder

logger = logging.getLogger(__name__)


def classify_news(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category from the text of uncategorized news and of a 20% holdout of categorized news.

    The model is saved and reloaded before inference. Its holdout accuracy is logged and saved alongside it.
    """
    row_kind = (
        F.when(F.col("category_id").isNull(), "unlabelled")
        .when(F.col("pub_ts") % 5 == 0, "held_out")
        .otherwise("training")
    )
    news = _read_news_with_category(spark, folder).withColumn("row_kind", row_kind)
    path = scratch_path(spark, "classifier")
    if model := classifier.train_classifier(
        news.filter(F.col("row_kind") == "training")
    ):
        model.save(f"{path}/model")
        model = PipelineModel.load(f"{path}/model")
    scored_news = classifier.predict_categories(
        news.filter(F.col("row_kind") != "training"), model
    )
    columns = (
        "source",
        "news_id",
        "row_kind",
        "category_id",
        "predicted_category_id",
        "confidence",
    )
    predictions = materialize(scored_news.select(*columns))
    report = json.dumps({"held_out_accuracy": classifier.compute_accuracy(predictions)})
    Folder(spark, path).create_text("evaluation.json", report)
    logger.info("classifier in %s: %s", path, report)
    return predictions


def learn_label_categories(
    spark: SparkSession, folder: str, new_source: str = "beta"
) -> DataFrame:
    """Predict a category for each unmapped label and each label of ``new_source`` from the text of their news."""
    news = _read_news_with_category(spark, folder)
    needs_prediction = F.col("category_id").isNull() | (F.col("source") == new_source)
    model = classifier.train_classifier(news.filter(~needs_prediction))
    stored_mappings = read_mapped_labels(spark, folder).withColumnRenamed(
        "category_id", "stored_category_id"
    )
    proposals = classifier.propose_label_categories(
        news.filter(needs_prediction), model
    ).join(stored_mappings, LABEL, "left")
    return proposals.select(
        *LABEL, "news_count", "stored_category_id", "proposed_category_id", "confidence"
    )


def forecast_category_volume(
    spark: SparkSession, folder: str, first_day: date = date(2024, 1, 22)
) -> DataFrame:
    """Forecast a week of counts per category from earlier days, alongside the actuals and a naive baseline."""
    daily_counts = materialize(
        count_daily_by_category(read_categorized_news(spark, folder))
    )
    categories = read_table(spark, folder, CATEGORIES)
    weekday_means = forecast.fit_weekday_means(
        build_daily_series(daily_counts, categories, first_day - timedelta(days=1))
    )
    return forecast.compare_with_actuals(
        forecast.forecast_week(weekday_means, categories, first_day), daily_counts
    )


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover recurring news topics, each with its terms and a suggestion for the shared categories."""
    return topics.discover_topics(
        _read_news_with_category(spark, folder), read_table(spark, folder, CATEGORIES)
    )


def _read_news_with_category(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, NEWS)).join(
        read_mapped_labels(spark, folder), LABEL, "left"
    )
