from datetime import date, timedelta

import pytest

from feedloom.learning import classifier, forecast, topics
from feedloom.queries import learning
from feedloom.schemas import CATEGORIES, NEWS
from tests import models, odd_tables
from tests.comparing import sample_folder
from tests.frames import create_df, rows

TEXTS_SCHEMA = "source string, raw_category string, category_id bigint, title string, description string"
MONDAY = date(2024, 1, 22)


def test_classifier_meets_accuracy_threshold_on_holdout_set(spark):
    predictions = learning.classify_news(spark, sample_folder("sf0.01"))
    assert classifier.compute_accuracy(predictions) >= 0.75
    assert all(
        0 <= row.confidence <= 1 and row.predicted_category_id is not None
        for row in predictions.collect()
    )


def test_proposed_categories_match_stored_mapping_for_held_out_source(spark):
    proposals = learning.learn_label_categories(spark, sample_folder("sf0.1")).collect()
    holdout = [
        row
        for row in proposals
        if row.stored_category_id is not None and row.news_count >= 5
    ]
    assert {row.source for row in holdout} == {"beta"}
    assert sum(
        row.proposed_category_id == row.stored_category_id for row in holdout
    ) >= 0.8 * len(holdout)


def test_predictions_for_empty_unseen_and_long_texts(spark):
    training_rows = [("a", "", 2**40, "Goal match", None)] * 3 + [
        ("a", "", -7, "", "Курс рубля")
    ] * 2
    model = classifier.train_classifier(create_df(spark, TEXTS_SCHEMA, training_rows))
    long_text = "… " * 20_000 + "РУБЛЯ"
    texts = {
        "empty": ("", None),
        "long": ("", long_text),
        "sport": ("goal!", ""),
        "unseen": ("zzz", None),
    }
    news = create_df(
        spark,
        TEXTS_SCHEMA,
        [("b", label, None, *text) for label, text in texts.items()],
    )
    predictions = dict(
        rows(
            classifier.predict_categories(news, model),
            "raw_category",
            "predicted_category_id",
        )
    )
    assert predictions.pop("unseen") in (2**40, -7)
    assert predictions == {"empty": 2**40, "long": -7, "sport": 2**40}


def test_predictions_are_null_without_training_data(spark):
    news = create_df(spark, TEXTS_SCHEMA, [("a", "label", None, "title", None)] * 2)
    model = classifier.train_classifier(news.dropna(subset="category_id"))
    assert (
        rows(
            classifier.predict_categories(news, model),
            "predicted_category_id",
            "confidence",
        )
        == [(None, None)] * 2
    )
    assert rows(classifier.propose_label_categories(news, model)) == [
        ("a", "label", 2, None, None)
    ]


@pytest.mark.parametrize(
    "query", [learning.classify_news, learning.learn_label_categories]
)
def test_predictions_are_independent_of_row_order(spark, odd_folder, tmp_path, query):
    reordered_folder = odd_tables.write(
        tmp_path,
        {
            name: table[::-1]
            for name, table in odd_tables.generate_tables(seed=1).items()
        },
    )
    assert rows(query(spark, odd_folder)) == rows(query(spark, reordered_folder)) != []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, scale):
    forecasts = learning.forecast_category_volume(spark, sample_folder(scale)).collect()
    total_abs_error = sum(
        abs(row.forecast_count - row.actual_count) for row in forecasts
    )
    assert total_abs_error <= 1.25 * sum(
        abs(row.naive_count - row.actual_count) for row in forecasts
    )


def test_forecast_captures_weekly_seasonality_and_is_robust_to_outliers(spark):
    days = [MONDAY - timedelta(days=days_ago) for days_ago in range(1, 141)]
    series = [
        (1, day, 400 if day == days[3] else 20 if day.weekday() < 5 else 5)
        for day in days
    ]
    means = forecast.fit_weekday_means(
        create_df(spark, "category_id bigint, pub_day date, news_count bigint", series)
    )
    forecasts = rows(
        forecast.forecast_week(
            means, create_df(spark, CATEGORIES, [(1, "Busy"), (2, "Unused")]), MONDAY
        )
    )
    assert [count for *_, count in forecasts] == pytest.approx(
        [20] * 5 + [5] * 2 + [0] * 7, rel=0.2
    )


def test_forecast_has_no_data_leakage_from_forecast_week(spark, odd_folder, tmp_path):
    tables = odd_tables.generate_tables(seed=1)
    history = [
        row
        for row in tables["news"]
        if row[-1] < (MONDAY - date(1970, 1, 1)).total_seconds()
    ]
    folders = (odd_folder, odd_tables.write(tmp_path, tables | {"news": history}))
    full_df, truncated_df = (
        learning.forecast_category_volume(spark, folder).drop("actual_count")
        for folder in folders
    )
    assert rows(full_df) == rows(truncated_df)


def test_synthetic_topics_are_discovered_with_category_proposals(spark):
    topic_specs = {
        "football": (1, 12),
        "tennis": (1, 9),
        "banks": (2, 10),
        "weather": (None, 8),
    }
    news = [
        ("a", "", category_id, f"{topic}1 {topic}2 the", f"{topic}3 once{topic}{n}")
        for topic, (category_id, size) in topic_specs.items()
        for n in range(size)
    ]
    news += [("a", "", 2, f"the filler{n}", None) for n in range(300)]
    categories = create_df(spark, CATEGORIES, [(1, "Sport"), (2, "Economy")])
    topics_df = topics.discover_topics(
        create_df(spark, TEXTS_SCHEMA, news), categories, topic_count=4
    )
    assert rows(
        topics_df, "topic_id", "top_terms", "news_count", "category_name", "proposal"
    ) == [
        (1, "football1, football2, football3", 12, "Sport", "covered"),
        (2, "banks1, banks2, banks3", 10, "Economy", "covered"),
        (3, "tennis1, tennis2, tennis3", 9, "Sport", "split"),
        (4, "weather1, weather2, weather3", 8, None, "new_category"),
        (5, "", 300, "Economy", "unassigned"),
    ]


@pytest.mark.parametrize("size", [3, 250])
def test_topics_are_discovered_regardless_of_document_frequency(spark, size):
    topic_names = ("banks", "football", "tennis", "weather")
    news = [
        ("a", "", None, f"{topic} {topic}s", "the") for topic in topic_names
    ] * size + [("a", "", None, "", None)]
    topics_df = topics.discover_topics(
        create_df(spark, TEXTS_SCHEMA, news), create_df(spark, CATEGORIES, [])
    )
    assert [
        (terms.split(",")[0], count)
        for terms, count in rows(topics_df, "top_terms", "news_count")
    ] == [
        ("", 1),
        *((topic, size) for topic in topic_names),
    ]


def test_unsupervised_topics_meet_category_purity_threshold_on_sample_data(spark):
    topic_rows = learning.discover_topics(spark, sample_folder("sf0.01")).collect()
    assert sum(row.news_count for row in topic_rows) == len(
        models.read_table_rows(sample_folder("sf0.01"), NEWS)
    )
    matching_count = sum(
        (row.category_share or 0) * (row.news_count - row.unmapped_count)
        for row in topic_rows
    )
    assert matching_count >= 0.6 * sum(
        row.news_count - row.unmapped_count for row in topic_rows
    )
