"""Tests that approximate queries and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedloom.analytics import curation, sketches, terms
from feedloom.queries import estimates, labels
from feedloom.schemas import CATEGORY_MAP, FEED_ENTRIES, FEED_FILES, FEED_SOURCES, NEWS
from feedloom.sources.catalog import read_tables
from tests import models
from tests.comparing import sample_folder
from tests.frames import rows
from tests.models import read_table_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return sample_folder("sf0.1") if request.param == "sample" else odd_folder


def get_pub_date(row):
    return datetime.fromtimestamp(row.pub_ts, UTC).date()


def test_distinct_stories(spark, folder):
    label_map = models.read_label_map(folder)
    configured_sources = {row.source for row in read_table_rows(folder, FEED_SOURCES)}
    stories = defaultdict(list)
    for row in read_table_rows(folder, NEWS):
        if (
            row.link
            and row.source in configured_sources
            and (row.source, row.raw_category) in label_map
        ):
            for period in ("all", f"{get_pub_date(row):%Y-%m}"):
                stories[label_map[row.source, row.raw_category], period].append(
                    (row.source, row.link)
                )
    actual = rows(estimates.approx_distinct_stories(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(story_keys)) for key, story_keys in stories.items()
    )
    for category_id, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(stories[category_id, period])), rel=0.05, abs=2
        )


def test_fetch_lag_quantiles(spark, folder):
    fetched_at = {
        file.file_id: file.request_ts for file in read_table_rows(folder, FEED_FILES)
    }
    lags = defaultdict(list)
    for row in read_table_rows(folder, NEWS):
        if row.file_id in fetched_at:
            lags[row.source].append(fetched_at[row.file_id] - row.pub_ts)
    actual = rows(estimates.approx_fetch_lag_quantiles(spark, folder))
    assert [row[0] for row in actual] == sorted(lags)
    for source, count, min_lag, *quantiles, max_lag in actual:
        sorted_lags = sorted(lags[source])
        assert (count, min_lag, max_lag) == (
            len(sorted_lags),
            sorted_lags[0],
            sorted_lags[-1],
        )
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                lag
                in sorted_lags[
                    max(math.floor((probability - 0.005) * count) - 1, 0) : math.ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def test_frequent_terms(spark, folder):
    counts_by_week = defaultdict(Counter)
    for row in read_table_rows(folder, NEWS):
        counts_by_week[
            get_pub_date(row) - timedelta(days=get_pub_date(row).weekday())
        ].update(models.terms(row.title))
    totals = {week: counts.total() for week, counts in counts_by_week.items()}
    actual = rows(estimates.approx_frequent_terms(spark, folder))
    heavy_hitters = {
        (week, term)
        for week, counts in counts_by_week.items()
        for term, n in counts.items()
        if 200 * n >= totals[week]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for week, term, estimate, total in actual:
        assert total == totals[week]
        assert (
            abs(estimate - counts_by_week[week][term])
            <= total / 400
            <= counts_by_week[week][term]
        )


def test_frequent_terms_with_far_more_terms_than_counters(spark):
    title = (
        F.when(F.col("id") % 200 == 0, "often")
        .when(F.col("id") % 500 == 1, "seldom")
        .otherwise(F.hex("id"))
    )
    news_df = spark.range(200_000, numPartitions=4).select(
        F.lit(0).alias("pub_ts"), title.alias("title")
    )
    [(term, estimate)] = rows(
        terms.find_frequent_terms(news_df), "term", "count_estimate"
    )
    assert (term, estimate) == ("often", pytest.approx(1000, abs=500))


def test_seen_links(spark, folder):
    stored_links = {(row.source, row.link) for row in read_table_rows(folder, NEWS)}
    files_by_link = defaultdict(set)
    for entry in read_table_rows(folder, FEED_ENTRIES):
        if entry.link:
            files_by_link[entry.source, entry.link].add(entry.file_id)
    actual = rows(estimates.approx_seen_links(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(file_ids)) for key, file_ids in files_by_link.items()
    )
    flagged_links = {
        (source, link) for source, link, _, maybe_stored in actual if maybe_stored
    }
    assert stored_links & files_by_link.keys() <= flagged_links
    assert (
        len(flagged_links - stored_links)
        <= 0.01 * len(files_by_link.keys() - stored_links) + 5
    )


@pytest.mark.parametrize("stored", [0, 50_000])
def test_link_filter_has_no_false_negatives_and_few_false_positives(spark, stored):
    stories_df = spark.range(100_000).select(
        "id", F.lit("a").alias("source"), F.hex("id").alias("link")
    )
    flagged_df = sketches.probe_link_filter(
        stories_df, sketches.link_filter(stories_df.filter(F.col("id") < stored))
    )
    confusion_matrix = Counter(
        (row.id < stored, row.maybe_stored) for row in flagged_df.collect()
    )
    assert confusion_matrix[True, True] == stored
    assert confusion_matrix[False, False] >= 0.995 * (100_000 - stored)


def test_label_examples_are_uniform_and_independent_of_partitioning(spark, folder):
    mapped_labels = {
        (row.source, row.raw_category)
        for row in read_table_rows(folder, CATEGORY_MAP)
        if row.category_id is not None
    }
    ids_by_label = defaultdict(list)
    for row in read_table_rows(folder, NEWS):
        if (row.source, row.raw_category) not in mapped_labels:
            ids_by_label[row.source, row.raw_category].append(row.news_id)
    sample = rows(
        labels.sample_label_examples(spark, folder),
        "source",
        "raw_category",
        "news_id",
        "label_rows",
    )
    sample_sizes = Counter(
        (source, label, size) for source, label, _, size in set(sample)
    )
    assert sample_sizes == {
        (*label, len(news_ids)): min(len(news_ids), 5)
        for label, news_ids in ids_by_label.items()
    }
    relative_ranks = [
        (sorted(ids_by_label[source, label]).index(news_id) + 0.5) / size
        for source, label, news_id, size in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )
    news_df, category_map_df = read_tables(spark, folder, NEWS, CATEGORY_MAP)
    resampled_df = curation.sample_label_examples(
        news_df.repartition(5), category_map_df
    )
    assert (
        rows(resampled_df, "source", "raw_category", "news_id", "label_rows") == sample
    )
