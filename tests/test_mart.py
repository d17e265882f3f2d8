from datetime import date, datetime

import numpy as np
import pytest

from feedloom.functions.numbers import pairwise_mean
from feedloom.operators import mart
from feedloom.plans.mart import (
    add_to_daily_counts,
    rebuild_mart,
    subtract_from_daily_counts,
)
from feedloom.schemas import CATEGORIES, CATEGORY_MAP, DAILY_COUNTS, MART, NEWS
from tests.frames import (
    SimulatedCrash,
    CrashingWarehouse,
    evaluate_expression,
    create_df,
    rows,
)

SOURCES = ["alpha", "beta", "gamma"]


def ts(day_and_time: str) -> int:
    return int(datetime.fromisoformat(f"2023-01-{day_and_time}Z").timestamp())


AS_OF = ts("03 12:00:00")


@pytest.fixture(scope="module")
def tables(spark):
    articles = [
        ("alpha", "world", "01 23:59:59"),
        ("alpha", "world", "02 00:00:00"),
        ("alpha", "world", "02 11:59:59"),
        ("alpha", "world", "02 12:00:00"),
        ("beta", "world", "03 12:00:00"),
        ("beta", "world", "03 12:00:01"),
        ("alpha", "pick", "03 08:00:00"),
        ("beta", "pick", "01 08:00:00"),
        ("gamma", "World", "03 08:00:00"),
        ("retired", "world", "03 08:00:00"),
    ]
    news = [
        (source, n, 1, label, "", "", None, ts(time))
        for n, (source, label, time) in enumerate(articles)
    ]
    labels = [
        (source, n, label, n)
        for source in (*SOURCES, "retired")
        for n, label in enumerate(("world", "pick"), 1)
    ]
    categories = [(1, "World"), (2, "Editor's pick"), (3, "Unused")]
    rows_by_table = {NEWS: news, CATEGORY_MAP: labels, CATEGORIES: categories}
    return {
        table: create_df(spark, table, table_rows)
        for table, table_rows in rows_by_table.items()
    }


@pytest.fixture
def filled_store(store, tables):
    for table, df in tables.items():
        store.append(table, df)
    return store


def test_metrics_at_calendar_day_and_rolling_window_boundaries(tables):
    assert rows(mart.category_mart(*tables.values(), SOURCES, AS_OF)) == [
        (
            1,
            "World",
            6,
            2,
            1.33,
            date(2023, 1, 2),
            3,
            2,
            0,
            0,
            0,
            0,
            1,
            4,
            1,
            2,
            1,
            0,
            0,
        ),
        (
            2,
            "Editor's pick",
            2,
            1,
            0.67,
            date(2023, 1, 1),
            0,
            1,
            0,
            0,
            0,
            0,
            1,
            1,
            1,
            1,
            0,
            0,
            0,
        ),
        (3, "Unused", 0, 0, 0.0, None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("sources", ["alpha", ["alpha", "alpha"]])
def test_sources_must_be_a_list_of_distinct_names(tables, sources):
    with pytest.raises(ValueError, match="distinct names"):
        mart.category_mart(*tables.values(), sources, AS_OF)


def test_pairwise_mean_matches_numpy_exactly(spark):
    rng = np.random.default_rng(0)
    samples = [
        (rng.integers(10**6, size=n) / 100).tolist()
        for n in (*range(1, 40), 127, 128, 129, 257, 1031, 10_001)
    ]
    means = evaluate_expression(
        spark, pairwise_mean("terms"), "terms array<double>", [*samples, []]
    )
    assert means == [*(np.mean(values) for values in samples), 0]


def test_per_source_metrics_have_no_source_count_limit(spark, tables):
    feed_sources = spark.range(10_001).selectExpr(
        "string(id) AS source", "int(id) AS list_pos"
    )
    daily_counts = mart.count_daily_by_source(
        feed_sources.selectExpr("1L AS category_id", "source", "0L AS pub_ts"), AS_OF
    )
    assert (
        mart.build_source_category_mart(
            daily_counts, tables[CATEGORIES], feed_sources
        ).count()
        == 30_003
    )
    means = mart.compute_mean_daily_by_category(
        daily_counts, tables[CATEGORIES], feed_sources
    )
    assert rows(means)[0] == (1, "World", 10_001, 1, 1.0, 10_001.0)


def test_schema_evolution_adds_columns_but_never_drops_them(filled_store):
    for sources in (["alpha", "beta"], ["Beta"], ["beta"]):
        rebuild_mart(filled_store, sources, AS_OF)
    mart_df = filled_store.read(MART)
    total_columns = [name for name in mart_df.columns if name.endswith("_total_count")]
    assert total_columns == [
        "alpha_total_count",
        "beta_total_count",
        "%42eta_total_count",
    ]
    assert rows(mart_df, "mart_id", *total_columns) == [
        (1, None, 2, None),
        (2, None, 1, None),
        (3, None, 0, None),
    ]


def test_failed_publish_preserves_previous_mart(filled_store):
    rebuild_mart(filled_store, SOURCES, AS_OF)
    published_rows = rows(filled_store.read(MART))
    with pytest.raises(SimulatedCrash):
        rebuild_mart(CrashingWarehouse(filled_store), ["alpha"], 0)
    assert rows(filled_store.read(MART)) == published_rows


def test_daily_count_updates_are_idempotent(spark, store):
    def create_news_df(*days):
        return create_df(
            spark,
            "category_id bigint, source string, pub_ts bigint",
            [(1, "a", day * 86400) for day in days],
        )

    for _ in range(2):
        add_to_daily_counts(store, "load", create_news_df(0, 0, 0, 1))
        subtract_from_daily_counts(store, "deletion", create_news_df(0, 1))
    assert rows(store.read(DAILY_COUNTS)) == [(1, "a", date(1970, 1, 1), 2)]
