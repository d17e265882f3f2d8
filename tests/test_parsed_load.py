"""Tests for parsing feed bodies and loading their items. All bodies, including the corrupted ones, are synthetic."""

from pyspark.sql import functions as F

from feedloom.operators.distribution import estimate_task_count
from feedloom.operators.feeds import validate_snapshots
from feedloom.operators.load import incremental_load, staged_entries_to_items
from feedloom.operators.registry import create_source_table
from feedloom.plans import load
from feedloom.plans.daily import ingest_snapshots
from feedloom.schemas import FEED_ENTRIES, NEWS
from feedloom.settings import BYTES_PER_TASK
from feedloom.sources.warehouse import Warehouse
from tests.frames import create_df, rows, rss, create_snapshots_df


def test_single_source_is_parsed_in_parallel_on_all_cores(
    any_spark, tmp_path, monkeypatch
):
    store = Warehouse(any_spark, str(tmp_path))
    partition_counts = []
    original_read_feeds = load.read_feeds
    cores = any_spark.sparkContext.defaultParallelism

    def read_feeds_spy(bodies):
        partition_counts.append(
            bodies.select(F.spark_partition_id()).distinct().count()
        )
        return original_read_feeds(bodies)

    monkeypatch.setattr(load, "read_feeds", read_feeds_spy)
    snapshots = create_snapshots_df(
        any_spark, *[rss(("x", "story", 10))] * 30 * cores
    ).withColumn("request_ts", F.lit(2**32))
    ingest_snapshots(store, snapshots, create_source_table(any_spark, ["alpha"]))
    assert partition_counts[0] >= cores
    assert rows(store.read(NEWS), "news_id", "title") == [(1, "story")]


def test_task_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    bytes_per_wave = cores * BYTES_PER_TASK.of(spark)
    task_counts = [
        estimate_task_count(create_df(spark, "byte_count bigint", [(size,)]))
        for size in (None, bytes_per_wave, 10 * bytes_per_wave + 1)
    ]
    assert task_counts == [cores, cores, 11 * cores]


def test_distinct_items_load_correctly_without_deduplication(cramped_spark):
    titles = {7: "handed on", 2: "x" * 501, 1: "short"}
    staged = [
        (
            "a",
            1,
            pos,
            None,
            titles.get(pos),
            f"l{pos}",
            None,
            None if pos == 4 else 20 - pos,
        )
        for pos in range(8)
    ]
    items = staged_entries_to_items(create_df(cramped_spark, FEED_ENTRIES, staged))
    files_schema = "source string, file_id bigint, request_ts bigint, watermark bigint, last_news_id bigint"
    loaded = incremental_load(
        items,
        create_df(cramped_spark, files_schema, [("a", 1, 100, 13, 40)]),
        are_distinct=True,
    )
    assert rows(loaded, "news_id", "pos", "title") == [
        (None, 2, "x" * 501),
        (41, 6, "handed on"),
        (42, 5, "handed on"),
        (43, 3, "handed on"),
        (44, 1, "short"),
        (45, 0, "short"),
    ]
    assert load.has_one_body_per_file(items)
    assert not load.has_one_body_per_file(items.union(items))


def test_validation_strips_only_leading_xml_declaration_and_rejects_noncharacters_anywhere(
    spark,
):
    feed = "<rss><channel><item><title>t</title></item></channel></rss>"
    expected = {
        feed.replace(">t<", ">что?> 📰<"): "ok",
        f'\ufeff<?xml version="1.0"?>{feed}<?end?>': "ok",
        feed.replace(">t<", "><![CDATA[\uffff]]><"): "malformed",
        f"{feed}<!--\ufffe-->": "malformed",
    }
    statuses = rows(
        validate_snapshots(create_snapshots_df(spark, *expected)), "file_name", "status"
    )
    assert [status for _, status in statuses] == list(expected.values())
