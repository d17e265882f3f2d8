"""Tests that skewed keys are spread across tasks and query plans avoid unnecessary scans and shuffles."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.analytics import fetches, headlines
from feedloom.operators import graphs
from feedloom.operators.distribution import WorkList, join_lookup
from feedloom.operators.entries import pack_segments
from feedloom.operators.ordered import BLOCK_COLUMN, OrderedRows, assign_surrogate_keys
from feedloom.queries import labels, load, mart, snapshots, trends
from feedloom.schemas import FEED_FILES, NEWS, NEWS_BY_MONTH
from feedloom.scratch import materialize
from feedloom.sources.catalog import read_table
from tests import models
from tests.comparing import sample_folder
from tests.frames import create_df, rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_row_number_splits_skewed_group_into_small_blocks(cramped_spark):
    skewed_df = cramped_spark.range(300).select(
        "id", F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("key")
    )
    numbered = OrderedRows.of(skewed_df, ["key"], [F.desc("id")]).row_number("place")
    assert (
        max(size for _, size in rows(numbered.blocks.groupBy(BLOCK_COLUMN).count()))
        < 30
    )
    expected = list(enumerate((n for n in reversed(range(300)) if n % 10), start=1))
    assert rows(numbered.rows.filter("key = 'hot'"), "place", "id") == expected


def test_surrogate_keys_continue_from_group_max_in_code_point_order(any_spark):
    existing_df = create_df(
        any_spark, "source string, id bigint", [("a", 3), ("a", 2**40), ("b", -5)]
    )
    new_df = create_df(
        any_spark,
        "source string, name string",
        [("a", "📰"), ("a", "\uffee"), ("b", ""), ("c", "x")],
    )
    assert rows(
        assign_surrogate_keys(new_df, existing_df, "id", ["name"], ["source"]),
        "id",
        "name",
    ) == [
        (-4, ""),
        (1, "x"),
        (2**40 + 1, "\uffee"),
        (2**40 + 2, "📰"),
    ]


def test_large_file_with_duplicates_is_split_into_bounded_segments(cramped_spark):
    entries_df = cramped_spark.range(3000).select(
        F.lit(1).alias("file_id"), (F.col("id") % 30).alias("pos")
    )
    assert rows(pack_segments(entries_df, []).select(F.size("entries"))) == [(3,)] * 10


@pytest.fixture
def session(spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    feedloom_conf = {
        "spark.feedloom.rowsPerBlock": 50,
        "spark.feedloom.maxBroadcastBytes": 0,
    }
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in (feedloom_conf | shuffle_conf).items():
        session.conf.set(key, value)
    return session


def max_partition_size(df) -> int:
    return max(
        (size for _, size in rows(df.groupBy(F.spark_partition_id()).count())),
        default=0,
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(session):
    facts_df = session.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id"))
    )
    joined_df = join_lookup(
        facts_df,
        session.range(2500).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    assert rows(joined_df, "id", "value") == [
        (n, 0 if n < 2000 else -n if n < 2500 else None) for n in range(3000)
    ]
    assert max_partition_size(joined_df) < 1000


def test_salting_spreads_duplicate_rows_across_partitions(session):
    facts_df = session.range(3000, numPartitions=30).select(
        (F.col("id") % 1).alias("key")
    )
    assert (
        max_partition_size(join_lookup(facts_df, session.range(3).toDF("key"), ["key"]))
        <= 1000
    )


@pytest.mark.parametrize(
    ("module", "report"), [(headlines, "story_clusters"), (fetches, "snapshot_overlap")]
)
def test_hot_link_does_not_skew_join_partitions(session, monkeypatch, module, report):
    partition_sizes = []

    def join_lookup_spy(*args):
        partition_sizes.append(max_partition_size(joined_df := join_lookup(*args)))
        return joined_df

    monkeypatch.setattr(module, "join_lookup", join_lookup_spy)
    column_exprs = (
        "'a' AS source",
        "1L AS file_id",
        "'link' AS link",
        "0L AS pub_ts",
        "if(id > 0, 'one', 'other') AS title",
    )
    news_df = materialize(
        session.range(5000, numPartitions=10).selectExpr("id AS news_id", *column_exprs)
    )
    assert getattr(module, report)(news_df).count() in (1, 5000)
    assert max(partition_sizes) < 1500


def test_pairs_for_widely_syndicated_headline_are_spread_across_partitions(session):
    news_df = session.range(1000).selectExpr(
        "string(id) AS source", "'Breaking' AS title", "id * 100 AS pub_ts"
    )
    pairs_df = headlines.find_leader_follower_pairs(news_df)
    assert pairs_df.count() == sum(min(n, 864) for n in range(1000))
    assert max_partition_size(pairs_df) < pairs_df.count() / 5


def test_work_list_pushes_down_range_filter_and_broadcasts_only_when_small(
    spark, cramped_spark, capsys
):
    for session, expected_broadcasts in ((spark, 1), (cramped_spark, 0)):
        work_list = WorkList(session.range(5, 9).toDF("file_id"), "file_id")
        plan = get_query_plan(
            work_list.prefilter(
                read_table(session, sample_folder("sf0.001"), FEED_FILES)
            ),
            capsys,
        )
        assert "GreaterThanOrEqual(file_id,5), LessThanOrEqual(file_id,8)" in plan
        assert (
            count_plan_nodes(plan, "BroadcastHashJoin"),
            count_plan_nodes(plan, "Exchange"),
        ) == (expected_broadcasts, 0)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    components_df = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    actual = rows(
        components_df.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == sorted(
        (sorted(component),)
        for component in models.connected_components(
            [n for e in edges for n in e], edges
        )
    )


def test_mart_scans_news_once_with_column_pruning(spark, capsys):
    plan = get_query_plan(mart.category_mart(spark, sample_folder("sf0.01")), capsys)
    assert plan.count("/news.parquet") == 1
    assert "ReadSchema: struct<source:string,raw_category:string,pub_ts:bigint>" in plan
    assert "In(source, [alpha,beta,gamma])" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        snapshots.parse_pub_dates,
        snapshots.validate_snapshots,
        snapshots.parse_atom_entries,
    ],
)
def test_bodies_are_parsed_once_with_python_udf_only_as_fallback(spark, capsys, query):
    plan = get_query_plan(query(spark, sample_folder("sf0.01")), capsys)
    assert (plan.count("from_xml("), count_plan_nodes(plan, "ArrowEvalPython")) == (
        1,
        1,
    )
    assert "<lambda>(CASE WHEN" in plan


def test_forward_fill_shuffles_entries_once(spark, capsys):
    plan = get_query_plan(
        load.carry_forward_fields(spark, sample_folder("sf0.01")), capsys
    )
    assert "GreaterThanOrEqual(pos,1024)" in plan
    assert "Exchange" not in plan[: plan.index("Join")]


@pytest.mark.parametrize(
    "query",
    [trends.trending_terms, trends.category_keywords, labels.sample_label_examples],
)
def test_top_n_limit_is_applied_before_shuffle(spark, capsys, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(query(spark, sample_folder("sf0.01")), capsys),
    )


def test_source_and_month_filters_prune_partitions(spark, store, capsys):
    store.replace(
        NEWS_BY_MONTH, create_df(spark, NEWS, [("a", 1, 1, "", "", "", None, 0)])
    )
    plan = get_query_plan(
        store.read(NEWS_BY_MONTH).filter(
            "source = 'a' AND pub_month = DATE '1970-01-01'"
        ),
        capsys,
    )
    assert re.search(r"PartitionFilters: .*source.*pub_month", plan)
