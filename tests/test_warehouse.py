from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedloom.operators.ledger import reconcile_with_ledger
from feedloom.plans.acquire import acquire_snapshots, scan_new_landing_files
from feedloom.schemas import FEED_FILES, FEED_SNAPSHOTS, NEWS, Table
from feedloom.scratch import get_scratch_dir
from feedloom.sources import landing as landing_folder
from feedloom.sources.catalog import register_external_tables, read_table
from feedloom.sources.landing import scan_snapshots, write_landing_folder
from feedloom.sources.tables import read_source_tables, union_sources
from feedloom.sources.warehouse import Warehouse
from tests.frames import SimulatedCrash, CrashingWarehouse, create_df, rows
from tests.odd_tables import CONFIGURED_SOURCES, write_table

UNPARTITIONED_TABLE = Table("plain", "source string, n bigint")
PARTITIONED_TABLE = Table(
    "by_source", UNPARTITIONED_TABLE.ddl, partition_by=("source",)
)


def create_numbers_df(spark, *values):
    return create_df(spark, UNPARTITIONED_TABLE, [("a", n) for n in values])


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(UNPARTITIONED_TABLE).dtypes == [
        ("source", "string"),
        ("n", "bigint"),
    ]
    assert (store.read(UNPARTITIONED_TABLE).count(), store.version) == (0, 0)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_append_then_replace_from_same_table(spark, store, table):
    store.append(table, create_numbers_df(spark))
    assert rows(store.read(table)) == []
    store.append(table, create_numbers_df(spark, 1))
    store.append_missing(table, create_numbers_df(spark, 1, 2), ["n"])
    assert rows(store.read(table, after_version=2)) == [("a", 2)]
    original_df = store.read(table)
    store.replace(table, original_df.withColumn("n", F.col("n") * 10))
    assert rows(Warehouse(spark, store.root).read(table)) == [("a", 10), ("a", 20)]
    assert rows(original_df) == [("a", 1), ("a", 2)]


def test_partition_values_with_special_characters_round_trip(spark, store):
    expected = sorted(
        (source, 1) for source in [*CONFIGURED_SOURCES, "100%", "a=b", "[*]", "1e3"]
    )
    store.append(PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, expected))
    assert rows(store.read(PARTITIONED_TABLE)) == expected


def test_transaction_is_atomic(spark, store):
    def write_both_tables(writer):
        with writer.transaction():
            writer.append(UNPARTITIONED_TABLE, create_numbers_df(spark, 1))
            writer.append(PARTITIONED_TABLE, writer.read(UNPARTITIONED_TABLE))
            writer.record_progress("job", 7)
            assert not Warehouse(spark, store.root).has(UNPARTITIONED_TABLE)

    with pytest.raises(SimulatedCrash):
        write_both_tables(CrashingWarehouse(store))
    assert list(Path(store.root).rglob("*.parquet"))
    assert (
        store.has(UNPARTITIONED_TABLE),
        store.has(PARTITIONED_TABLE),
        store.progress("job"),
    ) == (False, False, None)
    write_both_tables(store)
    assert (
        rows(store.read(UNPARTITIONED_TABLE)),
        rows(store.read(PARTITIONED_TABLE)),
        store.progress("job"),
    ) == ([("a", 1)], [("a", 1)], 7)


def test_concurrent_steps_commit_atomically(spark, store):
    def append_to_both_tables(second_df):
        store.together(
            lambda: store.append(UNPARTITIONED_TABLE, create_numbers_df(spark, 1)),
            lambda: store.append(PARTITIONED_TABLE, second_df),
        )

    with pytest.raises(Exception, match="task failed"):
        append_to_both_tables(
            create_numbers_df(spark, 2).withColumn(
                "n", F.raise_error("task failed").cast("long")
            )
        )
    assert store.version == 0
    append_to_both_tables(create_numbers_df(spark, 2))
    assert (
        store.version,
        rows(store.read(UNPARTITIONED_TABLE)),
        rows(store.read(PARTITIONED_TABLE)),
    ) == (1, [("a", 1)], [("a", 2)])


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        store.record_progress("job", 1)
        Warehouse(spark, store.root).record_progress("job", 2)
    assert store.progress("job") == 2


def test_finds_latest_of_many_commits(spark, store):
    for position in range(1, 20):
        store.record_progress("job", position)
        assert Warehouse(spark, store.root).progress("job") == position


def test_rewrite_only_affects_parts_with_matching_rows(spark, store, tmp_path):
    external_path = write_table(
        tmp_path / "existing.parquet", PARTITIONED_TABLE, [("a", 1), ("a", 2)]
    )
    store.adopt(PARTITIONED_TABLE, external_path)
    store.append(PARTITIONED_TABLE, create_numbers_df(spark, 3, 4))
    store.append(PARTITIONED_TABLE, create_numbers_df(spark, 5, 6))
    store.rewrite(
        PARTITIONED_TABLE,
        lambda df: df.filter("n IN (1, 6)"),
        lambda part_df: part_df.filter("n NOT IN (1, 6)"),
    )
    assert rows(store.read(PARTITIONED_TABLE), "n") == [(2,), (3,), (4,), (5,)]
    assert rows(store.read(PARTITIONED_TABLE, after_version=3), "n") == [(2,), (5,)]
    assert spark.read.parquet(external_path).count() == 2


def test_rewrite_excludes_superseded_files_with_special_characters_in_partition_values(
    spark, store
):
    sources = sorted([*CONFIGURED_SOURCES, "100%", "a=b", "x y+z"])
    store.append(
        PARTITIONED_TABLE,
        create_df(
            spark,
            PARTITIONED_TABLE,
            [(source, n) for source in sources for n in (1, 2)],
        ),
    )
    store.rewrite(
        PARTITIONED_TABLE,
        lambda df: df.filter("n = 1"),
        lambda part_df: part_df.filter("n != 1"),
    )
    assert rows(store.read(PARTITIONED_TABLE)) == [(source, 2) for source in sources]


def test_multi_partition_delete_writes_small_commit_and_supports_branching(
    spark, store, tmp_path
):
    news_rows = [
        (f"s{n % 20}", n, n, "", "", "", None, n // 40 * 40 * 86_400) for n in range(80)
    ]
    store.append(NEWS, create_df(spark, NEWS, news_rows))
    store.rewrite(
        NEWS,
        lambda df: df.filter("news_id < 20"),
        lambda part_df: part_df.filter("news_id >= 20"),
    )
    commit_json = max(Path(store.root, "_commits").glob("*.json")).read_text()
    assert ".parquet" not in commit_json and len(commit_json) < 400
    assert rows(store.read(NEWS, after_version=1), "news_id") == list(
        zip(range(20, 40))
    )
    branch_store = Warehouse(spark, str(tmp_path / "trial"))
    branch_store.branch(NEWS, store)
    branch_store.rewrite(
        NEWS,
        lambda df: df.filter("news_id = 79"),
        lambda part_df: part_df.filter("news_id != 79"),
    )
    assert rows(branch_store.read(NEWS)) == sorted(news_rows[20:79])
    assert rows(store.read(NEWS)) == sorted(news_rows[20:])


def test_files_superseded_by_older_commit_remain_excluded(spark, store):
    store.append(
        PARTITIONED_TABLE,
        create_df(spark, PARTITIONED_TABLE, [("a", 1), ("b", 2), ("c", 3)]),
    )
    superseded_files = [
        str(file).rpartition("/batch=")[2]
        for file in Path(store.root).rglob("source=a/*.parquet")
    ]
    with store.transaction():
        store._parts(PARTITIONED_TABLE)[0]["superseded"] = superseded_files
    store.rewrite(
        PARTITIONED_TABLE,
        lambda df: df.filter("n = 2"),
        lambda part_df: part_df.filter("n != 2"),
    )
    assert rows(store.read(PARTITIONED_TABLE)) == [("c", 3)]


def test_read_since_returns_appended_rows_until_rewrite_invalidates_bookmark(
    spark, store
):
    store.append(UNPARTITIONED_TABLE, create_numbers_df(spark, 1))
    bookmark = store.bookmark(UNPARTITIONED_TABLE)
    store.append(UNPARTITIONED_TABLE, create_numbers_df(spark, 2))
    assert rows(store.read_since(UNPARTITIONED_TABLE, bookmark)) == [("a", 2)]
    store.rewrite(
        UNPARTITIONED_TABLE,
        lambda df: df.filter("n = 1"),
        lambda part_df: part_df.limit(0),
    )
    assert (
        store.read_since(UNPARTITIONED_TABLE, bookmark)
        is store.read_since(UNPARTITIONED_TABLE, None)
        is None
    )


def test_append_to_external_table_leaves_original_warehouse_unchanged(
    spark, store, tmp_path
):
    store.append(PARTITIONED_TABLE, create_numbers_df(spark, 1))
    branch_store = Warehouse(spark, str(tmp_path / "trial"))
    register_external_tables(
        branch_store, store.root, PARTITIONED_TABLE, UNPARTITIONED_TABLE
    )
    branch_store.append(PARTITIONED_TABLE, create_numbers_df(spark, 2))
    assert rows(branch_store.read(PARTITIONED_TABLE), "n") == [(1,), (2,)]
    assert rows(read_table(spark, store.root, PARTITIONED_TABLE), "n") == [(1,)]


def test_read_source_tables_adds_source_column_and_skips_missing_tables(
    spark, tmp_path
):
    per_source_table = Table("one_source", NEWS.ddl.removeprefix("source string, "))
    row = (1, 2, "label", "title", "link", None, 3)
    root = tmp_path / "old store"
    sources = ["a", "b+c", "d e%20"]
    for source in (*sources, "unlisted"):
        write_table(root / f"{source}_news" / "part.parquet", per_source_table, [row])
    tables_df = create_df(
        spark,
        "source string, table string",
        [(name, f"{name}_news") for name in (*sources, "missing")],
    )
    combined_df = read_source_tables(spark, str(root), tables_df)
    assert rows(combined_df) == [(source, *row) for source in sources]
    assert (
        combined_df._jdf.queryExecution().optimizedPlan().toString().count("parquet")
        == 1
    )
    assert rows(read_source_tables(spark, str(tmp_path / "nowhere"), tables_df)) == []
    assert rows(union_sources(dict.fromkeys("ab", spark.range(1)))) == [
        (0, "a"),
        (0, "b"),
    ]


def test_flat_landing_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(landing_folder, "_NAMES_PER_BATCH", 4)
    for number in range(10):
        (tmp_path / f"{number}.xml").touch()
    assert [
        batch.num_rows
        for batch in landing_folder._list_top_level(str(tmp_path), iter([None]))
    ] == [4, 4, 2]


def test_file_names_are_reconciled_with_ledger(spark):
    snapshots_df = create_df(
        spark,
        FEED_SNAPSHOTS,
        [("full", "a", 0, b"x"), ("hollow", "a", 0, b""), ("stray", "a", 0, b"")],
    )
    ledger_df = create_df(
        spark,
        FEED_FILES,
        [
            (n, name, "a", 0)
            for n, name in enumerate(["full", "hollow", "gone", "full"])
        ],
    )
    assert rows(reconcile_with_ledger(snapshots_df, ledger_df).drop("sha256")) == [
        ("full", 0, "present", 1),
        ("gone", 2, "missing", None),
        ("hollow", 1, "empty", 0),
        ("stray", None, "unregistered", 0),
    ]


def test_landing_folder_round_trip(spark, store, tmp_path):
    bodies = {
        "a": b"",
        "b/%41 *": b"\xff\x00 not text",
        "мир": b"<rss/>",
        "x.gz": b"plain",
    }
    snapshot_rows = sorted(
        (f"1970-01-01T00:01:00-{source}.xml", source, 60, body)
        for source, body in bodies.items()
    )
    landing_dir = tmp_path / "landing zone"
    assert (
        write_landing_folder(
            create_df(spark, FEED_SNAPSHOTS, snapshot_rows), str(landing_dir)
        )
        == 4
    )
    assert rows(scan_snapshots(spark, str(landing_dir))) == snapshot_rows

    acquire_snapshots(store, scan_new_landing_files(store, str(landing_dir)))
    (landing_dir / "1970-01-01T00:02:00-a.xml").write_bytes(b"saved by a downloader")
    (landing_dir / "notes.txt").write_bytes(b"stray")
    assert rows(
        scan_new_landing_files(store, str(landing_dir)), "file_name", "source"
    ) == [
        ("1970-01-01T00:02:00-a.xml", "a"),
        ("notes.txt", ""),
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
