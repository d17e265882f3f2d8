import logging

import pytest

from feedloom.cli import main
from feedloom.schemas import CATEGORIES, FILE_DELETIONS, LABEL_EDITS, MART, NEWS
from tests.frames import rows, rss
from tests.odd_tables import write_table


def test_end_to_end_from_landing_dir_to_reports(spark, store, tmp_path, capsys, caplog):
    caplog.set_level(logging.INFO)
    write_table(tmp_path / "tables" / "categories.parquet", CATEGORIES, [(1, "Sport")])
    edits_path = write_table(
        tmp_path / "edits.parquet", LABEL_EDITS, [(1, "alpha", "goals", 1, 0)]
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1970-01-01T00:01:00-alpha.xml").write_bytes(
        rss(("goals", "two", 20), ("goals", "one", 10))
    )

    main(["init", store.root, "--tables", str(tmp_path / "tables")])
    main(["apply-edits", store.root, "--edits", edits_path])
    main(
        [
            "daily-run",
            store.root,
            "--landing",
            str(landing_dir),
            "--sources",
            "alpha",
            "beta",
            "--as-of",
            "15",
        ]
    )
    assert "news: 2 rows written" in caplog.text
    main(["compact", store.root])
    main(["mart", store.root, "--output", str(tmp_path / "mart")])
    exported_df = spark.read.parquet(str(tmp_path / "mart"))
    assert rows(
        exported_df, "category_name", "alpha_total_count", "alpha_last_24h_count"
    ) == [("Sport", 2, 1)]
    main(["query", store.root, "peak_days"])
    assert "1970-01-01" in capsys.readouterr().out
    main(["query", store.root, "parse_feed_items"])
    assert "goals" in capsys.readouterr().out

    main(
        [
            "edit-categories",
            store.root,
            "--rename",
            "Sport",
            "Games",
            "--add",
            "Goals",
            "--assign",
            "goals",
            "Goals",
        ]
    )
    assert rows(store.read(MART), "category_name", "total_count") == [
        ("Games", 0),
        ("Goals", 2),
    ]
    for command in ("load-all-formats", "unblock"):
        main([command, store.root])
    assert store.read(NEWS).count() == 2

    main(
        [
            "delete-files",
            store.root,
            "--requests",
            write_table(tmp_path / "requests", FILE_DELETIONS, [(1, None)]),
        ]
    )
    assert rows(store.read(NEWS)) == []


def test_unknown_query_exits_and_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "no_such_query"])
    assert "category_mart" in capsys.readouterr().err
