"""Compare each query against its DuckDB reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from feedloom.cli import discover_queries
from feedloom.queries.mart import edit_categories
from feedloom.queries.stories import snapshot_overlap
from tests.comparing import assert_same_rows, run_duckdb_query


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)
def test_query_matches_reference_sql(runs, query):
    columns, rows = runs.result(query)
    expected = run_duckdb_query(runs.folder, get_reference_sql(query), columns)
    assert expected
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if query is not edit_categories],
)
def test_query_returns_no_rows_for_empty_tables(empty_runs, query):
    assert empty_runs.result(query).rows == []


@pytest.mark.parametrize("query", [edit_categories])
def test_categories_can_be_added_to_empty_tables(empty_runs, query):
    expected = [
        (1, "Football", "added", 0, 0, 0, 0.0, None),
        (2, "Readers' letters", "added", 0, 0, 0, 0.0, None),
    ]
    assert_same_rows(empty_runs.result(query).rows, expected)


def test_checkpointed_df_joins_with_its_parent_when_aqe_is_disabled(spark, odd_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    expected = run_duckdb_query(odd_folder, get_reference_sql(snapshot_overlap))
    assert_same_rows(snapshot_overlap(session, odd_folder).collect(), expected)
