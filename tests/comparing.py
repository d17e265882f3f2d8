"""Helpers for querying the sample tables and comparing results regardless of row order."""

import math
import os
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from feedloom.schemas import INPUT_TABLES

Result = namedtuple("Result", "columns rows")


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class ConcurrentQueryRunner(ThreadPoolExecutor):
    """Run queries against one folder concurrently, since a single query on small tables leaves most cores idle."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(max_workers=5)
        self.spark = spark
        self.folder = folder
        self._started = {}

    def start(self, query: Callable) -> None:
        if query not in self._started:
            self._started[query] = self.submit(self._run, query)

    def result(self, query: Callable) -> Result:
        self.start(query)
        return self._started[query].result()

    def _run(self, query: Callable) -> Result:
        df = query(self.spark, self.folder)
        return Result(df.columns, df.collect())


def run_duckdb_query(
    folder: str, sql: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL on the tables in ``folder`` and check the result against ``expected_columns``, if given."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.register(
                table.name, pq.read_table(f"{folder}/{table.name}.parquet")
            )
        result = connection.sql(sql)
        assert expected_columns is None or result.columns == list(
            expected_columns
        ), result.columns
        return result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats and none otherwise."""
    actual, expected = sorted(map(_split_exact_and_float_values, actual)), sorted(
        map(_split_exact_and_float_values, expected)
    )
    actual_counts = Counter(key for key, _ in actual)
    expected_counts = Counter(key for key, _ in expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    for (key, floats), (_, expected_floats) in zip(actual, expected):
        close = [
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(floats, expected_floats, strict=True)
        ]
        assert all(close), f"{key}: {floats} instead of {expected_floats}"


def _split_exact_and_float_values(row: Sequence) -> tuple[str, list[float]]:
    return repr([float if isinstance(v, float) else v for v in row]), [
        v for v in row if isinstance(v, float)
    ]
