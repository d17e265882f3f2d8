"""Not-null, length, uniqueness and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.columns import true_condition_names
from feedloom.operators.distribution import join_lookup


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, keyed by the rule name to report. The ``row_id`` column identifies violating rows."""

    row_id: str
    not_null: Mapping[str, str] = field(default_factory=dict)
    max_length: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


def find_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per ``row_id`` and violated ``rule``. As in SQL, a key containing a null is never a duplicate."""
    row_id = F.col(constraints.row_id).alias("row_id")
    conditions = {
        rule: F.col(column).isNull() for rule, column in constraints.not_null.items()
    }
    conditions |= {
        rule: F.char_length(column) > limit
        for rule, (column, limit) in constraints.max_length.items()
    }
    violations = (
        [df.select(row_id, F.explode(true_condition_names(conditions)).alias("rule"))]
        if conditions
        else []
    )
    for rule, key_cols in constraints.unique.items():
        duplicates = (
            df.dropna(subset=key_cols)
            .groupBy(*key_cols)
            .count()
            .filter(F.col("count") > 1)
        )
        if constraints.row_id not in key_cols:
            duplicates = join_lookup(
                df.select(constraints.row_id, *key_cols),
                duplicates,
                key_cols,
                "left_semi",
            )
        violations.append(duplicates.select(row_id, F.lit(rule).alias("rule")))
    return reduce(DataFrame.unionByName, violations).distinct()


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``child`` whose non-null ``key`` has no match in ``parent``."""
    return child.filter(F.col(key).isNotNull()).join(
        parent.select(key), key, "left_anti"
    )


def count_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` of orphan rows per ``missing_id``. Aggregating first keeps the join small."""
    key_counts = child.groupBy(key).agg(F.count("*").alias("row_count"))
    return find_orphan_rows(key_counts, parent, key).withColumnRenamed(
        key, "missing_id"
    )


def cascade_delete(child: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """Return ``child`` without the rows whose ``key`` is in ``deleted``."""
    return child.join(deleted.select(key), key, "left_anti").select(child.columns)


def deleted_files(delete_requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file ids to delete, each listed once. Requests for ids that are not in the ledger are ignored."""
    return files.select("file_id").join(delete_requests, "file_id", "left_semi")
