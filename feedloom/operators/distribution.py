"""Partitioning and join strategy helpers. All broadcast hints in the package live here, guarded by a size check."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedloom.functions.numbers import zero_if_missing
from feedloom.scratch import materialize_with_metrics
from feedloom.settings import BYTES_PER_TASK, MAX_BROADCAST_BYTES, ROWS_PER_BLOCK

_BYTES_PER_VALUE = 16
_MAX_HOT_KEYS = 128
_MAX_SALTS = 4096


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table scan to at least one partition per core, ahead of expensive per-row work.

    Feed text compresses so well that a single file split can take minutes to parse. A scan that already has
    enough partitions, as any large one does, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the task count from the files' total ``byte_count``, rounded up to a multiple of the core count."""
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    total_bytes = files.agg(F.sum("byte_count")).first()[0]
    return cores * math.ceil((total_bytes or 1) / (cores * BYTES_PER_TASK.of(spark)))


class WorkList:
    """Persisted or materialized rows that select, by ``key``, which rows of a much larger table to process.

    A daily run needs a few files out of years of history, while a backfill needs them all. Statistics are computed
    once: the key range always prunes the large table's scan, and the list is broadcast only if it is small enough.
    """

    def __init__(self, rows: DataFrame, key: str, metrics: Sequence | None = None):
        min_key, max_key, self._is_small = (
            metrics or rows.agg(F.min(key), F.max(key), _fits_broadcast(rows)).first()
        )
        self.rows = rows
        self._key = key
        self._in_range = F.col(key).between(min_key, max_key)

    @classmethod
    def compute(cls, rows: DataFrame, key: str) -> "WorkList":
        """Materialize ``rows`` and collect their statistics in the same pass."""
        rows, metrics = materialize_with_metrics(
            rows, F.min(key), F.max(key), _fits_broadcast(rows)
        )
        return cls(rows, key, metrics)

    @property
    def for_join(self) -> DataFrame:
        """The work list's rows, with a broadcast hint if they are small enough."""
        return F.broadcast(self.rows) if self._is_small else self.rows

    def join(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Inner join ``df`` to the work list on its key.

        If ``num_partitions`` is given, the result is hash partitioned accordingly, with one shuffle and no sort.
        """
        df = df.filter(self._in_range)
        if num_partitions is None:
            return df.join(self.for_join, self._key)
        if self._is_small:
            return df.join(self.for_join, self._key).repartition(
                num_partitions, self._key
            )
        build_side = self.rows.repartition(num_partitions, self._key).hint(
            "shuffle_hash"
        )
        return df.repartition(num_partitions, self._key).join(build_side, self._key)

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` without a shuffle: by key range, and by a broadcast semi join if the work list is small."""
        df = df.filter(self._in_range)
        if not self._is_small:
            return df
        return df.join(F.broadcast(self.rows.select(self._key)), self._key, "left_semi")


def prefilter_by_ids(df: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Semi join ``df`` to ``ids`` if they can be broadcast. Otherwise return it unfiltered, to avoid a shuffle."""
    return (
        join_ids(df, ids, id_count, "left_semi")
        if _ids_fit_broadcast(ids, id_count)
        else df
    )


def join_ids(df: DataFrame, ids: DataFrame, id_count: int, how: str) -> DataFrame:
    """Semi or anti join ``df`` to a column of ids, broadcasting them if ``id_count`` is small enough."""
    return df.join(
        F.broadcast(ids) if _ids_fit_broadcast(ids, id_count) else ids, ids.columns, how
    )


def _ids_fit_broadcast(ids: DataFrame, id_count: int) -> bool:
    return id_count * _BYTES_PER_VALUE <= MAX_BROADCAST_BYTES.of(ids.sparkSession)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup with few rows per key, using an inner, left, semi or anti join.

    A small lookup is broadcast. Otherwise the hot keys are salted: their rows are distributed across many tasks,
    and their lookup rows are replicated for each salt. Spark's adaptive skew join optimization would not apply, as
    it skips joins to an aggregate on the same key.
    """
    lookup, (is_small,) = materialize_with_metrics(lookup, _fits_broadcast(lookup))
    return _broadcast_or_salted_join(rows, lookup, keys, how, is_small)


def join_materialized_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already persisted or materialized."""
    return _broadcast_or_salted_join(
        rows, lookup, keys, how, is_small=lookup.agg(_fits_broadcast(lookup)).first()[0]
    )


def _broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_small: bool
) -> DataFrame:
    if is_small:
        return rows.join(F.broadcast(lookup), list(keys), how)
    salt_count = _estimate_salt_count(rows, F.xxhash64(*keys))
    # Hashing the partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), salt_count)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate expression that is true if ``rows`` is small enough to broadcast."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return zero_if_missing(F.sum(F.lit(row_bytes))) <= MAX_BROADCAST_BYTES.of(
        rows.sparkSession
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return _BYTES_PER_VALUE + zero_if_missing(content_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return _BYTES_PER_VALUE + zero_if_missing(F.octet_length(value))
    return _BYTES_PER_VALUE


def _estimate_salt_count(rows: DataFrame, key_hash: Column) -> Column:
    """Estimate the number of salt buckets per key, using a single-pass frequent-items sketch over ``rows``."""
    rows_per_block = ROWS_PER_BLOCK.of(rows.sparkSession)
    top_keys = (
        rows.select(key_hash.alias("key"))
        .agg(F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS})"))
        .first()[0]
    )
    salt_counts = {
        key: min(math.ceil(count / rows_per_block), _MAX_SALTS)
        for key, count in top_keys
        if count > rows_per_block
    }
    if not salt_counts:
        return F.lit(1)
    return F.coalesce(
        F.map_from_arrays(F.lit(list(salt_counts)), F.lit(list(salt_counts.values())))[
            key_hash
        ],
        F.lit(1),
    )
