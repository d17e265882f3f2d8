"""Running aggregates over ordered groups that may be too large for one task.

A window partitioned by source suffers from skew: all rows of the largest publisher go to a single task. Instead,
rows are first range-partitioned into blocks of consecutive rows. Windows run within each block, and only one
summary row per block is needed to propagate the aggregate to subsequent blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import zero_if_missing
from feedloom.scratch import materialize, materialize_with_metrics
from feedloom.settings import ROWS_PER_BLOCK

BLOCK_COLUMN = "_block"
_MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order``, with a ``BLOCK_COLUMN`` id that increases in that order."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    is_split: bool
    row_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedRows":
        """Materialize and count ``df``, and range-partition it into blocks if it exceeds the block size."""
        df, (row_count,) = materialize_with_metrics(
            df.withColumn(BLOCK_COLUMN, F.lit(0)), F.count("*")
        )
        block_count = min(
            math.ceil(row_count / ROWS_PER_BLOCK.of(df.sparkSession)), _MAX_BLOCKS
        )
        if block_count > 1:
            # Range boundaries are sampled, so checkpoint the result to give every reader the same blocks.
            partitioned = df.repartitionByRange(block_count, *keys, *order)
            df = materialize(
                partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id())
            )
        return cls(
            df, tuple(keys), tuple(order), is_split=block_count > 1, row_count=row_count
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN)

    def row_number(self, name: str) -> "OrderedRows":
        """Add a 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def running_sum(self, name: str, value: Column) -> "OrderedRows":
        """Add the cumulative sum of ``value``, including the current row. ``value`` must be non-null."""
        return self._running(
            name,
            value,
            F.sum,
            lambda block_sum, offset: block_sum + zero_if_missing(offset),
            Window.currentRow,
        )

    def running_max(self, name: str, value: Column) -> "OrderedRows":
        """Add the cumulative maximum of ``value``, including the current row and ignoring nulls."""
        return self._running(name, value, F.max, F.greatest, Window.currentRow)

    def previous(self, name: str, *columns: str) -> "OrderedRows":
        """Add the previous row as a struct of the sort columns and ``columns``. The sort order must be ascending."""
        return self._running(
            name, F.struct(*self.order, *columns), F.max, F.coalesce, -1
        )

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> "OrderedRows":
        block_keys = [*self.keys, BLOCK_COLUMN]
        block_window = (
            Window.partitionBy(*block_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        local_agg = aggregate(value).over(block_window)
        if not self.is_split:
            return replace(self, blocks=self.blocks.withColumn(name, local_agg))
        preceding_blocks_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_aggs = self.blocks.groupBy(*block_keys).agg(
            aggregate(value).alias("_carried")
        )
        prefix_aggs = block_aggs.withColumn(
            "_carried", aggregate("_carried").over(preceding_blocks_window)
        )
        joined = self.blocks.withColumn(name, local_agg).join(
            prefix_aggs.hint("shuffle_hash"), block_keys
        )
        running_agg = combine(F.col(name), F.col("_carried")).alias(name)
        return replace(self, blocks=joined.select(*self.blocks.columns, running_agg))


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    key: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive keys to ``new_rows`` in ``order``, starting after the maximum ``key`` in ``existing``.

    Keys start at 1 if none exist. If ``within`` is given, each group of those columns has its own sequence.
    """
    ordered = OrderedRows.of(new_rows, within, order)
    numbered = ordered.row_number(key).rows
    if ordered.row_count == 0:
        return numbered
    max_keys = existing.groupBy(*within).agg(F.max(key).alias("_last_key"))
    if within:
        numbered = numbered.join(max_keys, list(within), "left")
    else:
        numbered = numbered.withColumn("_last_key", max_keys.scalar())
    return numbered.withColumn(key, F.col(key) + zero_if_missing("_last_key")).drop(
        "_last_key"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_column``.

    Spark applies the group limit to each input partition before the shuffle, so skewed groups are not a bottleneck.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")
