"""Compute each source's running watermark across its files.

A source's files are processed in id order. A file fetched after the current watermark is kept and advances the
watermark to its latest entry; any other file is skipped and leaves it unchanged. Whether a file is kept therefore
depends on every earlier decision, which a window function cannot express.

Each file is modelled as a step: "if the watermark is below this threshold, set it to this target". A block of files
reduces to a few such steps, usually one. This allows a parallel prefix scan: reduce all blocks in parallel, derive
each block's starting watermark from the reduced steps, then scan all blocks in parallel.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedloom.operators.ordered import BLOCK_COLUMN, OrderedRows
from feedloom.shipping import register_module_by_value

register_module_by_value(__name__)

WatermarkStep = tuple[int, int]
_MIN_TIMESTAMP = np.iinfo(np.int64).min


def compute_file_watermarks(files: DataFrame) -> DataFrame:
    """Add ``watermark_before``, ``kept`` and ``watermark_after`` to each file.

    ``files`` has ``source``, ``file_id``, ``request_ts``, the source's stored ``watermark`` and ``max_pub_ts``,
    the timestamp of the file's latest valid entry or null. A file may span several rows that agree on those columns.
    """
    ordered = OrderedRows.of(files, ["source"], ["file_id"])
    blocks = ordered.blocks.withColumn("start", F.col("watermark"))
    if ordered.is_split:
        reduced = blocks.groupBy("source", BLOCK_COLUMN).applyInArrow(
            _reduce_block,
            f"source string, {BLOCK_COLUMN} int, start bigint, thresholds array<bigint>, targets array<bigint>",
        )
        start_watermarks = reduced.groupBy("source").applyInArrow(
            _compute_block_start_watermarks,
            f"source string, {BLOCK_COLUMN} int, start bigint",
        )
        blocks = ordered.blocks.join(
            start_watermarks.hint("shuffle_hash"), ["source", BLOCK_COLUMN]
        )
    schema = StructType([*blocks.schema, StructField("watermark_before", LongType())])
    scanned = (
        blocks.groupBy("source", BLOCK_COLUMN)
        .applyInArrow(_scan_block_watermarks, schema)
        .drop(BLOCK_COLUMN, "start")
    )
    is_kept = F.col("request_ts") > F.col("watermark_before")
    watermark_after = F.greatest(
        "watermark_before", F.when(is_kept, F.col("max_pub_ts"))
    )
    return scanned.withColumns({"kept": is_kept, "watermark_after": watermark_after})


def reduce_steps(steps: Iterable[WatermarkStep]) -> tuple[list[int], list[int]]:
    """Return the thresholds and targets of the minimal set of steps equivalent to ``steps`` for any watermark.

    Both lists are ascending, and only the first step whose threshold exceeds the watermark applies.
    """
    # Build from the last step backwards; negating the thresholds keeps the list sorted for binary search.
    negated_thresholds, targets = [], []
    for threshold, target in reversed(list(steps)):
        later_steps_above = bisect_right(negated_thresholds, -target - 1)
        final_target = targets[later_steps_above - 1] if later_steps_above else target
        while negated_thresholds and -negated_thresholds[-1] <= threshold:
            negated_thresholds.pop()
            targets.pop()
        if not targets or targets[-1] != final_target:
            negated_thresholds.append(-threshold)
            targets.append(final_target)
    return [-value for value in reversed(negated_thresholds)], targets[::-1]


def apply_reduced_steps(
    watermark: int, thresholds: list[int], targets: list[int]
) -> int:
    step_index = bisect_right(thresholds, watermark)
    return targets[step_index] if step_index < len(targets) else watermark


def _extract_file_steps(block: pa.Table) -> tuple[Iterable[WatermarkStep], np.ndarray]:
    """Return a block's steps in file order, and the step index of each of its rows."""
    _, first_row_indices, step_indices = np.unique(
        block["file_id"].to_numpy(), return_index=True, return_inverse=True
    )
    targets = (
        block["max_pub_ts"].fill_null(_MIN_TIMESTAMP).to_numpy()[first_row_indices]
    )
    thresholds = np.minimum(block["request_ts"].to_numpy()[first_row_indices], targets)
    return zip(thresholds.tolist(), targets.tolist()), step_indices


def _reduce_block(block: pa.Table) -> pa.Table:
    thresholds, targets = reduce_steps(_extract_file_steps(block)[0])
    summary = block.select(["source", BLOCK_COLUMN, "start"]).slice(0, 1)
    return summary.append_column("thresholds", [[thresholds]]).append_column(
        "targets", [[targets]]
    )


def _compute_block_start_watermarks(reduced: pa.Table) -> pa.Table:
    reduced = reduced.sort_by(BLOCK_COLUMN)
    start_watermarks = [reduced["start"][0].as_py()]
    for thresholds, targets in zip(reduced["thresholds"], reduced["targets"]):
        start_watermarks.append(
            apply_reduced_steps(
                start_watermarks[-1],
                thresholds.values.to_numpy(),
                targets.values.to_numpy(),
            )
        )
    return reduced.select(["source", BLOCK_COLUMN]).append_column(
        "start", pa.array(start_watermarks[:-1], pa.int64())
    )


def _scan_block_watermarks(block: pa.Table) -> pa.Table:
    steps, step_indices = _extract_file_steps(block)
    watermarks = [block["start"][0].as_py()]
    for threshold, target in steps:
        watermarks.append(target if watermarks[-1] < threshold else watermarks[-1])
    return block.append_column(
        "watermark_before", pa.array(np.array(watermarks, np.int64)[step_indices])
    )
