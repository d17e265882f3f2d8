"""Hamming-distance matching of 64-bit fingerprints using a grid range join over per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance of two points is a lower bound on their fingerprints' Hamming distance.

Points within distance ``d`` differ on at most ``d`` axes. The axes are partitioned into groups, and a grid of unit
cells is built for every combination of all but ``d`` groups, so two such points share a cell in at least one grid.
Within a cell, points are swept by coordinate sum, filtered by Manhattan distance and verified by Hamming distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import offsets_to_row_indices
from feedloom.operators.distribution import join_lookup, join_materialized_lookup
from feedloom.operators.graphs import connected_components
from feedloom.scratch import materialize

# Approximate cost of shuffling a point to one additional grid, measured in comparisons.
_SHUFFLE_COST = 150


@dataclass(frozen=True)
class PopcountGrid:
    """Matches fingerprints within a Hamming distance of ``max_distance``. The other fields only affect performance.

    ``segment_bits`` is 2, 4 or 8. Popcounts of long segments concentrate around their mean, so short segments are the
    most selective: the three sizes retain 45, 30 and 19 bits of a random fingerprint, respectively. A cell with more
    than ``block_size`` points is split across multiple tasks.
    """

    max_distance: int = 4
    segment_bits: int = 2
    block_size: int = 2048

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < 64 // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4 or 8 bits, and there must be more of them than max_distance"
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace each segment with its popcount in unary, so the Hamming distance equals the Manhattan distance."""
        segment_mask = 2**self.segment_bits - 1
        shifts = range(0, 8, self.segment_bits)
        unary = [
            sum(
                2 ** (byte >> shift & segment_mask).bit_count() - 1 << shift
                for shift in shifts
            )
            for byte in range(256)
        ]
        return np.array(unary, np.uint8)[fingerprints.view(np.uint8)].view(
            fingerprints.dtype
        )

    def grids(self, point_count: int) -> list[int]:
        """Return a bitmask of each grid's axes. Larger inputs use more grids with more axes to keep the cells small."""
        bits = self.segment_bits
        num_axes = 64 // self.segment_bits
        collision_probability = math.comb(2 * bits, bits) / 4**bits

        def estimate_cost(group_count: int) -> float:
            points_per_cell = point_count * collision_probability ** (
                num_axes * (1 - self.max_distance / group_count)
            )
            return math.comb(group_count, self.max_distance) * (
                _SHUFFLE_COST + points_per_cell / 2
            )

        num_groups = min(range(self.max_distance + 1, num_axes + 1), key=estimate_cost)
        group_masks = [
            sum(
                2**bits - 1 << axis * bits
                for axis in range(group, num_axes, num_groups)
            )
            for group in range(num_groups)
        ]
        masks = [
            sum(subset)
            for subset in combinations(group_masks, num_groups - self.max_distance)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the nodes of matching points, reduced to at most one edge per node in each batch."""
        for batch in batches:
            fingerprints, nodes = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )
            fingerprints = fingerprints.view(np.uint64)
            sort_keys = offsets_to_row_indices(
                batch["points"].offsets.to_numpy()
            ) * 128 + np.bitwise_count(fingerprints)
            order = np.argsort(sort_keys)
            sort_keys = sort_keys[order]
            fingerprints = fingerprints[order]
            points = self.embed(fingerprints)
            node_ids, nodes = np.unique(nodes[order], return_inverse=True)
            parents = np.arange(len(node_ids))

            window_sizes = np.searchsorted(
                sort_keys, sort_keys + self.max_distance, "right"
            ) - np.arange(len(sort_keys))
            active = np.flatnonzero(window_sizes > 1)
            offset = 1
            while len(active):
                matches = active[
                    np.bitwise_count(points[active] ^ points[active + offset])
                    <= self.max_distance
                ]
                matches = matches[
                    np.bitwise_count(
                        fingerprints[matches] ^ fingerprints[matches + offset]
                    )
                    <= self.max_distance
                ]
                _union_pairs(parents, nodes[matches], nodes[matches + offset])
                offset += 1
                active = active[window_sizes[active] > offset]
            merged = np.flatnonzero(parents != np.arange(len(node_ids)))
            yield pa.record_batch(
                {"a": node_ids[merged], "b": node_ids[_find_roots(parents, merged)]}
            )


def find_connected_components(fingerprints: DataFrame, grid: PopcountGrid) -> DataFrame:
    """Return each ``fingerprint`` that has a match, along with a representative member of its connected component.

    The input must be materialized and deduplicated. Skewed cells are first matched block by block. This merges a
    cluster of near duplicates into one component, whose members need no further comparison with each other. Only the
    cell's remaining points are then compared against all of its blocks.
    """
    embed_udf = F.arrow_udf(
        lambda values: pa.array(grid.embed(values.to_numpy())), "bigint"
    )
    masks = F.lit(np.array(grid.grids(fingerprints.count())))
    points = fingerprints.withColumn("point", embed_udf("fingerprint")).withColumn(
        "mask", F.explode(masks)
    )
    cells = points.select(
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
        "fingerprint",
    )
    block_counts = cells.groupBy("cell").agg(
        _num_blocks(grid, F.count("*")).alias("blocks")
    )
    skewed_cells = materialize(block_counts.filter("blocks > 1"))

    blocks = join_materialized_lookup(cells, skewed_cells, ["cell"], "left").withColumn(
        "block", _assign_block("blocks")
    )
    components = connected_components(
        _find_edges(
            grid, blocks.withColumn("node", F.col("fingerprint")), "cell", "block"
        )
    )
    components = components.withColumnRenamed("node", "fingerprint")
    if skewed_cells.isEmpty():
        return components

    components = materialize(components)
    skewed_points = blocks.filter("blocks > 1").join(components, "fingerprint", "left")
    skewed_points = materialize(
        skewed_points.withColumn("node", F.coalesce("component", "fingerprint")).drop(
            "component"
        )
    )
    cross_block_edges = materialize(
        _find_edges(
            grid,
            _build_outlier_tiles(grid, skewed_points),
            "cell",
            "block",
            "stray_block",
        )
    )
    if cross_block_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("a", "b").union(cross_block_edges)
    ).withColumnRenamed("node", "fingerprint")


def _build_outlier_tiles(grid: PopcountGrid, skewed_points: DataFrame) -> DataFrame:
    """Pair each block of a skewed cell with each block of its outliers (points outside its largest component)."""
    component_sizes = skewed_points.groupBy("cell", "node").count()
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest"),
        _num_blocks(grid, F.sum("count") - F.max("count")).alias("stray_blocks"),
    )
    points = join_lookup(skewed_points, cell_stats.filter("stray_blocks > 0"), ["cell"])
    replicated_points = points.withColumn(
        "stray_block", _explode_block_ids("stray_blocks")
    )
    outliers = points.filter("node != largest").withColumn(
        "stray_block", _assign_block("stray_blocks")
    )
    return replicated_points.unionByName(
        outliers.withColumn("block", _explode_block_ids("blocks"))
    )


def _num_blocks(grid: PopcountGrid, point_count: Column) -> Column:
    return F.ceil(point_count / grid.block_size)


def _find_edges(grid: PopcountGrid, points: DataFrame, *tile_keys: str) -> DataFrame:
    tiles = points.groupBy(*tile_keys).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("points")
    )
    return (
        tiles.select("points")
        .filter(F.size("points") > 1)
        .mapInArrow(grid.link_tiles, "a bigint, b bigint")
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(
        F.xxhash64("cell", "fingerprint"), F.coalesce(num_blocks_col, F.lit(1))
    )


def _explode_block_ids(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply a vectorized union-find merge. If several unions update the same root, one succeeds and the rest retry."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
