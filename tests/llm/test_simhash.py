import random
from itertools import combinations

import numpy as np
import pytest

from feedloom.llm.popcount_grid import PopcountGrid, find_connected_components
from feedloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm import models
from tests.llm.corpus import make_edge_case_rows, documents, generate_text
from tests.test_lost_executors import losing_shuffle_output

ORIGINAL_TEXT = generate_text(7, 2000)
ROWS = [
    (5, ORIGINAL_TEXT),
    (3, ORIGINAL_TEXT.upper().replace(" ", "\t ")),
    (4, ORIGINAL_TEXT + " The end."),
    *((n, generate_text(n)) for n in range(10, 30)),
    *((n, "copy " * 9) for n in range(100, 160)),
    *make_edge_case_rows(),
]


def flip_random_bits(rng: random.Random, fingerprint: int, num_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_distance_equals_popcount_manhattan_distance_and_lower_bounds_hamming(
    segment_bits,
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    points = (
        PopcountGrid(segment_bits=segment_bits)
        .embed(np.array(fingerprints, np.uint64))
        .tolist()
    )
    popcounts = (
        np.array([[fp >> bit & 1 for bit in range(64)] for fp in fingerprints])
        .reshape(40, -1, segment_bits)
        .sum(axis=2)
    )
    for a, b in combinations(range(40), 2):
        assert (points[a] ^ points[b]).bit_count() == np.abs(
            popcounts[a] - popcounts[b]
        ).sum()
        assert (points[a] ^ points[b]).bit_count() <= (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count()


@pytest.mark.parametrize("point_count", [0, 10**6, 10**8, 10**10])
def test_similar_fingerprints_share_a_cell_and_cells_stay_small_at_any_scale(
    point_count,
):
    rng, grid = random.Random(0), PopcountGrid()
    masks = np.array(grid.grids(point_count)).view(np.uint64)
    for fingerprint in (rng.getrandbits(64) for _ in range(300)):
        a, b = grid.embed(
            np.array([fingerprint, flip_random_bits(rng, fingerprint, 4)], np.uint64)
        )
        assert ((a ^ b) & masks == 0).any()
    assert (
        np.mean(point_count * (3 / 8) ** (np.bitwise_count(masks) / 2))
        < grid.block_size
    )


@pytest.mark.parametrize(
    "grid", [PopcountGrid(block_size=8), PopcountGrid(max_distance=3, segment_bits=8)]
)
def test_components_match_brute_force_for_dense_clusters_chains_and_near_misses(
    spark, grid
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice((3, 4, 4, 5))))
    fingerprints = {
        0,
        2**64 - 1,
        *chain,
        *(flip_random_bits(rng, centre, rng.randint(1, 6)) for _ in range(250)),
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    groups = {}
    for fingerprint, component in find_connected_components(
        create_df(spark, "fingerprint bigint", zip(signed)), grid
    ).collect():
        groups.setdefault(component, set()).add(fingerprint % 2**64)
    expected = [
        group
        for group in models.cluster_fingerprints(fingerprints, grid.max_distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_groups_match_brute_force_on_edge_cases(spark):
    result = [
        (doc_id, fp % 2**64, component)
        for doc_id, fp, component in find_near_duplicate_groups(
            documents(spark, ROWS)
        ).collect()
    ]
    assert_same_rows(result, models.simhash_groups(ROWS))
    assert {component for doc_id, _, component in result if doc_id in (3, 4, 5)} == {3}


def test_deduplication_keeps_one_row_per_group_and_all_columns_despite_shuffle_loss(
    cramped_spark,
):
    source_df = documents(cramped_spark, ROWS)
    with losing_shuffle_output(cramped_spark):
        deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    # Documents 9000 to 9002 contain no words, so they form a single group.
    expected = [
        None,
        3,
        *range(10, 30),
        100,
        9000,
        *range(9003, 9011),
        9100,
        9101,
        9101,
    ]
    assert rows(deduplicated_df, "doc_id") == list(zip(expected))


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
