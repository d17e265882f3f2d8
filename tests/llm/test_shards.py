import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.permutation import FeistelPermutation
from feedloom.llm.shards import ShardSet, write_shards
from tests.frames import rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text
from tests.test_lost_executors import losing_shuffle_output

ROWS = [(n * 7 % 41, generate_text(n, 5 * n)) for n in range(41)] + [
    row for row in make_edge_case_rows() if len(row[1] or "") < 10**5
]
SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 20}


def read_shard_bytes(shards: ShardSet) -> list[bytes]:
    return [
        Path(shards.shard_file(shard)[1]).read_bytes()
        for shard in range(shards.shard_count)
    ]


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory) -> ShardSet:
    output_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    write_shards(
        documents(spark, ROWS), tokenizer, output_dir, "first", **SHARD_OPTIONS
    )
    return ShardSet.open(output_dir)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))


def test_permutation_shuffles_by_key_without_lookup_table():
    first, second = (
        FeistelPermutation(10_000, key).forward(np.arange(10_000)) for key in "ab"
    )
    assert (
        np.abs(np.corrcoef([np.arange(10_000), first, second]) - np.eye(3)).max() < 0.05
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]
    with pytest.raises(ValueError, match="outside"):
        large_permutation.forward([10**15])


def test_inverting_permutation_recovers_all_documents(spark, tokenizer, shards):
    shuffled_sequences = np.array(list(shards.read_from(0)))
    token_stream = (
        shuffled_sequences[shards.order.forward(np.arange(shards.sequence_count))]
        .ravel()
        .tolist()
    )
    index = rows(shards.document_index(spark), "start", "n_tokens", "doc_id")
    actual = [
        (doc_id, token_stream[start : start + count]) for start, count, doc_id in index
    ]
    encoded = tokenizer.encode(pa.array([text or "" for _, text in ROWS])).to_pylist()
    expected = [
        (doc_id, [*ids, shards.end_id]) for (doc_id, _), ids in zip(ROWS, encoded)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert actual == sorted(
        actual, key=lambda document: -1 if document[0] is None else document[0]
    )
    assert set(token_stream[shards.token_count - 1 :]) == {shards.end_id}


def test_shards_have_fixed_stride_and_match_sequence_index(spark, shards):
    shard_bytes = read_shard_bytes(shards)
    assert len(shard_bytes) > 3 and {len(content) for content in shard_bytes[:-1]} == {
        20 * 64 * 2
    }
    index = shards.sequence_index(spark).collect()
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence for row in index)
        == list(range(len(index)))
    )
    assert sum(row.n_tokens for row in index) == shards.token_count
    for row in index:
        assert (
            hashlib.sha256(
                shard_bytes[row.shard][row.byte_offset :][: shards.stride]
            ).hexdigest()
            == row.sha256
        )


def test_reading_resumes_at_any_slot(spark, shards):
    all_sequences = [sequence.tolist() for sequence in shards.read_from(0)]
    for slot in (1, 20, 47, len(all_sequences) - 1, len(all_sequences)):
        assert [
            sequence.tolist() for sequence in shards.read_from(slot)
        ] == all_sequences[slot:]
    assert rows(shards.sequences(spark)) == list(enumerate(all_sequences))


def test_shards_are_byte_identical_after_repartitioning_and_shuffle_loss(
    cramped_spark, tokenizer, shards, tmp_path
):
    shuffled_df = documents(cramped_spark, ROWS[::-1]).repartition(5, "text")
    with losing_shuffle_output(cramped_spark):
        rewritten_shards = write_shards(
            shuffled_df, tokenizer, str(tmp_path), "first", **SHARD_OPTIONS
        )
    assert read_shard_bytes(rewritten_shards) == read_shard_bytes(shards)


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    empty_shards = write_shards(documents(spark, []), tokenizer, str(tmp_path), "key")
    assert (
        empty_shards.shard_count,
        list(empty_shards.read_from(0)),
        empty_shards.sequence_index(spark).count(),
    ) == (0, [], 0)
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), tokenizer, str(tmp_path), "key")
