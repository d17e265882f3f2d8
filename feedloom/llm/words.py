"""Vectorized word tokenization and character n-gram hashing for batches of texts."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_string_array,
    text_bytes,
)
from feedloom.llm.sparse import SparseRows

# Matches the seed of Spark's xxhash64, so a text hashes to the same value in Python and Spark.
HASH_SEED = 42

# Word characters are ASCII letters, digits and all non-ASCII characters.
_IS_WORD_BYTE = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as a flat array of vocabulary indices. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        content, text_offsets = text_bytes(texts)
        in_word = np.frombuffer(content.tobytes().translate(_IS_WORD_BYTE), bool)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        encoded = to_string_array(
            content[in_word], lengths_to_offsets(ends - starts + 1)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def lower_case(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize texts. The vocabulary is sorted so per-text sums are bit-identical in any batch."""
        words = cls.of(pc.utf8_lower(texts))
        sort_order = pc.sort_indices(words.vocabulary).to_numpy()
        ranks = np.empty(len(sort_order), np.int32)
        ranks[sort_order] = np.arange(len(sort_order))
        return cls(words.vocabulary.take(sort_order), ranks[words.ids], words.bounds)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def counts(self) -> SparseRows:
        """Return the term frequency matrix, with one row per text and one column per vocabulary word."""
        pairs, counts = np.unique(
            offsets_to_row_indices(self.bounds) << 32 | self.ids, return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(self.bounds)) << 32)
        return SparseRows(offsets, pairs.astype(np.int32), counts.astype(np.float32))


def hash_string_array(values: pa.Array) -> np.ndarray:
    hashes = [
        xxhash.xxh64_intdigest(value, HASH_SEED)
        for value in values.cast(pa.large_binary()).to_numpy(False)
    ]
    return np.array(hashes, np.uint64)


def character_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int], bucket_bits: int
) -> SparseRows:
    """Return one row per word with the hashed n-grams of ``<word>``. The brackets mark prefixes and suffixes."""
    delimited = "".join(f"<{word}>" for word in vocabulary.to_numpy(False))
    code_points = np.frombuffer(
        f"{delimited}{' ' * max(sizes)}".encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(delimited))
    hashes = np.zeros(len(delimited), np.uint64)
    buckets = []
    for size in range(1, max(sizes) + 1):
        hashes = (
            hashes + code_points[size - 1 : size - 1 + len(delimited)]
        ) * _GOLDEN_RATIO
        if size in sizes:
            buckets.append((hashes >> np.uint64(64 - bucket_bits)).astype(np.int32))
    columns = np.stack(buckets, axis=1)[
        remaining_chars[:, None] >= np.array(sorted(sizes))
    ]
    ngrams_per_word = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return SparseRows(
        lengths_to_offsets(ngrams_per_word), columns, np.ones(len(columns), np.float32)
    )
