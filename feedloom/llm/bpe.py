"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

Each task splits its texts into chunks at whitespace and punctuation, then deduplicates the chunks and their words so
that each is encoded once. The symbols of all words are stored in one flat array. In every merge round, each word merges
its lowest-rank pair, and only pairs adjacent to a merge are looked up again, by binary search over the sorted pair keys.

Very long words, as in scripts without spaces, also merge every pair whose rank is a local minimum within the maximum
token length on both sides. No earlier merge could have consumed such a pair's symbols, so the tokens are the same, but
encoding takes hundreds of rounds instead of one per merge in the vocabulary.
"""

import json
import os
import string
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    offsets_to_row_indices,
    to_struct_array,
    to_string_array,
    text_bytes,
)

# Larger slices contain more duplicate words, and each distinct word is encoded only once per slice.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024

# The pre-tokenization pattern and byte-to-character mapping used by byte-level tokenizer files.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = [
    chr(256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b)
    for b in range(256)
]

# ASCII whitespace bytes, and the UTF-8 lead bytes of all multi-byte whitespace characters.
_SPACE_BYTES = b" \t\n\v\f\r"
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

# Common trailing punctuation, and the Latin and Cyrillic letters that Arrow can normalize natively.
_STOPS = ".,;:!?"
_COMMON_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x400, 0x460)])
    )
)

_NO_MERGE = np.iinfo(np.int32).max


def encode(documents: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add or replace ``token_ids`` by tokenizing each row's full ``text``. Null or empty text yields no tokens."""
    token_ids = apply_text_udf(
        tokenizer.encode, "array<int>", slice_bytes=ENCODING_SLICE_BYTES
    )
    return documents.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add or replace ``decoded`` by decoding each row's ``token_ids``. Null and unknown ids are skipped."""
    return encoded_df.withColumn(
        "decoded", F.arrow_udf(lambda ids: tokenizer.decode(ids), "string")("token_ids")
    )


def round_trip(documents: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Run ``encode`` and ``decode`` in a single Python pass. Every row, including duplicates, gets its own result."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=tokenizer.decode(token_ids))

    result = apply_text_udf(
        encode_and_decode,
        "token_ids array<int>, decoded string",
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


class MergeTable:
    """Lookup table of BPE merges, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, merged = merges.T
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[merged] = np.arange(len(merges))
        # Merging all occurrences of a pair at once matches sequential merging only if its parts are created first.
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge ranks before one that makes its parts")
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)
        token_lengths = [1] * len(creation_rank)
        for left_id, right_id, merged_id in merges.tolist():
            token_lengths[merged_id] = token_lengths[left_id] + token_lengths[right_id]
        self._reach = max(token_lengths)

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray, word_count: int
    ) -> pa.ListArray:
        """Merge ``symbols`` into a token list per word. ``word_ids`` holds each symbol's word index, ascending."""
        ranks = np.empty(len(symbols), np.int32)
        is_stale = np.ones(len(symbols), bool)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            same_word = word_ids[:-1] == word_ids[1:]
            stale_pairs = np.flatnonzero(is_stale[:-1] & same_word)
            ranks[is_stale] = _NO_MERGE
            ranks[stale_pairs] = self._rank_of(
                symbols[stale_pairs], symbols[stale_pairs + 1]
            )

            word_starts = np.flatnonzero(np.append(True, ~same_word))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])

            can_merge = (ranks != _NO_MERGE) & (
                (ranks == min_ranks) | (ranks == self._lowest_nearby(ranks))
            )
            merge_positions = _without_overlaps(np.flatnonzero(can_merge), ranks)
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            is_active[merge_positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            is_stale = is_stale[active]
        word_ids = np.concatenate(done_word_ids)
        tokens = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return to_list_array(
            tokens, lengths_to_offsets(np.bincount(word_ids, minlength=word_count))
        )

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return each position's minimum rank over its block and both adjacent ones. A block fits the longest token."""
        block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach))
        block_mins[1:] = np.minimum(block_mins[1:], block_mins[:-1])
        block_mins[:-1] = np.minimum(block_mins[:-1], block_mins[1:])
        return np.repeat(block_mins, self._reach)[: len(ranks)]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], _NO_MERGE
        ).take(pairs.indices.to_numpy())


class Tokenizer:
    """A byte-level BPE tokenizer that reads the ``tokenizers`` JSON format, with an optional end-of-word suffix.

    Output matches that library's when it adds no special tokens, truncation or padding; a special token that appears
    literally in a text maps to its id. Only characters newer than the library's Unicode tables may be handled
    differently. Files with unsupported features are rejected, and a split pattern must start a new word at whitespace.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_component_steps(config["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_word_pattern(
                _get_component_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        sample_word = string.ascii_lowercase * 100
        self._keeps_space = self._word.findall(f" {sample_word}") == [f" {sample_word}"]
        _require_supported(
            self._keeps_space or self._word.findall(f" {sample_word}") == [sample_word],
            "split pattern",
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._learn_shortcuts()
        self._decodes_bytes = config["decoder"] is not None
        _require_supported(
            not self._decodes_bytes or config["decoder"]["type"] == "ByteLevel",
            "decoder",
        )
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        for token in added_tokens:
            is_plain_text = self._word.fullmatch(token["content"]) or regex.search(
                r"\s", token["content"]
            )
            has_options = any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            )
            _require_supported(not is_plain_text and not has_options, "added token")

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._inner_ids = np.array(
            [vocab[character] for character in _BYTE_CHARACTERS], np.int32
        )
        self._final_ids = np.array(
            [vocab[character + word_suffix] for character in _BYTE_CHARACTERS], np.int32
        )

        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
        }
        to_bytes = (
            (lambda token: token.translate(char_to_byte).encode("latin-1"))
            if self._decodes_bytes
            else str.encode
        )
        id_to_bytes = {i: to_bytes(token) for token, i in vocab.items()} | {
            i: t.encode() for t, i in self.special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer file on the driver. Relative names resolve against ``folder`` (default: TOKENIZER_DIR)."""
        with open(
            os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name),
            encoding="utf-8",
        ) as file:
            return cls(json.load(file))

    @property
    def size(self) -> int:
        return len(self._spellings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        content, text_offsets = text_bytes(texts)
        chunk_offsets = self._chunk_bounds(content, text_offsets)
        chunks = to_string_array(content, chunk_offsets).dictionary_encode()
        chunk_tokens = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return _concat_lists(chunk_tokens, np.searchsorted(chunk_offsets, text_offsets))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_numpy(False)],
            pa.string(),
        )

    def _learn_shortcuts(self) -> None:
        """Set up the fast path: detect which punctuation ends a word and which letters are at most lowercased."""
        delimiters = [
            mark for mark in _STOPS if self._words_of(f"a{mark}") == ["a", mark]
        ]
        self._is_stop = bytes(
            chr(byte) in set(delimiters).difference(*self.special_ids)
            for byte in range(256)
        )
        self._lowers = self._words_of("A") == ["a"]
        normalize_case = str.lower if self._lowers else str
        letters = (
            char
            for char in _COMMON_LETTERS
            if self._words_of(f"a{char}a") == [normalize_case(f"a{char}a")]
        )
        self._plain_chunk = (
            rf"\A{' ' if self._keeps_space else '[[:space:]]'}?[{''.join(letters)}]+\z"
        )

    def _chunk_bounds(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets at which to split the texts into chunks.

        Splits fall between a lowercase letter and punctuation, and before the last whitespace character of a run,
        because the next word may include that character.
        """
        spaces = np.flatnonzero(content[:-1] <= ord(" "))
        unsafe_next = [
            *_SPACE_BYTES,
            *_WIDE_SPACE_LEADS,
            *(token.encode()[0] for token in self.special_ids),
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[spaces] = np.isin(content[spaces], list(_SPACE_BYTES)) & ~np.isin(
            content[spaces + 1], unsafe_next
        )
        delimiters = np.flatnonzero(
            np.frombuffer(content.tobytes().translate(self._is_stop), bool)
        )
        is_boundary[delimiters] = (content[delimiters - 1] >= ord("a")) & (
            content[delimiters - 1] <= ord("z")
        )
        # Don't split before a text's last byte: the lookahead there reads into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk. Most are a single word (a space plus common letters) and skip Python pre-tokenization."""
        is_plain = pc.match_substring_regex(chunks, self._plain_chunk).to_numpy(False)
        plain_words = (
            chunks.filter(is_plain)
            if self._keeps_space
            else pc.ascii_ltrim_whitespace(chunks.filter(is_plain))
        )
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        split_chunks = [
            self._words_of(chunk) for chunk in chunks.filter(~is_plain).to_numpy(False)
        ]
        words = pa.concat_arrays(
            [
                plain_words,
                pa.array(list(chain.from_iterable(split_chunks)), plain_words.type),
            ]
        ).dictionary_encode()
        word_tokens = self._encode_words(words.dictionary).take(words.indices)
        word_counts = np.concatenate(
            [
                np.ones(len(plain_words), np.int64),
                np.fromiter(map(len, split_chunks), np.int64),
            ]
        )
        chunk_tokens = _concat_lists(word_tokens, lengths_to_offsets(word_counts))
        return chunk_tokens.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _words_of(self, chunk: str) -> list[str]:
        if chunk in self.special_ids:
            return [chunk]
        for token in self.special_ids:
            if token in chunk:
                return [
                    word
                    for part in self._special.split(chunk)
                    for word in self._words_of(part)
                ]
        for normalize in self._normalizers:
            chunk = normalize(chunk)
        return self._word.findall(chunk)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content, offsets = text_bytes(words)
        symbols = self._inner_ids[content]
        word_ids = offsets_to_row_indices(offsets).astype(np.int32)
        last_positions = offsets[1:] - 1
        special_ids = np.full(len(words), -1)
        for token, token_id in self.special_ids.items():
            special_ids[pc.equal(words, token).to_numpy(False)] = token_id
        # Represent each special token as a single-symbol word.
        symbols[last_positions] = np.where(
            special_ids < 0, self._final_ids[content[last_positions]], special_ids
        )
        keep_mask = special_ids[word_ids] < 0
        keep_mask[last_positions] = True
        return self._merges.apply(symbols[keep_mask], word_ids[keep_mask], len(words))


def _without_overlaps(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Drop overlapping merge positions, keeping every other pair from the left in a run of equal pairs ("aaaa").

    A run is skipped entirely until its first pair is eligible to merge.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_starts) & 1 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    return to_list_array(lists.values, lists.offsets.to_numpy()[bounds])


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # ``tokenizers`` lowercases character by character, so a capital sigma never takes its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(
        step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        "normalizer",
    )
    whitespace = regex.compile(r"\s+")
    return lambda text: (
        text if text.isprintable() and "  " not in text else whitespace.sub(" ", text)
    )


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer file has an unsupported pre-tokenizer")


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"the tokenizer file has an unsupported {component}")
