"""Tests that BPE encoding and decoding exactly match the ``tokenizers`` library."""

import json
import os
import random
import string
import unicodedata
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import bpe
from feedloom.llm.queries import TOKENIZER_FILE
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_text,
)

TOKENIZER_FILES = (TOKENIZER_FILE, "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x1c\x85'sSΣİ.!<|1٣é\u0301\u0338📰",
    "'re",
    "aa",
    "the",
    "<|endoftext|>",
    "  ",
]


@cache
def both(name: str) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    return bpe.Tokenizer.from_file(name), tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{name}"
    )


def expected(name: str, text: str | None) -> tuple[list[int], str]:
    reference = both(name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer = both(name)[0]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == [
        expected(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_edge_cases_repeated_characters_and_long_words(name):
    runs = [
        character * length for character in "a!é " for length in (2, 3, 4, 5, 33, 1001)
    ]
    assert_matches_reference_tokenizer(
        name,
        [
            "\n\n",
            "next",
            *EDGE_CASE_TEXTS[1:],
            *runs,
            generate_text(0, 3000).replace(" ", ""),
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, "acgt", "的一是不了人我在有他这中大来上", "-=*.!_"],
)
def test_matches_reference_on_long_texts_without_whitespace(name, alphabet):
    rng = random.Random(0)
    random_text = "".join(rng.choices(alphabet, k=20_000))
    runs = "".join(
        rng.choice(alphabet) * rng.choice((1, 1, 2, 3, 7, 70, 301, 600))
        for _ in range(300)
    )
    assert_matches_reference_tokenizer(name, [random_text, "short words between", runs])


def test_long_word_needs_few_merge_rounds(tokenizer):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    with mock.patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round_spy:
        tokenizer.encode(pa.array([word]))
    assert merge_round_spy.call_count < 200


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_matches_reference_on_mixed_whitespace_marks_and_special_tokens(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_common_unicode_blocks(name):
    code_points = [
        *range(0x800),
        *range(0x1E00, 0x2400),
        *range(0x3000, 0x3100),
        *range(0x1F600, 0x1F650),
    ]
    assigned_chars = [
        char for char in map(chr, code_points) if unicodedata.category(char) != "Cn"
    ]
    assert_matches_reference_tokenizer(
        name, [f"A{char}b {char}" for char in assigned_chars]
    )
    assert_matches_reference_tokenizer(
        name,
        [f"{char}Word.{char} {char}{char}, it's{char}. end" for char in assigned_chars],
    )


def test_byte_level_round_trip_is_lossless():
    tokenizer = both(TOKENIZER_FILES[1])[0]
    texts = EDGE_CASE_TEXTS[1:]
    assert tokenizer.decode(tokenizer.encode(pa.array(texts))).to_pylist() == texts


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer):
    input_rows = make_edge_case_rows()
    expected_rows = [
        (doc_id, *expected(TOKENIZER_FILE, text), "key") for doc_id, text in input_rows
    ]
    docs_df = documents(spark, input_rows)
    for result_df in (
        bpe.round_trip(docs_df, tokenizer),
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
    ):
        assert_same_rows(
            result_df.select("doc_id", "token_ids", "decoded", "key").collect(),
            expected_rows,
        )
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark, tokenizer):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        bpe.encode(invalid_df, tokenizer).select("token_ids").first()[0]
        == expected(TOKENIZER_FILE, "a\ufffd")[0]
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([-1, 320, None, 10**6],)]
    )
    assert rows(bpe.decode(ids_df, tokenizer), "decoded") == [("",), ("",), ("a</w>",)]


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer(definition | {"normalizer": {"type": "StripAccents"}})
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))
