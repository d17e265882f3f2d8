import random

import pytest

from feedloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm import models
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = "Which of the nine planets has the longest day and the shortest year of all?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "the nine planets has the longest day and the shortest"),
    (3, "Two\u00a0words"),
    (4, "a zero"),
    (5, "a a a a a"),
    (6, "?!"),
    (7, None),
    (None, generate_text(4)),
]
ROWS = [
    (1, QUESTION),
    (2, f"So: {QUESTION.upper().replace(' ', ' - ')} And again, {QUESTION}"),
    (3, "which of the nine planets has the longest day"),
    (4, "and the shortest year of all"),
    (5, "the of which nine planets has the longest day and"),
    (
        6,
        f"{generate_text(6, 30_000)} planets has the longest day and the shortest year of",
    ),
    *make_edge_case_rows(),
]


def found(spark, input_rows, items, **kwargs):
    benchmark_df = with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )
    result_df = find_contamination(documents(spark, input_rows), benchmark_df, **kwargs)
    return result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect()


def test_matches_only_complete_ngrams_within_a_document(spark):
    result = found(spark, ROWS, BENCHMARK_ITEMS)
    assert_same_rows(
        result,
        [
            (doc_id, *models.contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in ROWS
        ],
    )
    hit_counts = {row.doc_id: len(row.hit_words) for row in result}
    assert [hit_counts[doc_id] for doc_id in range(1, 7)] == [15, 30, 0, 0, 0, 10]


def test_matches_reference_with_saturated_filter_shuffle_joins_and_small_vocabulary(
    cramped_spark,
):
    rng = random.Random(0)
    texts, items = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(0, k)))) for n in range(30)]
        for k in (40, 9)
    )
    result = found(cramped_spark, texts, items, window_words=6, max_filter_bytes=8)
    assert_same_rows(
        result,
        [(doc_id, *models.contamination(text, items, 6)) for doc_id, text in texts],
    )


@pytest.mark.parametrize("share", [0.7, 0.9])
def test_flags_only_partial_copies_that_meet_containment_threshold(spark, share):
    rng = random.Random(0)
    item = [f"w{n}" for n in range(32)]
    copies = [[rng.choice([word] * 11 + ["other"]) for word in item] for _ in range(60)]
    should_match = [
        sum(copy[n : n + 3] == item[n : n + 3] for n in range(30)) >= round(share * 30)
        for copy in copies
    ]
    texts = [(n, " ".join(["before", *copy])) for n, copy in enumerate(copies)]
    result = found(
        spark, texts, [(1, " ".join(item))], window_words=40, min_containment=share
    )
    assert 0 < sum(should_match) < 60
    assert [row.hit_words for row in sorted(result)] == [
        list(range(1, 33)) * is_match for is_match in should_match
    ]


@pytest.mark.parametrize(
    ("given_rows", "items", "expected"),
    [([], BENCHMARK_ITEMS, []), (ROWS[:1], [], [(1, 15, [], [])])],
)
def test_handles_empty_inputs(spark, given_rows, items, expected):
    assert_same_rows(found(spark, given_rows, items), expected)


def test_drop_contaminated_checks_duplicate_ids_independently_and_preserves_columns(
    spark,
):
    docs_df = documents(
        spark,
        [
            (1, QUESTION),
            (1, "clean"),
            (None, QUESTION),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, "item_id string, text string", [("q", QUESTION)])
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "twice"),
        (2, "twice"),
    ]
