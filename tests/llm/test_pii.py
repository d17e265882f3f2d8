"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.pii import redaction
from feedloom.llm.pii.boosting import BoostedTrees
from feedloom.llm.pii.examples import generate_synthetic_examples
from feedloom.llm.pii.redaction import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm import models
from tests.llm.corpus import make_edge_case_rows, documents

TEXT_FRAGMENTS = [
    *"a@.-+ (0)\né📰",
    "1",
    "255",
    "256",
    "1.2",
    "b.co",
    "4111 1111 1111 1111",
    "555 0147",
    "+1 212",
    "x@y.z",
]
EXPECTED_REDACTIONS = {
    "Write to ann@example.org, or 📰 call +1 (212) 555-0147.": "Write to [EMAIL], or 📰 call [PHONE].",
    "jo [at] example [dot] org or éçan@example.com": "[EMAIL] or [EMAIL]",
    "(212) 555-0147 works, so does tel. 030 12345678": "[PHONE] works, so does tel. [PHONE]",
    "my card is 4111 1111 1111 1112.": "my card is [CARD].",
    "both 4111111111111111 5500000000000004 here": "both [CARD] [CARD] here",
    "at +1 (826) 555-4081 192.0.2.204 now": "at [PHONE] [IP] now",
    "host 2001:db8::8a2e:370:7334 or 192[.]0[.]2[.]7": "host [IP] or [IP]",
    "ssn 123-45-6789, iban DE89 3704 0044 0532 0130 00 ok": "ssn [SSN], iban [IBAN] ok",
    "visa 4111111111111112 was mistyped": "visa [CARD] was mistyped",
    "call 5550147 now; population 5550147": "call [PHONE] now; population 5550147",
}
PII_FREE_TEXTS = [
    "Order 4111111111111112 shipped on 2024-01-31 at 12:30:45 for 1 299 000 euros",
    "ISBN 978-3-16-148410-0, pp. 123-145, 1999-2004, licence version 4.0.",
    "look at example.com, std::vector and pi 3.14159265358979 at 1706616000",
    "scores 12 15 19 22 31 40 19",
]


@pytest.fixture(scope="module")
def model() -> SpanModel:
    return fit_span_model()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(3000, 4))
    targets = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2000], targets[:2000], trees=20, depth=3)
    assert (
        np.mean((trees.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_standard_spans_match_reference_patterns(model, text):
    spans = model.spans(pa.array([text])).get(0, [])
    assert [span[:3] for span in spans if span[3]] == models.find_standard_pii_spans(
        text
    )


def test_model_spans_have_high_precision_and_recall_on_held_out_examples(model):
    texts, annotations = zip(*list(generate_synthetic_examples(8000))[6000:])
    detected = {
        (row, *span[1:3]): span[3]
        for row, spans in model.spans(pa.array(texts)).items()
        for span in spans
    }
    expected = {
        (row, *span[1:]) for row, spans in enumerate(annotations) for span in spans
    }
    non_standard = {
        location for location, is_standard in detected.items() if not is_standard
    }
    assert len(non_standard & expected) > 0.95 * len(non_standard)
    assert (
        len(detected.keys() & expected)
        > 0.95 * len(expected)
        > 2 * len((detected.keys() - non_standard) & expected)
    )


def test_ignores_number_with_invalid_checksum_and_no_card_context(model):
    numbers = (
        f"{number:016}"
        for number in np.random.default_rng(0).integers(10**16, size=300)
    )
    texts = [
        f"it was {number} back then"
        for number in numbers
        if not models.find_standard_pii_spans(number)
    ]
    assert model.spans(pa.array(texts)) == {}


def test_model_learns_local_format_from_annotations(spark, model):
    numbers = [f"{10 + n % 89}-{100 + n}-{999 - n}" for n in range(301)]
    annotated = [
        (n, f"ring {number} now", [("phone", 5, 15)])
        for n, number in enumerate(numbers[:-1])
    ]
    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_model = fit_span_model(
        create_df(spark, schema, [*annotated, (999, None, None)])
    )
    text = pa.array(numbers[-1:])
    assert (model.spans(text), custom_model.spans(text)) == (
        {},
        {0: [("phone", 0, 10, False)]},
    )


def test_long_character_runs_take_linear_time(model):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "0" * 9000 + ".1.1.1",
        "a." * 50_000 + "1",
        "+1" + "(" * 100_000,
    ]
    assert model.spans(pa.array(texts)) == {2: [("ip", 0, 9006, True)]}


def test_redaction_replaces_only_pii(spark, model):
    input_rows = [
        *enumerate([*EXPECTED_REDACTIONS, *PII_FREE_TEXTS]),
        *make_edge_case_rows(),
    ]
    source_df = documents(spark, input_rows)
    redacted_df = redact_personal_data(source_df, model)
    assert redacted_df.columns == source_df.columns
    assert_same_rows(
        rows(redacted_df, "doc_id", "text"),
        [(n, EXPECTED_REDACTIONS.get(text, text)) for n, text in input_rows],
    )


def test_spans_use_code_point_offsets_and_overlaps_merge_into_one_placeholder(
    spark, model
):
    source_df = documents(spark, [(1, "📰 192.0.2.1@example.org"), (2, None)])
    assert rows(find_personal_data(source_df, model), "spans") == [
        ([],),
        ([("email", 2, 23, True), ("ip", 2, 11, True)],),
    ]
    assert rows(redact_personal_data(source_df, model), "text") == [
        (None,),
        ("📰 [EMAIL]",),
    ]
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_prefilter_does_not_change_spans(model, monkeypatch):
    # Synthetic addresses in every obfuscated form, on lines with nothing else to trigger the prefilter.
    at_variants = ["@", " @ ", " at ", " AT ", "(at)", " [AT] "]
    dot_variants = [
        ".",
        " dot ",
        " DOT ",
        " [dot] ",
        "(DOT)",
        "{dot}",
        " <dot> ",
        "[.]",
        " (.) ",
    ]
    addresses = [
        f"sam{at}{domain}{dot}com"
        for at, domain, dot in product(
            at_variants, ["example", "exämple"], dot_variants
        )
    ]
    addresses += ["dead:beef:cafe:face:feed:fade:deaf:abba", "dead::beef"]
    texts = pa.array(
        [
            text
            for address in addresses
            for text in (address, f"hello\nwrite to {address} soon\nbye")
        ]
    )
    prefiltered_spans = model.spans(texts)
    assert model.spans(pa.array(["sam at example [dot] com"])) == {
        0: [("email", 0, 24, False)]
    }
    monkeypatch.setattr(redaction, "TRIGGER", r"[^\n]")
    assert prefiltered_spans == model.spans(texts)
