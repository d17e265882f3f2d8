"""Tests for the quality, toxicity and language classifiers, using synthetic texts and made-up toxic words."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm.language import fit_language_model, identify_language
from feedloom.llm.quality_model import (
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)
from feedloom.llm.sampling import SampleLimit, sample_labelled_documents
from feedloom.llm.sparse import SparseRows
from feedloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.frames import create_df, rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ("blorgwhump", "fizzquark", "jexcrobble")
SYLLABLES = {
    "da": "sk je ge de ha ne",
    "sv": "sk ja gä de ha ne",
    "no": "sk ji gø de ha ne",
    "es": "la ción que ra to",
    "pt": "la ção que ra to",
    "xx": "ωα βη κο μυ",
}


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    row, column = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(row, np.arange(len(matrix) + 1)),
        column,
        matrix[row, column].astype(np.float32),
    )


def scores(scored_df) -> dict:
    score_rows = scored_df.select("doc_id", "score").collect()
    assert all(0 <= score <= 1 for _, score in score_rows)
    return dict(score_rows)


def test_factorisation_machine_margins_match_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(9, 3)))
    matrix = rng.normal(size=(20, 9)) * (rng.uniform(size=(20, 9)) < 0.3)
    interaction_weights = model.factors @ model.factors.T
    pairwise_sum = sum(
        interaction_weights[a, b] * matrix[:, a] * matrix[:, b]
        for a, b in combinations(range(9), 2)
    )
    assert model.margins(to_sparse_rows(matrix)) == pytest.approx(
        matrix @ model.weights + pairwise_sum, abs=1e-5
    )


def test_factorisation_machine_learns_xor():
    rng = np.random.default_rng(0)
    x1, x2 = rng.integers(2, size=(2, 400))
    matrix = np.column_stack([x1, 1 - x1, x2, 1 - x2])
    model = FactorisationMachine(np.zeros(4), rng.normal(0, 0.05, (4, 4)))
    model.fit(to_sparse_rows(matrix), x1 ^ x2, np.ones(400))
    assert ((model.margins(to_sparse_rows(matrix)) > 0) == x1 ^ x2).all()


def test_quality_model_scores_held_out_and_edge_case_texts(spark):
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 99,
    )
    input_rows = [
        (n, generate_text(n) if n % 4 else corruptions[n % 3](generate_text(n)))
        for n in range(240)
    ]
    docs_df = documents(spark, input_rows + make_edge_case_rows())
    edge_case_labels = [(None, 1), (170, None), (1, 1), (9000, 0)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(160)] + edge_case_labels,
    )
    model = fit_quality_model(
        docs_df, labels, metadata=["source", "floor(log2(n_chars))"]
    )
    scored_df = score_quality(docs_df, model)
    assert rows(scored_df, "doc_id", "score") == rows(
        score_quality(docs_df.repartition(5), model), "doc_id", "score"
    )
    scores_by_id = scores(scored_df)
    assert [scores_by_id[n] > 0.5 for n in range(160, 240)] == [
        n % 4 > 0 for n in range(160, 240)
    ]
    assert (scores_by_id[9000], scored_df.count()) == (
        scores_by_id[9001],
        docs_df.count(),
    )


def test_toxicity_model_flags_unseen_misspellings_but_not_long_clean_texts(spark):
    rng = random.Random(0)
    input_rows = [
        (
            n,
            f"{generate_text(n)} {' '.join(rng.choices(TOXIC_WORDS, k=3 * (n % 5 == 0)))}",
        )
        for n in range(300)
    ]
    input_rows += [
        (300, f"{generate_text(300)} bl0rgwhump fizzquarks Jexcrobbble"),
        (301, generate_text(301)),
    ]
    docs_df = documents(spark, input_rows + make_edge_case_rows())
    model = fit_toxicity_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)]),
    )
    scores_by_id = scores(score_toxicity(docs_df, model))
    assert {n for n, score in scores_by_id.items() if score >= 0.3} == set(
        range(0, 301, 5)
    )


def test_language_model_distinguishes_languages_within_a_family(spark):
    codes = list(SYLLABLES) * 20
    input_rows = [
        (n, generate_text(n, 120 if n < 60 else 12, SYLLABLES[code]), code)
        for n, code in enumerate(codes)
    ]
    input_rows[-2] = (118, f"{input_rows[-2][1]} {'skjagäde7' * 30}", "pt")
    docs_df = documents(spark, [*input_rows, (200, "123 … 📰"), *make_edge_case_rows()])
    model = fit_language_model(
        docs_df,
        docs_df.filter("doc_id < 60").select("doc_id", F.col("lang").alias("label")),
    )
    assert [(f.languages, f.machines.shape[1]) for f in model.families] == [
        (("da", "no", "sv"), 3),
        (("es", "pt"), 1),
        (("xx",), 0),
    ]
    predictions_df = identify_language(docs_df, model)
    predictions = dict(predictions_df.select("doc_id", "lang_pred").collect())
    assert [predictions[n] for n in range(120)] == codes
    assert {n for n, code in predictions.items() if code == "und" and n} == {
        200,
        9000,
        9001,
        9002,
    }
    assert scores(predictions_df)[200] == 0


@pytest.mark.parametrize("given", [[], [(1, "some text"), (2, None)]])
def test_models_return_defaults_without_training_data(spark, given):
    docs_df = documents(spark, given)
    labels = create_df(spark, LABELS_SCHEMA, [])
    assert rows(
        score_quality(docs_df, fit_quality_model(docs_df, labels)), "score"
    ) == [(0.5,)] * len(given)
    assert rows(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels)), "score"
    ) == [(0.5,)] * len(given)
    assert rows(
        identify_language(docs_df, fit_language_model(docs_df, labels)), "lang_pred"
    ) == [("und",)] * len(given)


def test_models_handle_single_class_training_data_with_empty_texts(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "word")])
    labels = create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 1)])
    assert scores(score_quality(docs_df, fit_quality_model(docs_df, labels)))[1] > 0.9
    assert scores(score_toxicity(docs_df, fit_toxicity_model(docs_df, labels)))[1] > 0.9
    assert (
        rows(
            identify_language(docs_df, fit_language_model(docs_df, labels)), "lang_pred"
        )
        == [("und",)] * 3
    )


def test_sampling_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    spark,
):
    docs_df = documents(
        spark, [(n, "x" * 100) for n in range(1000)] + [(7, "x" * 100)] * 500
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 10)) for n in range(1000)])
    sample = sample_labelled_documents(docs_df, labels, SampleLimit(rows=50))
    assert (sample.num_rows, sum(sample["label"].to_pylist())) == (50, 10)
    smaller_sample = sample_labelled_documents(
        docs_df.repartition(7),
        labels.repartition(3),
        SampleLimit(rows=50, text_bytes=2050),
    )
    assert smaller_sample["doc_id"] == sample["doc_id"][:20]
