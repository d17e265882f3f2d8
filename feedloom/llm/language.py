"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use linear SVMs over hashed character n-grams. The family is chosen by one-vs-rest classification. The
language is then chosen by one-vs-one voting within that family, so each classifier only has to learn to separate two
closely related languages.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedloom.llm.batches import apply_text_udf, to_struct_array
from feedloom.llm.sampling import SampleLimit, sample_labelled_documents
from feedloom.llm.sparse import AdaGrad, SparseRows, logistic, iter_mini_batches
from feedloom.llm.words import Words, character_ngrams

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)

# ISO 639-1 codes by family. Each unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_BUCKET_BITS = 16
_WORDS_PER_EXAMPLE = 6


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one SVMs. ``machines`` has a weight column per pair of ``languages``; a positive margin favours the first."""

    languages: tuple[str, ...]
    machines: np.ndarray

    def vote(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most votes and its minimum margin for each row. Summed margins break ties."""
        targets = _one_vs_one_targets(len(self.languages))
        margin_sums = margins @ targets.T
        winners = (
            np.sign(margins) @ targets.T + margin_sums / (1 + np.abs(margin_sums))
        ).argmax(axis=1)
        min_margins = np.min(
            margins * targets[winners],
            axis=1,
            where=targets[winners] != 0,
            initial=np.inf,
        )
        return np.array(self.languages, object)[winners], min_margins


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage language classifier. ``machines`` has a one-vs-rest weight column for each of the ``families``."""

    families: tuple[LanguageFamily, ...]
    machines: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            words = Words.lower_case(texts)
            ngrams = _build_ngram_features(words.vocabulary)
            counts = words.counts()
            bags = _normalize_bags(counts.with_values(np.sqrt(counts.values)))
            family_margins = bags.dot(ngrams.dot(self.machines))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            for family_idx, family in enumerate(self.families):
                rows = np.flatnonzero(
                    has_letter & (family_margins.argmax(axis=1) == family_idx)
                )
                languages[rows], min_margins = family.vote(
                    _margins(bags.take(rows), ngrams, family.machines)
                )
                scores[rows] = logistic(
                    2 * np.minimum(min_margins, family_margins[rows, family_idx])
                )
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)


def fit_language_model(
    documents: DataFrame,
    labels: DataFrame,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    sample_limit: SampleLimit = SampleLimit(rows=2000, text_bytes=8 * 1024 * 1024),
) -> LanguageModel:
    """Fit a language classifier on a sample of the documents that have a language in ``labels`` (doc_id, label).

    ``sample_limit`` is split evenly across languages, so raise it for a corpus with dozens of them. Each sampled text
    is split into examples of a few words, because full texts are too easy for the model to generalize to short ones.
    """
    return _fit_from_sample(
        sample_labelled_documents(documents, labels, sample_limit), families
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (a confidence from 0 to 1), predicted from each row's full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model had no training data.
    Exact ties resolve to the first language code in order. This is a row-wise transformation with no shuffle, so
    duplicate rows and all other columns are preserved.
    """
    prediction = apply_text_udf(model.predict, "lang_pred string, score double")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _fit_from_sample(
    sample: pa.RecordBatch, families: Mapping[str, tuple[str, ...]]
) -> LanguageModel:
    words = Words.lower_case(sample["text"])
    ngrams = _build_ngram_features(words.vocabulary)
    offsets = np.union1d(words.bounds, np.arange(0, len(words.ids), _WORDS_PER_EXAMPLE))
    examples = _normalize_bags(
        SparseRows(offsets, words.ids, np.ones(len(words.ids), np.float32))
    )
    labels = (
        sample["label"]
        .to_numpy(False)
        .astype(str)[np.searchsorted(words.bounds, offsets[:-1], "right") - 1]
    )

    family_by_code = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    codes_by_family = defaultdict(list)
    for code in np.unique(labels).tolist():
        codes_by_family[family_by_code.get(code, code)].append(code)

    family_models = []
    in_family = np.zeros((len(labels), len(codes_by_family)), np.int8)
    for family_idx, codes in enumerate(codes_by_family.values()):
        family_rows = np.flatnonzero(np.isin(labels, codes))
        targets = _one_vs_one_targets(len(codes))[
            np.searchsorted(codes, labels[family_rows])
        ]
        family_models.append(
            LanguageFamily(
                tuple(codes), _fit_svms(examples.take(family_rows), ngrams, targets)
            )
        )
        in_family[family_rows, family_idx] = 1
    return LanguageModel(
        tuple(family_models), _fit_svms(examples, ngrams, 2 * in_family - 1)
    )


def _build_ngram_features(vocabulary: pa.Array) -> SparseRows:
    """Build a unit-length n-gram vector per word so that no word dominates. Words containing digits get zero weight."""
    ngrams = character_ngrams(vocabulary, NGRAM_SIZES, _BUCKET_BITS)
    return ngrams.scale_rows(
        ~pc.match_substring_regex(vocabulary, "[0-9]").to_numpy(False)
        / np.sqrt(ngrams.lengths)
    )


def _one_vs_one_targets(num_languages: int) -> np.ndarray:
    """Return a language-by-pair matrix: 1 if the language is first in the pair, -1 if it is second, else 0."""
    signs = [
        [(lang == a) - (lang == b) for a, b in combinations(range(num_languages), 2)]
        for lang in range(num_languages)
    ]
    return np.array(signs, np.int8)


def _fit_svms(
    examples: SparseRows,
    ngrams: SparseRows,
    targets: np.ndarray,
    weight_decay: float = 1e-4,
) -> np.ndarray:
    """Fit one SVM per ``targets`` column with AdaGrad on the regularized hinge loss, ignoring examples with target 0."""
    weights = np.zeros((2**_BUCKET_BITS, targets.shape[1]), np.float32)
    optimizer = AdaGrad(weights, rate=0.3, damping=1e-4)
    for batch_rows in iter_mini_batches(
        len(targets) if targets.size else 0, size=256, epochs=1, min_steps=100
    ):
        batch = examples.take(batch_rows).compose(ngrams)
        violates_margin = targets[batch_rows] * batch.dot(weights) < 1
        active_features, gradients = batch.transposed_dot(
            -targets[batch_rows] * violates_margin / len(batch_rows)
        )
        optimizer.step(
            gradients + weight_decay * weights[active_features], active_features
        )
    return weights


def _margins(bags: SparseRows, ngrams: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute the margins of each bag of words, one SVM at a time, scoring each distinct word only once per SVM."""
    word_ids, columns = np.unique(bags.columns, return_inverse=True)
    bags = replace(bags, columns=columns)
    ngrams = ngrams.take(word_ids)
    margins = np.zeros((len(bags.lengths), weights.shape[1]))
    for svm_idx, svm_weights in enumerate(weights.T):
        margins[:, svm_idx] = bags.dot(ngrams.dot(svm_weights))
    return margins


def _normalize_bags(bags: SparseRows) -> SparseRows:
    return bags.scale_rows(np.maximum(bags.lengths, 1) ** -0.5)
