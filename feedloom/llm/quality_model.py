"""Quality classifier using a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of those vectors.
A document's interactions are summed in linear time, as half the difference of the squared sum and the sum of squares.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import (
    apply_text_udf,
    offsets_to_row_indices,
    slice_by_bytes,
    text_bytes,
)
from feedloom.llm.sampling import (
    SampleLimit,
    binary_targets_and_weights,
    sample_labelled_documents,
)
from feedloom.llm.sparse import AdaGrad, SparseRows, logistic, iter_mini_batches
from feedloom.llm.words import Words, hash_string_array

# Byte classes whose relative frequencies are used as structural features. All other bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>",
    "\"'()[]{}/\\=_-+@~^`",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(n * (chr(b) in chars) for n, chars in enumerate(_BYTE_CLASSES, 1))
        for b in range(256)
    ]
)

# Feature index layout: hashed words, hashed metadata, structural statistics, then a bias term.
_WORD_BUCKETS = 2**17
_METADATA_BUCKETS = 2**12
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _NUM_STATISTICS + 1


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._margins(rows, rows.dot(self.factors))

    def fit(
        self,
        rows: SparseRows,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        weight_decay: float = 1e-3,
    ) -> None:
        """Minimize the logistic loss, updating the parameters in place."""
        weight_optimizer = AdaGrad(self.weights, 0.3, 1e-3)
        factor_optimizer = AdaGrad(self.factors, 0.05, 1e-3)
        for indices in iter_mini_batches(
            len(targets), size=32, epochs=3, min_steps=400
        ):
            batch = rows.take(indices)
            factor_sums = batch.dot(self.factors)
            errors = (
                (logistic(self._margins(batch, factor_sums)) - targets[indices])
                * sample_weights[indices]
                / len(indices)
            )
            feature_ids, gradients = batch.transposed_dot(
                np.column_stack([errors, errors[:, None] * factor_sums])
            )
            _, self_terms = batch.with_values(batch.values**2).transposed_dot(
                errors[:, None]
            )
            weight_optimizer.step(
                gradients[:, 0] + weight_decay * self.weights[feature_ids], feature_ids
            )
            factor_optimizer.step(
                gradients[:, 1:]
                + (weight_decay - self_terms) * self.factors[feature_ids],
                feature_ids,
            )

    def _margins(self, rows: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        factors = self.factors.take(rows.columns, axis=0)
        sum_of_squares = np.bincount(
            offsets_to_row_indices(rows.bounds),
            np.einsum("ij,ij->i", factors, factors) * rows.values**2,
            len(factor_sums),
        )
        return (
            rows.dot(self.weights) + ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    ``centre`` and ``spread`` standardize the structural statistics; ``metadata`` holds SQL expressions.
    """

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def features(
        self, word_features: SparseRows, stats: np.ndarray, metadata: pa.ListArray
    ) -> SparseRows:
        buckets = metadata.flatten().to_numpy().reshape(len(stats), -1)
        dense_features = np.column_stack(
            [np.tanh((stats - self.centre) / self.spread / 3), np.ones(len(stats))]
        )
        sparse_features = word_features.append(
            _WORD_BUCKETS + buckets, np.full(buckets.shape, 0.3)
        )
        return sparse_features.append(
            np.arange(_NUM_FEATURES - dense_features.shape[1], _NUM_FEATURES),
            dense_features,
        )

    def scores(self, texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        return pa.array(
            logistic(
                self.machine.margins(
                    self.features(*_extract_text_features(texts), metadata)
                )
            )
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit a quality model on a sample of labelled documents, capped by ``limit``.

    In ``labels`` (doc_id, label), 1 is the positive class and any other value is negative. ``metadata`` holds SQL
    expressions over the documents, whose values, including null, are used as categorical features. If there are no
    training examples, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, limit, _metadata_buckets(metadata)
    )
    machine = FactorisationMachine(
        np.zeros(_NUM_FEATURES, np.float32), np.zeros((_NUM_FEATURES, rank), np.float32)
    )
    if not sample.num_rows:
        return QualityModel(
            machine,
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
            tuple(metadata),
        )
    word_features, stats = zip(
        *(
            _extract_text_features(sample["text"][rows])
            for rows in slice_by_bytes(sample["text"])
        )
    )
    stats = np.concatenate(stats)
    model = QualityModel(
        machine, stats.mean(axis=0), stats.std(axis=0) + 0.01, tuple(metadata)
    )
    machine.factors[:] = np.random.default_rng(0).normal(0, 0.02, machine.factors.shape)
    machine.fit(
        model.features(SparseRows.stack(word_features), stats, sample["metadata"]),
        *binary_targets_and_weights(sample)
    )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 for each row's full ``text``. Null is scored as empty text.

    Rows are scored independently and without a shuffle, so duplicate rows and other columns are preserved.
    """
    return documents.withColumn(
        "score",
        apply_text_udf(model.scores, "double", _metadata_buckets(model.metadata)),
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(expr), F.expr(expr)), F.lit(_METADATA_BUCKETS))
        for expr in metadata
    )
    return F.array(*buckets).cast("array<int>").alias("metadata")


def _extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's L2-normalized hashed word vector and its structural statistics."""
    content, offsets = text_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_counts = np.bincount(
        offsets_to_row_indices(offsets) * num_classes + _BYTE_CLASS_LOOKUP[content],
        minlength=len(texts) * num_classes,
    )
    byte_counts = byte_counts.reshape(-1, num_classes)

    words = Words.lower_case(texts)
    counts = words.counts()
    inverse_lengths = 1 / np.maximum(words.per_text, 1)
    word_rows = offsets_to_row_indices(words.bounds)
    adjacent_repeat_rows = word_rows[1:][
        (np.diff(words.ids) == 0) & (np.diff(word_rows) == 0)
    ]
    equal_pairs = np.bincount(
        offsets_to_row_indices(counts.bounds),
        counts.values * (counts.values - 1),
        len(texts),
    )
    stats = [
        np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)[:, None]),
        np.log1p(byte_counts[:, :3].sum(axis=1) * inverse_lengths),
        np.log(counts.lengths + 2) / np.log(words.per_text + 2),
        np.sqrt(
            np.bincount(adjacent_repeat_rows, minlength=len(texts)) * inverse_lengths
        ),
        np.sqrt(equal_pairs) * inverse_lengths,
    ]
    buckets = (hash_string_array(words.vocabulary) % _WORD_BUCKETS).astype(np.int32)
    word_features = SparseRows(
        counts.bounds,
        buckets[counts.columns],
        np.sqrt(counts.scale_rows(inverse_lengths).values),
    )
    return word_features, np.column_stack(stats)
