"""A toxicity classifier that averages a text's subword embeddings and feeds them to a linear softmax layer.

Each word is represented as a bag of character n-grams, so an unseen misspelling shares most of its embeddings with
the intended word. The embeddings and the softmax layer are trained jointly.

The average is weighted. An n-gram that is about equally frequent in toxic and non-toxic examples gets zero weight and
no embedding, so that thousands of neutral words do not dilute the signal from a few abusive ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.batches import apply_text_udf, slice_by_bytes
from feedloom.llm.sampling import (
    SampleLimit,
    binary_targets_and_weights,
    sample_labelled_documents,
)
from feedloom.llm.sparse import AdaGrad, SparseRows, iter_mini_batches
from feedloom.llm.words import Words, character_ngrams

NGRAM_SIZES = (3, 4, 5, 6, 7)

_BUCKET_BITS = 22
_NEGLIGIBLE_LOG_RATIO = 0.1
# Smoothing: add this many neutral words to every text's length, so one word cannot dominate a very short text's score.
_PADDING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. Each n-gram hash in the sorted ``buckets`` has a ``salience`` and a row of ``embeddings``."""

    buckets: np.ndarray
    salience: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bags(self, texts: pa.Array) -> SparseRows:
        """Return the weight of each embedding in each text's weighted average."""
        words = Words.lower_case(texts)
        ngrams = character_ngrams(words.vocabulary, NGRAM_SIZES, _BUCKET_BITS)
        is_known = np.zeros(2**_BUCKET_BITS, bool)
        is_known[self.buckets] = True
        known_ngrams = ngrams.with_values(is_known[ngrams.columns]).without_zeros()
        embedding_ids = np.searchsorted(self.buckets, known_ngrams.columns).astype(
            np.int32
        )
        subwords = words.counts().compose(
            SparseRows(known_ngrams.bounds, embedding_ids, self.salience[embedding_ids])
        )
        return subwords.scale_rows(_PADDING_WORDS / (words.per_text + _PADDING_WORDS))

    def softmax(self, text_embeddings: np.ndarray) -> np.ndarray:
        logits = np.einsum("ij,jk->ik", text_embeddings, self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.softmax(self.bags(texts).dot(self.embeddings))[:, 1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    embedding_dim: int = 16,
    sample_limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit the model on a sample of labelled documents, capped by ``sample_limit``.

    In ``labels`` (doc_id, label), 1 is toxic and other labels are non-toxic. With no training examples, the model
    scores every text 0.5.
    """
    return _fit_from_sample(
        sample_labelled_documents(documents, labels, sample_limit), embedding_dim
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 for each row's full ``text``. Null is scored as empty text.

    Rows are scored independently with no shuffle, so duplicate rows and all other columns are preserved.
    """
    return documents.withColumn("score", apply_text_udf(model.scores, "double"))


def _fit_from_sample(
    sample: pa.RecordBatch, embedding_dim: int, weight_decay: float = 1e-4
) -> ToxicityModel:
    texts, (targets, sample_weights) = sample["text"], binary_targets_and_weights(
        sample
    )
    salience = _compute_salience(texts, targets)
    buckets = np.flatnonzero(salience)
    output_weights = np.random.default_rng(0).normal(
        0, embedding_dim**-0.5, (embedding_dim, 2)
    )
    model = ToxicityModel(
        buckets,
        salience[buckets],
        np.zeros((len(buckets), embedding_dim)),
        output_weights,
        np.zeros(2),
    )
    embedding_optimizer = AdaGrad(model.embeddings, 0.03, 1e-5)
    output_optimizer = AdaGrad(model.output, 0.03)
    bias_optimizer = AdaGrad(model.bias, 0.5)
    for indices in iter_mini_batches(len(targets), size=32, epochs=2, min_steps=200):
        batch = model.bags(texts.take(indices))
        text_embeddings = batch.dot(model.embeddings)
        errors = (
            (model.softmax(text_embeddings) - np.eye(2)[targets[indices]])
            * sample_weights[indices, None]
            / len(indices)
        )
        embedding_ids, gradients = batch.transposed_dot(errors)
        embedding_optimizer.step(
            gradients @ model.output.T + weight_decay * model.embeddings[embedding_ids],
            embedding_ids,
        )
        output_optimizer.step(text_embeddings.T @ errors + weight_decay * model.output)
        bias_optimizer.step(errors.sum(axis=0))
    return model


def _compute_salience(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Compute each bucket's absolute log ratio of relative frequencies in the two classes, minus two standard errors.

    A bucket is counted at most once per text.
    """
    doc_freq = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for row_slice in slice_by_bytes(texts, 256 * 1024):
        words = Words.lower_case(texts[row_slice])
        subwords = words.counts().compose(
            character_ngrams(words.vocabulary, NGRAM_SIZES, _BUCKET_BITS)
        )
        for target, buckets in zip(
            targets[row_slice], np.split(subwords.columns, subwords.bounds[1:-1])
        ):
            doc_freq[target, buckets] += 1
    candidate_buckets = np.flatnonzero(doc_freq.sum(axis=0) > 1)
    smoothed_counts = doc_freq[:, candidate_buckets] + 0.5
    rel_freq = smoothed_counts / (doc_freq.sum(axis=1, keepdims=True) + 1)
    log_ratio = np.abs(np.log(rel_freq[1] / rel_freq[0]))
    std_error = np.sqrt((1 / smoothed_counts).sum(axis=0))
    salience = np.zeros(2**_BUCKET_BITS, np.float32)
    salience[candidate_buckets] = np.maximum(
        log_ratio - 2 * std_error - _NEGLIGIBLE_LOG_RATIO, 0
    )
    return salience
