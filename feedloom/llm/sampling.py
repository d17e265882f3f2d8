"""Size-limited stratified sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import text_or_empty
from feedloom.operators.distribution import join_lookup
from feedloom.operators.ordered import first_per_group
from feedloom.scratch import materialize

_SAMPLING_HASH_RANGE = 2**40
# A text counts as long if it takes at least 1 / _LONG of the sample's byte limit.
_LONG = 64


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of labelled rows and total text bytes in a training sample. Does not apply to scoring."""

    rows: int = 10_000
    text_bytes: int = 48 * 1024 * 1024


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit, *extra_columns: Column
) -> pa.RecordBatch:
    """Collect a stratified sample of full documents with ``text``, ``label``, ``label_count`` and ``extra_columns``.

    Each label in ``labels`` (doc_id, label) gets an equal share of the sample, provided it has enough rows, and
    ``label_count`` is its total row count. Sampling is based on the ids and is independent of partitioning. Rows with
    a null id or label are dropped, and ids are deduplicated. Very long texts are ranked last so that they cannot use
    up the byte limit at the expense of other texts.
    """
    labels = labels.select("doc_id", "label").dropna()
    labels_with_counts = join_lookup(
        labels,
        labels.groupBy("label").agg(F.count("*").alias("label_count")),
        ["label"],
    )
    # Estimate each row's rank in a random ordering of its label from a hash, which avoids sorting each label.
    expected_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * F.col("label_count")
    )
    candidates = (
        labels_with_counts.withColumn("place", expected_rank)
        .filter(F.col("place") < limit.rows)
        .distinct()
    )
    sampled_labels = candidates.orderBy("place", "doc_id", "label").limit(limit.rows)

    texts = documents.select("doc_id", text_or_empty(), *extra_columns).withColumn(
        "size", F.octet_length("text")
    )
    examples = join_lookup(texts, sampled_labels, ["doc_id"]).filter(
        F.col("size") <= limit.text_bytes
    )
    examples = examples.withColumn(
        "place",
        F.col("place") + limit.rows * F.floor(F.col("size") * _LONG / limit.text_bytes),
    )
    sample = materialize(
        first_per_group(examples, ["doc_id"], [F.xxhash64(*examples.columns)])
    )

    sizes = sample.select("place", "size").toArrow().sort_by("place")
    ranks_over_limit = sizes["place"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > limit.text_bytes
    ]
    table = sample.filter(
        F.col("place") < float(ranks_over_limit.min(initial=np.inf))
    ).toArrow()
    table = table.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def binary_targets_and_weights(sample: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return binary targets (label == 1) and sample weights with mean 1 that restore the corpus label distribution."""
    labels = sample["label"].to_numpy(False)
    _, label_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = sample["label_count"].to_numpy() / sample_counts[label_indices]
    return (labels == 1).astype(np.int64), weights * len(weights) / max(
        weights.sum(), 1
    )
