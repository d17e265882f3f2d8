"""SimHash near-duplicate detection: fingerprint documents, group near-duplicates and keep one document per group."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import apply_text_udf
from feedloom.llm.documents import document_key, filter_documents_by_key
from feedloom.llm.popcount_grid import PopcountGrid, find_connected_components
from feedloom.llm.words import HASH_SEED
from feedloom.operators.distribution import join_lookup
from feedloom.scratch import materialize

SHINGLE_WORDS = 4

_HASH_BATCH_SIZE = 2**15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full ``text`` column.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Every shingle, including duplicates, is joined
    with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes. A text
    with fewer than ``shingle_words`` words forms a single shingle. A null text or one with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    Two documents are connected if the Hamming distance between their fingerprints is at most ``grid.max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all of its ids are null. Texts with no
    words are compared like any others. Rows with a null or duplicate id each get an output row. Other columns are
    ignored.
    """
    keyed = _with_canonical_keys(documents, shingle_words, grid)
    return keyed.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, with all columns.

    Null ids sort last. Ties on the smallest id are broken by content hash.
    """
    keyed = _with_canonical_keys(documents, shingle_words, grid)
    key_counts = keyed.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = filter_documents_by_key(
        documents, document_key(), duplicate_keys, "left_anti"
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_docs = filter_documents_by_key(
        documents, document_key(), duplicate_keys.filter("stays"), "left_semi"
    )
    candidates = tied_docs.select(document_key(), F.struct("*").alias("document"))
    canonical_doc = F.min_by(
        "document", F.xxhash64(F.col("document").cast("string"))
    ).alias("document")
    return unique_docs.union(
        candidates.groupBy("key").agg(canonical_doc).select("document.*")
    )


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, grid: PopcountGrid
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and canonical key (``keeper``), the smallest key in its group."""
    rows = materialize(
        documents.select(
            document_key(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    # Identical fingerprints are combined before the shuffle, so later stages only process distinct fingerprints.
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    components = find_connected_components(distinct.select("fingerprint"), grid)
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.select(
            "fingerprint",
            "key",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys = join_lookup(
        duplicates,
        duplicates.groupBy("component").agg(F.min("key").alias("keeper")),
        ["component"],
    )
    rows = join_lookup(
        rows, canonical_keys.select("fingerprint", "keeper"), ["fingerprint"], "left"
    )
    return rows.withColumn("keeper", F.coalesce("keeper", "key"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_numpy(False)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
