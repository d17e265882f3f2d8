"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item, and each document span of the same length, is a set of word shingles with their
offsets. A span contains a window if it shares enough of the window's shingles. If up to ``k`` may be missing, the span
must include at least one of any ``k + 1``. The window's prefix is therefore its ``k + 1`` rarest shingles in the corpus,
or just the rarest one for a verbatim match. Documents are joined on prefix tokens only, candidates are pruned by length
and position, and containment is then verified exactly, word by word.

Document text is never shuffled. Each task prefilters its shingles with a Bloom filter of the join tokens. The filter
has a bounded size and no false negatives, so a very large benchmark increases runtime but never causes missed matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
    slice_by_bytes,
)
from feedloom.llm.documents import document_key, filter_documents_by_key, text_or_empty
from feedloom.llm.words import Words, hash_string_array
from feedloom.operators.distribution import join_lookup, join_materialized_lookup
from feedloom.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_FILTER_BYTES = 16 * 1024 * 1024

_PROBES_SCHEMA = "n_words bigint, probes array<struct<token: bigint, position: bigint, lead: bigint, context: string>>"
# Offsets of the three token fields that select bits in a Bloom filter block. The token's high bits select the block.
_BIT_FIELDS = (8, 14, 20)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` per row of ``documents`` (doc_id, text).

    Words are matches of ``WORD_PATTERN`` after ASCII lowercasing. A window is ``window_words`` consecutive words of an
    item in ``benchmark`` (item_id, text), or the whole item if it is shorter. ``hit_words`` lists the zero-based
    positions of the words covered by any matching window, and ``item_ids`` lists the items with a matching window;
    both are sorted. Matches are verbatim by default. With a lower ``min_containment``, only that fraction of a
    window's three-word shingles has to match, which also detects near-duplicates with substituted words.

    Null text has no words, and an item without words has no windows. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``, and duplicate items count once. Every document row gets a result for its own
    text, even if its id is null or duplicated. Other columns are ignored. An empty benchmark produces no matches.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    shingle_words = min(SHINGLE_WORDS, window_words)
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(
        _explode_shingles(item_windows.select("window").distinct(), shingle_words)
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, documents, min_containment, max_filter_bytes)
    )

    extract_probes = partial(
        _extract_probes,
        _TokenFilter.of(prefixes, max_filter_bytes),
        shingle_words,
        window_words,
    )
    document_probes = materialize(
        documents.select(
            document_key(),
            apply_text_udf(extract_probes, _PROBES_SCHEMA).alias("found"),
        )
    )
    probes = document_probes.select("key", "found.n_words", F.inline("found.probes"))
    matches = _verify_candidates(join_materialized_lookup(probes, prefixes, ["token"]))

    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        join_materialized_lookup(matches, item_windows, ["window"])
        .groupBy("key")
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(covered_positions)))
            ).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    results = join_lookup(
        document_probes.select("key", "key.doc_id", "found.n_words"),
        hits,
        ["key"],
        "left",
    )
    return results.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match. All columns are preserved."""
    contamination = find_contamination(
        documents, benchmark, window_words, min_containment
    )
    return filter_documents_by_key(
        documents,
        document_key(),
        contamination.filter(F.size("hit_words") > 0),
        "left_anti",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _explode_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into shingles (``token``, ``width``, ``offset``). A very short window yields a single shingle."""
    sized_windows = windows.withColumn("words", F.split("window", " ")).withColumn(
        "length", F.size("words")
    )
    sized_windows = sized_windows.withColumn(
        "width", F.least("length", F.lit(shingle_words))
    )
    shingles = sized_windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    token = F.aggregate(
        F.slice("words", F.col("offset") + 1, F.col("width")),
        F.lit(0).cast("bigint"),
        lambda acc, word: F.shiftleft(acc, 1).bitwiseXOR(F.xxhash64(word)),
    )
    return shingles.select("window", "length", "width", "offset", token.alias("token"))


def _select_prefix_shingles(
    shingles: DataFrame,
    documents: DataFrame,
    min_containment: float,
    max_filter_bytes: int,
) -> DataFrame:
    """Select each window's ``lacking + 1`` rarest shingles in the corpus, where ``lacking`` may be missing in a match."""
    count_tokens = partial(_count_tokens, _TokenFilter.of(shingles, max_filter_bytes))
    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_tokens, "token bigint, frequency bigint"
    )
    frequencies = partial_counts.groupBy("token").agg(
        F.sum("frequency").alias("frequency")
    )
    shingle_frequencies = join_lookup(shingles, frequencies, ["token"], "left").fillna(
        0, ["frequency"]
    )
    set_size = F.col("length") - F.col("width") + 1
    max_missing = set_size - F.ceil(
        F.lit(min_containment).cast("decimal(10, 9)") * set_size
    ).cast("int")
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy("frequency", "token", "offset")
    )
    return (
        shingle_frequencies.withColumns({"lacking": max_missing, "rank": rank})
        .filter("rank <= lacking + 1")
        .drop("frequency", "rank")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that meet the containment threshold, with the window's ``start`` in the document."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    width = F.col("width")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = start.between(0, F.col("n_words") - length) & (
        F.col("offset") <= F.col("lead")
    )
    span = F.slice(F.split("context", " "), F.col("lead") - F.col("offset") + 1, length)

    def count_shared_shingles(acc: Column, word_matches: Column) -> Column:
        run_length = F.when(word_matches, acc["run"] + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc["shared"] + (run_length >= width).cast("int")).alias("shared"),
        )

    match_flags = F.zip_with(
        span, F.split("window", " "), lambda actual, wanted: actual == wanted
    )
    shared_count = F.aggregate(
        match_flags,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("shared")),
        count_shared_shingles,
    )["shared"]
    is_match = F.when(
        is_long_enough & is_in_bounds, shared_count
    ) >= length - width + 1 - F.col("lacking")
    return candidates.filter(is_match).select(
        "key", "window", "length", start.alias("start")
    )


@dataclass(frozen=True)
class _TokenFilter:
    """A blocked Bloom filter of shingle tokens. Each token sets three bits in one 64-bit block."""

    bits: np.ndarray
    shift: int
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame, max_bytes: int) -> "_TokenFilter":
        token_count, widths = shingles.agg(
            F.approx_count_distinct("token"), F.collect_set("width")
        ).first()
        address_bits = max(min(8 * token_count, max_bytes // 8).bit_length() - 1, 1)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {field}) & 63))"
            for field in _BIT_FIELDS
        )
        address = F.shiftrightunsigned("token", 64 - address_bits).alias("address")
        blocks = (
            shingles.groupBy(address)
            .agg(F.expr(f"bit_or({mask})").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(2**address_bits, np.int64)
        bits[blocks["address"].to_numpy()] = blocks["bits"].to_numpy()
        return cls(
            bits.view(np.uint64), 64 - address_bits, tuple(sorted(widths)) or (1,)
        )

    def matches(self, words: Words) -> list[np.ndarray]:
        """Return the token, start position, width and text index of each shingle passing the filter, in text order."""
        hashes = hash_string_array(words.vocabulary)[words.ids]
        matches_by_width = []
        tokens = np.zeros(len(hashes) + 1, np.uint64)
        for width in range(1, self.widths[-1] + 1):
            tokens = tokens[:-1] << np.uint64(1) ^ hashes[width - 1 :]
            if width in self.widths:
                starts = self._passing(tokens)
                text_indices = np.searchsorted(words.bounds, starts, "right") - 1
                columns = np.stack(
                    [
                        tokens[starts].view(np.int64),
                        starts,
                        np.full(len(starts), width),
                        text_indices,
                    ]
                )
                matches_by_width.append(
                    columns[:, starts + width <= words.bounds[text_indices + 1]]
                )
        columns = np.concatenate(matches_by_width, axis=1)
        return list(
            np.ascontiguousarray(columns[:, np.argsort(columns[1], kind="stable")])
        )

    def _passing(self, tokens: np.ndarray) -> np.ndarray:
        blocks = self.bits[(tokens >> np.uint64(self.shift)).view(np.int64)]
        indices = np.flatnonzero(blocks)
        for field in _BIT_FIELDS:
            indices = indices[
                blocks[indices] >> (tokens[indices] >> field & 63) & 1 == 1
            ]
        return indices


def _count_tokens(
    wanted: _TokenFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            tokens = wanted.matches(Words.of(pc.ascii_lower(batch["text"][row_slice])))[
                0
            ]
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "frequency"]
            )


def _extract_probes(
    wanted: _TokenFilter, shingle_words: int, window_words: int, texts: pa.Array
) -> pa.Array:
    """Extract each text's candidate prefix tokens, with the ``context`` words a matching window could cover.

    ``lead`` is the number of context words that precede the token.
    """
    words = Words.of(pc.ascii_lower(texts))
    tokens, starts, widths, text_indices = wanted.matches(words)
    context_radius = np.where(widths == shingle_words, window_words - shingle_words, 0)
    context_starts = np.maximum(starts - context_radius, words.bounds[text_indices])
    context_lengths = (
        np.minimum(starts + widths + context_radius, words.bounds[text_indices + 1])
        - context_starts
    )
    context_words = words.vocabulary.take(
        words.ids[concat_ranges(context_starts, context_lengths)]
    ).cast(pa.string())
    context = pc.binary_join(
        to_list_array(context_words, lengths_to_offsets(context_lengths)), " "
    )
    probes = to_struct_array(
        token=tokens,
        position=starts - words.bounds[text_indices],
        lead=starts - context_starts,
        context=context,
    )
    return to_struct_array(
        n_words=words.per_text,
        probes=to_list_array(
            probes, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ),
    )
