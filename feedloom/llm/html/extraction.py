"""Infer a wrapper for each host from all its pages, and use it to extract each page's main text."""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import text_or_empty
from feedloom.llm.html.main_text import main_text
from feedloom.llm.html.pages import parse_page
from feedloom.llm.html.wrappers import Term
from feedloom.operators.distribution import join_materialized_lookup
from feedloom.scratch import materialize, materialize_with_metrics

# Number of hash buckets per host at each level of the tree aggregation that merges wrappers.
_PARTS_PER_LEVEL = (2**16, 2**8, 1)
_PARTS = "host string, part bigint, wrapper binary"
_ROWS_AT_ONCE = 1000

# Wrappers up to this size are joined to every page. Larger ones are replicated once per salt bucket of their host.
_INLINE_BYTES = 2**14
# Target HTML size of a salt bucket: this many bytes or this multiple of the wrapper size, whichever is larger.
_SHARE_BYTES = 2**22
_SHARE_PER_WRAPPER = 8


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a serialized ``wrapper`` for each ``host`` in ``pages`` (url, html). Deserialize it with ``load_wrapper``.

    Only the parsed page expressions are shuffled, a few hundred bytes each. They are merged by tree aggregation, which
    spreads a skewed host over many tasks. The merge order depends only on content, so the result is independent of
    partitioning. Pages whose url is null or has no host are grouped under the host ''. A wrapper contains every term
    of every page, however rare.
    """
    html_df = pages.select(_url_host(), text_or_empty("html")).withColumn(
        "part", F.xxhash64("host", "text")
    )
    partial_wrappers = html_df.mapInArrow(_build_page_expressions, _PARTS)
    for num_buckets in _PARTS_PER_LEVEL:
        bucketed = partial_wrappers.withColumn(
            "part", F.pmod("part", F.lit(num_buckets))
        ).repartition("host", "part")
        partial_wrappers = bucketed.sortWithinPartitions(*bucketed.columns).mapInArrow(
            _merge_partial_wrappers, _PARTS
        )
    return partial_wrappers.drop("part")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the article in each row's full ``html``, one block per line, whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. By default, ``wrappers``
    are inferred from ``pages``. A page with no wrapper, or the only page of its host, is processed using only its own
    structure. Null or empty html, or a page without an article, yields ''. Duplicate rows and other columns are preserved.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    wrapper_size = F.octet_length("wrapper").cast("bigint")
    wrappers, (large_count,) = materialize_with_metrics(
        wrappers, F.count_if(wrapper_size > _INLINE_BYTES)
    )
    small_wrappers = wrappers.filter(wrapper_size <= _INLINE_BYTES)
    large_wrappers = wrappers.filter(wrapper_size > _INLINE_BYTES)
    rows = pages.select(_url_host(), F.struct("*").alias("page"))
    if large_count:
        rows = join_materialized_lookup(
            rows,
            large_wrappers.select("host", wrapper_size.alias("wrapper_bytes")),
            ["host"],
            "left",
        )
        is_large = F.col("wrapper_bytes").isNotNull()
        texts = _extract_texts_by_join(rows.filter(~is_large), small_wrappers).union(
            _extract_texts_by_salted_host(rows.filter(is_large), large_wrappers)
        )
    else:
        texts = _extract_texts_by_join(rows, small_wrappers)
    return texts.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def load_wrapper(packed: bytes) -> Term:
    return Term.from_list(json.loads(zlib.decompress(packed)))


def _extract_texts_by_join(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``text`` by joining the host's wrapper to every page."""
    text = F.arrow_udf(_extract_texts, "string")(text_or_empty("page.html"), "wrapper")
    return join_materialized_lookup(rows, wrappers, ["host"], "left").select(
        "page", text.alias("text")
    )


def _extract_texts_by_salted_host(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``text`` by salting the host key and replicating the wrapper once per bucket."""
    bucket_bytes = F.greatest(
        F.lit(_SHARE_BYTES), _SHARE_PER_WRAPPER * F.max("wrapper_bytes")
    )
    html_bytes = F.sum(F.octet_length(text_or_empty("page.html")))
    bucket_counts = materialize(
        rows.groupBy("host").agg(
            (F.floor(html_bytes / bucket_bytes) + 1).alias("shares")
        )
    )
    # Include the partition id in the salt to spread duplicate pages across buckets.
    salt = F.pmod(
        F.xxhash64("page.url", "page.html", F.spark_partition_id()), F.col("shares")
    )
    salted_pages = join_materialized_lookup(rows, bucket_counts, ["host"]).select(
        "host", salt.alias("share"), "page"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    salted_wrappers = join_materialized_lookup(
        wrappers, bucket_counts, ["host"]
    ).select("host", all_salts.alias("share"), "wrapper")
    partitioned_df = salted_pages.unionByName(
        salted_wrappers, allowMissingColumns=True
    ).repartition("host", "share")
    sorted_df = partitioned_df.sortWithinPartitions("host", F.col("wrapper").isNull())
    output_schema = partitioned_df.select("page", F.col("host").alias("text")).schema
    return sorted_df.select("wrapper", "page", text_or_empty("page.html")).mapInArrow(
        _extract_salted_batches, output_schema
    )


def _serialize_wrapper(wrapper: Term) -> bytes:
    return zlib.compress(
        json.dumps(wrapper.to_list(), separators=(",", ":")).encode(), 1
    )


def _url_host() -> Column:
    host = F.regexp_extract(
        text_or_empty("url"), r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.lower(host).alias("host")


def _build_page_expressions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse pages into serialized expressions, deduplicating within each batch to reduce shuffle volume."""
    for batch in batches:
        unique_indices = np.unique(batch["part"].to_numpy(), return_index=True)[1]
        expressions = pa.array(
            [
                _serialize_wrapper(parse_page(batch["text"][i].as_py()))
                for i in unique_indices
            ],
            pa.binary(),
        )
        yield batch.select(["host", "part"]).take(unique_indices).append_column(
            "wrapper", expressions
        )


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted wrappers of each (host, part) group. Duplicates count once, whichever partition they came from."""
    distinct_rows = (
        row
        for row, _ in groupby(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
    )
    merged_rows = (
        (*key, _merge_wrappers(row[2] for row in group))
        for key, group in groupby(distinct_rows, lambda row: row[:2])
    )
    while output_rows := list(islice(merged_rows, _ROWS_AT_ONCE)):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["host", "part", "wrapper"]
        )


def _merge_wrappers(packed: Iterator[bytes]) -> bytes:
    """Merge wrappers pairwise as a binary tree. A sequential fold would rescan all accumulated terms on every merge."""
    first, stack = next(packed), []
    for count, serialized in enumerate(packed, 2):
        stack = stack or [load_wrapper(first)]
        stack.append(load_wrapper(serialized))
        while len(stack) > count.bit_count():
            stack[-2].absorb(stack.pop())
    while len(stack) > 1:
        stack[-2].absorb(stack.pop())
    return _serialize_wrapper(stack[0]) if stack else first


def _extract_texts(markups: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_cached = lru_cache(maxsize=256)(load_wrapper)
    texts = []
    for html, wrapper in zip(markups, wrappers):
        texts.append(
            _extract_page_text(
                html.as_py(), load_cached(wrapper.as_py()) if wrapper.is_valid else None
            )
        )
    return pa.array(texts, pa.string())


def _extract_salted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract text from sorted batches, where each row holds either a page or the wrapper for the pages that follow."""
    load_cached = lru_cache(maxsize=1)(load_wrapper)
    wrapper = None
    for batch in batches:
        texts = []
        for serialized, html in zip(batch["wrapper"], batch["text"]):
            if serialized.is_valid:
                wrapper = load_cached(serialized.as_py())
            else:
                texts.append(_extract_page_text(html.as_py(), wrapper))
        pages = batch.select(["page"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))


def _extract_page_text(html: str, wrapper: Term | None) -> str:
    page = parse_page(html)
    if wrapper:
        page.adopt(wrapper)
    return main_text(page)
